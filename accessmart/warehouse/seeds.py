"""Default seed data for the base dimensions."""

from pyspark.sql import DataFrame, SparkSession

from accessmart.warehouse.schema import CARRIERS, REGIONS, STATES

# Brazil's regions and their states, both in ID order.
_GEOGRAPHY = {
    "Norte": {
        "AC": "Acre",
        "AM": "Amazonas",
        "AP": "Amapá",
        "PA": "Pará",
        "RO": "Rondônia",
        "RR": "Roraima",
        "TO": "Tocantins",
    },
    "Nordeste": {
        "AL": "Alagoas",
        "BA": "Bahia",
        "CE": "Ceará",
        "MA": "Maranhão",
        "PB": "Paraíba",
        "PE": "Pernambuco",
        "PI": "Piauí",
        "RN": "Rio Grande do Norte",
        "SE": "Sergipe",
    },
    "Centro-Oeste": {
        "DF": "Distrito Federal",
        "GO": "Goiás",
        "MS": "Mato Grosso do Sul",
        "MT": "Mato Grosso",
    },
    "Sudeste": {
        "ES": "Espírito Santo",
        "MG": "Minas Gerais",
        "RJ": "Rio de Janeiro",
        "SP": "São Paulo",
    },
    "Sul": {"PR": "Paraná", "RS": "Rio Grande do Sul", "SC": "Santa Catarina"},
}

# Carriers as (name, economic group, type), in ID order.
_CARRIERS = (
    ("Claro", "América Móvil", "MNO"),
    ("Vivo", "Telefónica", "MNO"),
    ("TIM", "Telecom Italia", "MNO"),
    ("Oi", "Oi S.A.", "MNO"),
    ("SKY", "AT&T / DirecTV", "MNO"),
    ("Outras", None, "Outra"),
)


def seed_dimensions(spark: SparkSession) -> dict[str, DataFrame]:
    """Return seed DataFrames for Brazil's regions, states and carriers, keyed by table name."""
    regions = list(enumerate(_GEOGRAPHY, 1))
    states = [
        (code, name, region_id)
        for region_id, region in regions
        for code, name in _GEOGRAPHY[region].items()
    ]
    seeds = {
        REGIONS: regions,
        STATES: [(state_id, *state) for state_id, state in enumerate(states, 1)],
        CARRIERS: [
            (carrier_id, *carrier, True)
            for carrier_id, carrier in enumerate(_CARRIERS, 1)
        ],
    }
    return {
        table.name: spark.createDataFrame(rows, table.schema)
        for table, rows in seeds.items()
    }
