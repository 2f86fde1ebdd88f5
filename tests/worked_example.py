"""Synthetic warehouse tables and extracts, small enough to compute every job's output by hand.

Input tables and expected results are pipe-delimited, one row per line. `-` represents null,
trailing nulls are omitted, and `YYYY-MM` represents the first day of that month.
"""

import json
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from accessmart.sources.tables import SCHEMAS
from tests.odd_tables import element
from tests.support import to_sorted_tuples, write_rows

MOBILE_COLUMNS = (
    "id data_referencia id_operadora cod_ibge acessos_total acessos_prepago acessos_pospago"
    " acessos_2g acessos_3g acessos_4g acessos_5g"
)
BROADBAND_COLUMNS = (
    "id data_referencia id_operadora cod_ibge tecnologia velocidade_contratada acessos_total"
    " acessos_fibra acessos_cabo acessos_xdsl acessos_radio acessos_satelite"
)
LABEL_COLUMNS = "cod_ibge empresa tecnologia_geracao modalidade_de_cobranca"

TABLES = {
    "dim_regioes": ("id_regiao nome_regiao", "1|Alta \n 2|Baixa"),
    "dim_estados": (
        "id_estado sigla_uf nome_estado id_regiao",
        "1|AA|Aldeia|1 \n 2|BB|Beira|2",
    ),
    "dim_operadoras": (
        "id_operadora nome_operadora ativa grupo_economico",
        "1|Claro|True|GC \n 2|Vivo|True|GV \n 6|Outras|True",
    ),
    "dim_municipios": (
        "cod_ibge nome_municipio sigla_uf capital",
        "1|Sede|AA|True \n 2|Vila|AA|False \n 3|Ermo|BB|False",
    ),
    "fato_movel": (
        MOBILE_COLUMNS,
        """
        1|2020-01|1|1|60|40|20|-|10|50
        2|2020-01|2|1|40|-|30|-|-|40
        3|2021-01|1|1|30|10|30|-|-|20|10
        4|2021-01|2|1|50|25|25|-|-|25|25
        5|2021-01|1|2|20|20|-|15|-|5
        6|2021-01|6|3
    """,
    ),
    "fato_banda_larga": (
        BROADBAND_COLUMNS,
        """
        1|2020-01|1|1|Hfc|slow|30|0|30|0|0|0
        2|2020-01|6|1|Ftth|-|10|10|0|0|0|0
        3|2021-01|1|1|Hfc|slow|20|0|20|0|0|0
        4|2021-01|6|1|Ftth|-|25|25|0|0|0|0
        5|2021-01|6|1|Ftth|-|35|35|0|0|0|0
    """,
    ),
    "movel_linhas": (
        f"posicao membro recebido_em ano mes {LABEL_COLUMNS} acessos municipio",
        """
        1|a|2021-03-10|2021|1|1|Claro SA|4G|Pré|35
        2|a|2021-03-10|2021|2|1|Claro SA|4G|Pré|7.9
        3|a|2021-03-10|2021|2|1|Claro SA|5G|Pós|3
        4|a|2021-03-10|x|3|2|Vivox|-|-|1,5
        5|b|2021-04-10|2021|2|1|Claro SA|4G|Pré|9
        6|b|2021-04-10|2021|13|9|Azul|4G|-|5|Nova
        7|b|2021-04-10|2021|2|9|Azul|4G|-|6|Nova
        8|b|2021-04-10|2019|2|1|Azul|4G|-|4
        9|b|2021-04-10|2026|1|1|Azul|4G|-|8
        10|b|2021-04-10|2021|2|-|Azul|4G|-|1
    """,
    ),
    "movel_colunas": (
        f"posicao membro {LABEL_COLUMNS} m2025_12 m2026_01",
        """
        1|w|1|Claro SA|4G|Pré|10|11
        2|w|1|Claro SA|5G|Pós|20
        3|w|2|Azul|4G|Pré|10|5
    """,
    ),
    "banda_larga_linhas": (
        "posicao membro recebido_em ano mes cod_ibge empresa grupo_economico tecnologia velocidade"
        " acessos uf municipio",
        """
        1|a|2021-03-12|2021|1|1|Azul|G|FTTH|-|30
        2|a|2021-03-12|2021|2|1|Azul|G|FTTH|fast|10
        3|a|2021-03-12|2021|2|1|Verde|G|ftth|fast|5.5
        4|b|2021-04-12|2021|2|1|Azul|H|FTTH|fast|12
        5|b|2021-04-12|2022|1|1|Claro SA|-|HFC|slow|x
        6|b|2021-04-12|2021|13|9|Verde|-|HFC|slow|1.234|AA|vila
        """,
    ),
}

_PARSERS = {
    "string": str,
    "boolean": "True".__eq__,
    "date": lambda month: date.fromisoformat(f"{month}-01"),
    "timestamp": lambda day: datetime.fromisoformat(day).replace(tzinfo=UTC),
}


def _build_registry_documents() -> list[dict]:
    entries = [
        (9, "Nova", "AA"),
        (1, "Sede Nova", "AA"),
        (2, "Vila", "BB"),
        (None, "Nula", "AA"),
    ]
    entries += [(10**30, "Enorme", "AA")]
    valid_json = json.dumps(
        [element(code, name, {"sigla": state}) for code, name, state in entries]
    )
    base_json = json.dumps([element(8, "Perdida", {"sigla": "AA"})])
    documents = [
        valid_json,
        *(base_json + suffix for suffix in ("}garbage", ',"x":1', "]", ",[]")),
    ]
    return [
        {"id_documento": n, "documento": text} for n, text in enumerate(documents, 1)
    ]


def write_example_tables(data_dir: Path, **overrides: tuple[str, str]) -> str:
    """Write all tables, applying per-table (columns, rows) overrides, and return the directory."""
    write_rows(
        data_dir / "municipios_json.parquet",
        SCHEMAS["municipios_json"],
        _build_registry_documents(),
    )
    for name, (columns, text) in (TABLES | overrides).items():
        wide_schema = ", ".join(
            ["posicao bigint", *(f"{col} string" for col in columns.split()[1:])]
        )
        schema = SCHEMAS.get(name, wide_schema)
        column_types, rows = dict(map(str.split, schema.split(","))), []
        for line in lines(text):
            cells = (
                pair for pair in zip(columns.split(), line.split("|")) if pair[1] != "-"
            )
            row = {
                column: _PARSERS.get(column_types[column], int)(cell)
                for column, cell in cells
            }
            if month := row.get("data_referencia"):
                # Facts for 2021 get a load timestamp of exactly 2025-07-01 00:00 UTC.
                loaded_at = datetime(month.year + 4, 7, 1, tzinfo=UTC)
                row = {
                    "ano": month.year,
                    "mes": month.month,
                    "inserido_em": loaded_at,
                } | row
            rows.append(row | {"fonte_arquivo": "old"})
        write_rows(data_dir / f"{name}.parquet", schema, rows)
    return str(data_dir)


def lines(text: str) -> list[str]:
    return sorted(line.strip() for line in text.strip().splitlines())


def written(df: DataFrame) -> list[str]:
    """Format rows as sorted pipe-delimited strings, rounding floats to four decimal places."""

    def format_cell(value: object) -> str:
        if isinstance(value, float):
            return f"{round(value, 4) + 0:g}"
        if isinstance(value, date):
            return str(value).removesuffix("-01")
        return "-" if value is None else str(value)

    return sorted(
        "|".join(map(format_cell, row)).rstrip("|-") for row in to_sorted_tuples(df)
    )
