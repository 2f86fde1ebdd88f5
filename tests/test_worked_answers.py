"""Check job output on the worked example against results computed by hand from each job's spec."""

import json

import pytest

from accessmart.jobs import JOBS
from accessmart.loads.municipalities import load_register
from accessmart.loads.run import run_loads
from accessmart.sources.tables import SCHEMAS, open_tables
from accessmart.warehouse.catalog import Warehouse, scratch_location
from accessmart.warehouse.schema import AUDIT_LOG, MUNICIPALITIES, quarantine_of
from accessmart.warehouse.trial import TrialWarehouse
from accessmart.warehouse.views import VIEWS
from tests.odd_tables import element
from tests.support import build_zip_archive
from tests.worked_example import MOBILE_COLUMNS, lines, write_example_tables, written

SINGLE_SERIES_ROWS = """
    1|2020-01|1|1|10
    2|2020-02|1|1|10
    3|2020-03|1|1|10
    4|2020-04|1|1
    5|2020-06|1|1|40
    6|2020-07|1|1|10
    7|2020-08|1|1|10
"""
EXPECTED_SERIES_RESULTS = {
    "series_gaps": "1|1|2020-04|2020-05|2|10|40",
    "access_anomalies": "2020-06|1|1|40|3|10|spike",
    "mobile_trend_forecast": "1|1|6|1.0843|18.7952|22.0482",
    "carry_forward_snapshots": """
        1|1|2020-01|10|2020-01|0
        1|1|2020-02|10|2020-02|0
        1|1|2020-03|10|2020-03|0
        1|1|2020-04|10|2020-03|1
        1|1|2020-05|10|2020-03|2
        1|1|2020-06|40|2020-06|0
        1|1|2020-07|10|2020-07|0
        1|1|2020-08|10|2020-08|0
    """,
}

# Rows that deliberately violate every constraint.
_FACT_COLUMNS = "id data_referencia id_operadora cod_ibge acessos_total mes"
_INVALID_FACT_ROWS = f"""
    1|2020-01|1|1
    1|2020-01|1|1|-5
    2|2020-02|-|1
    3|2020-03|1|1|5|13
    4|2020-04|8|1
    5|2020-05|1|8|5|5|{"x" * 31}
"""
INVALID_TABLES = {
    "fato_movel": (_FACT_COLUMNS, _INVALID_FACT_ROWS),
    "fato_banda_larga": (f"{_FACT_COLUMNS} tecnologia", _INVALID_FACT_ROWS),
    "dim_regioes": ("id_regiao nome_regiao", f"1|Alta \n 1|Alta \n 2 \n 3|{'x' * 21}"),
    "dim_estados": (
        "id_estado sigla_uf nome_estado id_regiao",
        "1|AA|Aldeia|1 \n 1|AA|Aldeia|1 \n 2|BBB|Beira|9 \n 3|CC|-|1",
    ),
    "dim_operadoras": (
        "id_operadora nome_operadora ativa tipo_operadora",
        f"1|Claro|True|MNO \n 1|Claro|True|mno \n 2|{'x' * 101}",
    ),
    "dim_municipios": (
        "cod_ibge nome_municipio sigla_uf capital",
        f"1|Sede|AA|True \n 1|Sede|AA|True \n 2|-|ZZ|False \n 3000000000|{'x' * 101}|AA|False",
    ),
}
EXPECTED_VIOLATIONS = {
    "warehouse_constraint_check": """
        fato_movel|not_null|6|1
        fato_movel|month|6|1
        fato_movel|carrier|6|1
        fato_movel|municipality|6|1
        fato_movel|unique_id|6|2
        fato_movel|unique_key|6|2
        fato_movel|negative|6|1
        fato_banda_larga|not_null|6|1
        fato_banda_larga|month|6|1
        fato_banda_larga|carrier|6|1
        fato_banda_larga|municipality|6|1
        fato_banda_larga|unique_id|6|2
        fato_banda_larga|unique_key|6|2
        fato_banda_larga|negative|6|1
        fato_banda_larga|length|6|1
        dim_operadoras|carrier_type|3|1
    """,
    "dimension_constraint_check": """
        dim_regioes|not_null|4|1
        dim_regioes|name_length|4|1
        dim_regioes|unique_key|4|2
        dim_regioes|unique_id|4|2
        dim_estados|not_null|4|1
        dim_estados|name_length|4|1
        dim_estados|region|4|1
        dim_estados|unique_key|4|2
        dim_estados|unique_id|4|2
        dim_operadoras|not_null|3|1
        dim_operadoras|carrier_type|3|1
        dim_operadoras|name_length|3|1
        dim_operadoras|unique_key|3|2
        dim_operadoras|unique_id|3|2
        dim_municipios|not_null|4|1
        dim_municipios|no_name|4|1
        dim_municipios|name_length|4|1
        dim_municipios|range|4|1
        dim_municipios|state|4|1
        dim_municipios|unique_key|4|2
    """,
}

# Synthetic test data.
WIDE_EXTRACT = """\
Empresa;Código IBGE Município;Tecnologia Geração;Modalidade de Cobrança;2019-12;2020-01;2020-02
CLARO S.A.;3550308;4G;Pré-pago;9;100;120
CLARO S.A.;3550308;5G;Pós-pago;9;50;60
Telefônica Brasil;3550308;5G;Pós-pago;9;200;180
TIM S.A.;3550308;3G;Pré-pago;9;;100
Rede Azul;3509502;4G;Pós-pago;9;100;1.234
OI MOVEL;3304557;2G;Pré-pago;9;0;0
VIVO;abc;4G;Pré-pago;9;7;7
"""
BROADBAND_EXTRACT = """\
Ano;Mes;Cod Municipio IBGE;Prestadora;Meio Acesso;Faixa Velocidade;Quantidade
2020;1;3550308;CLARO;HFC;> 34Mbps;40
2020;1;3550308;Claro NXT; hfc ;> 34Mbps;10
2020;1;3550308;VIVO;FTTH;> 34Mbps;70
2020;1;3509502;Rede Azul;FTTH;;30
2020;1;3509502;Rede Azul;WI-FI;2Mbps a 12Mbps;5
2020;1;3304557;OI;ADSL2;2Mbps a 12Mbps;x
2020;1;3304557;SKY;Satélite;2Mbps a 12Mbps;3
2020;1;3304557;TIM;FIBRA/CABO;> 34Mbps;8
2019;12;3550308;CLARO;HFC;> 34Mbps;99
x;1;3550308;CLARO;HFC;> 34Mbps;99
"""


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    return write_example_tables(tmp_path_factory.mktemp("example"))


@pytest.mark.parametrize("name", EXPECTED_SERIES_RESULTS)
def test_job_output_for_single_series(spark, tmp_path, name):
    data_dir = write_example_tables(
        tmp_path, fato_movel=(MOBILE_COLUMNS, SINGLE_SERIES_ROWS)
    )
    assert written(JOBS[name](spark, data_dir)) == lines(EXPECTED_SERIES_RESULTS[name])


@pytest.mark.parametrize("name", EXPECTED_VIOLATIONS)
def test_counts_constraint_violations_with_duplicate_parent_keys(spark, tmp_path, name):
    data_dir = write_example_tables(tmp_path, **INVALID_TABLES)
    assert written(JOBS[name](spark, data_dir)) == lines(EXPECTED_VIOLATIONS[name])


def test_out_of_range_id_is_quarantined_and_trailing_json_data_is_an_error(
    spark, example
):
    read = open_tables(spark, example)
    load_register(warehouse := TrialWarehouse(spark, read), read("municipios_json"))
    quarantined_df = warehouse.read(quarantine_of(MUNICIPALITIES)).select(
        "nome_municipio", "reasons"
    )
    assert written(quarantined_df) == ["Enorme|range"]
    audit_df = warehouse.read(AUDIT_LOG).select("status", "linhas_erro")
    assert written(audit_df) == ["erro|0"] * 4 + ["parcial|1"]


def test_end_to_end_from_archives_to_views(spark):
    states = {3550308: "SP", 3509502: "SP", 3304557: "RJ"}
    document = json.dumps(
        [element(code, "Cidade", {"sigla": uf}) for code, uf in states.items()]
    )
    raw_tables = {
        "municipios_json": [(1, None, document)],
        "arquivos_zip": [
            (
                1,
                "movel",
                "m",
                None,
                build_zip_archive({"a_2020_Colunas.csv": WIDE_EXTRACT}),
            ),
            (
                2,
                "banda_larga",
                "b",
                None,
                build_zip_archive({"b.csv": BROADBAND_EXTRACT}),
            ),
        ],
    }
    warehouse = Warehouse(spark, *scratch_location(spark))
    warehouse.create()
    run_loads(
        warehouse, lambda name: spark.createDataFrame(raw_tables[name], SCHEMAS[name])
    )

    drop_cols = (
        "ano",
        "mes",
        "nome_estado",
        "nome_regiao",
        "nome_municipio",
        "grupo_economico",
    )
    shares, mix, penetration = (
        written(warehouse.view(view).drop(*drop_cols)) for view in VIEWS
    )
    assert shares == lines("""
        2020-01|SP|Claro|100|400|25
        2020-01|SP|Vivo|200|400|50
        2020-01|SP|TIM|0|400|0
        2020-01|SP|Outras|100|400|25
        2020-01|RJ|Oi|0|0
        2020-02|SP|Claro|120|401|29.93
        2020-02|SP|Vivo|180|401|44.89
        2020-02|SP|TIM|100|401|24.94
        2020-02|SP|Outras|1|401|0.25
        2020-02|RJ|Oi|0|0
    """)
    assert mix == lines("""
        2020-01|SP|Hfc|50|0|50|0|0|0
        2020-01|SP|Ftth|100|100|0|0|0|0
        2020-01|SP|Wi-Fi|5|0|0|0|5|0
        2020-01|RJ|Adsl2|0|0|0|0|0|0
        2020-01|RJ|Satélite|3|0|0|0|0|3
        2020-01|RJ|Fibra/Cabo|8|8|8|0|0|0
    """)
    assert penetration == lines("""
        3550308|SP|2020-02|400|120|180|75
        3509502|SP|2020-02|1|1
        3304557|RJ|2020-02|0
    """)
