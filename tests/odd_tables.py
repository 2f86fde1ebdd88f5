"""Small versions of every table, populated with edge-case values.

All names, URLs and corrupt files are synthetic test data.
"""

import json
from datetime import UTC, date, datetime, timedelta
from itertools import product
from pathlib import Path
from random import Random
from zipfile import ZIP_STORED

from accessmart.rules import BROADBAND_COUNTS, MOBILE_COUNTS
from accessmart.sources.tables import SCHEMAS
from tests.support import write_rows, build_zip_archive

# Falls in the previous month in the test session's time zone.
RECEIVED_AT = datetime(2024, 3, 1, 2, 0, tzinfo=UTC)

CODES = [3550308, 1000001, 1000002, 1000003, 1000004]
NEW_CODE = 1100205
DECOMPOSED_NAME = "Sa\N{COMBINING TILDE}o Joa\N{COMBINING TILDE}o"

# Maps each raw extract column to (typical values, edge-case values).
_CELLS = {
    "ano": (
        ["2020", "2021"],
        [
            "2019",
            "2025.5",
            "2021.5",
            " 2020 ",
            "2.02e3",
            "2026",
            "x",
            "",
            None,
            "1e14",
            "-2020",
        ],
    ),
    "mes": (
        ["1", "2"],
        ["01", "2.0", "12", "0", "13", "1.5", "\t1", "1\n", None, "9" * 15],
    ),
    "cod_ibge": (
        [str(code) for code in CODES[:3]],
        [
            str(NEW_CODE),
            "+1000001",
            "1000003.0",
            "77",
            " 077",
            "1.5",
            "9" * 16,
            "inf",
            None,
        ],
    ),
    "acessos": (
        ["5", "40", "300"],
        [
            "0",
            "-3",
            "-1.9",
            "1.234",
            "1.234.567",
            ".5",
            "7.",
            "1e2",
            "1e999",
            "1,5",
            "1d",
            "NaN",
            "2147483647",
            "2147483648",
            "-2147483648",
            "1e15",
            " ",
            None,
        ],
    ),
    "empresa": (
        ["Claro S.A.", "Rede Azul", "Rede Verde"],
        [
            "telefônica",
            "Telefo\N{COMBINING CIRCUMFLEX ACCENT}nica",
            "Multimidia",
            "Sky VoIP",
            "TIM CLARO",
            "éoi",
            "tim-tima",
            " rede azul ",
            "Rede Azul\t",
            "Água",
            "",
            " ",
            None,
        ],
    ),
    "grupo_economico": ([None], ["Grupo A", " grupo a", "Rede Azul", "", " "]),
    "uf": (["AA"], [" aa ", "BB", "ZZ", None]),
    "municipio": (["São João"], [DECOMPOSED_NAME, " SAO JOAO ", "Gêmea", "Ermo", None]),
    "tecnologia": (
        ["FTTH", "WI-FI"],
        [
            " ftth\N{NO-BREAK SPACE}",
            "ADSL2plus",
            "FIBRA/CABO",
            "rádio via satélite",
            "linha d'água",
            "Ra\N{COMBINING ACUTE ACCENT}dio",
            "a  b",
            "HFC",
            "é" * 30,
            "x" * 31,
            "\t",
            "",
            None,
        ],
    ),
    "velocidade": (["> 300Mbps"], ["> 300mbps", "é" * 20, "x" * 21, "", None]),
    "tecnologia_geracao": (["4G", "5G"], ["2g", "3G/4G", "LTE", "", None]),
    "modalidade_de_cobranca": (["Pré-pago", "Pós-pago"], ["pre/pos", "Controle", None]),
}
_WIDE_MONTHS = ("m2019_12", "m2020_01", "m2021_02", "m2025_12", "m2026_01")

_MOBILE_LONG_HEADER = "Ano;Mês;Empresa;Código IBGE Município;Tecnologia Geração;Modalidade de Cobrança;Acessos\n"
_BROADBAND_HEADER = (
    "Ano;Mes;Cod Municipio IBGE;Prestadora;Meio Acesso;Faixa Velocidade;Quantidade\n"
)

MOBILE_FILES = {
    "z_2022_Colunas.csv": (
        "\N{BYTE ORDER MARK} EMPRESA\t;codigo_ibge_municipio;Tecnologia Geracao;Acessos;"
        "2019-12;2022-01;2022-02;2022-01;2022-13;2022-ab\r\n"
        '"Claro; ""S.A.""";3550308;4G;1;9;100;NA;7;5;5\r\n\r\n'
        '"Claro\r\nS.A.";3550308;5G;1;9;50;60\r\n'
        f"Vivo;{NEW_CODE};5G;1;9;1.234;3000000000\r\n"
    ).encode(),
    "pasta/a_2022_COLUNAS.CSV": (
        f"\n{_MOBILE_LONG_HEADER}2022;1;CLARO;3550308;2G;Pré-pago;999\nx;4;VIVO;1000001;4G;Pós-pago;11\n"
        '2022;;VIVO;3550308;4G;;12\n;;;;;;\n2022;3;12" Net;1000002;"";"NULL";"8"9'
    ).encode(),
    "sem_data_Colunas.csv": b"cod_municipio_ibge;codigo_ibge_municipio\n77;1000004\n",
    "a_2019-2020_Colunas.csv": f"{_MOBILE_LONG_HEADER}2023;5;OI;1000001;3G;;4\n".encode(),
    "a_2018_Colunas.csv": f"{_MOBILE_LONG_HEADER}2023;6;OI;1000001;3G;;4\n".encode(),
    "a_2022.csv": f"{_MOBILE_LONG_HEADER}2023;7;OI;1000001;3G;;4\n".encode(),
    "latin_Colunas.csv": f"{_MOBILE_LONG_HEADER}2023;8;OI;1000001;3G;;4;9\n".encode()
    + b"\xe9\n",
    "aspas_Colunas.csv": f'{_MOBILE_LONG_HEADER}2023;9;OI;1000001;3G;;4\n2023;9;"OI\n'.encode(),
    "longa_Colunas.csv": f"{_MOBILE_LONG_HEADER}2023;10;OI;1000001;3G;;4\n2023;9;OI;1;3G;;4;\n".encode(),
    "total_Colunas.csv": b"Ano;Acessos\n2022;5\n",
    "cabecalho_Colunas.csv": _MOBILE_LONG_HEADER.encode(),
    "vazio_Colunas.csv": b"",
    "leiame.txt": b"",
}
BROADBAND_FILES = {
    "b_2022.csv": (
        f"{_BROADBAND_HEADER}2022;1;3550308;CLARO;HFC;> 34Mbps;40\n"
        "2022;1;3550308;Claro NXT; hfc ;> 34Mbps;10\n"
        f"2022;1;1000001;Rede Azul;FTTH;;30\nx;1;1000001;Rede Azul;FTTH;;9\n2022;1;{NEW_CODE};OI\n"
        "2022;2;1000001;OI;ADSL;lenta;2000000000\n2022;2;1000001;OI;ADSL;lenta;2000000000\n"
    ).encode(),
    "a_2022.csv": f"{_BROADBAND_HEADER}2022;1;1000001;Rede Azul;FTTH;;31\n2022;13;77;SKY;;;1\n".encode(),
    "sem_meio.csv": b"Quantidade;Acessos;codigo_municipio_ibge\n1;2;1000004\n1;3;1000004\n",
    "acentos.csv": f"{_MOBILE_LONG_HEADER}2022;1;OI;1000001;;;4\n".encode(),
    "copia.csv": b"",
}


def _lines(rng: Random, schema: str, num_rows: int) -> list[dict]:
    def sample_value(column: str) -> str | None:
        typical_values, edge_cases = _CELLS[
            "acessos" if column in _WIDE_MONTHS else column
        ]
        return rng.choice(edge_cases if rng.random() < 0.3 else typical_values)

    columns = [field.split()[0] for field in schema.split(",")][3:]
    rows = []
    for index in range(num_rows):
        member_index = rng.choice([0, 0, 0, 0, 1, 2, 3])
        rows.append(
            {
                "posicao": (index - 50) * abs(index - 50) ** 4,
                "membro": f"entrega/{member_index}.csv",
                "recebido_em": RECEIVED_AT + timedelta(days=31 * member_index),
                **{column: sample_value(column) for column in columns},
            }
        )
    rng.shuffle(rows)
    return rows


def _generate_fact_rows(
    rng: Random, count_columns: tuple[str, ...], attribute_sets: list[dict]
) -> list[dict]:
    values = [None, 0, -7, 1, 100, 100, 100, 120, 201, 900, 2**31 - 1]
    months = [date(2020 + index // 12, index % 12 + 1, 1) for index in range(15)]
    facts = [
        {
            "ano": month.year,
            "mes": month.month,
            "data_referencia": month,
            "id_operadora": carrier,
            "cod_ibge": code,
            "inserido_em": RECEIVED_AT,
            "fonte_arquivo": rng.choice(["história.csv", None]),
            **{column: rng.choice(values) for column in count_columns},
            **attributes,
        }
        for month, carrier, code, attributes in product(
            months, [1, 4, 6], CODES[:4], attribute_sets
        )
        if rng.random() < 0.7
    ]
    rng.shuffle(facts)
    return [{"id": 3 * index + 1, **fact} for index, fact in enumerate(facts)]


def element(
    code: object,
    name: str | None,
    legacy_uf: dict | None,
    current_uf: dict | None = None,
) -> dict:
    """Build a municipality registry entry with `UF` objects in the legacy and current hierarchies."""
    return {
        "id": code,
        "nome": name,
        "microrregiao": (
            None if legacy_uf is None else {"mesorregiao": {"UF": legacy_uf}}
        ),
        "regiao-imediata": {"regiao-intermediaria": {"UF": current_uf}},
    }


def _build_json_documents() -> list[str | None]:
    state_aa = {"sigla": "AA", "regiao": {"id": 1}}
    state_bb = {"sigla": "BB"}
    entries = [
        element(NEW_CODE, None, state_aa),
        element(NEW_CODE, "Nova Capital", state_aa, state_bb),
        element(NEW_CODE, "Repetida", state_bb),
        element(CODES[0], "São João", state_aa),
        element(CODES[1], "Gemea", state_aa),
        element(CODES[2], "Gêmea", None, state_bb),
        element(2000001, "Sigla nula", {"sigla": None}, state_bb),
        element(2000002, "Sigla ausente", {}, state_bb),
        element(2000003, "é" * 100, state_aa),
        element(2000004, "x" * 101, {"sigla": "aa"}),
        element(2**31, "Grande", state_aa),
        element(1.5, "Fração", state_aa),
        element(None, "Sem código", state_aa),
        {
            **element(2000005, "Pai de outro tipo", None, state_bb),
            "microrregiao": "texto",
        },
        None,
        7,
    ]
    valid_json = json.dumps([element(2000006, "Perdida", state_aa)])
    return [
        json.dumps(entries, indent=1),
        None,
        valid_json[:-1],
        valid_json + " x",
        valid_json[1:-1],
        "[]",
        "",
    ]


def _build_archives() -> list[tuple[str, bytes | None]]:
    late_files = {
        "x_Colunas.csv": f"{_MOBILE_LONG_HEADER}2024;1;TIM;1000001;4G;;555\n",
        "y_Colunas.csv": _MOBILE_LONG_HEADER,
    }
    late_files["w_Colunas.csv"] = (
        f"{_MOBILE_LONG_HEADER}2022;1;CLARO;3550308;4G;;1\n2024;2;TIM;1000001;4G;;6\n"
    )
    return [
        ("movel", build_zip_archive(MOBILE_FILES)),
        ("banda_larga", build_zip_archive(BROADBAND_FILES)),
        ("movel", build_zip_archive(late_files, ZIP_STORED).replace(b";555", b";556")),
        ("banda_larga", None),
        ("movel", build_zip_archive(MOBILE_FILES)[:200]),
        ("banda_larga", build_zip_archive({})),
    ]


def build_edge_case_tables() -> dict[str, tuple[str, list[dict]]]:
    """Return the schema and rows of every table, keyed by table name."""
    rng = Random(7)
    wide_schema = (
        SCHEMAS["movel_linhas"]
        .replace(" ano string, mes string,", "")
        .replace(
            "acessos string", ", ".join(f"{month} string" for month in _WIDE_MONTHS)
        )
    )
    products = [
        ("Ftth", "> 300Mbps"),
        ("Ftth", None),
        ("Ftth", None),
        (None, ""),
        (None, ""),
    ]
    product_attributes = [
        {"tecnologia": technology, "velocidade_contratada": speed}
        for technology, speed in products
    ]
    files = [("movel", *file) for file in MOBILE_FILES.items()]
    files += [("banda_larga", *file) for file in BROADBAND_FILES.items()] * 2
    tuples_by_table = {
        "dim_regioes": [(1, "Alta"), (2, "Baixa")],
        "dim_estados": [
            (1, "AA", "Aldeia", 1),
            (2, "BB", "Beira", 2),
            (3, "CC", "Cume", 2),
        ],
        "dim_operadoras": [
            (1, "Claro", "Grupo C", "MNO", True),
            (2, "Vivo", "Grupo V", "mno", True),
            (3, "TIM", "Grupo T", None, True),
            (4, "Oi", "Grupo O", "MNO", False),
            (6, "Outras", None, "Outra", True),
        ],
        "dim_municipios": [
            (CODES[0], "São João", "AA", True),
            (CODES[1], "Gêmea", "AA", False),
            (CODES[2], " GEMEA ", "AA", False),
            (CODES[3], 'Vila "Nova"; d\\\'Oeste\r\nSul\rNorte\n', "BB", False),
            (CODES[4], "Ermo", "BB", False),
        ],
        "municipios_json": [
            (n, RECEIVED_AT, text) for n, text in enumerate(_build_json_documents(), 1)
        ],
        "arquivos_zip": [
            (n, service, "https://extracts.example/dados.zip", RECEIVED_AT, content)
            for n, (service, content) in enumerate(_build_archives(), 1)
        ],
        "arquivos_csv": [
            (n, service, name, RECEIVED_AT, content)
            for n, (service, name, content) in enumerate(files, 1)
        ],
    }
    rows_by_table = {
        name: [
            dict(zip(SCHEMAS[name].replace(",", "").split()[::2], row)) for row in rows
        ]
        for name, rows in tuples_by_table.items()
    }
    rows_by_table["fato_movel"] = _generate_fact_rows(rng, MOBILE_COUNTS, [{}])
    rows_by_table["fato_banda_larga"] = _generate_fact_rows(
        rng, BROADBAND_COUNTS, product_attributes
    )
    for name in ("movel_linhas", "banda_larga_linhas"):
        rows_by_table[name] = _lines(rng, SCHEMAS[name], 1600)
    tables = {name: (SCHEMAS[name], rows) for name, rows in rows_by_table.items()}
    return tables | {"movel_colunas": (wide_schema, _lines(rng, wide_schema, 200))}


def write_edge_case_tables(output_dir: Path, **overrides: list[dict]) -> str:
    """Write all tables as Parquet, replacing the rows of those in `overrides`; return the directory."""
    for name, (schema, rows) in build_edge_case_tables().items():
        write_rows(output_dir / f"{name}.parquet", schema, overrides.get(name, rows))
    return str(output_dir)
