"""DuckDB SQL equivalents of the `conformed` jobs."""

from accessmart.plans.fragments_sql import (
    BROADBAND_COUNTS,
    for_each_column,
    parse_number,
    parse_truncated_int,
    whole,
)

_MATCHED = """list_filter(
    ['CLARO', 'TELEFONICA', 'TELEFÔNICA', 'VIVO', 'TIM', 'OI', 'SKY'],
    lambda text: contains(upper(empresa), text))[1]"""

_CARRIER = f"""CASE coalesce({_MATCHED}, '')
    WHEN '' THEN 'Outras' WHEN 'CLARO' THEN 'Claro' WHEN 'TIM' THEN 'TIM'
    WHEN 'OI' THEN 'Oi' WHEN 'SKY' THEN 'SKY' ELSE 'Vivo' END"""

_TYPED_COLUMNS = """posicao, membro, trunc(ano)::INT AS ano, mes,
    CASE WHEN mes BETWEEN 1 AND 12 THEN make_date(trunc(ano)::INT, mes::INT, 1) END
        AS data_referencia,
    cod_ibge, nome_operadora"""


def _split(label_column: str, default: str, **patterns: str) -> str:
    return ", ".join(
        f"if(regexp_matches(upper({label_column}), '{pattern}'), acessos_total, {default}) AS {column}"
        for column, pattern in patterns.items()
    )


def typed_lines(relation: str, year_expr: str) -> str:
    return f"""
    SELECT * REPLACE ({year_expr} AS ano, {whole("mes")} AS mes, {whole("cod_ibge")} AS cod_ibge),
        {parse_truncated_int("acessos", 0)} AS acessos_total, {_CARRIER} AS nome_operadora
    FROM {relation}
    """


def mobile_rows(relation: str, first_year: int = 2020, last_year: int = 2025) -> str:
    billing = {"acessos_prepago": "PRÉ|PRE", "acessos_pospago": "PÓS|POS"}
    generations = {f"acessos_{n}g": f"{n}G" for n in range(2, 6)}
    return f"""
    SELECT {_TYPED_COLUMNS}, acessos_total, {_split("modalidade_de_cobranca", "NULL", **billing)},
        {_split("tecnologia_geracao", "NULL", **generations)}
    FROM ({typed_lines(relation, parse_truncated_int("ano", first_year))})
    WHERE ano BETWEEN {first_year} AND {last_year} AND mes IS NOT NULL AND cod_ibge IS NOT NULL
    """


CANONICAL_CARRIER = rf"""
SELECT empresa, matched, nome_operadora,
    NOT regexp_matches(upper(empresa), '(^|\PL)' || matched || '($|\PL)') AS inside_word, lines
FROM (
    SELECT *, {_MATCHED} AS matched, {_CARRIER} AS nome_operadora
    FROM (
        SELECT empresa, count(*) AS lines
        FROM (SELECT empresa FROM movel_linhas UNION ALL SELECT empresa FROM banda_larga_linhas)
        GROUP BY empresa
    )
)
"""

CONFORM_MOBILE_LONG = mobile_rows("movel_linhas")

WIDE_CELLS = """(
    SELECT *, heading[2:5] AS ano, heading[7:8] AS mes
    FROM movel_colunas
    UNPIVOT INCLUDE NULLS (acessos FOR heading IN (COLUMNS('^m[0-9]{4}_[0-9]{2}$')))
)"""

CONFORM_MOBILE_WIDE = mobile_rows(WIDE_CELLS)

_MEDIA = _split(
    "label",
    "0",
    acessos_fibra="FIBRA|FTT",
    acessos_cabo="CABO|HFC",
    acessos_xdsl="DSL",
    acessos_radio="RÁDIO|RADIO|WI-FI|WIMAX",
    acessos_satelite="SATÉL|SATEL",
)

CONFORM_BROADBAND = rf"""
SELECT {_TYPED_COLUMNS},
    CASE WHEN label IS NOT NULL THEN coalesce(array_to_string(list_transform(
        regexp_extract_all(
            regexp_replace(label, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '\pL+|\PL+'),
        lambda run: upper(left(run, 1)) || lower(substr(run, 2))), ''), '') END AS tecnologia,
    velocidade AS velocidade_contratada, acessos_total, {_MEDIA}
FROM (SELECT *, tecnologia AS label FROM ({typed_lines("banda_larga_linhas", parse_number("ano"))}))
WHERE ano BETWEEN 2020 AND 2025 AND mes IS NOT NULL AND cod_ibge IS NOT NULL
"""

BROADBAND_GRAIN_SUM = f"""
SELECT membro, ano, mes, nome_operadora, cod_ibge, tecnologia, velocidade_contratada,
    {for_each_column("sum(#)::BIGINT AS #", BROADBAND_COUNTS)},
    count(*) AS lines, min(posicao) AS first_posicao
FROM ({CONFORM_BROADBAND})
GROUP BY ALL
"""
