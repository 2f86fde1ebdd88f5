"""DuckDB SQL equivalents of the `load_effects` plans."""

from accessmart.plans.conformed_sql import (
    BROADBAND_GRAIN_SUM,
    CONFORM_MOBILE_LONG,
    CONFORM_MOBILE_WIDE,
    WIDE_CELLS,
    typed_lines,
)
from accessmart.plans.fragments_sql import (
    BROADBAND_COUNTS,
    FITS_INT,
    KNOWN_CODE,
    MOBILE_KEY,
    for_each_column,
    qualify_first_row,
    parse_number,
    parse_truncated_int,
)

MOBILE_REASONS = f"""concat_ws(',',
    if(mes BETWEEN 1 AND 12, NULL, 'month'),
    if(cod_ibge {KNOWN_CODE}, NULL, 'municipality'),
    if(acessos_total {FITS_INT}, NULL, 'range'))"""

BROADBAND_REASONS = f"""concat_ws(',',
    if(mes BETWEEN 1 AND 12, NULL, 'month'),
    if(cod_ibge {KNOWN_CODE}, NULL, 'municipality'),
    if({for_each_column(f"# {FITS_INT}", BROADBAND_COUNTS, " AND ")}, NULL, 'range'),
    if(length(velocidade_contratada) > 20, 'speed_length', NULL),
    if(length(tecnologia) > 30, 'technology_length', NULL))"""

MOBILE_QUARANTINE = f"""
SELECT posicao, membro, ano, mes, cod_ibge, empresa, acessos, reasons
FROM movel_linhas
JOIN (SELECT posicao, {MOBILE_REASONS} AS reasons FROM ({CONFORM_MOBILE_LONG})) USING (posicao)
WHERE reasons <> ''
"""

BROADBAND_QUARANTINE = f"""
SELECT first_posicao, membro, ano, mes, cod_ibge, nome_operadora, tecnologia,
    velocidade_contratada, acessos_total, lines, reasons
FROM (SELECT *, {BROADBAND_REASONS} AS reasons FROM ({BROADBAND_GRAIN_SUM}))
WHERE reasons <> ''
"""

BATCH_ROLLBACK_LOSSES = f"""
SELECT *, bad_rows = 0 AS committed, if(bad_rows = 0, 0, batch_rows - bad_rows) AS valid_rows_lost
FROM (
    SELECT membro, batch_number, min(posicao) AS first_posicao, count(*) AS batch_rows,
        count(*) FILTER (reasons <> '') AS bad_rows
    FROM (
        SELECT *, {MOBILE_REASONS} AS reasons,
            (row_number() OVER (PARTITION BY membro ORDER BY posicao) + 499) // 500 AS batch_number
        FROM ({CONFORM_MOBILE_LONG})
    )
    GROUP BY ALL
)
"""

_OUTCOMES = [
    "outside_years",
    "missing_key",
    "rejected",
    "already_stored",
    "repeated",
    "inserted",
]

LOAD_FUNNEL = f"""
WITH judged AS (
    SELECT *, CASE
        WHEN ano NOT BETWEEN 2020 AND 2025 THEN 'outside_years'
        WHEN mes IS NULL OR cod_ibge IS NULL OR id_operadora IS NULL THEN 'missing_key'
        WHEN {MOBILE_REASONS} <> '' THEN 'rejected'
        WHEN id IS NOT NULL THEN 'already_stored' END AS obstacle
    FROM ({typed_lines("movel_linhas", parse_truncated_int("ano", 2020))})
    LEFT JOIN (SELECT nome_operadora, id_operadora FROM dim_operadoras) USING (nome_operadora)
    LEFT JOIN (SELECT id, ano, mes, id_operadora, cod_ibge FROM fato_movel)
        USING (ano, mes, id_operadora, cod_ibge)
), outcomes AS (
    SELECT membro, coalesce(obstacle, if(
        posicao = min(posicao) OVER (PARTITION BY obstacle, ano, mes, id_operadora, cod_ibge),
        'inserted', 'repeated')) AS outcome
    FROM judged
)
SELECT membro, count(*) AS lines, {for_each_column("count(*) FILTER (outcome = '#') AS #", _OUTCOMES)},
    if(bool_or(outcome = 'rejected'), 'parcial', 'sucesso') AS status
FROM outcomes
GROUP BY membro
"""

FIRST_WINS_LOSS = f"""
SELECT data_referencia, nome_operadora, count(*) AS offered_rows,
    count(*) FILTER (kept) AS kept_rows, sum(acessos_total)::BIGINT AS offered_acessos,
    sum(if(kept, acessos_total, 0))::BIGINT AS kept_acessos,
    sum(if(kept, 0, acessos_total))::BIGINT AS lost_acessos
FROM (
    SELECT *,
        posicao = min(posicao) OVER (PARTITION BY data_referencia, nome_operadora, cod_ibge) AS kept
    FROM ({CONFORM_MOBILE_WIDE})
    WHERE acessos_total {FITS_INT}
)
GROUP BY ALL
"""

IGNORED_REVISIONS = f"""
WITH of_latest_member AS (
    SELECT {MOBILE_KEY}, membro, posicao, acessos_total AS offered_total
    FROM ({CONFORM_MOBILE_LONG}) JOIN dim_operadoras USING (nome_operadora)
    WHERE acessos_total {FITS_INT}
    QUALIFY membro = first(membro) OVER (PARTITION BY {MOBILE_KEY} ORDER BY posicao DESC)
)
SELECT {MOBILE_KEY}, membro, posicao, acessos_total::BIGINT AS stored_total, offered_total,
    offered_total - acessos_total AS difference
FROM (FROM of_latest_member {qualify_first_row(MOBILE_KEY)}) JOIN fato_movel USING ({MOBILE_KEY})
WHERE acessos_total IS DISTINCT FROM offered_total
"""


def _retained_figures_query(first_year: int, last_year: int) -> str:
    layouts = [
        ("movel_linhas", "movel_linhas", "''", parse_truncated_int("ano", first_year)),
        (
            "movel_colunas",
            WIDE_CELLS,
            "heading",
            parse_truncated_int("ano", first_year),
        ),
        ("banda_larga_linhas", "banda_larga_linhas", "''", parse_number("ano")),
    ]
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS source_table, posicao, {cell_expr} AS cell, trunc(ano)::INT AS year,
            nome_operadora, acessos_total
        FROM ({typed_lines(relation, year_expr)})
        WHERE ano BETWEEN {first_year} AND {last_year} AND mes IS NOT NULL AND cod_ibge IS NOT NULL
        """ for table, relation, cell_expr, year_expr in layouts)


YEAR_WINDOW_IMPACT = f"""
SELECT source_table,
    CASE WHEN now.year IS NULL THEN 'enters' WHEN proposed.year IS NULL THEN 'leaves'
        WHEN now.year = proposed.year THEN 'stays' ELSE 'redated' END AS effect,
    coalesce(proposed.year, now.year) AS ano, nome_operadora,
    count(*) AS figures, sum(acessos_total)::BIGINT AS acessos
FROM ({_retained_figures_query(2020, 2025)}) AS now FULL JOIN ({_retained_figures_query(2021, 2026)}) AS proposed
    USING (source_table, posicao, cell, nome_operadora, acessos_total)
GROUP BY ALL
"""
