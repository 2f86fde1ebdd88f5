"""DuckDB SQL equivalents of the `extract_profiles` jobs."""

from accessmart.plans.conformed_sql import CONFORM_BROADBAND
from accessmart.plans.fragments_sql import UTC_DAY, parse_number

NUMERIC_CELL_PROFILE = rf"""
SELECT membro, column_name, count(*) - count(cell) AS null_cells,
    count(cell) - count(n) AS not_number, count(*) FILTER (n = trunc(n)) AS whole,
    count(*) FILTER (n <> trunc(n)) AS fractional, count(*) FILTER (n < 0) AS negative,
    count(*) FILTER (regexp_full_match(trim(cell, ' '), '\d\d?\d?(\.\d\d\d)+')) AS dotted_thousands
FROM (
    SELECT *, {parse_number("cell")} AS n
    FROM banda_larga_linhas
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (ano, mes, cod_ibge, acessos))
)
GROUP BY ALL
"""

LABEL_COVERAGE = """
WITH classes (family, place, name, pattern) AS (VALUES
    ('generation', 1, '2g', '2G'), ('generation', 2, '3g', '3G'),
    ('generation', 3, '4g', '4G'), ('generation', 4, '5g', '5G'),
    ('billing', 1, 'prepago', 'PRÉ|PRE'), ('billing', 2, 'pospago', 'PÓS|POS'),
    ('medium', 1, 'fibra', 'FIBRA|FTT'), ('medium', 2, 'cabo', 'CABO|HFC'),
    ('medium', 3, 'xdsl', 'DSL'), ('medium', 4, 'radio', 'RÁDIO|RADIO|WI-FI|WIMAX'),
    ('medium', 5, 'satelite', 'SATÉL|SATEL')
), counted AS (
    SELECT family, upper(cell) AS label, count(*) AS lines
    FROM (
        SELECT 'generation' AS family, tecnologia_geracao AS cell FROM movel_linhas
        UNION ALL SELECT 'billing', modalidade_de_cobranca FROM movel_linhas
        UNION ALL SELECT 'medium', tecnologia FROM banda_larga_linhas
    )
    GROUP BY ALL
)
SELECT counted.family, label, coalesce(string_agg(name, ',' ORDER BY place), '') AS classes,
    count(name)::INT AS class_count, lines
FROM counted LEFT JOIN classes ON counted.family = classes.family AND regexp_matches(label, pattern)
GROUP BY counted.family, label, lines
"""

LATE_ARRIVAL_PROFILE = f"""
WITH arrivals AS (
    SELECT data_referencia, date_diff('month', data_referencia, {UTC_DAY})::INT AS lag_months,
        (nome_operadora, cod_ibge, tecnologia, velocidade_contratada) AS figure
    FROM ({CONFORM_BROADBAND})
    JOIN (SELECT posicao, recebido_em FROM banda_larga_linhas) USING (posicao)
    WHERE data_referencia IS NOT NULL
)
SELECT data_referencia, lag_months, count(*) AS lines,
    count(DISTINCT figure) FILTER (lag_months = least_lag) AS new_keys,
    count(*) FILTER (lag_months > least_lag) AS resent_lines
FROM (
    SELECT *, min(lag_months) OVER (PARTITION BY data_referencia, figure) AS least_lag FROM arrivals
)
GROUP BY ALL
"""

HEAVY_HITTER_KEYS = """
SELECT column_name, cell, count(*) AS estimated_lines
FROM banda_larga_linhas UNPIVOT (cell FOR column_name IN (cod_ibge, empresa))
GROUP BY column_name, cell
HAVING count(*) * 100 >= (SELECT count(*) FROM banda_larga_linhas)
"""
