"""DuckDB SQL equivalents of the `mobile_series` plans."""

_OBSERVATIONS_CTE = """reports AS (
    SELECT id_operadora, cod_ibge, data_referencia, acessos_total,
        (SELECT max(data_referencia) FROM fato_movel) AS latest
    FROM fato_movel WHERE acessos_total IS NOT NULL
)"""

SERIES_GAPS = f"""
WITH {_OBSERVATIONS_CTE}
SELECT a.id_operadora, a.cod_ibge, (a.data_referencia + INTERVAL 1 MONTH)::DATE AS gap_start,
    (b.data_referencia - INTERVAL 1 MONTH)::DATE AS gap_end,
    (date_diff('month', a.data_referencia, b.data_referencia) - 1)::INT AS months,
    a.acessos_total AS acessos_before, b.acessos_total AS acessos_after
FROM reports a ASOF JOIN reports b
    ON a.id_operadora = b.id_operadora AND a.cod_ibge = b.cod_ibge
    AND a.data_referencia < b.data_referencia
WHERE date_diff('month', a.data_referencia, b.data_referencia) > 1
"""

CARRY_FORWARD_SNAPSHOTS = f"""
WITH {_OBSERVATIONS_CTE}, calendar AS (
    SELECT id_operadora, cod_ibge,
        unnest(generate_series(min(data_referencia), max(latest), INTERVAL 1 MONTH))::DATE AS day
    FROM reports GROUP BY id_operadora, cod_ibge
)
SELECT c.id_operadora, c.cod_ibge, c.day AS data_referencia, acessos_total AS acessos,
    r.data_referencia AS reported_on,
    date_diff('month', r.data_referencia, c.day)::INT AS age_months
FROM calendar c ASOF JOIN reports r
    ON c.id_operadora = r.id_operadora AND c.cod_ibge = r.cod_ibge AND c.day >= r.data_referencia
"""

ACCESS_ANOMALIES = f"""
WITH {_OBSERVATIONS_CTE}, judged AS (
    SELECT data_referencia, id_operadora, cod_ibge, acessos_total,
        (count(*) OVER history)::INT AS history_months,
        median(acessos_total::DOUBLE) OVER history AS baseline
    FROM reports
    WINDOW history AS (PARTITION BY id_operadora, cod_ibge ORDER BY data_referencia
        RANGE BETWEEN INTERVAL 6 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING)
)
SELECT *, if(acessos_total > baseline, 'spike', 'drop') AS direction
FROM judged
WHERE history_months >= 3 AND baseline > 0
    AND (acessos_total > 3 * baseline OR 3 * acessos_total::BIGINT < baseline)
"""

MOBILE_TREND_FORECAST = f"""
WITH {_OBSERVATIONS_CTE}, trends AS (
    SELECT id_operadora, cod_ibge, count(*)::INT AS points,
        regr_slope(acessos_total, x) AS slope, regr_intercept(acessos_total, x) AS level
    FROM (SELECT *, date_diff('month', latest, data_referencia) AS x FROM reports)
    GROUP BY id_operadora, cod_ibge
    HAVING count(*) >= 6 AND max(x) = 0
)
SELECT *, greatest(level + 3 * slope, 0) AS forecast FROM trends
"""
