"""DuckDB SQL equivalents of the `mobile_market` plans."""

from accessmart.plans.conformed_sql import CONFORM_MOBILE_WIDE
from accessmart.plans.fragments_sql import (
    FITS_INT,
    MOBILE_COUNTS,
    for_each_column,
    percentage,
    total,
)

GEOGRAPHY_JOINS = """JOIN dim_municipios USING (cod_ibge) JOIN dim_estados USING (sigla_uf)
    JOIN dim_regioes USING (id_regiao)"""

_LATEST_MONTH_FILTER = "data_referencia = (SELECT max(data_referencia) FROM fato_movel)"


def _market_share_query(facts_with_carrier: str) -> str:
    return f"""
    SELECT *, {percentage("acessos", "total_uf")} AS market_share_pct
    FROM (
        SELECT *, (sum(acessos) OVER (PARTITION BY data_referencia, sigla_uf))::BIGINT AS total_uf
        FROM (
            SELECT data_referencia, ano::SMALLINT AS ano, mes::SMALLINT AS mes, sigla_uf,
                nome_estado, nome_regiao, nome_operadora, grupo_economico,
                sum(acessos_total)::BIGINT AS acessos
            FROM {facts_with_carrier} {GEOGRAPHY_JOINS}
            GROUP BY ALL
        )
    )
    """


MOBILE_MARKET_SHARE = _market_share_query(
    "fato_movel JOIN dim_operadoras USING (id_operadora)"
)

MARKET_SHARE_FROM_EXTRACT = _market_share_query(
    f"""(FROM ({CONFORM_MOBILE_WIDE}) WHERE acessos_total {FITS_INT})
    JOIN dim_operadoras USING (nome_operadora)"""
)

PENETRATION_4G5G = f"""
SELECT *, {percentage("acessos_4g + acessos_5g", "acessos_total")} AS pct_4g5g
FROM (
    SELECT cod_ibge, nome_municipio, sigla_uf, nome_estado, nome_regiao, data_referencia,
        {for_each_column("sum(#)::BIGINT AS #", ["acessos_total", "acessos_4g", "acessos_5g"])}
    FROM fato_movel {GEOGRAPHY_JOINS}
    WHERE {_LATEST_MONTH_FILTER}
    GROUP BY ALL
)
"""


def _area_totals_query(level: str, region_expr: str, state_expr: str) -> str:
    return f"""
    SELECT data_referencia, '{level}' AS level, {region_expr} AS nome_regiao, {state_expr} AS sigla_uf,
        nome_operadora, {total("acessos_total")} AS acessos,
        count(DISTINCT cod_ibge) FILTER (acessos_total > 0) AS municipalities
    FROM fato_movel JOIN dim_operadoras USING (id_operadora) {GEOGRAPHY_JOINS}
    GROUP BY ALL
    """


MARKET_SHARE_ROLLUP = f"""
SELECT * EXCLUDE (municipalities), municipalities,
    {percentage("acessos", "area_total")} AS market_share_pct
FROM (
    SELECT *, (sum(acessos) OVER (PARTITION BY data_referencia, nome_regiao, sigla_uf))::BIGINT
        AS area_total
    FROM (
        {_area_totals_query("state", "nome_regiao", "sigla_uf")}
        UNION ALL {_area_totals_query("region", "nome_regiao", "NULL")}
        UNION ALL {_area_totals_query("country", "NULL", "NULL")}
    )
)
"""

MARKET_CONCENTRATION = """
SELECT data_referencia, cod_ibge, count(*)::INT AS carriers, sum(acessos_total)::BIGINT AS acessos,
    max(part) AS top_share, sum(part * part) AS hhi
FROM (
    SELECT *, 100 * acessos_total::DOUBLE
        / sum(acessos_total) OVER (PARTITION BY data_referencia, cod_ibge) AS part
    FROM fato_movel WHERE acessos_total > 0
)
GROUP BY ALL
"""

MARKET_LEADER_CHANGES = """
WITH months AS (
    SELECT cod_ibge, data_referencia,
        first(id_operadora ORDER BY acessos_total DESC, id_operadora) AS leader,
        list(acessos_total ORDER BY acessos_total DESC) AS totals
    FROM fato_movel WHERE acessos_total > 0 GROUP BY ALL
)
SELECT cod_ibge, data_referencia, lag(data_referencia) OVER in_time AS previous_month,
    lag(leader) OVER in_time AS previous_leader, leader,
    totals[1]::BIGINT - coalesce(totals[2], 0) AS margin
FROM months
WINDOW in_time AS (PARTITION BY cod_ibge ORDER BY data_referencia)
QUALIFY leader <> previous_leader
"""

MOBILE_NET_ADDITIONS = f"""
WITH totals AS (
    SELECT data_referencia, sigla_uf, id_operadora, {total("acessos_total")} AS acessos
    FROM fato_movel JOIN dim_municipios USING (cod_ibge) GROUP BY ALL
), compared AS (
    SELECT data_referencia, sigla_uf, id_operadora, acessos,
        max(earlier) FILTER (age = 1) AS month_ago, max(earlier) FILTER (age = 12) AS year_ago,
        avg(earlier) FILTER (age BETWEEN 0 AND 11) AS mean_12m
    FROM (
        SELECT a.*, b.acessos AS earlier,
            date_diff('month', b.data_referencia, a.data_referencia) AS age
        FROM totals a JOIN totals b USING (sigla_uf, id_operadora)
    )
    GROUP BY ALL
)
SELECT data_referencia, sigla_uf, id_operadora, acessos, acessos - month_ago AS net_month,
    acessos - year_ago AS net_year,
    if(year_ago > 0, {percentage("acessos - year_ago", "year_ago")}, NULL) AS growth_year_pct,
    mean_12m
FROM compared
"""

PREPAID_POSTPAID_MIX = f"""
SELECT *, {percentage("acessos_prepago", "acessos")} AS prepaid_pct,
    {percentage("acessos_pospago", "acessos")} AS postpaid_pct
FROM (
    SELECT data_referencia, sigla_uf, nome_operadora, {total("acessos_total")} AS acessos,
        {for_each_column(f"{total('#')} AS #", MOBILE_COUNTS[1:3])}
    FROM fato_movel JOIN dim_municipios USING (cod_ibge) JOIN dim_operadoras USING (id_operadora)
    GROUP BY ALL
)
"""

CAPITAL_INTERIOR_GENERATION_MIX = f"""
SELECT *, {percentage("acessos_4g + acessos_5g", "acessos")} AS pct_4g5g
FROM (
    SELECT data_referencia, nome_regiao, capital, count(DISTINCT cod_ibge) AS municipalities,
        {total("acessos_total")} AS acessos, {for_each_column(f"{total('#')} AS #", MOBILE_COUNTS[3:])}
    FROM fato_movel {GEOGRAPHY_JOINS}
    GROUP BY ALL
)
"""

FIVE_G_ROLLOUT = f"""
WITH launches AS (
    SELECT id_operadora, sigla_uf, cod_ibge, min(data_referencia) AS data_referencia
    FROM fato_movel JOIN dim_municipios USING (cod_ibge) WHERE acessos_5g > 0 GROUP BY ALL
), months AS (
    SELECT id_operadora, sigla_uf, data_referencia, count(*) AS launched,
        (sum(count(*)) OVER (PARTITION BY id_operadora, sigla_uf ORDER BY data_referencia))::BIGINT
            AS reached
    FROM launches GROUP BY id_operadora, sigla_uf, data_referencia
)
SELECT months.*, municipalities, {percentage("reached", "municipalities")} AS reached_pct
FROM months
JOIN (SELECT sigla_uf, count(*) AS municipalities FROM dim_municipios GROUP BY ALL) USING (sigla_uf)
"""

LOWEST_PENETRATION_RANKING = f"""
WITH totals AS (
    SELECT sigla_uf, cod_ibge, nome_municipio, {total("acessos_total")} AS acessos_total,
        {total("acessos_4g")} + {total("acessos_5g")} AS acessos_4g5g
    FROM fato_movel JOIN dim_municipios USING (cod_ibge) WHERE {_LATEST_MONTH_FILTER} GROUP BY ALL
)
SELECT sigla_uf,
    (row_number() OVER (PARTITION BY sigla_uf ORDER BY pct_4g5g, acessos_total DESC, cod_ibge))::INT
        AS place,
    * EXCLUDE (sigla_uf)
FROM (
    SELECT *, {percentage("acessos_4g5g", "acessos_total")} AS pct_4g5g
    FROM totals WHERE acessos_total > 0
)
QUALIFY place <= 5
"""
