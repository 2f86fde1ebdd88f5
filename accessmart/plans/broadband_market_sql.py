"""DuckDB reference queries for `broadband_market`."""

from accessmart.plans.fragments_sql import (
    MEDIUM_COUNTS,
    MOBILE_KEY,
    for_each_column,
    qualify_first_row,
    percentage,
    total,
)
from accessmart.plans.mobile_market_sql import GEOGRAPHY_JOINS
from accessmart.plans.trial_loads_sql import VALID_BROADBAND_SUMS

_STATE_WINDOW = "OVER (PARTITION BY data_referencia, sigla_uf)"
_DEDUP_KEY = (
    "data_referencia, nome_operadora, cod_ibge, tecnologia, velocidade_contratada"
)


def _technology_mix(facts: str) -> str:
    return f"""
    SELECT data_referencia, ano::SMALLINT AS ano, mes::SMALLINT AS mes, nome_regiao, sigla_uf,
        tecnologia, sum(acessos_total)::BIGINT AS acessos,
        {for_each_column("sum(#)::BIGINT AS #", MEDIUM_COUNTS)}
    FROM {facts} {GEOGRAPHY_JOINS}
    GROUP BY ALL
    """


BROADBAND_TECHNOLOGY_MIX = _technology_mix("fato_banda_larga")

TECHNOLOGY_MIX_FROM_EXTRACT = _technology_mix(
    f"(FROM ({VALID_BROADBAND_SUMS}) {qualify_first_row(_DEDUP_KEY, 'first_posicao')})"
)

BROADBAND_MARKET_SHARE = f"""
SELECT *, {percentage("acessos", "total_uf")} AS market_share_pct,
    {percentage("acessos_fibra", "fibra_uf")} AS fibre_share_pct
FROM (
    SELECT *, (sum(acessos) {_STATE_WINDOW})::BIGINT AS total_uf,
        (sum(acessos_fibra) {_STATE_WINDOW})::BIGINT AS fibra_uf
    FROM (
        SELECT data_referencia, sigla_uf, nome_operadora, {total("acessos_total")} AS acessos,
            {total("acessos_fibra")} AS acessos_fibra
        FROM fato_banda_larga JOIN dim_municipios USING (cod_ibge)
        JOIN dim_operadoras USING (id_operadora)
        GROUP BY ALL
    )
)
"""

SPEED_TIER_MIX = f"""
WITH shares AS (
    SELECT *, {percentage("acessos", f"sum(acessos) {_STATE_WINDOW}")} AS share_pct
    FROM (
        SELECT data_referencia, sigla_uf, velocidade_contratada, {total("acessos_total")} AS acessos
        FROM fato_banda_larga JOIN dim_municipios USING (cod_ibge) GROUP BY ALL
    )
)
SELECT a.*, b.share_pct AS share_pct_year_ago
FROM shares a LEFT JOIN shares b
    ON a.sigla_uf = b.sigla_uf AND a.data_referencia = b.data_referencia + INTERVAL 1 YEAR
    AND a.velocidade_contratada IS NOT DISTINCT FROM b.velocidade_contratada
"""

FIBRE_OVERTAKE = f"""
WITH monthly AS (
    SELECT cod_ibge, data_referencia,
        {total("acessos_fibra")} > {for_each_column(total("#"), MEDIUM_COUNTS[1:], " + ")} AS leads
    FROM fato_banda_larga GROUP BY ALL
)
SELECT cod_ibge, count(*)::INT AS months, (count(*) FILTER (leads))::INT AS leading_months,
    min(data_referencia) FILTER (leads) AS first_lead,
    min(data_referencia) FILTER (stays) AS leading_since
FROM (
    SELECT *, bool_and(leads) OVER (PARTITION BY cod_ibge ORDER BY data_referencia DESC) AS stays
    FROM monthly
)
GROUP BY cod_ibge
"""


def _accesses_by_key(table: str, alias: str) -> str:
    return (
        f"SELECT {MOBILE_KEY}, sum(acessos_total) AS {alias} FROM {table} GROUP BY ALL"
    )


FIXED_MOBILE_CONVERGENCE = f"""
SELECT data_referencia, sigla_uf, id_operadora, count(m + f) AS both_services,
    count(*) - count(f) AS mobile_only, count(*) - count(m) AS fixed_only,
    {total("m")} AS mobile_acessos, {total("f")} AS fixed_acessos,
    {total("if(f > 0, m, 0)")} AS converged_mobile, {total("if(m > 0, f, 0)")} AS converged_fixed
FROM (FROM ({_accesses_by_key("fato_movel", "m")}) WHERE m > 0)
FULL JOIN (FROM ({_accesses_by_key("fato_banda_larga", "f")}) WHERE f > 0) USING ({MOBILE_KEY})
JOIN dim_municipios USING (cod_ibge)
GROUP BY ALL
"""


def _last_served(table: str) -> str:
    return f"""(
        SELECT max(data_referencia) FROM {table} WHERE cod_ibge = m.cod_ibge AND acessos_total > 0
    )"""


UNSERVED_MUNICIPALITIES = f"""
SELECT *, concat_ws(',',
    if(last_mobile = (SELECT max(data_referencia) FROM fato_movel), NULL, 'mobile'),
    if(last_broadband = (SELECT max(data_referencia) FROM fato_banda_larga), NULL, 'broadband')
) AS lacks
FROM (
    SELECT cod_ibge, nome_municipio, sigla_uf, {_last_served("fato_movel")} AS last_mobile,
        {_last_served("fato_banda_larga")} AS last_broadband
    FROM dim_municipios m
)
WHERE lacks <> ''
"""
