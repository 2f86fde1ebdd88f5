"""DuckDB SQL queries that reproduce the final results of `monitors`."""

from accessmart.plans.fragments_sql import (
    KNOWN_CODE,
    UTC_DAY,
    dated_lines,
    parse_number,
    whole,
)
from accessmart.plans.mobile_market_sql import MOBILE_MARKET_SHARE

STREAM_MARKET_SHARE = f"""
SELECT data_referencia, sigla_uf, nome_operadora, acessos, total_uf, market_share_pct
FROM ({MOBILE_MARKET_SHARE})
"""

STREAM_DELIVERY_QUALITY = f"""
SELECT delivery_day, count(*) AS lines,
    count(*) FILTER (m IS NULL OR m NOT BETWEEN 1 AND 12) AS bad_month,
    count(*) - count(code) AS no_code,
    count(code) - count(*) FILTER (code {KNOWN_CODE}) AS unknown_code,
    count(*) - count(n) AS no_count
FROM (
    SELECT {UTC_DAY} AS delivery_day, {whole("mes")} AS m, {whole("cod_ibge")} AS code,
        {parse_number("acessos")} AS n
    FROM banda_larga_linhas
)
GROUP BY delivery_day
"""

STREAM_REVISION_TRACKER = """
SELECT ano, mes, cod_ibge, empresa, tecnologia, velocidade,
    first(acessos ORDER BY posicao) AS first_acessos,
    last(acessos ORDER BY posicao) AS latest_acessos,
    last(membro ORDER BY posicao) AS latest_membro, count(*) AS lines
FROM banda_larga_linhas
GROUP BY ALL
HAVING first_acessos IS DISTINCT FROM latest_acessos
"""


def _first_arrivals_query(table: str, name: str) -> str:
    return f"""(
        SELECT data_referencia, cod_ibge, min({UTC_DAY}) AS {name}
        FROM ({dated_lines(table)}) GROUP BY ALL
    )"""


STREAM_FEED_READINESS = f"""
SELECT *, greatest(mobile_on, broadband_on) AS ready_on,
    abs(mobile_on - broadband_on)::INT AS wait_days
FROM {_first_arrivals_query("movel_linhas", "mobile_on")}
JOIN {_first_arrivals_query("banda_larga_linhas", "broadband_on")} USING (data_referencia, cod_ibge)
"""
