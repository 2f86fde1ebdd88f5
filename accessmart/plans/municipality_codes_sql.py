"""DuckDB SQL equivalents of the `municipality_codes` plans."""

from accessmart.plans.fragments_sql import (
    FITS_INT,
    KNOWN_CODE,
    qualify_first_row,
    whole,
)

# Codes treated as state capitals, deliberately duplicated here to catch errors in the rules.
_CAPITAL_CODES = """(
    1100205, 1200401, 1302603, 1400100, 1501402, 1600303, 1721000, 2111300, 2211001,
    2304400, 2408102, 2507507, 2611606, 2800308, 2900702, 2927408, 3106200, 3205309,
    3304557, 3550308, 4106902, 4205407, 4314902, 5002704, 5103403, 5208707, 5300108
)"""

JSON_SCAN = f"""
SELECT *, cod_ibge IN {_CAPITAL_CODES} AS capital,
    CASE WHEN cod_ibge IS NULL THEN 'no_id' WHEN sigla_uf IS NULL THEN 'no_state'
    ELSE nullif(concat_ws(',',
        if(nome_municipio IS NULL, 'no_name', NULL),
        if(length(nome_municipio) > 100, 'name_length', NULL),
        if(cod_ibge {FITS_INT}, NULL, 'range'),
        if(sigla_uf IN (SELECT sigla_uf FROM dim_estados), NULL, 'state')), '') END AS problem
FROM (
    SELECT id_documento, place::INT AS posicao,
        if(regexp_full_match(element ->> 'id', '-?[0-9]+'),
            coalesce(try_cast(element ->> 'id' AS BIGINT), if(starts_with(element ->> 'id', '-'),
                -9223372036854775808, 9223372036854775807)), NULL) AS cod_ibge,
        element ->> 'nome' AS nome_municipio,
        if(json_exists(element, '$.microrregiao.mesorregiao.UF.sigla'),
            element ->> '$.microrregiao.mesorregiao.UF.sigla',
            element ->> '$."regiao-imediata"."regiao-intermediaria".UF.sigla') AS sigla_uf
    FROM (
        SELECT id_documento, unnest(elements) AS element, generate_subscripts(elements, 1) AS place
        FROM (
            SELECT id_documento,
                json_extract(if(json_valid(documento), documento, '[]'), '$[*]') AS elements
            FROM municipios_json
        )
    )
)
"""

REGISTER_ENTRIES = f"""
SELECT cod_ibge, nome_municipio, sigla_uf, capital
FROM ({JSON_SCAN})
WHERE problem IS NULL
{qualify_first_row("cod_ibge", "id_documento, posicao")}
"""

ORPHAN_MUNICIPALITY_CODES = f"""
WITH lines AS (
    SELECT {whole("cod_ibge")} AS code, municipio, true AS mobile FROM movel_linhas
    UNION ALL
    SELECT {whole("cod_ibge")}, municipio, false FROM banda_larga_linhas
), usual AS (
    SELECT code, municipio AS usual_name FROM lines WHERE municipio IS NOT NULL
    GROUP BY code, municipio {qualify_first_row("code", "count(*) DESC, municipio")}
)
SELECT code AS cod_ibge, count(*) FILTER (mobile) AS mobile_lines,
    count(*) FILTER (NOT mobile) AS broadband_lines, usual_name
FROM lines LEFT JOIN usual USING (code)
WHERE code IS NOT NULL AND code NOT {KNOWN_CODE}
GROUP BY code, usual_name
"""


def _normalize_name(name: str) -> str:
    return f"upper(strip_accents(trim({name}, ' ')))"


RECOVER_CODES_BY_NAME = f"""
SELECT posicao, raw_code, count(cod_ibge) AS candidates,
    if(count(cod_ibge) = 1, min(cod_ibge), NULL) AS cod_ibge
FROM (
    SELECT posicao, cod_ibge AS raw_code, uf, municipio FROM banda_larga_linhas
    WHERE ({whole("cod_ibge")} {KNOWN_CODE}) IS NOT TRUE
)
LEFT JOIN dim_municipios
    ON {_normalize_name("uf")} = {_normalize_name("sigla_uf")} AND {_normalize_name("municipio")} = {_normalize_name("nome_municipio")}
GROUP BY posicao, raw_code
"""

MUNICIPALITY_CHANGES = f"""
SELECT cod_ibge,
    CASE WHEN s.sigla_uf IS NULL THEN 'new' WHEN r.sigla_uf IS NULL THEN 'unlisted'
        WHEN s.sigla_uf <> r.sigla_uf THEN 'moved' ELSE 'renamed' END AS change,
    s.nome_municipio AS stored_name, s.sigla_uf AS stored_uf,
    r.nome_municipio AS register_name, r.sigla_uf AS register_uf
FROM dim_municipios s FULL JOIN ({REGISTER_ENTRIES}) r USING (cod_ibge)
WHERE s.sigla_uf IS DISTINCT FROM r.sigla_uf OR s.nome_municipio <> r.nome_municipio
"""
