"""DuckDB SQL equivalents of the `providers` jobs."""

from accessmart.plans.fragments_sql import (
    COMPANY,
    FITS_INT,
    dated_lines,
    parse_number,
    whole,
)

_COMPANY_LINES = f"""(
    FROM (SELECT *, {COMPANY} AS company FROM ({dated_lines("banda_larga_linhas")}))
    WHERE company IS NOT NULL
)"""

TOP_SMALL_PROVIDERS = f"""
SELECT data_referencia, sigla_uf,
    (row_number() OVER (PARTITION BY data_referencia, sigla_uf ORDER BY acessos DESC, company))::INT
        AS place,
    company, acessos, municipalities
FROM (
    SELECT data_referencia, sigla_uf, company, sum(acessos)::BIGINT AS acessos,
        count(DISTINCT cod_ibge) AS municipalities
    FROM {_COMPANY_LINES} JOIN dim_municipios USING (cod_ibge)
    WHERE acessos {FITS_INT} AND NOT regexp_matches(company, 'CLARO|TELEF[OÔ]NICA|VIVO|TIM|OI|SKY')
    GROUP BY ALL
)
QUALIFY place <= 3
"""

PROVIDER_ENTRIES_EXITS = f"""
WITH selling AS (SELECT DISTINCT cod_ibge, company, ano FROM {_COMPANY_LINES} WHERE acessos >= 1)
SELECT cod_ibge, ano, count(this_year) AS active, count(*) - count(year_before) AS entries,
    count(*) - count(this_year) AS exits
FROM (SELECT *, 1 AS this_year FROM selling)
FULL JOIN (SELECT cod_ibge, company, ano + 1 AS ano, 1 AS year_before FROM selling)
    USING (cod_ibge, company, ano)
WHERE ano BETWEEN 2021 AND 2025
GROUP BY ALL
"""

EXACT_DISTINCT_PROVIDERS = f"""
SELECT sigla_uf, ano, count(*) AS lines, count(DISTINCT company) AS companies
FROM (
    SELECT trunc({parse_number("ano")})::INT AS ano, {whole("cod_ibge")} AS cod_ibge, {COMPANY} AS company
    FROM banda_larga_linhas
    WHERE {parse_number("ano")} BETWEEN 2020 AND 2025 AND {COMPANY} IS NOT NULL
) JOIN dim_municipios USING (cod_ibge)
GROUP BY CUBE (sigla_uf, ano)
"""

PROVIDER_OWNERSHIP_GROUPS = f"""
WITH RECURSIVE holdings AS (
    SELECT DISTINCT {COMPANY} AS company, nullif(upper(trim(grupo_economico, ' ')), '') AS holder
    FROM banda_larga_linhas WHERE {COMPANY} IS NOT NULL
), reach (company, kin) AS (
    SELECT company, company FROM holdings
    UNION
    SELECT reach.company, b.company
    FROM reach JOIN holdings a ON a.company = kin JOIN holdings b USING (holder)
)
SELECT company, min(kin) AS family, count(*) AS family_size, owners
FROM reach JOIN (SELECT company, count(holder) AS owners FROM holdings GROUP BY ALL) USING (company)
GROUP BY company, owners
"""
