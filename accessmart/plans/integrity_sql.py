"""DuckDB SQL equivalents of the `integrity` jobs."""

from accessmart.plans.fragments_sql import (
    BROADBAND_COUNTS,
    BROADBAND_KEY,
    FITS_INT,
    KNOWN_CODE,
    MOBILE_COUNTS,
    MOBILE_KEY,
    for_each_column,
    total,
)

_REQUIRED = [
    "id",
    "ano",
    "mes",
    "data_referencia",
    "id_operadora",
    "cod_ibge",
    "inserido_em",
]
_BAD_CARRIER_TYPE = "tipo_operadora NOT IN ('MNO', 'MVNO', 'ISP', 'Outra')"


def _is_duplicate(key: str) -> str:
    return f"count(*) OVER (PARTITION BY {key}) > 1"


def _violations_query(table: str, **violation_conditions: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS checked,
            count(*) FILTER (broken) AS violations
        FROM (SELECT {condition} AS broken FROM {table})"""
        for rule, condition in violation_conditions.items()
    )


def _fact_violations_query(table: str, key: str, count_columns: list[str]) -> str:
    return _violations_query(
        table,
        not_null=for_each_column("# IS NULL", _REQUIRED, " OR "),
        month="mes NOT BETWEEN 1 AND 12",
        carrier="id_operadora NOT IN (SELECT id_operadora FROM dim_operadoras)",
        municipality=f"cod_ibge NOT {KNOWN_CODE}",
        unique_id=_is_duplicate("id"),
        unique_key=_is_duplicate(key),
        negative=for_each_column("# < 0", count_columns, " OR "),
    )


WAREHOUSE_CONSTRAINT_CHECK = " UNION ALL ".join(
    [
        _fact_violations_query("fato_movel", MOBILE_KEY, MOBILE_COUNTS),
        _fact_violations_query("fato_banda_larga", BROADBAND_KEY, BROADBAND_COUNTS),
        _violations_query(
            "fato_banda_larga",
            length="length(velocidade_contratada) > 20 OR length(tecnologia) > 30",
        ),
        _violations_query("dim_operadoras", carrier_type=_BAD_CARRIER_TYPE),
    ]
)

DIMENSION_CONSTRAINT_CHECK = " UNION ALL ".join(
    [
        _violations_query(
            "dim_regioes",
            not_null="id_regiao IS NULL OR nome_regiao IS NULL",
            name_length="length(nome_regiao) > 20",
            unique_key=_is_duplicate("nome_regiao"),
            unique_id=_is_duplicate("id_regiao"),
        ),
        _violations_query(
            "dim_estados",
            not_null="id_estado || sigla_uf || nome_estado || id_regiao IS NULL",
            name_length="length(sigla_uf) > 2 OR length(nome_estado) > 50",
            region="id_regiao NOT IN (SELECT id_regiao FROM dim_regioes)",
            unique_key=_is_duplicate("sigla_uf"),
            unique_id=_is_duplicate("id_estado"),
        ),
        _violations_query(
            "dim_operadoras",
            not_null="id_operadora || nome_operadora || ativa IS NULL",
            carrier_type=_BAD_CARRIER_TYPE,
            name_length="length(nome_operadora) > 100 OR length(grupo_economico) > 100",
            unique_key=_is_duplicate("nome_operadora"),
            unique_id=_is_duplicate("id_operadora"),
        ),
        _violations_query(
            "dim_municipios",
            not_null="cod_ibge || nome_municipio || sigla_uf || capital IS NULL",
            no_name="nome_municipio IS NULL",
            name_length="length(nome_municipio) > 100",
            range=f"cod_ibge NOT {FITS_INT}",
            state="sigla_uf NOT IN (SELECT sigla_uf FROM dim_estados)",
            unique_key=_is_duplicate("cod_ibge"),
        ),
    ]
)

DUPLICATE_BROADBAND_KEYS = f"""
SELECT {BROADBAND_KEY}, count(*) AS copies, min(id) AS first_id, max(id) AS last_id,
    {total("if(later, acessos_total, 0)")} AS excess_acessos
FROM (SELECT *, id > min(id) OVER (PARTITION BY {BROADBAND_KEY}) AS later FROM fato_banda_larga)
GROUP BY ALL
HAVING count(*) > 1
"""

BUCKET_RECONCILIATION = f"""
SELECT data_referencia, id_operadora, family, count(*) - count(acessos_total) AS no_total,
    count(*) FILTER (classified = acessos_total) AS balanced,
    count(*) FILTER (classified < acessos_total) AS under_total,
    count(*) FILTER (classified > acessos_total) AS over_total,
    {total("greatest(acessos_total - classified, 0)")} AS missing_acessos,
    {total("greatest(classified - acessos_total, 0)")} AS excess_acessos
FROM (
    SELECT *, 'billing' AS family,
        {for_each_column("coalesce(#, 0)::BIGINT", MOBILE_COUNTS[1:3], " + ")} AS classified
    FROM fato_movel
    UNION ALL
    SELECT *, 'generation', {for_each_column("coalesce(#, 0)::BIGINT", MOBILE_COUNTS[3:], " + ")}
    FROM fato_movel
)
GROUP BY ALL
"""
