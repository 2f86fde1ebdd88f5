"""DuckDB SQL equivalents of the `trial_loads` jobs that do not unpack files."""

from accessmart.plans.conformed_sql import (
    BROADBAND_GRAIN_SUM,
    CONFORM_MOBILE_LONG,
    CONFORM_MOBILE_WIDE,
    mobile_rows,
)
from accessmart.plans.fragments_sql import (
    BROADBAND_COUNTS,
    BROADBAND_KEY,
    FITS_INT,
    KNOWN_CODE,
    MOBILE_COUNTS,
    MOBILE_KEY,
    for_each_column,
    qualify_first_row,
)
from accessmart.plans.load_effects_sql import BROADBAND_REASONS, MOBILE_REASONS
from accessmart.plans.municipality_codes_sql import REGISTER_ENTRIES

_FACT = "data_referencia, ano::SMALLINT AS ano, mes::SMALLINT AS mes, id_operadora, cod_ibge"
_MOBILE_SUMS_FIT = for_each_column(
    f"coalesce(sum(#), 0) {FITS_INT}", MOBILE_COUNTS, " AND "
)

LOAD_MUNICIPALITIES = f"""
SELECT *, false AS inserted FROM dim_municipios
UNION ALL
SELECT *, true FROM ({REGISTER_ENTRIES}) WHERE cod_ibge NOT {KNOWN_CODE}
"""


def _merge_mobile(source_sql: str) -> str:
    return f"""
    SELECT {_FACT}, {for_each_column("#::INT AS #", MOBILE_COUNTS)}, membro AS fonte_arquivo
    FROM (
        FROM ({source_sql}) JOIN dim_operadoras USING (nome_operadora)
        WHERE {MOBILE_REASONS} = '' {qualify_first_row(MOBILE_KEY)}
    ) ANTI JOIN fato_movel USING ({MOBILE_KEY})
    """


MERGE_MOBILE_LINES = _merge_mobile(CONFORM_MOBILE_LONG)

BACKFILL_YEAR_WINDOW = _merge_mobile(mobile_rows("movel_linhas", 2019, 2019))

MERGE_MOBILE_WIDE_SUMMED = f"""
SELECT {_FACT}, {for_each_column("sum(#)::INT AS #", MOBILE_COUNTS)}, arg_min(membro, posicao) AS fonte_arquivo
FROM ({CONFORM_MOBILE_WIDE}) JOIN dim_operadoras USING (nome_operadora)
ANTI JOIN fato_movel USING ({MOBILE_KEY})
WHERE cod_ibge {KNOWN_CODE}
GROUP BY {MOBILE_KEY}, ano, mes
HAVING {_MOBILE_SUMS_FIT}
"""

VALID_BROADBAND_SUMS = f"""
SELECT *, CASE WHEN mes BETWEEN 1 AND 12 THEN make_date(ano, mes::INT, 1) END AS data_referencia
FROM ({BROADBAND_GRAIN_SUM})
WHERE {BROADBAND_REASONS} = ''
"""

MERGE_BROADBAND_LINES = f"""
SELECT {_FACT}, tecnologia, velocidade_contratada, {for_each_column("#::INT AS #", BROADBAND_COUNTS)},
    membro AS fonte_arquivo
FROM (
    FROM ({VALID_BROADBAND_SUMS}) JOIN dim_operadoras USING (nome_operadora)
    {qualify_first_row(BROADBAND_KEY, "first_posicao")}
) offered
ANTI JOIN fato_banda_larga fact
    ON {for_each_column("offered.# IS NOT DISTINCT FROM fact.#", BROADBAND_KEY.split(", "), " AND ")}
"""

MERGE_BROADBAND_NULLS_DISTINCT = f"""
SELECT 1 AS load_number, {BROADBAND_KEY}, fonte_arquivo, acessos_total
FROM ({MERGE_BROADBAND_LINES})
WHERE tecnologia IS NOT NULL AND velocidade_contratada IS NOT NULL
UNION ALL
SELECT unnest([1, 2]), {BROADBAND_KEY}, membro, acessos_total::INT
FROM ({VALID_BROADBAND_SUMS}) JOIN dim_operadoras USING (nome_operadora)
WHERE tecnologia IS NULL OR velocidade_contratada IS NULL
"""

REPLAY_QUARANTINE = f"""
SELECT {MOBILE_KEY}, min(posicao) AS posicao,
    arg_min(acessos_total, posicao)::INT AS acessos_total, count(*) AS released
FROM ({CONFORM_MOBILE_LONG}) JOIN dim_operadoras USING (nome_operadora)
WHERE mes BETWEEN 1 AND 12 AND acessos_total {FITS_INT}
    AND cod_ibge IN (SELECT cod_ibge FROM ({LOAD_MUNICIPALITIES}) WHERE inserted)
GROUP BY ALL
"""

_FIGURE = f"{MOBILE_KEY}, empresa, tecnologia_geracao, modalidade_de_cobranca"

RESTATE_REVISED_FACTS = f"""
WITH latest AS (
    FROM ({CONFORM_MOBILE_LONG}) JOIN dim_operadoras USING (nome_operadora)
    JOIN (SELECT posicao, empresa, tecnologia_geracao, modalidade_de_cobranca FROM movel_linhas)
        USING (posicao)
    WHERE data_referencia IS NOT NULL AND cod_ibge {KNOWN_CODE}
    {qualify_first_row(_FIGURE, "posicao DESC")}
), offered AS (
    SELECT {MOBILE_KEY}, {for_each_column("sum(#)::INT AS #", MOBILE_COUNTS)},
        arg_max(membro, posicao) AS fonte_arquivo
    FROM latest GROUP BY {MOBILE_KEY} HAVING {_MOBILE_SUMS_FIT}
), changed AS (
    SELECT offered.*, if(fact.id IS NULL, 'inserted', 'updated') AS action
    FROM offered LEFT JOIN fato_movel fact USING ({MOBILE_KEY})
    WHERE {for_each_column("offered.# IS DISTINCT FROM fact.#", MOBILE_COUNTS, " OR ")}
)
FROM changed
UNION ALL
SELECT {MOBILE_KEY}, {for_each_column("#", MOBILE_COUNTS)}, fonte_arquivo, 'unchanged'
FROM fato_movel ANTI JOIN changed USING ({MOBILE_KEY})
"""

APPLY_MUNICIPALITY_CHANGES = f"""
SELECT cod_ibge, {for_each_column("coalesce(r.#, s.#) AS #", ["nome_municipio", "sigla_uf"])}, s.capital
FROM dim_municipios s LEFT JOIN ({REGISTER_ENTRIES}) r USING (cod_ibge)
"""

DEDUPE_BROADBAND_FACTS = f"""
SELECT id, {_FACT}, tecnologia, velocidade_contratada, {for_each_column("#", BROADBAND_COUNTS)}, fonte_arquivo
FROM fato_banda_larga
{qualify_first_row(BROADBAND_KEY, "id")}
"""

UNDO_LOADS = """
WITH facts AS (
    SELECT *, inserido_em < TIMESTAMPTZ '2025-07-01 00:00:00+00' AS stays
    FROM (
        SELECT 'fato_movel' AS tabela_destino, * FROM fato_movel
        UNION ALL BY NAME
        SELECT 'fato_banda_larga' AS tabela_destino, * FROM fato_banda_larga
    )
)
SELECT tabela_destino, data_referencia, id_operadora,
    count(*) FILTER (stays) AS kept, count(*) FILTER (NOT stays) AS withdrawn,
    coalesce(sum(acessos_total) FILTER (stays), 0)::BIGINT AS kept_acessos,
    coalesce(sum(acessos_total) FILTER (NOT stays), 0)::BIGINT AS withdrawn_acessos
FROM facts
GROUP BY ALL
"""
