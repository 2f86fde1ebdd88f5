"""Compare loads from landed files against a row-by-row reference implementation."""

import pytest
from pyspark.sql import functions as F

from accessmart.plans import trial_loads
from accessmart.plans.mobile_market_sql import MOBILE_MARKET_SHARE
from accessmart.plans.municipality_codes_sql import JSON_SCAN, REGISTER_ENTRIES
from accessmart.plans.trial_loads import BROADBAND_FACT, MOBILE_FACT
from accessmart.rules import BROADBAND, FEEDS, MOBILE
from tests import brute_force
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    read_table_rows,
    to_sorted_tuples,
)

REGISTRY_AUDIT_SQL = f"""
WITH elements AS (
    SELECT *, problem IS NULL AND cod_ibge NOT IN (SELECT cod_ibge FROM dim_municipios)
        AND row_number() OVER (PARTITION BY cod_ibge, problem ORDER BY id_documento, posicao) = 1
        AS added
    FROM ({JSON_SCAN}) WHERE cod_ibge IS NOT NULL AND sigla_uf IS NOT NULL
)
SELECT 'dim_municipios', id_documento,
    CASE WHEN json_type(if(json_valid(documento), documento, '0')) <> 'ARRAY' THEN 'erro'
        WHEN count(problem) > 0 THEN 'parcial' ELSE 'sucesso' END,
    count(*) FILTER (added), count(*) FILTER (problem IS NULL AND NOT added), count(problem)
FROM municipios_json LEFT JOIN elements USING (id_documento)
GROUP BY id_documento, documento
"""


def _read_dimension_codes(data_dir: str) -> set[int]:
    return {row["cod_ibge"] for row in read_table_rows(data_dir, "dim_municipios")}


def _read_registry_codes(data_dir: str) -> set[int]:
    return set(run_sql(data_dir, REGISTER_ENTRIES)["cod_ibge"].to_pylist())


@pytest.mark.parametrize(
    ("job", "feed", "columns"),
    [
        (trial_loads.load_mobile, MOBILE, MOBILE_FACT),
        (trial_loads.load_broadband, BROADBAND, BROADBAND_FACT),
    ],
)
def test_archive_load_inserts_new_keys_and_preserves_existing_rows(
    spark, tables, job, feed, columns
):
    existing_facts = read_table_rows(tables, f"fato_{feed.name}")
    expected_inserts, _ = brute_force.load(
        tables, feed, _read_dimension_codes(tables), existing_facts
    )
    facts_df = job(spark, tables)

    expected_unchanged = [
        tuple(fact[name] for name in ("id", *columns)) for fact in existing_facts
    ]
    assert_same_rows(
        facts_df.filter(~F.col("inserted")).drop("inserted"), expected_unchanged
    )
    assert_same_rows(facts_df.filter("inserted").select(*columns), expected_inserts)
    new_ids = {row.id for row in facts_df.filter("inserted").select("id").collect()}
    assert len(new_ids) == len(expected_inserts)
    assert min(new_ids) > max(fact["id"] for fact in existing_facts)


@pytest.mark.parametrize(
    ("job", "unpacked"),
    [(trial_loads.load_all, False), (trial_loads.load_unpacked_files, True)],
)
def test_full_run_audit_trail_matches_reference(spark, tables, job, unpacked):
    expected = to_sorted_tuples(run_sql(tables, REGISTRY_AUDIT_SQL))
    codes = _read_dimension_codes(tables) | _read_registry_codes(tables)
    for feed in FEEDS:
        existing_facts = read_table_rows(tables, f"fato_{feed.name}")
        expected += brute_force.load(tables, feed, codes, existing_facts, unpacked)[1]
    assert_same_rows(job(spark, tables), expected)


def test_archives_to_market_share_end_to_end(spark, tables, tmp_path):
    expected_inserts, _ = brute_force.load(
        tables, MOBILE, _read_registry_codes(tables), []
    )
    expected_warehouse = write_edge_case_tables(
        tmp_path,
        fato_movel=[dict(zip(MOBILE_FACT, fact)) for fact in expected_inserts],
        dim_municipios=run_sql(tables, REGISTER_ENTRIES).to_pylist(),
        **{
            name: read_table_rows(tables, name)
            for name in ("dim_regioes", "dim_estados", "dim_operadoras")
        },
    )
    market_share_df = trial_loads.archives_to_market_share(spark, tables)
    assert_matches_sql(market_share_df, expected_warehouse, MOBILE_MARKET_SHARE)
