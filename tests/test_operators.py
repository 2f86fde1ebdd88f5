"""Tests for operators on small DataFrames, including hot keys and disabled broadcast joins."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from accessmart.operators import constraints, joins
from accessmart.operators.components import connected_components
from accessmart.operators.conform import conform_mobile, unpivot_months
from accessmart.operators.ranking import first_per_key, number_rows
from tests.support import assert_same_rows, get_physical_plan


def get_max_rows_per_task(df) -> int:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(Counter(partition_ids.to_pylist()).values())


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and some have a null key."""
    key = F.expr("CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 <> 1 THEN id % 2000 END")
    return spark.range(30_000, numPartitions=32).select("id", key.alias("key"))


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("join", [joins.lookup, joins.skew_join])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_joins_match_unsalted_joins(spark, hot_rows, join, how):
    lookup_df = spark.range(1500).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        join(hot_rows, lookup_df, ["key"], how), hot_rows.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("told_apart_by", ["id", "partition"])
def test_salted_join_spreads_hot_key_across_partitions(
    spark, settings, hot_rows, told_apart_by
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = (
        hot_rows.repartition(2, F.lit(0))
        if told_apart_by == "id"
        else hot_rows.drop("id")
    )
    assert (
        get_max_rows_per_task(
            joins.skew_join(df, spark.range(2000).toDF("key"), ["key"])
        )
        < 30_000 / 4
    )


@pytest.mark.parametrize(("width", "salts"), [(64, {0: 43}), (400, {0: 267, None: 6})])
def test_only_hot_keys_are_salted_in_proportion_to_row_count(
    settings, hot_rows, width, salts
):
    settings({"spark.sql.shuffle.partitions": str(width)})
    assert_same_rows(
        joins.find_hot_keys(hot_rows.groupBy("key").count(), ["key"]), salts.items()
    )


@pytest.mark.usefixtures("no_broadcast")
def test_lookup_lets_aqe_split_skewed_partition(spark, settings, hot_rows):
    # Scale Spark's AQE thresholds down to this small dataset.
    settings(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    assert (
        get_max_rows_per_task(
            joins.lookup(hot_rows, spark.range(2000).toDF("key"), ["key"])
        )
        < 30_000 / 8
    )


def test_small_table_is_broadcast_without_salting(spark, hot_rows):
    plan = get_physical_plan(
        joins.lookup(hot_rows, spark.range(10).toDF("key"), ["key"])
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_null_keys_match_only_on_null_safe_columns(spark):
    df = spark.createDataFrame([(1, None), (2, None), (1, "")], "a int, b string")
    existing_df = spark.createDataFrame([(1, None)] * 2, df.schema)
    assert_same_rows(
        joins.new_keys(df, existing_df, ["a", "b"], ["b"]), [(2, None), (1, "")]
    )
    assert_same_rows(joins.new_keys(df, existing_df, ["a", "b"]), df)


def test_first_per_key_keeps_entire_row_and_filters_before_shuffle(spark):
    df = spark.createDataFrame(
        [(None, "x", 2, 5), (None, "x", 1, None), ("x", None, 3, 7)],
        "a string, b string, place int, value int",
    )
    deduplicated_df = first_per_key(df, ["a", "b"], ["place"])
    assert_same_rows(deduplicated_df, [(None, "x", 1, None), ("x", None, 3, 7)])
    assert "row_number(), 1, Partial" in get_physical_plan(deduplicated_df)


def test_number_rows_matches_zero_based_window_row_number(spark):
    rng = Random(1)
    positions = {
        rng.randint(-(2**bits), 2**bits - 1) for bits in range(64) for _ in range(40)
    }
    rows = [(rng.choice("aab"), position) for position in positions]
    df = spark.createDataFrame(rows, "g string, at long")
    expected_index = F.row_number().over(Window.partitionBy("g").orderBy("at")) - 1
    assert_same_rows(
        number_rows(df, "g", "at", "n"), df.withColumn("n", expected_index)
    )


def test_connected_components_of_long_chain_star_and_self_loop(
    spark, settings, monkeypatch
):
    # Limit runs to 100 edges to force the code path for graphs too large for one task.
    monkeypatch.setattr("accessmart.operators.components.EDGES_PER_RUN", 100)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    chain = Random(2).sample(range(600), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, n) for n in range(1001, 1300)),
        (5000, 5000),
    ]
    Random(3).shuffle(edges)
    edges_df = spark.createDataFrame(edges * 2, "a long, b long")
    labels = dict(connected_components(edges_df).collect())
    assert len({labels[node] for node in chain}) == 1
    assert sorted(Counter(labels.values()).values()) == [300, 600]


def test_empty_graph_has_no_components(spark):
    assert connected_components(
        spark.createDataFrame([], "a string, b string")
    ).isEmpty()


def test_wide_and_long_formats_produce_same_rows(spark):
    label_schema = "empresa string, cod_ibge string, tecnologia_geracao string, modalidade_de_cobranca string"
    labels = ("Claro", "1", "4G", "Pré")
    wide_df = spark.createDataFrame(
        [(*labels, "9", "1.234", None, "5")],
        f"{label_schema}, `2019-12` string, `2020-01` string, m2020_02 string, acessos string",
    )
    long_df = spark.createDataFrame(
        [
            (*labels, "2019", "12", "9"),
            (*labels, "2020", "01", "1.234"),
            (*labels, "2020", "02", None),
        ],
        f"{label_schema}, ano string, mes string, acessos string",
    )
    assert_same_rows(unpivot_months(wide_df), long_df)
    assert_same_rows(conform_mobile(wide_df), conform_mobile(long_df))
    counts_df = conform_mobile(wide_df).select("mes", "acessos_4g", "acessos_5g")
    assert_same_rows(counts_df, [(1, 1, None), (2, 0, None)])


def test_constraints_allow_nulls_and_count_every_duplicate_key_row(spark):
    df = spark.createDataFrame(
        [(1, "ab"), (1, "ab"), (None, "é"), (None, "é"), (2**31, None)],
        "code long, name string",
    )
    get_parent_table = {"known": spark.range(2).toDF("code")}.__getitem__
    rules = [
        constraints.not_null("filled", "name"),
        constraints.max_length("short", name=1),
        constraints.within_int("small", "code"),
        constraints.ForeignKey("known", "code", "known"),
    ]
    assert_same_rows(
        constraints.with_reject_reasons(df, rules, get_parent_table).select("reasons"),
        [("short",), ("short",), ("",), ("",), ("filled,small,known",)],
    )
    unique_rules = [
        constraints.Unique("once", ("code",)),
        constraints.Unique("sql", ("code",), True),
    ]
    expected_counts = {
        "filled": 1,
        "short": 2,
        "small": 1,
        "known": 1,
        "once": 4,
        "sql": 2,
    }
    assert_same_rows(
        constraints.count_violations(df, rules + unique_rules, get_parent_table),
        [(rule, 5, count) for rule, count in expected_counts.items()],
    )
