"""Integrity checks on stored data, since file-based tables do not enforce constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessmart.functions.numbers import or_zero, sum_or_zero
from accessmart.operators.constraints import (
    Rule,
    Unique,
    count_violations,
    max_length,
    not_negative,
    not_null,
)
from accessmart.operators.frames import union_all
from accessmart.rules import (
    BILLING,
    BROADBAND_COUNTS,
    GENERATIONS,
    MOBILE_COUNTS,
    MONTH,
    count_columns,
)
from accessmart.sources.tables import Source, open_tables, read_table
from accessmart.warehouse import schema
from accessmart.warehouse.schema import BROADBAND_FACTS, CARRIERS, MOBILE_FACTS, Table


def _count_table_violations(
    spark: SparkSession, source: Source, rules: Mapping[Table, Sequence[Rule]]
) -> DataFrame:
    read = open_tables(spark, source)
    return union_all(
        count_violations(read(table.name), table_rules, read).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table, table_rules in rules.items()
    )


def _fact_rules(table: Table, counts: Sequence[str]) -> list[Rule]:
    return [
        not_null("not_null", *table.required),
        schema.VALID_MONTH,
        schema.KNOWN_CARRIER,
        schema.KNOWN_MUNICIPALITY,
        Unique("unique_id", ("id",)),
        Unique("unique_key", table.key),
        not_negative("negative", *counts),
    ]


def warehouse_constraint_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count the fact and carrier rows that violate a schema constraint or have a negative count."""
    length_rule = max_length(
        "length",
        velocidade_contratada=schema.SPEED_LENGTH,
        tecnologia=schema.TECHNOLOGY_LENGTH,
    )
    rules = {
        MOBILE_FACTS: _fact_rules(MOBILE_FACTS, MOBILE_COUNTS),
        BROADBAND_FACTS: [*_fact_rules(BROADBAND_FACTS, BROADBAND_COUNTS), length_rule],
        CARRIERS: [schema.VALID_CARRIER_TYPE],
    }
    return _count_table_violations(spark, source, rules)


def dimension_constraint_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows in the four dimension tables that violate a schema constraint.

    A duplicate or orphaned dimension row would silently fan out or drop facts in every report.
    """
    rules = {}
    for table in (*schema.BASE_DIMENSIONS, schema.MUNICIPALITIES):
        unique_rules = [Unique("unique_key", table.key)]
        unique_rules += (
            [Unique("unique_id", (table.identity,))] if table.identity else []
        )
        rules[table] = [
            not_null("not_null", *table.required),
            *table.rules,
            *unique_rules,
        ]
    return _count_table_violations(spark, source, rules)


def duplicate_broadband_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate broadband keys and the number of accesses overcounted for each."""
    facts = read_table(spark, source, "fato_banda_larga")
    excess = sum_or_zero("acessos_total") - or_zero(F.min_by("acessos_total", "id"))
    key_stats = facts.groupBy(*BROADBAND_FACTS.key).agg(
        F.count("*").alias("copies"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        excess.alias("excess_acessos"),
    )
    return key_stats.filter(F.col("copies") > 1)


def bucket_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the generation and billing counts of mobile facts against their totals."""
    shortfalls = {
        family: F.col("acessos_total") - sum(map(or_zero, count_columns(classes)))
        for family, classes in (("generation", GENERATIONS), ("billing", BILLING))
    }
    facts = read_table(spark, source, "fato_movel").withColumns(shortfalls)
    shortfall = F.col("shortfall")
    return (
        facts.unpivot([MONTH, "id_operadora"], list(shortfalls), "family", "shortfall")
        .groupBy(MONTH, "id_operadora", "family")
        .agg(
            F.count_if(shortfall.isNull()).alias("no_total"),
            F.count_if(shortfall == 0).alias("balanced"),
            F.count_if(shortfall > 0).alias("under_total"),
            F.count_if(shortfall < 0).alias("over_total"),
            sum_or_zero(F.when(shortfall > 0, shortfall)).alias("missing_acessos"),
            sum_or_zero(F.when(shortfall < 0, -shortfall)).alias("excess_acessos"),
        )
    )
