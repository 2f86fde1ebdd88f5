"""DataFrame helpers shared across jobs."""

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accessmart.functions.numbers import sum_or_zero
from accessmart.rules import MONTH

# A function that reads a table by name.
TableReader = Callable[[str], DataFrame]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [expr.alias(name) for name, expr in columns.items()]


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown through them.

    Use this for expensive expressions that are later filtered or joined on. Spark pushes a filter
    below a projection by inlining the expressions once per reference, but it cannot push a filter
    below the generator that produces them.
    """
    generated = df.withColumn(
        "_once", F.explode_outer(F.array(F.struct(*alias_columns(columns))))
    )
    return generated.withColumns(
        {name: F.col(f"_once.{name}") for name in columns}
    ).drop("_once")


def sums(columns: Iterable[str]) -> list[Column]:
    """Sum each column, keeping its name. The sum is null if all values are null."""
    return [F.sum(column).alias(column) for column in columns]


def sums_or_zero(columns: Iterable[str]) -> list[Column]:
    """Sum each column, keeping its name and treating null as 0."""
    return [sum_or_zero(column).alias(column) for column in columns]


def partition_total(column: str, *partition_cols: str) -> Column:
    """Sum a column of pre-aggregated rows over a window partitioned by `partition_cols`."""
    return F.sum(column).over(Window.partitionBy(*partition_cols))


def collect_distinct_months(df: DataFrame) -> list[date]:
    """Collect the distinct months in ascending order. Their low cardinality makes this safe."""
    return sorted(row[0] for row in df.select(MONTH).distinct().collect())


def in_months(months: Iterable[date]) -> Column:
    """Build a predicate matching the given months. On a warehouse table this prunes partitions."""
    dates = ", ".join(f"DATE '{month}'" for month in months)
    return F.expr(f"{MONTH} IN ({dates})" if dates else "false")


def latest_period(facts: DataFrame) -> Column:
    """Return the table's latest month as a scalar subquery; null if the table is empty."""
    return facts.select(F.max(MONTH)).scalar()


def latest_snapshot(facts: DataFrame) -> DataFrame:
    """Filter facts to the table's latest month. On a warehouse table this prunes partitions."""
    return facts.filter(F.col(MONTH) == latest_period(facts))
