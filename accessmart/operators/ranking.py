"""Top-N selection, deduplication and row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bits of a 64-bit position covered by each level of `number_rows`, least significant first.
_LEVEL_BITS = (16, 24, 24)


def hash_prefixed_key(key_cols: Sequence[Column | str]) -> list[Column | str]:
    """Prefix `key_cols` with their hash to speed up sorting without changing the grouping.

    Spark's fast prefix comparison covers only the first sort column, so a hash there resolves most
    comparisons.
    """
    return [F.xxhash64(*key_cols), *key_cols]


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the limit before the shuffle, so each task emits at most `limit` rows
    per group.
    """
    window = Window.partitionBy(*hash_prefixed_key(group_cols)).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= limit
    )


def first_per_key(
    df: DataFrame, key_cols: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `key_cols`, keeping the first row by `order_by`. Null keys compare equal."""
    return top_per_group(df, key_cols, order_by, 1, "_place").drop("_place")


def number_rows(
    df: DataFrame, group_col: str, position_col: str, output_col: str
) -> DataFrame:
    """Number each group's rows from 0, ordered by the unique bigint column `position_col`.

    A window over the group would sort all of it in one task. Instead, rows are numbered within
    blocks of nearby positions and the block offsets are computed recursively, so each window's
    size is bounded by the number of bits at its level.
    """
    weighted = df.withColumns({"_at": F.col(position_col), "_size": F.lit(1)})
    numbered = _with_size_before(weighted, group_col, _LEVEL_BITS)
    return numbered.withColumnRenamed("_before", output_col).drop("_at", "_size")


def _with_size_before(
    df: DataFrame, group_col: str, level_bits: Sequence[int]
) -> DataFrame:
    """Add `_before`, the exclusive prefix sum of `_size` within each group, ordered by `_at`."""

    def exclusive_prefix_sum(*partition_cols: str) -> Column:
        return F.sum("_size").over(
            Window.partitionBy(*partition_cols).orderBy("_at")
        ) - F.col("_size")

    if len(level_bits) == 1:
        return df.withColumn("_before", exclusive_prefix_sum(group_col))
    blocked = df.withColumn("_block", F.shiftright("_at", level_bits[0]))
    block_sizes = blocked.groupBy(group_col, F.col("_block").alias("_at")).agg(
        F.sum("_size").alias("_size")
    )
    block_offsets = _with_size_before(block_sizes, group_col, level_bits[1:]).select(
        group_col, F.col("_at").alias("_block"), F.col("_before").alias("_start")
    )
    return (
        blocked.withColumn("_within", exclusive_prefix_sum(group_col, "_block"))
        .join(block_offsets, [group_col, "_block"])
        .withColumn("_before", F.col("_start") + F.col("_within"))
        .drop("_block", "_start", "_within")
    )
