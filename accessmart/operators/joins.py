"""Joins that handle skewed keys by broadcasting or salting."""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessmart.operators.sizing import (
    MEBIBYTE,
    fits_broadcast,
    shuffle_partition_count,
)

# Maximum number of fixed-width keys to broadcast when the exact count is known.
BROADCAST_KEYS = 1_000_000

# Maximum size to broadcast when the size has been measured.
BROADCAST_BYTES = 32 * MEBIBYTE

# A key is hot, and gets salted, if it has more than 1 / PARTS_PER_TASK of an average task's rows.
PARTS_PER_TASK = 2

# ID columns that distinguish otherwise identical rows, when present.
ROW_IDS = ("posicao", "first_posicao", "id", "id_csv")

_SALT = "_salt"
_SALT_COUNT = "_salts"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure a stored table of numeric and string columns, and add a broadcast hint if small."""
    byte_lengths = (
        F.octet_length(name)
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    )
    row_bytes = sum(map(F.zeroifnull, byte_lengths), F.lit(8 * (len(df.columns) + 2)))
    size_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if size_bytes <= BROADCAST_BYTES else df


def find_hot_keys(counts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the keys whose `count` is too large for one task, with their salt count in `_salts`.

    There are at most `PARTS_PER_TASK` hot keys per shuffle partition, and twice as many salts.
    """
    share = F.col("count") / counts.select(F.sum("count")).scalar()
    num_salts = F.ceil(share * PARTS_PER_TASK * shuffle_partition_count(counts)).cast(
        "int"
    )
    return counts.select(*on, num_salts.alias(_SALT_COUNT)).filter(
        F.col(_SALT_COUNT) > 1
    )


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
    row_ids: Sequence[str] = ROW_IDS,
) -> DataFrame:
    """Join rows to a table with unique join keys. `how` is inner, left, left_semi or left_anti.

    The table is broadcast if it is small enough. Otherwise, the keys from `find_hot_keys` are
    salted with a hash of `row_ids`, and only their table rows are replicated. Pass `counts`, the
    row `count` per key, if it is cheaper to obtain than by scanning `rows`.
    """
    on = list(on)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), on, how)
    hot_keys = F.broadcast(
        find_hot_keys(rows.groupBy(*on).count() if counts is None else counts, on)
    )
    num_salts = F.coalesce(_SALT_COUNT, F.lit(1))
    # Unlike a random number, row IDs and the partition ID give the same salt on task retry. The
    # partition ID is only a fallback, because it blocks predicate pushdown.
    hash_cols = [name for name in row_ids if name in rows.columns] or [
        F.spark_partition_id()
    ]
    salted = rows.join(hot_keys, on, "left").withColumn(
        _SALT, F.pmod(F.hash(*hash_cols), num_salts)
    )
    salt_values = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated = table.join(hot_keys, on, "left").withColumn(_SALT, salt_values)
    return (
        salted.drop(_SALT_COUNT)
        .join(replicated.drop(_SALT_COUNT), [*on, _SALT], how)
        .drop(_SALT)
    )


def lookup(
    rows: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join batch or streaming rows to a much smaller dimension with unique keys, in one pass.

    The dimension is broadcast if it is small enough. Otherwise, batch input uses a regular join,
    which allows predicate pushdown and lets adaptive query execution (AQE) split a skewed partition
    and replicate only the matching dimension partition. Streams have no AQE, so every key is
    salted. The salt count is the square root of the shuffle partition count, which balances the
    largest task's size against replication.
    """
    if fits_broadcast(dimension):
        return rows.join(F.broadcast(dimension), list(on), how)
    if not rows.isStreaming:
        return rows.join(dimension, list(on), how)
    num_salts = isqrt(shuffle_partition_count(dimension)) + 1
    row_hash = F.hash(*(name for name in ROW_IDS if name in rows.columns))
    replicated = dimension.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    salted = rows.withColumn(_SALT, F.pmod(row_hash, num_salts))
    return salted.join(replicated, [*on, _SALT], how).drop(_SALT)


def new_keys(
    rows: DataFrame,
    existing: DataFrame,
    key_cols: Sequence[str],
    nullable: Sequence[str] = (),
) -> DataFrame:
    """Return rows whose key is not in `existing`, comparing `nullable` columns null-safely."""
    existing_keys = existing.selectExpr(
        *(f"{name} AS _stored_{name}" for name in key_cols)
    )
    conditions = (
        f"{name} {'<=>' if name in nullable else '='} _stored_{name}"
        for name in key_cols
    )
    return rows.join(existing_keys, F.expr(" AND ".join(conditions)), "left_anti")
