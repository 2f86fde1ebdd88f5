"""Helpers for passing full rows through joins without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessmart.operators.joins import broadcast_if_small
from accessmart.operators.ranking import first_per_key


def content_key(*columns: str) -> Column:
    """Build a null-safe 16-byte hash key from the given columns."""
    values = [part for name in columns for part in (F.col(name).isNull(), F.col(name))]
    hex_hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(salt), *values)), 16, "0") for salt in (0, 1)
    )
    return F.unhex(F.concat(*hex_hashes))


def pack_rows(df: DataFrame, key: Column) -> DataFrame:
    """Pack each row into a `row` struct alongside its join `key`. Select `row.*` to unpack."""
    return df.select(key.alias("key"), F.struct("*").alias("row"))


def join_decisions(packed_docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join `pack_rows` output to materialised decisions on `key` and deduplicate identical texts.

    `decisions.repeats` is the row count per key, so deduplication only shuffles duplicate keys.
    """
    joined = packed_docs.join(broadcast_if_small(decisions), "key", how)
    is_duplicate = F.coalesce(F.col("repeats") > 1, F.lit(False))
    if decisions.filter(is_duplicate).isEmpty():
        return joined
    deduped = first_per_key(
        joined.filter(is_duplicate), ["key", "row.text"], [F.to_json("row")]
    )
    return joined.filter(~is_duplicate).unionByName(deduped)
