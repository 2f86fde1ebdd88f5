"""Size-based broadcast and partitioning helpers. They use plan statistics and trigger no jobs."""

from contextlib import AbstractContextManager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from accessmart.session import using_settings

MEBIBYTE = 2**20

# Minimum amount of compressed text that justifies a separate task.
MIN_TASK_BYTES = MEBIBYTE // 4

# Maximum Parquet input per sort task, since rows expand to about 20x their on-disk size in a sort.
SORT_TASK_BYTES = 16 * MEBIBYTE

_EXTERNAL_BYTES_KEY = "outside_bytes"


def _get_sql_conf(df: DataFrame) -> JavaObject:
    return df.sparkSession._jsparkSession.sessionState().conf()


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate based on the input files; very large if the size is unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the frame is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return estimated_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def shuffle_partition_count(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions, with a minimum of one per core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(cores, _get_sql_conf(df).numShufflePartitions())


def with_external_size_hint(df: DataFrame, path_col: str, size_bytes: int) -> DataFrame:
    """Record the total size of the files in `path_col` as column metadata for `task_count`."""
    return df.withMetadata(path_col, {_EXTERNAL_BYTES_KEY: size_bytes})


def task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Return the number of tasks at `bytes_per_task` each, capped at `shuffle_partition_count`."""
    external_bytes = sum(
        field.metadata.get(_EXTERNAL_BYTES_KEY, 0) for field in df.schema
    )
    return min(
        (external_bytes or estimated_bytes(df)) // bytes_per_task + 1,
        shuffle_partition_count(df),
    )


def sort_task_bytes(spark: SparkSession) -> int:
    """Return the Parquet bytes to sort per task, capped at the session's scan partition size."""
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return min(SORT_TASK_BYTES, max_partition_bytes)


def sort_task_count(df: DataFrame) -> int:
    """Return the number of tasks needed to sort all of the DataFrame's input files.

    Unlike the plan's size estimate, file sizes are not inflated by joins, so the result needs no
    upper bound. Inputs of unknown size are ignored.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    inputs = (leaves.apply(index) for index in range(leaves.size()))
    scans = (leaf for leaf in inputs if leaf.nodeName() == "LogicalRelation")
    sizes = (int(scan.stats().sizeInBytes()) for scan in scans)
    unknown_size = _get_sql_conf(df).defaultSizeInBytes()
    return (
        sum(size for size in sizes if size != unknown_size)
        // sort_task_bytes(df.sparkSession)
        + 1
    )


def limit_scan_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the scan partition size at what one task can sort before a shuffle."""
    return using_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(sort_task_bytes(spark))}
    )


def repartition_if_small(
    df: DataFrame, key_col: str, min_bytes_per_core: int
) -> DataFrame:
    """Repartition an input too small to use every core, ahead of expensive per-row work.

    Larger inputs have enough row groups and are not shuffled. `key_col` must have unique values.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    threshold_per_core = min(
        min_bytes_per_core, _get_sql_conf(df).filesMaxPartitionBytes()
    )
    if not MIN_TASK_BYTES <= size_bytes < cores * threshold_per_core:
        return df
    return df.repartition(min(size_bytes // MIN_TASK_BYTES + 1, cores), key_col)
