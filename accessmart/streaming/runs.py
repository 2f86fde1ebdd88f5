"""Run streaming queries over all available input and persist their results."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from accessmart.operators.sizing import sort_task_bytes, limit_scan_partition_size
from accessmart.session import using_settings
from accessmart.storage.folders import Folder
from accessmart.storage.versions import current_version, new_version

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# A streaming aggregation over strings holds up to this many sort buffers per task.
_SORTS_PER_TASK = 3


def _min_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, defaulting to one per core."""
    return int(
        spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )


def estimate_state_sizing(
    state_folder: Folder, input_bytes: int, batch_bytes: int
) -> tuple[int, int]:
    """Return the partition count and batch size in bytes for state that grows with its input.

    Spark fixes the partition count at the first micro-batch, so it is recorded in `state_folder`.
    A later backlog that is too large for those partitions is split into more batches.
    """
    partition_bytes = max(sort_task_bytes(state_folder.spark) // _SORTS_PER_TASK, 1)
    marker_folder = state_folder / "partitions"
    target_partitions = max(
        input_bytes // partition_bytes + 1, _min_partitions(state_folder.spark)
    )
    num_partitions = min(map(int, marker_folder.names()), default=target_partitions)
    if input_bytes:
        marker_folder.mark(str(num_partitions))
    return num_partitions, min(
        batch_bytes or num_partitions * partition_bytes,
        num_partitions * partition_bytes,
    )


def _state_settings(spark: SparkSession, num_partitions: int | None) -> dict[str, str]:
    """Return settings that keep state on disk in RocksDB, unless the session overrides them.

    Each partition holds off-heap buffers. When `num_partitions` exceeds the core count, partitions
    therefore share one memory budget per executor, and each commit flushes to a snapshot.
    """
    limit_memory = (
        num_partitions is not None
        and num_partitions > spark.sparkContext.defaultParallelism
    )
    defaults = {
        f"{_STATE_STORE_PREFIX}.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": str(limit_memory).lower(),
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": str(
            not limit_memory
        ).lower(),
        f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    }
    unset = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    return unset | {
        _SHUFFLE_PARTITIONS_SETTING: str(num_partitions or _min_partitions(spark))
    }


def run_until_idle(
    stream_df: DataFrame,
    state_folder: Folder,
    process_batch: Callable[[DataFrame], None],
    output_mode: str = "append",
    num_partitions: int | None = None,
) -> None:
    """Process all available micro-batches, resuming from the checkpoint in `state_folder`.

    An interrupted batch is replayed, so `process_batch` must be idempotent.
    """
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", (state_folder / "checkpoint").path)
        .trigger(availableNow=True)
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
    )
    with using_settings(
        stream_df.sparkSession, _state_settings(stream_df.sparkSession, num_partitions)
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def maintain_report(
    agg_df: DataFrame,
    state_folder: Folder,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Persist `transform(agg_df)` under `state_folder/report` and return it.

    Intended for low-cardinality streaming aggregations: each micro-batch rewrites the full report.
    """

    def publish_report(batch_df: DataFrame) -> None:
        with new_version(state_folder / "report") as version:
            transform(batch_df).write.parquet(version.path)

    run_until_idle(agg_df, state_folder, publish_report, "complete")
    reader = state_folder.spark.read.schema(transform(agg_df).schema)
    version = current_version(state_folder / "report")
    return reader.parquet(version.path) if version else reader.parquet()


def log_updates(
    agg_df: DataFrame,
    state_folder: Folder,
    num_partitions: int,
    select_updates: Callable[[DataFrame], DataFrame],
    compact: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Persist `select_updates(agg_df)` under `state_folder/updates` and return it.

    Intended for high-cardinality streaming aggregations: each micro-batch appends only the changed
    groups to a changelog, and `compact` merges a group's stale and duplicate entries into one row.
    Once the appended data is larger than the compacted data, both are compacted into a new version.
    This limits read amplification to about 2x, however long the stream has run. Use
    `estimate_state_sizing` to choose `num_partitions` for the state store.
    """
    updates_folder = state_folder / "updates"
    schema = select_updates(agg_df).schema

    def get_log_folders() -> list[Folder]:
        version = current_version(updates_folder)
        return [version / "reduced", version / "appended"] if version else []

    def read_changelog() -> DataFrame:
        return state_folder.spark.read.schema(schema).parquet(
            *(folder.path for folder in get_log_folders())
        )

    def start_version(df: DataFrame) -> None:
        with new_version(updates_folder) as version:
            df.write.parquet((version / "reduced").path)
            (version / "appended").make()

    def append_updates(batch_df: DataFrame) -> None:
        updates_df = select_updates(batch_df)
        if not get_log_folders():
            start_version(updates_df)
            return
        updates_df.write.parquet(get_log_folders()[1].path, "append")
        compacted_bytes, appended_bytes = (
            sum(file.size for file in folder.files()) for folder in get_log_folders()
        )
        if appended_bytes > compacted_bytes:
            start_version(compact(read_changelog()))

    with limit_scan_partition_size(state_folder.spark):
        run_until_idle(agg_df, state_folder, append_updates, "update", num_partitions)
    return compact(read_changelog())
