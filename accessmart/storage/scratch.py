"""Stage intermediate results on shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from accessmart.storage.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> Folder:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset, and then gets a temporary folder that
    lasts as long as the process.
    """
    path = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="accessmart-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        spark.sparkContext.setCheckpointDir(f"file://{temp_dir}")
        path = spark.sparkContext.getCheckpointDir()
    return Folder(spark, path)


def unique_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique path on shared storage."""
    return shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, path: str | None, prefix: str) -> Folder:
    """Return the folder at `path`, or a unique folder if no path is given."""
    return Folder(spark, path) if path else unique_folder(spark, prefix)


def save(df: DataFrame, folder: Folder, *partition_by: str) -> DataFrame:
    """Write the DataFrame to a new Parquet table and read it back."""
    df.write.partitionBy(*partition_by).parquet(folder.path)
    return folder.spark.read.schema(df.schema).parquet(folder.path)


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage, for results that outlive the call."""
    return save(df, unique_folder(df.sparkSession, prefix))


class Scratch:
    """Context manager that creates a temporary staging folder and deletes it on exit."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._folder = unique_folder(spark, prefix)
        self._tables = 0

    def __enter__(self) -> "Scratch":
        self._folder.make()
        return self

    def __exit__(self, *_: object) -> None:
        fs, path = self._folder.hadoop()
        fs.delete(path, True)

    def stage(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize the DataFrame. The result is readable until the context exits."""
        self._tables += 1
        return save(df, self._folder / str(self._tables), *partition_by)

    def stage_noting(
        self, df: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        """Like `stage`, but also return `aggregates` as observed metrics, avoiding an extra job."""
        observation = Observation()
        metric_exprs = (expr.alias(name) for name, expr in aggregates.items())
        return self.stage(df.observe(observation, *metric_exprs)), observation.get
