"""Audit logging: one row in `etl_log` for each input source of a load.

A load describes its sources with a DataFrame of `source_id`, `arquivo_origem` and `mensagem_erro`
(null if the source was readable). A source's name and error message may be in separate rows.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessmart.functions.numbers import sum_or_zero
from accessmart.operators.frames import alias_columns, union_all
from accessmart.warehouse.catalog import Warehouse
from accessmart.warehouse.schema import AUDIT_LOG, Table

log = logging.getLogger(__name__)

_SINGLE_SOURCE_ID = 0


class LoadCounts(NamedTuple):
    """Valid, rejected and written row counts for one source."""

    source_id: int
    valid: int
    rejected: int
    written: int


def single_source(spark: SparkSession, name: str) -> DataFrame:
    """Build the sources DataFrame for a load with a single source."""
    return spark.range(
        _SINGLE_SOURCE_ID, _SINGLE_SOURCE_ID + 1, numPartitions=1
    ).select(
        F.col("id").alias("source_id"),
        F.lit(name).alias("arquivo_origem"),
        F.lit(None).cast("string").alias("mensagem_erro"),
    )


def with_single_source_id(df: DataFrame) -> DataFrame:
    """Add the `source_id` used by `single_source` to every row."""
    return df.withColumn("source_id", F.lit(_SINGLE_SOURCE_ID).cast("bigint"))


def source_name(location: Column, source_id: Column) -> Column:
    """Build `location#id`, which distinguishes deliveries from the same location."""
    return F.concat_ws("#", location, source_id)


def extract_source_id(name: Column) -> Column:
    """Extract the id from a name built by `source_name`."""
    return F.substring_index(name, "#", -1).try_cast("bigint")


def load_status(rejected_count: Column) -> Column:
    return F.when(rejected_count > 0, "parcial").otherwise("sucesso")


def load_summary(
    sources_df: DataFrame,
    validated_df: DataFrame,
    written_df: DataFrame,
    counts: LoadCounts | None = None,
) -> DataFrame:
    """Count the written, skipped (valid but not written) and rejected rows per source.

    For a single source, pass precomputed `counts` to avoid scanning the rows.
    """
    if counts:
        literals = {
            name: F.lit(value).cast("bigint")
            for name, value in counts._asdict().items()
        }
        count_inputs = [
            sources_df.sparkSession.range(1, numPartitions=1).select(
                *alias_columns(literals)
            )
        ]
        valid_count, rejected_count, written_count = map(
            sum_or_zero, ("valid", "rejected", "written")
        )
    else:
        count_inputs = [
            validated_df.select("source_id", (F.col("reasons") == "").alias("valid")),
            written_df.select("source_id", F.lit(True).alias("written")),
        ]
        valid_count = F.count_if("valid")
        rejected_count = F.count_if(~F.col("valid"))
        written_count = F.count("written")
    aggregates = {
        "arquivo_origem": F.max("arquivo_origem"),
        "mensagem_erro": F.max("mensagem_erro"),
        "linhas_inseridas": written_count,
        "linhas_ignoradas": valid_count - written_count,
        "linhas_erro": rejected_count,
    }
    summary_df = (
        union_all([sources_df, *count_inputs])
        .groupBy("source_id")
        .agg(*alias_columns(aggregates))
    )
    is_unreadable = F.col("mensagem_erro").isNotNull()
    status = F.when(is_unreadable, "erro").otherwise(load_status(F.col("linhas_erro")))
    return summary_df.withColumn("status", status)


def append_audit(warehouse: Warehouse, table: Table, summary_df: DataFrame) -> None:
    warehouse.append(
        AUDIT_LOG, summary_df.withColumn("tabela_destino", F.lit(table.name))
    )


@contextmanager
def logging_failure(warehouse: Warehouse, table: Table, job: str) -> Iterator[None]:
    """If the block raises, write an `erro` audit row without counts and re-raise the exception."""
    try:
        yield
    except Exception as error:
        failure_df = single_source(warehouse.spark, job).withColumns(
            {
                "status": F.lit("erro"),
                "mensagem_erro": F.lit(f"{type(error).__name__}: {error}"),
            }
        )
        try:
            append_audit(warehouse, table, failure_df)
        except Exception:
            log.exception("could not log the failed load of %s", table.name)
        raise
