"""Load the mobile and broadband feeds from ZIP archives, extracted CSV files or parsed lines."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessmart.concurrency import run_concurrently
from accessmart.loads.offers import sum_broadband, sum_mobile, with_lineage
from accessmart.operators.conform import conform_broadband, conform_mobile
from accessmart.operators.dimensions import with_carrier_id
from accessmart.operators.frames import union_all
from accessmart.rules import BROADBAND, DEFAULT_WINDOW, MOBILE, Feed, YearWindow
from accessmart.sources.archives import (
    select_members,
    has_csv_name,
    is_unreadable_archive,
)
from accessmart.sources.csv_files import (
    CORRUPT_STATUSES,
    parse_feed_lines,
    scan_files,
    repartition_files,
)
from accessmart.storage.scratch import Scratch
from accessmart.warehouse.audit import logging_failure, single_source, source_name
from accessmart.warehouse.catalog import Warehouse
from accessmart.warehouse.loader import (
    DEFAULT_POLICY,
    InsertPolicy,
    StagedBatchCache,
    insert_if_absent,
)
from accessmart.warehouse.schema import BROADBAND_FACTS, MOBILE_FACTS, SKIPPED_FILES

FACT_TABLE_BY_FEED = {MOBILE.name: MOBILE_FACTS, BROADBAND.name: BROADBAND_FACTS}

_FILE_KEY = ("source_id", "member_position")


@dataclass(frozen=True)
class LoadOptions:
    """Filtering, aggregation and insert options for a fact load.

    A mobile key has one line per generation, billing type and company. Only the first is kept
    unless `sum_mobile` is set, which stores the actual totals. `prune_by_name` skips archive
    members whose file name only mentions years before the window.
    """

    window: YearWindow = DEFAULT_WINDOW
    sum_mobile: bool = False
    prune_by_name: bool = True
    insert: InsertPolicy = DEFAULT_POLICY


DEFAULT_OPTIONS = LoadOptions()


def load_lines(
    warehouse: Warehouse,
    feed: Feed,
    lines: DataFrame,
    name: str,
    options: LoadOptions = DEFAULT_OPTIONS,
    batch_cache: StagedBatchCache | None = None,
) -> None:
    """Load parsed lines in wide or long format, audited as a single source called `name`.

    Loads that share a `batch_cache` cast, aggregate and validate the same lines only once.
    """
    with logging_failure(warehouse, FACT_TABLE_BY_FEED[feed.name], name):
        sources = single_source(warehouse.spark, name)
        _load(warehouse, feed, with_lineage(lines), sources, options, batch_cache)


def load_archives(
    warehouse: Warehouse,
    feed: Feed,
    archives: DataFrame,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> None:
    """Load the feed's ZIP archives, writing one audit row per archive.

    `fonte_arquivo` is the member name for mobile facts and the archive for broadband facts.
    """
    with logging_failure(warehouse, FACT_TABLE_BY_FEED[feed.name], "arquivos_zip"):
        archives = _with_audit_source(archives, feed, "id_arquivo", "origem")
        members = select_members(
            archives, options.window if options.prune_by_name else None
        )
        files = members.withColumn(
            "fonte_arquivo", F.col("membro" if feed == MOBILE else "origem")
        )
        error = F.when(
            is_unreadable_archive(), "the archive is missing, cut off or no ZIP"
        )
        _load_files(warehouse, feed, archives, files, error, options)


def load_extracts(
    warehouse: Warehouse,
    feed: Feed,
    extracts: DataFrame,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> None:
    """Load the feed's already extracted CSV files, writing one audit row per file."""
    with logging_failure(warehouse, FACT_TABLE_BY_FEED[feed.name], "arquivos_csv"):
        extracts = _with_audit_source(
            extracts.filter(has_csv_name(F.col("nome"))), feed, "id_csv", "nome"
        )
        files = repartition_files(extracts).withColumns(
            {
                "member_position": F.lit(1),
                "membro": F.col("nome"),
                "fonte_arquivo": F.col("nome"),
            }
        )
        status = F.col("status")
        error = F.when(
            status.isin(*CORRUPT_STATUSES),
            F.concat(F.lit("the file is corrupt: "), status),
        )
        _load_files(warehouse, feed, extracts, files, error, options)


def _with_audit_source(
    files: DataFrame, feed: Feed, id_column: str, path_column: str
) -> DataFrame:
    """Filter landed files to the feed and add their source id and name for the audit log."""
    name = source_name(F.col(path_column), F.col(id_column))
    feed_files = files.filter(F.col("servico") == feed.name).drop("recebido_em")
    return feed_files.withColumns(
        {"source_id": F.col(id_column), "arquivo_origem": name}
    )


def _load_files(
    warehouse: Warehouse,
    feed: Feed,
    sources: DataFrame,
    files: DataFrame,
    error_message: Column,
    options: LoadOptions,
) -> None:
    """Record unusable files as skipped and load the rest.

    `error_message` is evaluated on the scan report; a non-null value fails the file's whole source.
    """
    with Scratch(warehouse.spark, "files") as scratch:
        scan = scan_files(files, _FILE_KEY, scratch.stage, need_code=True)
        skipped = scan.report.filter(
            (F.col("status") != "ok") & ~is_unreadable_archive()
        )
        steps = [lambda: parse_feed_lines(scan.blocks, feed, options.window)]
        if scan.skipped:
            steps.append(lambda: warehouse.append_missing(SKIPPED_FILES, skipped))
        records, *_ = run_concurrently(warehouse.spark, steps)
        lines = records.withColumnRenamed("record_number", "posicao")
        failures = scan.report.select(
            "source_id", error_message.alias("mensagem_erro")
        ).dropna()
        source_names = sources.select("source_id", "arquivo_origem")
        _load(warehouse, feed, lines, union_all([source_names, failures]), options)


def _load(
    warehouse: Warehouse,
    feed: Feed,
    lines: DataFrame,
    sources: DataFrame,
    options: LoadOptions,
    batch_cache: StagedBatchCache | None = None,
) -> None:
    table = FACT_TABLE_BY_FEED[feed.name]
    if table == BROADBAND_FACTS:
        df = conform_broadband(lines, options.window)
        df = sum_broadband(df, (*_FILE_KEY, "fonte_arquivo"))
    else:
        df = conform_mobile(lines, options.window)
        df = sum_mobile(df) if options.sum_mobile else df
    incoming = with_carrier_id(df, warehouse.read)
    insert_if_absent(warehouse, table, incoming, sources, options.insert, batch_cache)
