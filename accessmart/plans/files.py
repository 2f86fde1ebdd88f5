"""Jobs that read landed files and report on their contents and on skipped files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessmart.functions.numbers import or_zero
from accessmart.operators.conform import unpivot_months
from accessmart.operators.joins import skew_join
from accessmart.rules import BROADBAND, DEFAULT_WINDOW, MOBILE, Feed, YearWindow
from accessmart.sources.archives import (
    MEMBER_KEY,
    select_members,
    has_csv_name,
    is_unreadable_archive,
    build_manifest,
)
from accessmart.sources.csv_files import (
    CORRUPT_STATUSES,
    MONTH_HEADER_PATTERN,
    cell_value,
    explode_cells,
    parse_feed_lines,
    file_report,
    explode_records,
    require_code,
    scan_files,
    repartition_files,
)
from accessmart.sources.tables import Source, read_table
from accessmart.storage.scratch import output_folder, save, stage

log = logging.getLogger(__name__)


def _read_archives(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "arquivos_zip").drop("recebido_em")


def _stage_blocks(blocks: DataFrame) -> DataFrame:
    return stage(blocks, "blocks")


def archive_member_manifest(
    spark: SparkSession, source: Source, window: YearWindow = DEFAULT_WINDOW
) -> DataFrame:
    """List every archive member and whether it is selected for loading, based on its name."""
    members = build_manifest(_read_archives(spark, source), window)
    return members.select(*MEMBER_KEY, "servico", "membro", "size_bytes", "verdict")


def zip_csv_scan(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    window: YearWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Extract the selected archive members to a staging table and return per-member statistics.

    Records of valid members are written to `target/records`. The header and status of every member
    are written to `target/members`, along with a row for each unreadable archive.
    """
    staging = output_folder(spark, target, "staging")
    scan = scan_files(
        select_members(_read_archives(spark, source), window), MEMBER_KEY, _stage_blocks
    )
    report = save(scan.report, staging / "members")
    records = explode_records(scan.blocks).select(
        *MEMBER_KEY, "record_number", F.transform("cells", cell_value).alias("cells")
    )
    member_stats = (
        save(records, staging / "records")
        .groupBy(*MEMBER_KEY)
        .agg(
            F.count("*").alias("records"),
            F.sum(F.size(F.array_compact("cells"))).alias("filled_cells"),
            F.sum(F.length(F.array_join("cells", ""))).alias("characters"),
        )
    )
    status = F.when(F.col("status").isin(*CORRUPT_STATUSES), "corrupt").otherwise(
        F.col("status")
    )
    return (
        report.filter(~is_unreadable_archive())
        .select(*MEMBER_KEY, "membro", status.alias("status"))
        .join(member_stats, list(MEMBER_KEY), "left")
        .withColumns(
            {name: or_zero(name) for name in ("records", "filled_cells", "characters")}
        )
    )


def corrupt_member_skip(
    spark: SparkSession, source: Source, window: YearWindow = DEFAULT_WINDOW
) -> DataFrame:
    """List the archives and selected members that a load skips, so they can be resent.

    A row with a null `member_position` represents an entire archive.
    """
    members = select_members(_read_archives(spark, source), window)
    skipped_df = require_code(file_report(members)).filter(F.col("status") != "ok")
    return skipped_df.select(*MEMBER_KEY, "servico", "origem", "membro", "status")


def _read_extracts(spark: SparkSession, source: Source) -> DataFrame:
    return repartition_files(
        read_table(spark, source, "arquivos_csv").drop("recebido_em")
    )


def _scan_extract_blocks(
    files: DataFrame, report_to: str | None, need_code: bool = False
) -> DataFrame:
    folder = output_folder(files.sparkSession, report_to, "file-report")
    log.info("the status of every file is in %s", folder.path)
    scan = scan_files(files, ["id_csv"], _stage_blocks, need_code)
    save(scan.report, folder)
    return scan.blocks


def csv_scan(
    spark: SparkSession, source: Source, report_to: str | None = None
) -> DataFrame:
    """Read files with varying headers as string cells with normalised column names.

    Corrupt files produce no cells. The status of every file is written to `report_to`.
    """
    cells = explode_cells(
        _scan_extract_blocks(_read_extracts(spark, source), report_to)
    )
    return cells.select(
        "id_csv", "record_number", "column_number", "column_name", "cell"
    )


def _read_feed(
    spark: SparkSession,
    source: Source,
    feed: Feed,
    report_to: str | None,
    window: YearWindow,
) -> DataFrame:
    files = _read_extracts(spark, source).filter(F.col("servico") == feed.name)
    lines = parse_feed_lines(
        _scan_extract_blocks(files, report_to, need_code=True), feed, window
    )
    return unpivot_months(lines).select("id_csv", "record_number", *feed.headers)


def read_mobile_files(
    spark: SparkSession,
    source: Source,
    report_to: str | None = None,
    window: YearWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Read wide- and long-format mobile files into one long-format table of raw strings."""
    return _read_feed(spark, source, MOBILE, report_to, window)


def read_broadband_files(
    spark: SparkSession,
    source: Source,
    report_to: str | None = None,
    window: YearWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Read broadband files with varying headers into one table of raw strings."""
    return _read_feed(spark, source, BROADBAND, report_to, window)


def skipped_file_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report which landed files produce no rows and why, and which duplicate an earlier file."""
    files = _read_extracts(spark, source).withColumn("digest", F.sha2("conteudo", 256))
    report = stage(require_code(file_report(files)).drop("header"), "file-report")
    originals = report.groupBy("servico", "digest").agg(
        F.min("id_csv").alias("original")
    )
    return skew_join(report, originals, ["servico", "digest"], "left").select(
        "id_csv",
        "nome",
        F.when(has_csv_name(F.col("nome")), F.col("status"))
        .otherwise("not_csv")
        .alias("status"),
        F.when(F.col("original") < F.col("id_csv"), F.col("original")).alias("copy_of"),
    )


def header_drift_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report the column names each feed has used and their null counts.

    This exposes name variants that match no header rule before their columns go missing in loads.
    """
    files = _read_extracts(spark, source)
    normalised_header = F.transform(
        "header", lambda name: F.regexp_replace(name, MONTH_HEADER_PATTERN, "yyyy-mm")
    )
    cells = explode_cells(
        _scan_extract_blocks(files, None).withColumn("header", normalised_header)
    )
    return cells.groupBy("servico", "column_name").agg(
        F.count_distinct("id_csv").alias("files"),
        F.min("id_csv").alias("first_id_csv"),
        F.max("id_csv").alias("last_id_csv"),
        F.count("*").alias("cells"),
        F.count_if(F.col("cell").isNull()).alias("null_cells"),
    )
