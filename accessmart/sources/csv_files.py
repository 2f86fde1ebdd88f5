"""Read semicolon-delimited UTF-8 files, each with its own header, as string values.

Spark's CSV reader maps columns across files by position and keeps the valid records of a corrupt
file. This module splits each file into blocks once and stages them with a file-level status, so
each file is accepted or rejected as a whole, and columns are resolved by name.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from accessmart.functions.text import normalize_header
from accessmart.operators.joins import BROADCAST_KEYS, new_keys
from accessmart.operators.sizing import (
    MEBIBYTE,
    shuffle_partition_count,
    repartition_if_small,
)
from accessmart.rules import (
    BROADBAND,
    DEFAULT_WINDOW,
    MISSING_CELLS,
    MOBILE,
    Feed,
    YearWindow,
)
from accessmart.sources.unpack import QUOTED_TEXT, inspect_csv, read_blocks

log = logging.getLogger(__name__)

CORRUPT_STATUSES = ("unreadable", "bad_encoding", "bad_structure")
MONTH_HEADER_PATTERN = r"\A[0-9]{4}-[0-9]{2}\z"
RECORDS_PER_TASK = 100_000


def repartition_files(extracts: DataFrame) -> DataFrame:
    """Repartition uncompressed extracts so that parsing uses all cores."""
    return repartition_if_small(extracts, "id_csv", 64 * MEBIBYTE)


def file_report(files: DataFrame) -> DataFrame:
    """Return each file's `status`, normalised `header` and `records` count, without its content."""
    return _with_normalized_header(inspect_csv(files))


def _has_code() -> Column:
    """Check the header for a municipality code column; non-mobile files use the broadband aliases."""
    mobile_aliases, broadband_aliases = (
        F.lit(list(feed.headers["cod_ibge"])) for feed in (MOBILE, BROADBAND)
    )
    aliases = F.when(F.col("servico") == MOBILE.name, mobile_aliases).otherwise(
        broadband_aliases
    )
    return F.arrays_overlap("header", aliases)


def require_code(report: DataFrame) -> DataFrame:
    """Set status `no_code` on otherwise valid files that lack their feed's municipality code column."""
    no_code = (F.col("status") == "ok") & ~_has_code()
    return report.withColumn(
        "status", F.when(no_code, "no_code").otherwise(F.col("status"))
    )


@dataclass(frozen=True)
class FileScan:
    """Scan result: the `report` on all files, the `blocks` of `ok` files and the `skipped` count."""

    report: DataFrame
    blocks: DataFrame
    skipped: int


def scan_files(
    files: DataFrame,
    key_cols: Sequence[str],
    stage_fn: Callable[[DataFrame], DataFrame],
    need_code: bool = False,
) -> FileScan:
    """Unpack each file once and stage it with `stage_fn`, applying `require_code` if `need_code`.

    Each file must be streamed in full by a single task. If any file is large, the blocks are
    repartitioned so that downstream processing runs in parallel.
    """
    df = _with_normalized_header(read_blocks(files))
    status = F.col("status")
    observation = Observation()
    staged = stage_fn(
        (require_code(df) if need_code else df).observe(
            observation,
            F.count_if(status != "ok").alias("skipped"),
            F.count_if(F.col("records") > RECORDS_PER_TASK).alias("large"),
        )
    )
    report = staged.filter(status.isNotNull()).drop("first_record", "block")
    blocks = staged.filter(status.isNull()).drop("status", "records")
    if skipped := observation.get["skipped"]:
        log.warning("skipping %d files that yield no rows", skipped)
        skipped_keys = report.filter(status != "ok").select(*key_cols)
        blocks = new_keys(
            blocks,
            F.broadcast(skipped_keys) if skipped <= BROADCAST_KEYS else skipped_keys,
            key_cols,
        )
    if observation.get["large"]:
        blocks = blocks.repartition(
            shuffle_partition_count(files), *key_cols, "first_record"
        )
    return FileScan(report, blocks, skipped)


def _with_normalized_header(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "header", F.transform(split_cells(F.col("header")), normalize_header)
    )


def split_cells(record: Column) -> Column:
    """Split a raw CSV record into an array of unquoted cells."""

    def unquote(cell: Column) -> Column:
        quoted_text, suffix = (
            F.regexp_extract(cell, f'(?s)"({QUOTED_TEXT})"(.*)', n) for n in (1, 2)
        )
        text = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
        return F.when(cell.startswith('"'), text).otherwise(cell)

    cell_pattern = F.lit(f';((?:"{QUOTED_TEXT}")?[^;]*)')
    cells = F.transform(
        F.regexp_extract_all(F.concat(F.lit(";"), record), cell_pattern), unquote
    )
    return F.when(record.contains('"'), cells).otherwise(F.split(record, ";"))


def cell_value(text: Column) -> Column:
    """Return the cell's text, or null if it is empty or a missing-value marker."""
    return F.when(~text.isin(*MISSING_CELLS), text)


def explode_records(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per data record, with its `record_number` and raw `cells`."""
    return (
        blocks.select("*", F.posexplode("block").alias("_offset", "cells"))
        .withColumn("cells", split_cells(F.col("cells")))
        .withColumn("record_number", F.col("first_record") + F.col("_offset"))
        .drop("block", "first_record", "_offset")
    )


def explode_cells(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per record and header column, padding short records with nulls."""
    return (
        explode_records(blocks)
        .select("*", F.posexplode("header").alias("_index", "column_name"))
        .withColumn("column_number", F.col("_index") + 1)
        .withColumn("cell", cell_value(F.get("cells", "_index")))
        .drop("header", "cells", "_index")
    )


def parse_feed_lines(
    blocks: DataFrame, feed: Feed, window: YearWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Parse each record into the feed's canonical columns, leaving values as strings.

    `figures` is an array of (year, month, count) structs: one for a long-format file, and one per
    month column for a wide-format file. A missing year column defaults to the window's first year,
    and a missing month column to January. `has_<column>` distinguishes a missing column from a
    null cell.
    """
    positions = {
        f"_at_{name}": _place(aliases) for name, aliases in feed.headers.items()
    }
    records = explode_records(
        blocks.withColumns({**positions, "_months": _month_columns()}).drop("header")
    )

    def has_column(name: str) -> Column:
        return F.col(f"_at_{name}").isNotNull()

    def get_column(name: str, default: str | None = None) -> Column:
        return F.when(has_column(name), _cell_at(F.col(f"_at_{name}"))).otherwise(
            default
        )

    figures = F.array(
        _figure_struct(
            get_column("ano", str(window.first)),
            get_column("mes", "1"),
            get_column("acessos"),
        )
    )
    if feed.may_be_wide:
        monthly = F.transform(
            "_months", lambda m: _figure_struct(m.ano, m.mes, _cell_at(m.place))
        )
        figures = F.when(F.size("_months") > 0, monthly).otherwise(figures)
    label_cols = [
        name for name in feed.headers if name not in ("ano", "mes", "acessos")
    ]
    return records.withColumns(
        {name: get_column(name) for name in label_cols}
        | {f"has_{name}": has_column(name) for name in label_cols}
        | {"figures": figures}
    ).drop("cells", "_months", *positions)


def _place(aliases: Sequence[str]) -> Column:
    """Return the first 1-based header position of the highest-priority alias found, or null."""
    positions = (F.array_position("header", alias) for alias in aliases)
    return F.coalesce(*(F.when(position > 0, position) for position in positions))


def _month_columns() -> Column:
    months = F.array_distinct(
        F.filter("header", lambda name: name.rlike(MONTH_HEADER_PATTERN))
    )
    return F.transform(
        months,
        lambda name: F.struct(
            name.substr(1, 4).alias("ano"),
            name.substr(6, 2).alias("mes"),
            F.array_position("header", name).alias("place"),
        ),
    )


def _cell_at(position: Column) -> Column:
    return cell_value(F.get("cells", position.cast("int") - 1))


def _figure_struct(year: Column, month: Column, count: Column) -> Column:
    return F.struct(year.alias("ano"), month.alias("mes"), count.alias("acessos"))
