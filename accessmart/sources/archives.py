"""Select the ZIP archive members to load and expose them as files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessmart.functions.labels import contains_any
from accessmart.operators.sizing import MIN_TASK_BYTES, task_count
from accessmart.rules import DEFAULT_WINDOW, EARLIEST_EXTRACT_YEAR, FEEDS, YearWindow
from accessmart.sources.unpack import list_members, split_members

MEMBER_KEY = ("id_arquivo", "member_position")


def has_csv_name(name: Column) -> Column:
    return F.lower(name).endswith(".csv")


def lacks_marker(name: Column, service: Column) -> Column:
    """Check whether the member name lacks the marker required by its feed."""
    markers = (F.when(service == feed.name, feed.member_marker) for feed in FEEDS)
    return ~F.lower(name).contains(F.coalesce(*markers, F.lit("")))


def has_only_old_years(name: Column, window: YearWindow) -> Column:
    """Check whether the name contains a year before the window and none within it."""
    earlier_years = range(EARLIEST_EXTRACT_YEAR, window.first)
    return contains_any(name, map(str, earlier_years)) & ~contains_any(
        name, map(str, window.years)
    )


def member_verdict(window: YearWindow | None = DEFAULT_WINDOW) -> Column:
    """Return `read` or a skip reason based on the member name. `window=None` disables the year filter."""
    name = F.col("membro")
    return (
        F.when(~has_csv_name(name), "not_csv")
        .when(lacks_marker(name, F.col("servico")), "no_marker")
        .when(has_only_old_years(name, window) if window else F.lit(False), "old_year")
        .otherwise("read")
    )


def is_unreadable_archive() -> Column:
    """Check whether the row is a placeholder for a missing, truncated or non-ZIP archive."""
    return F.col("member_position").isNull()


def build_manifest(
    archives: DataFrame, window: YearWindow | None = DEFAULT_WINDOW
) -> DataFrame:
    """List every member of the readable archives with its `verdict`, without decompressing it."""
    members = list_members(archives).filter(~is_unreadable_archive())
    return members.withColumn("verdict", member_verdict(window))


def select_members(
    archives: DataFrame, window: YearWindow | None = DEFAULT_WINDOW
) -> DataFrame:
    """Return the members to read as files, plus a placeholder row for each unreadable archive.

    Members are repartitioned while still compressed, so a large archive is decompressed in parallel.
    """
    members = split_members(archives)
    selected = members.filter(
        is_unreadable_archive() | (member_verdict(window) == "read")
    )
    return selected.repartition(task_count(archives, MIN_TASK_BYTES), *MEMBER_KEY)
