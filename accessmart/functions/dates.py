"""Date and month expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of the month, or null for an invalid month."""
    return F.when(
        month.between(1, 12), F.make_date(year, month.try_cast("int"), F.lit(1))
    )


def month_index(date: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(date) * 12 + F.month(date)


def iso_date(date: Column) -> Column:
    """Format the date as `YYYY-MM-DD`."""
    return date.cast("string")


def utc_day(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(moment) / _SECONDS_PER_DAY).cast("int")
    )
