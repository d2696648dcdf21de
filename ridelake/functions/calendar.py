"""Calendar keys of a trip or fact time (taken in the session zone, UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ride_hour(ts: Column) -> Column:
    """Start hour: a trip belongs wholly to the hour it starts in."""
    return F.date_trunc("hour", ts)


def ride_dow(ts: Column) -> Column:
    """Weekday, 1 = Sunday to 7 = Saturday; NULL with the time."""
    return F.dayofweek(ts)


def year_or_zero(ts: Column) -> Column:
    """Calendar year as bigint, 0 standing for a missing time."""
    return F.coalesce(F.year(ts).cast("bigint"), F.lit(0).cast("bigint"))


def month_or_zero(ts: Column) -> Column:
    """Calendar month as bigint, 0 standing for a missing time."""
    return F.coalesce(F.month(ts).cast("bigint"), F.lit(0).cast("bigint"))


def month_number(ts: Column) -> Column:
    """Calendar month as bigint, NULL for a missing time."""
    return F.month(ts).cast("bigint")


def month_label(ts: Column) -> Column:
    """Four-digit year, hyphen, two-digit month (2019-01); NULL with the time."""
    return F.date_format(ts, "yyyy-MM")


def hour_of_day(ts: Column) -> Column:
    return F.hour(ts)


def zero_last(year: Column) -> Column:
    """Sort key that puts the year 0 (unknown) after every real year."""
    return F.when(year == 0, F.lit(None)).otherwise(year).asc_nulls_last()
