"""Calendar buckets of a UTC timestamp (the session time zone is UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day(ts: Column) -> Column:
    return F.to_date(ts)


def week_start_date(ts: Column) -> Column:
    """Monday of the ISO week, as a date."""
    return F.trunc(F.to_date(ts), "week")


def month_start_date(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "month")


def year_start_date(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "year")


def week_start_ts(ts: Column) -> Column:
    """Monday 00:00 UTC of the week, as a timestamp."""
    return F.date_trunc("week", ts)


def month_start_ts(ts: Column) -> Column:
    return F.date_trunc("month", ts)
