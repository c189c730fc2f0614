"""Truncate timestamps to UTC calendar periods, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc, unix_seconds

_SECONDS_PER_DAY = 86_400


def _utc_date(instant: Column) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def month_start(instant: Column) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(_utc_date(instant), "month")


def week_start(instant: Column) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    return trunc(_utc_date(instant), "week")
