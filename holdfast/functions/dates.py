"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# CSV and JSON option that prevents timestamps from being truncated to milliseconds.
EXACT_TIMESTAMPS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"}

_SECONDS_PER_DAY = 86_400


def month_start(date: Column | str) -> Column:
    """Truncate ``date`` to the first day of its month."""
    return F.trunc(date, "month")


def calendar_months(start: Column | str, end: Column | str) -> Column:
    """Count calendar months from ``start`` to ``end``, ignoring days: 31 January to 1 February is 1."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def whole_months(start: Column, end: Column) -> Column:
    """Count full months from ``start`` to ``end``, truncated toward zero: 15 January to 1 March is 1."""
    return F.timestamp_diff(
        "MONTH", start.cast("timestamp_ntz"), end.cast("timestamp_ntz")
    )


def months_from(start: Column, end: Column) -> Column:
    """Return an array of month starts from ``start`` to ``end``, or null if ``end`` is before ``start``."""
    return F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of the timestamp ``instant``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )
