"""Helpers for run timestamps, date formatting and date ranges.

Jobs never read the system clock. Each takes a ``run_time`` in UTC so that reruns are deterministic.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import date_format, lit, timestamp_add

from tillhouse.functions.quoting import as_column

# Logical run time used when the caller does not provide one.
DEFAULT_RUN_TIME = dt.datetime(2026, 6, 29)

# CSV and JSON options that preserve microseconds; the default formats only write milliseconds.
EXACT_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def to_naive_utc(timestamp: dt.datetime) -> dt.datetime:
    """Convert ``timestamp`` to a naive UTC datetime. Naive inputs are assumed to be in UTC already."""
    return (
        timestamp
        if timestamp.tzinfo is None
        else timestamp.astimezone(dt.UTC).replace(tzinfo=None)
    )


def utc_timestamp_literal(timestamp: dt.datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC, regardless of the session or system time zone."""
    return lit(to_naive_utc(timestamp).isoformat()).cast("timestamp_ntz")


def months_before(timestamp: dt.datetime, months: int) -> Column:
    """Subtract ``months`` from ``timestamp``, clamping the day to the end of the resulting month."""
    return timestamp_add("MONTH", lit(-months), utc_timestamp_literal(timestamp))


def format_year_month(date_col: Column | str) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return date_format(as_column(date_col).cast("date"), "yyyy-MM")


def bucketize(value: Column | str, boundaries: Sequence[dt.date | int]) -> Column:
    """Return the 1-based bucket number of ``value``, treating ``boundaries`` as inclusive upper bounds."""
    return sum(
        ((as_column(value) > lit(boundary)).cast("int") for boundary in boundaries),
        lit(1),
    )
