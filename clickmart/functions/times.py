"""UTC date and timestamp helpers, independent of the session and system time zones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# The only timestamp format the source system emits: 2023-11-05 09:30:00 UTC
EVENT_TIME_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC\z"


def parse_event_time(text: Column) -> Column:
    """Parse ``text`` as a timestamp in the source format. Return null for other formats and invalid dates."""
    return when(text.rlike(EVENT_TIME_PATTERN), text).try_cast("timestamp")


def time_bucket(instant: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``instant``, counted from the Unix epoch."""
    return floor(unix_seconds(instant) / bucket_seconds)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date of ``instant``."""
    return date_from_unix_date(time_bucket(instant, SECONDS_PER_DAY).cast("int"))


def utc_month(instant: Column | str) -> Column:
    """Truncate ``instant`` to the first day of its UTC month. Cheaper to group by than a formatted month string."""
    return trunc(utc_date(instant), "month")


def month_label(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date, "yyyy-MM")


def utc_midnight(date: dt.date) -> Column:
    """Return the timestamp for 00:00:00 UTC on ``date``."""
    return lit(f"{date.isoformat()} 00:00:00 UTC").cast("timestamp")


def add_seconds(instant: Column | str, seconds: int) -> Column:
    """Add exactly ``seconds`` to ``instant``, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(instant) + seconds * 1_000_000)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end``, rounded down to whole seconds."""
    return unix_seconds(timestamp_micros(unix_micros(end) - unix_micros(start)))
