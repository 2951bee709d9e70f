"""Helpers for parsing, formatting and bucketing UTC timestamps. Durations are integer microseconds."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_format,
    lit,
    overlay,
    pmod,
    rtrim,
    substring,
    to_date,
    trunc,
    unix_micros,
    when,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Timestamp formats for prediction keys, flight and weather messages, and prediction messages, respectively.
ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss'Z'"
ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Stricter than Spark's cast, which also accepts year-only strings, time-only strings and named time zones.
_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
)
_MINUTE_PREFIX_LENGTH = len("2025-11-03T07:45")


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; return null if malformed or out of range."""
    # The cast only accepts an offset when seconds are present.
    has_seconds = substring(text, _MINUTE_PREFIX_LENGTH + 1, 1) == ":"
    normalized = when(has_seconds, text).otherwise(
        overlay(text, lit(":00"), _MINUTE_PREFIX_LENGTH + 1, 0)
    )
    return when(
        text.rlike(_TIMESTAMP_PATTERN),
        rtrim(normalized, lit("Z")).try_cast("timestamp"),
    )


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC, not system local time."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a UTC timestamp literal."""
    return lit(as_utc(dt))


def epoch_millis(dt: datetime) -> int:
    """Convert a datetime to milliseconds since the Unix epoch."""
    return round(as_utc(dt).timestamp() * 1000)


def floor_to(number: Column, width: int) -> Column:
    """Round an integer down to the nearest multiple of ``width``."""
    return number - pmod(number, lit(width))


def period_start(time: Column | str, width: int) -> Column:
    """Return the start, in epoch microseconds, of the bucket of size ``width`` that contains ``time``."""
    return floor_to(unix_micros(time), width)


def whole_units_between(start: Column | str, end: Column | str, unit: int) -> Column:
    """Return ``end`` minus ``start`` in multiples of ``unit``, truncated toward zero."""
    return call_function("div", unix_micros(end) - unix_micros(start), lit(unit))


def clock_time(time: Column | str) -> Column:
    """Format a timestamp as hours and minutes, e.g. ``07:45``."""
    return date_format(time, "HH:mm")


def month_start(time: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(time), "month")
