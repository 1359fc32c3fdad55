"""Time arithmetic in UTC.

All calculations are epoch-based, so results are independent of the session time zone and daylight
saving time. A *slot* is the index of a fixed-interval boundary, counted from the epoch.
"""

from datetime import UTC, datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    upper,
    weekday,
    when,
)

from tillwatch.functions.arithmetic import ceil_div
from tillwatch.functions.columns import ColumnOrName

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000

RFC_3339 = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - _EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal that supports predicate pushdown."""
    return timestamp_micros(lit(to_micros(dt)))


def slot_floor(timestamp: ColumnOrName, interval_seconds: int | Column) -> Column:
    """Return the last slot at or before ``timestamp``."""
    return floor(unix_seconds(timestamp) / interval_seconds)


def slot_ceil(timestamp: ColumnOrName, interval_seconds: int) -> Column:
    """Return the first slot at or after ``timestamp``."""
    return ceil_div(unix_micros(timestamp), interval_seconds * MICROS)


def slot_time(slot: Column, interval_seconds: int) -> Column:
    """Convert a slot to its timestamp."""
    return timestamp_seconds(slot.cast("bigint") * interval_seconds)


def add_seconds(timestamp: ColumnOrName, seconds: int) -> Column:
    """Add a number of elapsed seconds to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS


def time_id_sort_key(timestamp: ColumnOrName, id_column: str) -> Column:
    """Build a numeric sort key that orders by timestamp, then by a bigint ID.

    Unlike a struct, the key is fixed-width, so ``max_by`` can still use hash aggregation.
    """
    return unix_micros(timestamp).cast("decimal(18, 0)") * Decimal(2**64) + col(
        id_column
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(slot_floor(timestamp, DAY).cast("int"))


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))


def format_utc(timestamp: ColumnOrName) -> Column:
    """Format a timestamp like ``2026-07-01 08:05:09 UTC``, truncating fractional seconds."""
    midnight = utc_date(timestamp).cast("timestamp_ntz")
    utc_ntz = timestamp_add("SECOND", pmod(unix_seconds(timestamp), DAY), midnight)
    return concat(utc_ntz.cast("string"), lit(" UTC"))


def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 timestamp, truncated to microseconds. Returns null for invalid input.

    Leap seconds and offsets beyond 18 hours also return null, as Spark cannot represent them.
    """
    return when(text.rlike(rf"(?i)\A{RFC_3339}\z"), upper(text).try_cast("timestamp"))
