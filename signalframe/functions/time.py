"""UTC timestamp arithmetic that is independent of the session time zone."""

from datetime import UTC, datetime, timedelta
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    regexp_replace,
    replace,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# ISO-8601 timestamps: fully specified extended format, then extended and basic with optional parts.
_ZONE_PATTERN = r"(Z|[+-]\d\d(?::?\d\d)?)"
_FULL_TIMESTAMP_PATTERN = (
    rf"\A\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?{_ZONE_PATTERN}\z"
)
_ISO_EXTENDED_PATTERN = rf"\A(\d{{4}})-(\d\d)-(\d\d)T(\d\d):(\d\d)(?::(\d\d(?:[.,]\d+)?))?{_ZONE_PATTERN}?\z"
_ISO_BASIC_PATTERN = (
    rf"\A(\d{{4}})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d(?:[.,]\d+)?)?{_ZONE_PATTERN}?\z"
)

_FORMAT_LENGTHS = {
    "minute": len("yyyy-MM-dd HH:mm"),
    "second": len("yyyy-MM-dd HH:mm:ss"),
}


def utc_now() -> datetime:
    return datetime.now(UTC)


def since_epoch(dt: datetime) -> timedelta:
    """Return the time elapsed since the Unix epoch. Naive datetimes are treated as UTC."""
    return dt.replace(tzinfo=dt.tzinfo or UTC) - EPOCH


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal. Naive datetimes are treated as UTC."""
    return timestamp_micros(lit(since_epoch(dt) // MICROSECOND))


def is_recent(column: str, as_of: datetime, lookback: timedelta) -> Column:
    """Return whether a timestamp is at or after ``as_of - lookback``, with no upper bound."""
    return col(column) >= timestamp_literal(as_of - lookback)


def floor_seconds(timestamp: Column | str, interval: timedelta) -> Column:
    """Floor a timestamp to a UTC minute, hour or other interval, as Unix epoch seconds."""
    seconds = unix_seconds(timestamp)
    return seconds - pmod(seconds, lit(interval // SECOND))


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Floor a timestamp to a UTC minute, hour or other interval."""
    return timestamp_seconds(floor_seconds(timestamp, interval))


def shift_time(timestamp: Column | str, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + offset // MICROSECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / (SECOND / MICROSECOND)


def utc_date(timestamp: Column | str) -> Column:
    return _to_utc_ntz(timestamp).cast("date")


def format_time(
    timestamp: Column | str, unit: Literal["minute", "second"] = "second"
) -> Column:
    """Format a timestamp in UTC, e.g. ``2025-01-31 21:05:09``, truncated to ``unit``."""
    return substring(_to_utc_ntz(timestamp).cast("string"), 1, _FORMAT_LENGTHS[unit])


def parse_time(text: Column) -> Column:
    """Parse an ISO-8601 date and time, defaulting to UTC. Returns null for any other input.

    A plain cast would also accept ``2025`` or ``10:30`` and would apply the session time zone.
    """

    def normalize(pattern: str) -> Column:
        reformatted = translate(
            regexp_replace(text, pattern, "$1-$2-$3T$4:$5:<$6>[$7]"), ",", "."
        )
        with_defaults = replace(
            replace(reformatted, lit("<>"), lit("00")), lit("[]"), lit("Z")
        )
        return when(text.rlike(pattern), translate(with_defaults, "<>[]", ""))

    fully_specified = when(text.rlike(_FULL_TIMESTAMP_PATTERN), text)
    normalized = coalesce(
        fully_specified, normalize(_ISO_EXTENDED_PATTERN), normalize(_ISO_BASIC_PATTERN)
    )
    return normalized.try_cast("timestamp")


def _to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)
