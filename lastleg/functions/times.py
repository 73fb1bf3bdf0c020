"""UTC time arithmetic in microseconds, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# The timestamp format required of carriers: yyyy-MM-ddTHH:mm:ss, a dot and 1 to 6 fractional digits.
TIME_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,6}\z"

# Lenient parsing also accepts a space instead of the T, an optional fraction of up to 9 digits, and a zone offset.
_LOOSE_TIME_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,9})?"
_ZONE_PATTERN = r"(Z|[+-]\d\d:\d\d)"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_FIRST_MONDAY = 4 * DAY


def to_micros(moment: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    aware = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
    return (aware - _EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def instant(moment: datetime | None = None) -> Column:
    """Return a timestamp literal, defaulting to now. Its value stays fixed when a plan is re-executed."""
    return timestamp_micros(lit(to_micros(moment or datetime.now(UTC))))


def is_valid_time(text: Column) -> Column:
    """Return whether the string matches the required format and is a valid date and time. Never null."""
    return text.try_cast("timestamp_ntz").isNotNull() & text.rlike(TIME_PATTERN)


def parse_time(text: Column, session_zone: str | None = None) -> Column:
    """Parse a timestamp in the required format, or return null if invalid. Faster when ``session_zone`` is UTC."""
    utc_text = text if session_zone in ("UTC", "Etc/UTC") else concat(text, lit("Z"))
    return when(text.rlike(TIME_PATTERN), utc_text.try_cast("timestamp"))


def parse_loose_time(text: Column) -> Column:
    """Leniently parse a timestamp, truncated to microseconds, or return null if invalid. The zone defaults to UTC."""
    zoned = when(text.rlike(rf"{_LOOSE_TIME_PATTERN}{_ZONE_PATTERN}\z"), text)
    return zoned.when(
        text.rlike(rf"{_LOOSE_TIME_PATTERN}\z"), concat(text, lit("Z"))
    ).try_cast("timestamp")


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def period_number(timestamp: Column | str, length: int) -> Column:
    """Return the index of the timestamp's bucket, counting buckets of ``length`` microseconds from the Unix epoch."""
    return floor_divide(unix_micros(timestamp), length)


def week_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its week, Monday 00:00 UTC."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros - _FIRST_MONDAY, lit(WEEK)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional number of hours from ``start`` to ``end``."""
    return micros_between(start, end) / HOUR


def plus_hours(timestamp: Column | str, hours: Column | int) -> Column:
    """Add whole hours to a timestamp, preserving microsecond precision."""
    return timestamp_micros(unix_micros(timestamp) + hours * HOUR)
