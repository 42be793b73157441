"""UTC time arithmetic on epoch microseconds. Durations are integers in microseconds."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    timestamp_micros,
    unix_micros,
    when,
)

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_UP_TO_MINUTES = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)\z"


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with `Z` or a UTC offset; return null for any other input."""
    with_seconds = when(
        text.rlike(rf"{_UP_TO_MINUTES}:\d\d(?:\.\d+)?{_ZONE}"), text
    ).when(
        text.rlike(_UP_TO_MINUTES + _ZONE),
        regexp_replace(text, _UP_TO_MINUTES, "$0:00"),
    )
    return with_seconds.try_cast("timestamp")


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def period_index(timestamp: Column | str, period_micros: int) -> Column:
    """Return the index of the epoch-aligned period containing `timestamp`."""
    return floor_div(unix_micros(timestamp), period_micros)


def floor_time(timestamp: Column | str, period_micros: int) -> Column:
    """Truncate `timestamp` to the start of its epoch-aligned period."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(period_micros)))


def shift_time(timestamp: Column | str, duration: int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + duration)


def elapsed(start: Column | str, end: Column | str, unit: int) -> Column:
    """Return the time from `start` to `end` in whole units, rounded down."""
    return floor_div(unix_micros(end) - unix_micros(start), unit)


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))
