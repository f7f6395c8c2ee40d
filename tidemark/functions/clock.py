"""Helpers for `timestamp_ntz` values that are independent of the session time zone.

`date_format`, `date_trunc` and `timestampdiff` all convert through the session time zone, which
shifts timestamps that fall in a DST gap. These expressions use only casts and intervals.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    regexp_replace,
    rpad,
    unix_micros,
)

from tidemark.functions.numbers import floor_div
from tidemark.functions.rows import as_column

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def format_time(value: datetime | None) -> str | None:
    """Format a naive datetime as a string with six fractional digits."""
    return None if value is None else value.isoformat(" ", "microseconds")


def parse_formatted_time(text: str | None) -> datetime | None:
    """Parse the output of `format_time`, returning None for empty or missing input."""
    return datetime.fromisoformat(text.strip()) if text else None


def clock_literal(value: datetime | None) -> Column:
    """Convert a naive datetime to a `timestamp_ntz` literal that supports predicate pushdown."""
    return lit(format_time(value)).cast("timestamp_ntz")


def instant_literal(value: datetime) -> Column:
    """Convert a timezone-aware datetime to a `timestamp_ltz` literal."""
    return lit(value.astimezone(UTC).isoformat()).cast("timestamp_ltz")


def interval(length: timedelta) -> Column:
    """Convert a timedelta to a day-time interval literal."""
    return expr(f"INTERVAL {length // timedelta(microseconds=1)} MICROSECONDS")


def to_calendar_date(time: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return as_column(time).cast("date")


def format_day(time: Column | str) -> Column:
    """Format the date part of a timestamp as `yyyy-MM-dd`."""
    return to_calendar_date(time).cast("string")


def time_text(time: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss.SSSSSS`; a plain cast drops trailing zeros."""
    return rpad(
        regexp_replace(as_column(time).cast("string"), r"(:\d\d)$", "$1."), 26, "0"
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` in microseconds."""
    return call_function("div", as_column(end) - as_column(start), expr(_MICROSECOND))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` in whole milliseconds, rounded towards negative infinity."""
    return floor_div(micros_between(start, end), 1000)


def to_epoch_hour(time: Column | str) -> Column:
    """Return the number of hours since the Unix epoch, rounded down."""
    return floor_div(micros_between(expr(_EPOCH), time), MICROS_PER_HOUR)


def from_epoch_hour(epoch_hour: Column | str) -> Column:
    """Return the start timestamp of an hour produced by `to_epoch_hour`."""
    return expr(_EPOCH) + expr("INTERVAL 1 HOUR") * as_column(epoch_hour)


def to_local_time(instant: Column | str, utc_offset: timedelta = timedelta()) -> Column:
    """Convert an instant to a local `timestamp_ntz` at a fixed UTC offset."""
    return (
        expr(_EPOCH) + expr(_MICROSECOND) * unix_micros(instant) + interval(utc_offset)
    )
