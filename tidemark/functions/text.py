"""Strict parsers for string-encoded values. Invalid input yields null unless noted otherwise.

Spark's casts are lenient: they accept exponents, signs, time zones and partial dates. To avoid
replicating misread values, the format is validated first and the cast only checks that the value
fits the target type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import translate, trim, when

_DATETIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"


def parse_as(text: Column, pattern: str, data_type: str) -> Column:
    """Cast `text` if it fully matches `pattern` and the value fits `data_type`."""
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def parse_id(text: Column) -> Column:
    """Parse a string of ASCII digits as a bigint, returning null on overflow."""
    return parse_as(text, r"\d+", "bigint")


def parse_decimal(text: Column, data_type: str = "decimal(12,2)") -> Column:
    """Parse a plain decimal string, rounding excess fractional digits half away from zero."""
    return parse_as(text, r"-?\d+(\.\d+)?", data_type)


def parse_time(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd HH:mm:ss.SSSSSS` timestamp as `timestamp_ntz`."""
    return parse_as(text, _DATETIME_PATTERN + r"\.\d{6}", "timestamp_ntz")


def parse_time_any_fraction(text: Column) -> Column:
    """Parse a timestamp like `parse_time`, but allow zero to six fractional digits."""
    return parse_as(text, _DATETIME_PATTERN + r"(\.\d{1,6})?", "timestamp_ntz")


def parse_flag(text: Column) -> Column:
    """Return 1 for `1` or `true` (case-insensitive) and 0 for anything else, including null."""
    return when(text.rlike(r"(?i)\A(?:1|true)\z"), 1).otherwise(0)


def at_most(text: Column, length: int) -> Column:
    """Return `text` if it has at most `length` code points, otherwise null."""
    return when(F.length(text) <= length, text)


def normalise_label(text: Column | str) -> Column:
    """Trim surrounding spaces from a label, such as a status, and uppercase its ASCII letters."""
    return translate(
        trim(text), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    )
