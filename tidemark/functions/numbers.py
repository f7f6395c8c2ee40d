"""Exact integer and decimal arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, pmod

TOTAL_TYPE = "decimal(22,2)"


def floor_to(value: Column, step: int | Column) -> Column:
    """Round `value` towards negative infinity to a multiple of `step`."""
    return value - pmod(value, lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def ceil_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards positive infinity."""
    return floor_div(value + (divisor - 1), divisor)


def total(amount: Column | str) -> Column:
    """Sum a monetary column as an exact decimal, returning 0 for empty input."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def sum_or_zero(column: Column | str) -> Column:
    """Sum an integer column, returning 0 for empty input."""
    return coalesce(F.sum(column), lit(0))
