"""Exact integer arithmetic that avoids casting to double."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Return `dividend // divisor` for non-negative values."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    return floor_div(dividend.cast("long") + (divisor - 1), divisor)
