"""Numeric helpers that are safe to use on dirty data."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, call_function, lit, when


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value between ``low`` and ``high``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def stable_mean(value: Column | str) -> Column:
    """Return a mean aggregate that is exact when all values are equal.

    A plain average can be off in the last digit, making a constant column appear to vary.
    """
    return clamp(avg(value), F.min(value), F.max(value))


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact even beyond the 53-bit precision of a double."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient rounded up. The dividend must be non-negative."""
    return int_div(dividend + divisor - 1, divisor)
