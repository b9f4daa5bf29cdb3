"""Sums that do not depend on the order of their terms, and are 0 when those cancel.

A plain sum of doubles gathers rounding error with every row, so costs that cancel leave a residue,
and dividing by that gives absurd shares. Here each term is cut at fixed binary places into parts of
so few digits that each kind of part adds up without rounding. The parts are doubles, so the work
stays in generated code, and no finite term can overflow them.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, when

_PART_RANGE = 2.0**24
# A double misses the decimal fraction that it stands for by less than this share of its size.
_REPRESENTATION_ERROR = 2.0**-52
_PARTS = ("high", "whole", "fraction", "rest", "inexact")


def total(value: Column | str) -> Column:
    """Aggregate: the sum of non-null values, 0 if there are none or they cancel."""
    return _combine_partial_sums([F.sum(part) for part in _split_value(value)])


class SplitSum:
    """A ``total`` that is built over several aggregations, and so travels as several columns."""

    def __init__(self, name: str):
        self.names = [f"{name}_{part}" for part in _PARTS]

    def split(self, value: Column | str) -> dict[str, Column]:
        """The columns for one term."""
        return dict(zip(self.names, _split_value(value), strict=True))

    def summed(self) -> list[Column]:
        """Aggregates: the columns for a group of terms or of earlier sums."""
        return [F.sum(name).alias(name) for name in self.names]

    def total(self, column: Callable[[str], Column] = col) -> Column:
        """The sum as one number, from each of its columns or from what ``column`` makes of them."""
        return _combine_partial_sums([column(name) for name in self.names])


def _split_value(value: Column | str) -> list[Column]:
    value = col(value) if isinstance(value, str) else value
    high = rint(value / _PART_RANGE) * _PART_RANGE
    whole = rint(value)
    fraction = rint((value - whole) * _PART_RANGE) / _PART_RANGE
    inexact = when(value != whole, F.abs(value)).otherwise(0.0)
    return [high, whole - high, fraction, value - whole - fraction, inexact]


def _combine_partial_sums(sums: Sequence[Column]) -> Column:
    """The doubles 0.1, 0.2 and -0.3 do not add up to 0, but the amounts that they spell do."""
    high, whole, fraction, rest, inexact = sums
    net = high + whole + fraction + rest
    return when(F.abs(net) > inexact * _REPRESENTATION_ERROR, net).otherwise(0.0)
