"""Aggregation over many date ranges at once, without a range join against the readings.

Daily summaries are pre-aggregated into aligned blocks of 8 and 64 days. Any range within a year is
the disjoint union of at most 33 blocks, so a range query needs at most that many equi-join rows,
regardless of how many readings it spans. Aggregates are only merged, never subtracted, so maxima
and sketches are supported as well as sums.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, greatest, least, lit, sequence

from gridload.functions.numbers import ceil_div, int_div

OFFSETS = ("lo_offset", "hi_offset")
BLOCK = ("block_days", "block")

_BRANCHING_FACTOR = 8


class RangeSummary:
    """Aggregates daily rows over arbitrary date ranges within a calendar of ``n_days`` days.

    ``merge_exprs`` are aggregate expressions that combine summaries into one with the same schema.
    ``by`` lists the join keys used to look up a range, and ``detail`` lists additional grouping
    columns for the result.
    """

    def __init__(
        self,
        n_days: int,
        by: Sequence[str],
        merge_exprs: Sequence[Column],
        detail: Sequence[str] = (),
    ):
        self._by = by
        self._merge = merge_exprs
        self._detail = detail
        self._sizes = [1]
        while self._sizes[-1] * _BRANCHING_FACTOR <= n_days:
            self._sizes.append(self._sizes[-1] * _BRANCHING_FACTOR)

    def in_blocks(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per block that contains its day ``offset``."""
        exploded = df.withColumn("block_days", explode(lit(self._sizes)))
        return exploded.withColumn("block", int_div(col("offset"), col("block_days")))

    def blocks(self, daily: DataFrame) -> DataFrame:
        """Aggregate daily summaries, indexed by ``offset``, into block summaries of every size."""
        return (
            self.in_blocks(daily)
            .groupBy(*self._by, *BLOCK, *self._detail)
            .agg(*self._merge)
        )

    def cover(self, ranges: DataFrame) -> DataFrame:
        """Decompose each range into the largest aligned blocks it contains, one row per block."""
        lo, hi, block_size = *map(col, OFFSETS), col("block_days")
        start, stop = col("start"), col("stop")
        inner_start = least(
            ceil_div(start, _BRANCHING_FACTOR) * _BRANCHING_FACTOR, stop
        )
        inner_stop = greatest(
            int_div(stop, _BRANCHING_FACTOR) * _BRANCHING_FACTOR, inner_start
        )
        margins = array(array(start, inner_start - 1), array(inner_stop, stop - 1))
        first = col("margin")[0]
        last = col("margin")[1]
        return (
            ranges.withColumn("block_days", explode(lit(self._sizes)))
            .withColumns(
                {"start": ceil_div(lo, block_size), "stop": int_div(hi + 1, block_size)}
            )
            .withColumn("margin", explode(margins))
            .filter(first <= last)
            .select(
                *ranges.columns,
                block_size,
                explode(sequence(first, last)).alias("block")
            )
        )

    def parts(self, ranges: DataFrame, blocks: DataFrame) -> DataFrame:
        """Join each distinct range to the summaries of the blocks that cover it.

        A calendar has a limited number of distinct ranges, which bounds the rows per join key.
        """
        # Force a sort-merge join. Spark estimates the size of the exploded ranges from their much
        # smaller input and would otherwise broadcast them.
        return self.cover(ranges.distinct()).join(
            blocks.hint("merge"), [*self._by, *BLOCK]
        )

    def answer(self, ranges: DataFrame, blocks: DataFrame) -> DataFrame:
        """Aggregate each distinct range that has data, keeping all columns of ``ranges``."""
        return (
            self.parts(ranges, blocks)
            .groupBy(*ranges.columns, *self._detail)
            .agg(*self._merge)
        )

    def over(self, ranges: DataFrame, daily: DataFrame) -> DataFrame:
        """Build block summaries from ``daily``, then aggregate each range with ``answer``."""
        return self.answer(ranges, self.blocks(daily))
