"""Exact ranks and running totals within groups of any size.

A window function sorts each group in a single task, which fails on skewed data, such as one zone
holding a third of all readings. This module range-partitions large groups into slices. Window
functions run within each slice, and a small table of slice totals supplies the offsets between
slices. Slice boundaries are sampled, but they only affect load balancing, never the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from gridload.functions.numbers import ceil_div, int_div
from gridload.operators.arrays import count_leading, repeat_rows
from gridload.operators.joins import SkewedGroups, join_on, find_skewed_groups
from gridload.scratch import checkpoint
from gridload.settings import SHUFFLE_PARTITIONS

_SLICE, _PARTITION = "_slice", "_partition"
_SAMPLES_PER_SLICE = 32


class _SlicedGroups:
    """Range-partitions skewed groups on a sort column, assigning each row a slice ID.

    The ID is null in groups that are not split. Otherwise, values between two boundaries share an
    even ID, and values equal to a boundary get their own odd ID. Any value frequent enough to
    overload a task becomes a boundary, so even-numbered slices always stay moderate in size.
    """

    def __init__(
        self,
        df: DataFrame,
        by: Sequence[str],
        order: str,
        descending: bool,
        sums: Sequence[str] = (),
        maxima: Sequence[str] = (),
    ):
        self._by = list(by)
        self._order = order
        self._sums = sums
        self._maxima = maxima
        self._direction = desc if descending else asc
        self.totals: DataFrame | None = None
        skewed_keys = find_skewed_groups(df, by)
        if skewed_keys is None:
            self.rows = df.withColumn(_SLICE, lit(None).cast("int"))
            return
        self._cuts = self._sample_cuts(df, skewed_keys)
        self._most_cuts = self._cuts.agg(F.max(size("_cuts"))).first()[0] or 0
        self.rows = self._assign_slices(df, "left")
        agg_exprs = [
            *(F.sum(c).alias(c) for c in sums),
            *(F.max(c).alias(c) for c in maxima),
        ]
        slice_totals = (
            self._assign_slices(df, "inner").groupBy(*by, _SLICE).agg(*agg_exprs)
        )
        self.totals = checkpoint(self._run_window(slice_totals, by, _SLICE))

    def accumulate(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_before`` and ``<column>_overall`` to ``self.rows`` or its aggregates."""
        slice_key = [*self._by, _SLICE]
        if self.totals is None:
            return self._run_window(df, self._by, self._order).drop(_SLICE)
        # Assign slices round-robin: there are too few for hash partitioning to balance them.
        n_partitions = SHUFFLE_PARTITIONS.get(df.sparkSession)
        slot = F.hash(*self._by) + int_div(zeroifnull(_SLICE), 2)
        partitioned = df.withColumn(
            _PARTITION, pmod(slot, lit(n_partitions)).cast("int")
        )
        partitioned = partitioned.repartitionById(n_partitions, _PARTITION)
        local_totals = self._run_window(
            partitioned, [_SLICE, *self._by, _PARTITION], self._order
        )
        slice_offsets = self.totals.select(*slice_key, struct("*").alias("_carry"))
        merged_cols = {}
        for name in (*self._sums, *self._maxima):
            local_prefix = col(f"{name}_before")
            slice_offset = col(f"_carry.{name}_before")
            merged_cols[f"{name}_before"] = (
                local_prefix + coalesce(slice_offset, lit(0))
                if name in self._sums
                else greatest(local_prefix, slice_offset)
            )
            merged_cols[f"{name}_overall"] = coalesce(
                f"_carry.{name}_overall", f"{name}_overall"
            )
        # Safe to broadcast: there are at most a few slices (and boundaries) per shuffle partition.
        joined = join_on(local_totals, broadcast(slice_offsets), slice_key, "left")
        return joined.withColumns(merged_cols).drop(_SLICE, _PARTITION, "_carry")

    def _sample_cuts(self, df: DataFrame, skewed_keys: SkewedGroups) -> DataFrame:
        """Sample each skewed group's boundaries, checkpointed so every use sees the same sample."""
        step = min(_SAMPLES_PER_SLICE, int(skewed_keys.piece_rows))
        sample = df.select(*self._by, self._order).sample(
            step / skewed_keys.piece_rows, seed=1
        )
        row_number = F.row_number().over(
            Window.partitionBy(*self._by).orderBy(self._order)
        )
        return checkpoint(
            join_on(sample, skewed_keys.table, self._by, "left_semi")
            .withColumn("_place", row_number)
            .filter(col("_place") % step == 0)
            .groupBy(*self._by)
            .agg(sort_array(collect_set(self._order)).alias("_cuts"))
        )

    def _assign_slices(self, df: DataFrame, how: str) -> DataFrame:
        value = col(self._order)
        joined = join_on(df, broadcast(self._cuts), self._by, how)
        joined = count_leading(
            joined, "_cuts", lambda bound: bound < value, self._most_cuts, "_below"
        )
        is_boundary = get("_cuts", col("_below")).eqNullSafe(value).cast("int")
        slice_id = when(col("_cuts").isNotNull(), 2 * col("_below") + is_boundary)
        return joined.withColumn(_SLICE, slice_id).drop("_cuts", "_below")

    def _run_window(
        self, df: DataFrame, partition_cols: Sequence[str], order: str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(self._direction(order))
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        columns: dict[str, Column] = {}
        for name in self._sums:
            columns[f"{name}_before"] = coalesce(
                F.sum(name).over(preceding_window), lit(0)
            )
            columns[f"{name}_overall"] = F.sum(name).over(full_window)
        for name in self._maxima:
            columns[f"{name}_before"] = F.max(name).over(preceding_window)
            columns[f"{name}_overall"] = F.max(name).over(full_window)
        return df.withColumns(columns)


def rank_values(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Rank each group's non-null values from 0, descending; ties get consecutive positions.

    Returns ``by``, ``position``, ``value_col``, and the group's ``n_values`` and ``peak``. Values
    are shuffled once. Ties at a slice boundary skip the shuffle: they are counted and regenerated.
    """
    values = df.filter(col(value_col).isNotNull()).select(
        *by, value_col, lit(1).alias("n")
    )
    groups = _SlicedGroups(
        values, by, value_col, descending=True, sums=["n"], maxima=[value_col]
    )
    is_boundary = (col(_SLICE) % 2).eqNullSafe(1)
    ranked = groups.accumulate(groups.rows.filter(~is_boundary))
    if groups.totals is not None:
        ties = repeat_rows(
            groups.totals.filter(is_boundary), col("n"), "_copy", spread=True
        )
        ties = ties.withColumn("n_before", col("n_before") + col("_copy"))
        ranked = ranked.unionByName(ties.select(ranked.columns))
    return ranked.select(
        *by,
        col("n_before").alias("position"),
        value_col,
        col("n_overall").alias("n_values"),
        col(f"{value_col}_overall").alias("peak"),
    )


def select_percentile_rows(ranked: DataFrame) -> DataFrame:
    """Select the ranked row at ``percent * (n - 1) // 100`` for each ``percent`` from 0 to 100."""
    position = col("position")
    max_position = col("n_values") - 1

    def get_first_percent(rank: Column) -> Column:
        return ceil_div(rank * 100, greatest(max_position, lit(1))).cast("int")

    first = get_first_percent(position)
    last = when(position == max_position, 100).otherwise(
        get_first_percent(position + 1) - 1
    )
    return ranked.filter(first <= last).withColumn(
        "percent", explode(sequence(first, last))
    )


def running_totals_by_value(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    sums: Sequence[str],
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and distinct non-null value, with descending running totals.

    ``n`` is the row count for the value. Columns in ``sums`` are summed over those rows, and
    columns in ``maxima`` take their maximum. For each of these, ``<column>_before`` aggregates
    strictly higher values and ``<column>_overall`` aggregates the whole group.
    """
    non_null_rows = df.filter(col(value_col).isNotNull())
    sum_cols = ["n", *sums]
    values = non_null_rows.select(*by, value_col, lit(1).alias("n"), *sums, *maxima)
    groups = _SlicedGroups(
        values, by, value_col, descending=True, sums=sum_cols, maxima=maxima
    )
    value_totals = groups.rows.groupBy(*by, _SLICE, value_col).agg(
        *(F.sum(c).alias(c) for c in sum_cols), *(F.max(c).alias(c) for c in maxima)
    )
    return groups.accumulate(value_totals)


def running_max(
    df: DataFrame, value_col: str, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``<value_col>_before``: the maximum over the group's preceding rows, or null if none.

    The ``order`` columns must uniquely identify each row within its group.
    """
    keyed = df.withColumn("_order", struct(*order))
    groups = _SlicedGroups(keyed, by, "_order", descending=False, maxima=[value_col])
    return groups.accumulate(groups.rows).drop("_order", f"{value_col}_overall")
