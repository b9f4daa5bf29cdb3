"""Reconciliation of two readings tables as multisets: equality is null-safe and duplicates count.

Each zone and day is first aggregated to row counts, costs and an order-independent checksum. Only
rows from days with mismatched checksums are shuffled, so tables that mostly match cost two scans.
If there are too many such days to broadcast, all rows are counted instead, shuffling each row once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    isnull,
    least,
    lit,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    try_sum,
    when,
    xxhash64,
    zeroifnull,
)

from gridload.functions.sums import total
from gridload.operators.corrections import ZONE_DAY
from gridload.operators.joins import Lookup, join_on, find_skewed_groups
from gridload.schema import MEASURE_COLUMNS, READING_COLUMNS
from gridload.scratch import checkpoint

_SIGNS = {"exported": 1, "stored": -1}
_TIMESTAMP_KEY = (*ZONE_DAY, "datetime_hourly")
_COMPARED_FIELDS = ("hour", *MEASURE_COLUMNS)
# Target rows per task. Limits memory use, as a task holds aggregation state per row and field.
_DIFFERENCES_PER_TASK = 200_000


class Reconciliation:
    """Compares ``exported`` readings with ``stored`` readings."""

    def __init__(self, exported: DataFrame, stored: DataFrame):
        signed_exported, signed_stored = (
            df.select(*READING_COLUMNS, lit(sign).alias("sign"))
            for df, sign in zip((exported, stored), _SIGNS.values())
        )
        self._rows = signed_exported.union(signed_stored)
        cost_exprs = (
            total(when(col("sign") == sign, col("total_lmp"))).alias(f"{side}_cost")
            for side, sign in _SIGNS.items()
        )
        self._days = checkpoint(
            self._rows.groupBy(*ZONE_DAY).agg(
                *_row_counts_by_side(), *cost_exprs, _checksums_match().alias("agrees")
            )
        )
        self._differing = Lookup(
            self._days.filter("NOT agrees").select(*ZONE_DAY), ZONE_DAY
        )

    def suspects(self) -> DataFrame:
        """Return the rows of mismatched zone-days, with ``sign`` 1 if exported and -1 if stored."""
        return self._differing.join(self._rows)

    def differences(self) -> DataFrame:
        """Return the distinct readings whose ``n_exported`` and ``n_stored`` counts differ."""
        candidates = self.suspects() if self._differing.fits else self._rows
        row_counts = candidates.groupBy(*READING_COLUMNS).agg(*_row_counts_by_side())
        return row_counts.filter(col("n_exported") != col("n_stored"))

    def summary(self, differences: DataFrame) -> DataFrame:
        """Return row match counts and each side's cost per zone and day, given ``differences``.

        ``n_equal`` counts row pairs that match on every column. ``n_changed`` counts pairs of the
        remaining rows that match on timestamp.
        """
        unmatched_counts = differences.groupBy(*_TIMESTAMP_KEY).agg(
            *_unmatched_row_counts()
        )
        daily_counts = unmatched_counts.groupBy(*ZONE_DAY).agg(
            F.sum(least(*_SIGNS)).alias("changed"),
            *(F.sum(side).alias(side) for side in _SIGNS),
        )
        n_changed = zeroifnull("changed")
        return join_on(self._days, daily_counts, ZONE_DAY, "left").select(
            *ZONE_DAY,
            (col("n_exported") - zeroifnull("exported")).alias("n_equal"),
            n_changed.alias("n_changed"),
            *(
                (zeroifnull(side) - n_changed).alias(f"n_only_{side}")
                for side in _SIGNS
            ),
            *(f"{side}_cost" for side in _SIGNS),
        )


def changed_fields(differences: DataFrame) -> DataFrame:
    """Summarise the row pairs that ``Reconciliation`` counts as changed, per zone and ``field``.

    Matching is ambiguous when a timestamp has several rows, so rows are not paired explicitly.
    Of the ``n_changed`` pairs, ``n_differing`` differ in the field under any pairing, using
    null-safe equality. A timestamp's shift is the mean of its unmatched exported values minus the
    mean of its unmatched stored values. ``mean_shift`` is weighted by pair count, and
    ``largest_shift`` is the maximum absolute shift; both are null if no shift is defined. Zones
    with no changed pairs are omitted.
    """
    skewed_keys = find_skewed_groups(differences, _TIMESTAMP_KEY)
    if skewed_keys is None:
        field_diffs = _compare_fields(_colocate_by_timestamp(differences))
    else:
        # Skewed timestamps are too large for one task, so distribute their rows by value.
        unskewed_rows = _colocate_by_timestamp(
            join_on(differences, skewed_keys.table, _TIMESTAMP_KEY, "left_anti")
        )
        skewed_rows = join_on(
            differences, skewed_keys.table, _TIMESTAMP_KEY, "left_semi"
        )
        field_diffs = _compare_fields(unskewed_rows).union(_compare_fields(skewed_rows))
    return field_diffs.groupBy("location", "field").agg(
        F.sum("n_pairs").alias("n_changed"),
        F.sum(col("n_pairs") - col("n_alike")).alias("n_differing"),
        _weighted_mean("shift", "n_pairs").alias("mean_shift"),
        F.max(F.abs("shift")).alias("largest_shift"),
    )


def _colocate_by_timestamp(differences: DataFrame) -> DataFrame:
    """Repartition by timestamp key, keeping only keys with unmatched rows on both sides.

    Fields can then be compared without shuffling one row per field.
    """
    n_cores = differences.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_cores, differences.count() // _DIFFERENCES_PER_TASK + 1)
    window = Window.partitionBy(*_TIMESTAMP_KEY)
    on_both_sides = (F.max(_row_count_difference()).over(window) > 0) & (
        F.min(_row_count_difference()).over(window) < 0
    )
    partitioned = _skip_one_sided_days(differences).repartition(
        n_partitions, *_TIMESTAMP_KEY
    )
    return (
        partitioned.withColumn("paired", on_both_sides).filter("paired").drop("paired")
    )


def _skip_one_sided_days(differences: DataFrame) -> DataFrame:
    """Prune days with unmatched rows on only one side, where possible without shuffling rows."""
    hashed = differences.withColumn("day_hash", xxhash64(*ZONE_DAY))
    on_both_sides = (F.max(_row_count_difference()) > 0) & (
        F.min(_row_count_difference()) < 0
    )
    day_flags = hashed.groupBy("day_hash").agg(on_both_sides.alias("paired"))
    paired_days = Lookup(day_flags.filter("paired").drop("paired"), ["day_hash"])
    return (
        paired_days.join(hashed, "left_semi").drop("day_hash")
        if paired_days.fits
        else differences
    )


def _compare_fields(differences: DataFrame) -> DataFrame:
    """Return the pair count, maximum possible matches and shift per timestamp and field.

    Timestamps with no pairs are omitted.
    """
    fields = [
        struct(lit(name).alias("field"), col(name).cast("double").alias("value"))
        for name in _COMPARED_FIELDS
    ]
    # Unlike ``unpivot``, a generator preserves the input partitioning in the query plan.
    return (
        differences.select(
            *_TIMESTAMP_KEY, "n_exported", "n_stored", inline(array(*fields))
        )
        .groupBy(*_TIMESTAMP_KEY, "field", "value")
        .agg(*_unmatched_row_counts())
        .groupBy(*_TIMESTAMP_KEY, "field")
        .agg(
            least(*map(F.sum, _SIGNS)).alias("n_pairs"),
            F.sum(least(*_SIGNS)).alias("n_alike"),
            (
                _weighted_mean("value", "exported") - _weighted_mean("value", "stored")
            ).alias("shift"),
        )
        .filter(col("n_pairs") > 0)
    )


def _weighted_mean(value_col: str, weight_col: str) -> Column:
    weights = when(col(value_col).isNotNull(), col(weight_col))
    return try_divide(F.sum(col(value_col) * weights), F.sum(weights))


def _row_count_difference() -> Column:
    return col("n_exported") - col("n_stored")


def _unmatched_row_counts() -> list[Column]:
    """Return aggregate expressions that count each side's unmatched rows in the differences."""
    return [
        F.sum(greatest(sign * _row_count_difference(), lit(0))).alias(side)
        for side, sign in _SIGNS.items()
    ]


def _row_counts_by_side() -> list[Column]:
    return [
        count_if(col("sign") == sign).alias(f"n_{side}")
        for side, sign in _SIGNS.items()
    ]


def _checksums_match() -> Column:
    """Return an aggregate checking that both sides have equal row counts and 64-bit hash sums."""
    # xxhash64 skips nulls, so without null flags a value would hash the same in an adjacent column.
    row_hash = xxhash64(*READING_COLUMNS, *map(isnull, READING_COLUMNS))
    terms = lit(1), shiftright(row_hash, 32), shiftright(shiftleft(row_hash, 32), 32)
    count_match, high_match, low_match = (
        try_sum(col("sign") * term).eqNullSafe(0) for term in terms
    )
    return count_match & high_match & low_match
