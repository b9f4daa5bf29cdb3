"""Extract the daily patterns shared by all zones' heat maps using principal component analysis.

Each task reduces its daily profiles to one mean and one 24 by 24 scatter matrix per measure. These
are merged by exact tree aggregation, so the final eigendecomposition task receives only a few small
matrices.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    avg,
    col,
    collect_list,
    greatest,
    lit,
    min_by,
    posexplode,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gridload.functions.clock import HOURS_PER_DAY, epoch_hour
from gridload.functions.tasks import make_task_function
from gridload.operators.heatmaps import HEATMAP_MEASURES
from gridload.operators.joins import attach
from gridload.operators.series import aggregate_by_clock_hour, complete_days

_SCATTER_STATS_SCHEMA = """measure string, n long,
    mean array<double>, products array<double>, low array<double>, high array<double>"""
_PATTERN_SCHEMA = """measure string, component int, hour int,
    n_profiles long, mean_value double, loading double, variance_share double"""
_TREE_BRANCHES = 256
# Profiles that differ by no more than this at every hour are treated as equal.
_TOLERANCE = 1e-6


def daily_profiles(
    readings: DataFrame, measures: Sequence[str] = HEATMAP_MEASURES
) -> DataFrame:
    """Return a ``profile`` of 24 hourly means per ``measure``, non-null zone and complete day."""
    # Daily rows need one shuffle and hourly rows need two. However, a daily row allocates buffers
    # for all its hours, which wastes task memory if most of them are in other partitions.
    if _are_days_colocated(readings):
        with_hour = readings.withColumn("place", F.hour("datetime_hourly"))
        means = aggregate_by_clock_hour(
            with_hour, *map(_hourly_means, measures), span=HOURS_PER_DAY
        )
    else:
        means = aggregate_by_clock_hour(
            readings, *(avg(name).alias(name) for name in measures)
        )
    long_form = means.unpivot(
        ["location", "clock_hour"], list(measures), "measure", "value"
    )
    return complete_days(long_form, "value", "measure")


def _are_days_colocated(readings: DataFrame) -> bool:
    """Check whether partitions hold, on average, at least half the hours of their zone-days."""
    timestamp = col("datetime_hourly")
    partition_id = spark_partition_id()
    hashed_keys = readings.select(
        xxhash64(partition_id, "location", epoch_hour(timestamp)).alias("hour"),
        xxhash64(partition_id, "location", timestamp.cast("date")).alias("date"),
    )
    n_hours, n_dates = hashed_keys.agg(
        *map(approx_count_distinct, hashed_keys.columns)
    ).first()
    return n_hours >= n_dates * HOURS_PER_DAY / 2


def _hourly_means(measure: str) -> Column:
    """Aggregate a measure into an array of means by hour of day (the ``place`` column)."""
    by_hour = (
        when(col("place") == hour, col(measure)) for hour in range(HOURS_PER_DAY)
    )
    return array(*map(avg, by_hour)).alias(measure)


def principal_patterns(profiles: DataFrame, n_components: int = 3) -> DataFrame:
    """Compute the top principal components of ``daily_profiles`` for each measure, by hour.

    A component's ``loading`` vector has unit norm, and its largest-magnitude entry is positive.
    ``variance_share`` is its explained variance ratio, measured around each hour's ``mean_value``.
    A measure whose profiles are all equal produces no rows.
    """
    if not 1 <= n_components <= HOURS_PER_DAY:
        raise ValueError(f"a day has from 1 to {HOURS_PER_DAY} components")
    return (
        profiles.select("measure", "profile")
        .mapInArrow(make_task_function(_summarise_partition), _SCATTER_STATS_SCHEMA)
        .withColumn("branch", spark_partition_id() % _TREE_BRANCHES)
        .groupBy("measure", "branch")
        .applyInArrow(make_task_function(_merge_branch), _SCATTER_STATS_SCHEMA)
        .groupBy("measure")
        .applyInArrow(
            make_task_function(_compute_principal_components, n_components),
            _PATTERN_SCHEMA,
        )
    )


def pattern_scores(profiles: DataFrame, patterns: DataFrame) -> DataFrame:
    """Project ``daily_profiles`` onto the components from ``principal_patterns``.

    The ``score`` of a ``component`` is in the measure's unit. ``residual_rmse`` is the error of
    reconstructing the day from the mean and the components up to that one, so a high value at the
    last component marks a day that fits no pattern. The patterns may be fitted on other days;
    measures without patterns are dropped. Patterns are reduced to one row per measure, so the
    profiles are not shuffled.
    """

    def collect_sorted(order_col: str, value_col: str) -> Column:
        return sort_array(collect_list(struct(order_col, value_col)))[value_col]

    def dot(left: Column, right: Column) -> Column:
        products = zip_with(left, right, lambda a, b: a * b)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    components = patterns.groupBy("measure", "component").agg(
        collect_sorted("hour", "mean_value").alias("mean"),
        collect_sorted("hour", "loading").alias("loadings"),
    )
    bases = components.groupBy("measure").agg(
        min_by("mean", "component").alias("mean"),
        collect_sorted("component", "loadings").alias("basis"),
    )
    deviation = col("deviation")
    component = col("place") + 1
    projected = (
        attach(profiles, bases, ["measure"])
        .withColumn(
            "deviation", zip_with("profile", "mean", lambda value, mean: value - mean)
        )
        .withColumn(
            "scores", transform("basis", lambda loadings: dot(loadings, deviation))
        )
        .withColumn("squares", dot(deviation, deviation))
        .select("*", posexplode("scores").alias("place", "score"))
    )
    leading_scores = F.slice("scores", 1, component)
    squared_error = greatest(
        col("squares") - dot(leading_scores, leading_scores), lit(0.0)
    )
    return projected.select(
        *("measure", "location", "load_date", component.alias("component"), "score"),
        sqrt(squared_error / HOURS_PER_DAY).alias("residual_rmse"),
    )


class _ScatterStats(NamedTuple):
    """The hourly mean, scatter matrix, and hourly minimum and maximum of ``n`` profiles."""

    n: int
    mean: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def as_row(self, measure: str) -> pa.Table:
        return pa.Table.from_pylist([{"measure": measure, **self._asdict()}])


def _compute_scatter_stats(profiles: np.ndarray) -> _ScatterStats:
    mean = profiles.mean(axis=0)
    products = (profiles - mean).T @ (profiles - mean)
    return _ScatterStats(
        len(profiles), mean, products.ravel(), profiles.min(0), profiles.max(0)
    )


def _merge_scatter_stats(partial_stats: Iterable[Sequence]) -> _ScatterStats:
    counts, means, products, lows, highs = map(np.array, zip(*partial_stats))
    mean = np.average(means, axis=0, weights=counts)
    between_scatter = ((means - mean).T * counts @ (means - mean)).ravel()
    return _ScatterStats(
        counts.sum(), mean, products.sum(0) + between_scatter, lows.min(0), highs.max(0)
    )


def _merge_scatter_rows(rows: pa.Table) -> _ScatterStats:
    return _merge_scatter_stats(
        zip(*(rows[name].to_numpy() for name in _ScatterStats._fields))
    )


def _summarise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    running_stats = {}
    for batch in batches:
        for measure in batch["measure"].unique().to_pylist():
            values = (
                batch["profile"].filter(pc.equal(batch["measure"], measure)).flatten()
            )
            batch_stats = _compute_scatter_stats(
                values.to_numpy().reshape(-1, HOURS_PER_DAY)
            )
            running_stats[measure] = (
                _merge_scatter_stats([running_stats[measure], batch_stats])
                if measure in running_stats
                else batch_stats
            )
    for measure, stats in running_stats.items():
        yield from stats.as_row(measure).to_batches()


def _merge_branch(rows: pa.Table) -> pa.Table:
    return _merge_scatter_rows(rows).as_row(rows["measure"][0].as_py())


def _compute_principal_components(n_components: int, rows: pa.Table) -> pa.Table:
    stats = _merge_scatter_rows(rows)
    n_components *= bool((stats.high - stats.low).max() > _TOLERANCE)
    variances, eigenvectors = np.linalg.eigh(
        stats.products.reshape(HOURS_PER_DAY, HOURS_PER_DAY)
    )
    variances = variances[::-1].clip(0)
    loadings = eigenvectors.T[::-1]
    signs = np.sign(
        np.take_along_axis(loadings, np.abs(loadings).argmax(1, keepdims=True), 1)
    )
    component, hour = np.divmod(
        np.arange(n_components * HOURS_PER_DAY, dtype="i4"), HOURS_PER_DAY
    )
    return pa.table(
        {
            "measure": pa.repeat(rows["measure"][0], len(hour)),
            "component": component + 1,
            "hour": hour,
            "n_profiles": np.full(len(hour), stats.n),
            "mean_value": stats.mean[hour],
            "loading": (signs * loadings)[component, hour],
            "variance_share": variances[component] / variances.sum(),
        }
    )
