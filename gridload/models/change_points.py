"""Change point detection for each zone's demand regression, using exact penalised segmentation.

Spark aggregates the pairs to one set of moments per zone and day, so a task's input is bounded by
the number of days. The minimum-cost segmentation is then found by dynamic programming
(Jackson et al., 2005), fitting each segment from its pooled daily moments.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, struct, try_divide

from gridload.functions.moments import Moments
from gridload.functions.numbers import clamp
from gridload.functions.tasks import make_task_function
from gridload.operators.regression import pair_moments
from gridload.operators.selection import drop_missing

_SEGMENT_SCHEMA = """location string, first_day date, last_day date,
    n_pairs long, intercept double, slope double, sse double"""
# Prevents rounding errors from splitting a zone that a single line fits perfectly.
_MIN_PENALTY = 1e-6
# Segmentations whose costs are within this relative tolerance are tied.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SegmentationConfig:
    """Settings for penalised segmentation.

    ``min_days`` is the minimum number of days with pairs in a segment. ``penalty`` is the cost per
    segment, as a fraction of the zone's unsegmented squared error.
    """

    min_days: int = 14
    penalty: float = 0.02

    def __post_init__(self) -> None:
        if self.min_days < 1 or self.penalty < 0:
            raise ValueError(
                "a segment needs a day, and its penalty cannot be negative"
            )


def demand_change_points(
    readings: DataFrame, rules: SegmentationConfig = SegmentationConfig()
) -> DataFrame:
    """Return each non-null zone's date segments with their least-squares fit and squared error.

    The segmentation minimises the sum of errors and penalties, breaking ties by earliest segment
    end. A zone with too few days to split yields one segment; a zone without pairs yields none.
    """
    zone_groups = _daily_moments(readings).groupBy("location")
    return zone_groups.applyInArrow(
        make_task_function(_segment_zone, rules), _SEGMENT_SCHEMA
    )


def demand_changes(
    readings: DataFrame, rules: SegmentationConfig = SegmentationConfig()
) -> DataFrame:
    """Return one row per ``change_day``, the start of each segment after a zone's first.

    Segments are those of ``demand_change_points``. The change in mean load is decomposed into
    ``weather_shift``, which the previous fit predicts from the new temperatures, and the remaining
    ``demand_shift``. ``extrapolated`` flags a new mean temperature outside the previous segment's
    range. ``error_removed`` is the relative reduction in squared error from fitting the two
    segments separately instead of with a single line.
    """
    daily_moments = _daily_moments(readings)
    labelled_days = daily_moments.groupBy("location").applyInArrow(
        make_task_function(_label_days, rules),
        daily_moments.withColumn("change_day", col("day")).schema,
    )
    segments = labelled_days.groupBy("location", "change_day").agg(
        Moments(struct(*daily_moments.columns[2:])).pooled().alias("after")
    )
    time_window = Window.partitionBy("location").orderBy("change_day")
    before = Moments("before")
    after = Moments("after")
    combined = Moments("both")
    changes = segments.withColumns(
        {
            "before": lag("after").over(time_window),
            "both": after.pooled(time_window.rowsBetween(-1, 0)),
        }
    )
    # Clamp because rounding can push the mean of a constant series outside its min/max range.
    new_mean = clamp(after.x_mean, after.x_min, after.x_max)
    weather_shift = before.slope * (new_mean - before.x_mean)
    split_sse = before.least_squared_error + after.least_squared_error
    return changes.filter(col("before").isNotNull()).select(
        "location",
        "change_day",
        before.slope.alias("slope_before"),
        after.slope.alias("slope_after"),
        weather_shift.alias("weather_shift"),
        (after.y_mean - before.y_mean - weather_shift).alias("demand_shift"),
        (~new_mean.between(before.x_min, before.x_max)).alias("extrapolated"),
        (1 - try_divide(split_sse, combined.least_squared_error)).alias(
            "error_removed"
        ),
    )


def _daily_moments(readings: DataFrame) -> DataFrame:
    daily_moments = pair_moments(
        drop_missing(readings, ["location", "day"]), "location", "day"
    )
    return daily_moments.select("location", "day", "moments.*")


def _label_days(rules: SegmentationConfig, zone: pa.Table) -> pa.Table:
    """Add a ``change_day`` column holding the first day of each row's segment."""
    segment_starts = _segment_zone(rules, zone)["first_day"]
    segment_indices = (
        np.searchsorted(segment_starts.to_numpy(), zone["day"].to_numpy(), "right") - 1
    )
    return zone.append_column("change_day", segment_starts.take(segment_indices))


class _SegmentFits(NamedTuple):
    """Least-squares fits of candidate segments, indexed by first day and last day."""

    n_pairs: np.ndarray
    intercept: np.ndarray
    slope: np.ndarray
    sse: np.ndarray


def _segment_zone(rules: SegmentationConfig, zone: pa.Table) -> pa.Table:
    zone = zone.sort_by("day")
    moments = {name: zone[name].to_numpy() for name in zone.column_names[2:]}
    min_days = min(rules.min_days, len(zone))
    penalty = _MIN_PENALTY + rules.penalty * _fit_segments_from(moments, 0).sse[0, -1]
    suffix_costs = _compute_min_suffix_costs(moments, min_days, penalty)
    start = 0
    tolerance = suffix_costs[0] * _TIE_TOLERANCE
    segments = []
    while start < len(zone):
        fits = _fit_segments_from(moments, start)
        excess_costs = (
            fits.sse[0] + penalty + suffix_costs[start + 1 :] - suffix_costs[start]
        )[min_days - 1 :]
        # If the errors overflow a double, no comparison holds and the remaining days stay unsplit.
        best_index = np.append(
            np.flatnonzero(excess_costs <= tolerance), len(excess_costs) - 1
        )[0]
        n_days = int(min_days + best_index)
        bounds = {
            "first_day": zone["day"][start],
            "last_day": zone["day"][start + n_days - 1],
        }
        fit = {name: values[0, n_days - 1] for name, values in fits._asdict().items()}
        segments.append({"location": zone["location"][0], **bounds, **fit})
        start = start + n_days
        tolerance = tolerance - excess_costs[best_index]
    return pa.Table.from_pylist(segments)


def _compute_min_suffix_costs(
    moments: dict[str, np.ndarray], min_days: int, penalty: float
) -> np.ndarray:
    """Compute the minimum segmentation cost from each day on, or infinity if too few days remain.

    Start days less than ``min_days`` apart are independent, so they are computed in one batch.
    """
    n_days = len(moments["n"])
    suffix_costs = np.append(np.full(n_days, np.inf), 0.0)
    for stop in range(n_days - min_days + 1, 0, -min_days):
        start = max(stop - min_days, 0)
        costs = (
            _fit_segments_from(moments, start, stop - start).sse
            + penalty
            + suffix_costs[start + 1 :]
        )
        is_long_enough = np.triu(np.ones(costs.shape, bool), min_days - 1)
        suffix_costs[start:stop] = costs.min(
            axis=1, where=is_long_enough, initial=np.inf
        )
    return suffix_costs


def _fit_segments_from(
    moments: dict[str, np.ndarray], start: int, n_starts: int = 1
) -> _SegmentFits:
    """Fit every segment that begins on one of ``n_starts`` consecutive days from ``start``.

    Both result axes are indexed relative to ``start``. Sums are centred on each segment's first
    day for numerical stability.
    """
    suffix = {name: values[start:] for name, values in moments.items()}
    segment_mask = np.triu(np.ones((n_starts, len(suffix["n"])), bool))

    def masked_cumsum(terms: np.ndarray) -> np.ndarray:
        return np.where(segment_mask, terms, 0).cumsum(axis=1)

    x_first = suffix["x_mean"][:n_starts, None]
    y_first = suffix["y_mean"][:n_starts, None]
    dx = suffix["x_mean"] - x_first
    dy = suffix["y_mean"] - y_first
    weights = suffix["n"]
    n = masked_cumsum(weights)
    x_shift, y_shift = (
        masked_cumsum(weights * offsets) / np.maximum(n, 1) for offsets in (dx, dy)
    )
    sxx = masked_cumsum(suffix["sxx"] + weights * dx * dx) - n * x_shift * x_shift
    sxy = masked_cumsum(suffix["sxy"] + weights * dx * dy) - n * x_shift * y_shift
    syy = masked_cumsum(suffix["syy"] + weights * dy * dy) - n * y_shift * y_shift
    x_reference = suffix["x_min"][:n_starts, None]
    x_varies = (
        masked_cumsum(
            (suffix["x_min"] != x_reference) | (suffix["x_max"] != x_reference)
        )
        > 0
    )
    slope = np.divide(sxy, sxx, out=np.zeros_like(sxy), where=x_varies & (sxx > 0))
    intercept = y_first + y_shift - slope * (x_first + x_shift)
    return _SegmentFits(n, intercept, slope, np.maximum(syy - slope * sxy, 0))
