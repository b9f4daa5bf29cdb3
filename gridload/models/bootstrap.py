"""Confidence intervals for each zone's temperature slope, using a block bootstrap over days.

Readings within a day are correlated, so resampling them individually would give far too narrow an
interval. The fit needs only daily moments, so each zone's task receives one row per day.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridload.functions.tasks import make_task_function
from gridload.operators.regression import pair_moments
from gridload.operators.selection import drop_missing

_SCHEMA = (
    "location string, n_days long, slope double, slope_low double, slope_high double"
)


def slope_confidence(
    readings: DataFrame, level: float = 0.95, min_days: int = 10, resamples: int = 1000
) -> DataFrame:
    """Return the slope and its bootstrap percentile interval for each non-null zone.

    Zones with temperature-load pairs on fewer than ``min_days`` days are excluded.
    """
    days = pair_moments(drop_missing(readings, ["location", "day"]), "location", "day")
    compute_interval = make_task_function(_bootstrap_zone_interval, level, resamples)
    return (
        days.withColumn("n_days", F.count("*").over(Window.partitionBy("location")))
        .filter(col("n_days") >= min_days)
        .select("location", "day", "moments.*")
        .groupBy("location")
        .applyInArrow(compute_interval, _SCHEMA)
    )


def _bootstrap_zone_interval(level: float, resamples: int, days: pa.Table) -> pa.Table:
    days, n_days = days.sort_by("day"), days.num_rows
    location = days["location"][0].as_py()
    # Seed from the zone name so that reruns and task retries sample the same days.
    rng = np.random.default_rng(zlib.crc32(location.encode()))
    sample_indices = np.vstack(
        [np.arange(n_days), rng.integers(n_days, size=(resamples, n_days))]
    )
    slopes = _compute_resampled_slopes(days, sample_indices)
    low, high = np.quantile(
        slopes[1:], [(1 - level) / 2, (1 + level) / 2], method="nearest"
    )
    row = {"location": location, "n_days": n_days, "slope": slopes[0]}
    return pa.Table.from_pylist([{**row, "slope_low": low, "slope_high": high}])


def _compute_resampled_slopes(days: pa.Table, sample_indices: np.ndarray) -> np.ndarray:
    """Compute the least-squares slope over the days selected by each row of ``sample_indices``."""
    moments = {name: days[name].to_numpy() for name in days.column_names[2:]}
    n = moments["n"]
    dx = moments["x_mean"] - np.median(moments["x_mean"])
    dy = moments["y_mean"] - np.median(moments["y_mean"])
    terms = np.column_stack(
        [n, n * dx, n * dy, moments["sxx"] + n * dx * dx, moments["sxy"] + n * dx * dy]
    )
    flat_indices = (
        sample_indices
        + np.arange(0, sample_indices.size, sample_indices.shape[1])[:, None]
    )
    sample_counts = np.bincount(
        flat_indices.ravel(), minlength=sample_indices.size
    ).reshape(sample_indices.shape)
    count, sx, sy, sxx, sxy = (sample_counts @ terms).T
    centred_sxx = sxx - sx * sx / count
    x_varies = (
        moments["x_min"][sample_indices].min(axis=1)
        < moments["x_max"][sample_indices].max(axis=1)
    ) & (centred_sxx > 0)
    return np.divide(
        sxy - sx * sy / count,
        centred_sxx,
        out=np.zeros(len(sample_indices)),
        where=x_varies,
    )
