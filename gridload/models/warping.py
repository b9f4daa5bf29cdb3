"""Measure time shifts between zones' daily load profiles with banded dynamic time warping (DTW).

Each day is compared only with the main zone's day of the same date. A task vectorises over
thousands of these pairs while iterating over the cells of the band (Sakoe and Chiba, 1978). The
search for a day's most similar earlier day prunes candidates with a lower bound (Keogh, 2002).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    explode,
    floor,
    unix_date,
)

from gridload.functions.clock import HOURS_PER_DAY
from gridload.functions.tasks import make_task_function
from gridload.operators.joins import attach
from gridload.operators.series import complete_days, hourly_loads
from gridload.schema import MAIN_ZONE

_SHIFT_SCHEMA = """location string, load_date date,
    distance double, unshifted_distance double, shift_hours double"""
_ANALOGUE_SCHEMA = """location string, load_date date,
    analogue_date date, distance double, shift_hours double"""
_DAYS_AT_ONCE, _CANDIDATES_AT_ONCE = 512, 16
# A day whose load range is no larger than this is treated as constant and cannot be scaled.
_LOAD_TOLERANCE = 1e-6


def daily_time_shift(
    readings: DataFrame, main_zone: str = MAIN_ZONE, band: int = 3
) -> DataFrame:
    """Compare each zone's complete days with the main zone's, both min-max scaled to [0, 1].

    ``distance`` is the DTW distance, matching hours up to ``band`` apart; ``unshifted_distance``
    is the Euclidean distance. ``shift_hours`` is the mean lag of the optimal warping path, positive
    if the zone lags the main zone. Ties are broken in favour of diagonal steps.
    """
    if band < 0:
        raise ValueError("the band cannot be negative")
    is_main = col("location") == main_zone
    main_days = _non_constant_days(readings.filter(is_main)).select(
        "load_date", col("profile").alias("main")
    )
    pairs = attach(
        _non_constant_days(readings.filter(~is_main)), main_days, ["load_date"]
    )
    return pairs.mapInArrow(make_task_function(_compare_days, band), _SHIFT_SCHEMA)


def analogue_days(
    readings: DataFrame, lookback_days: int = 365, band: int = 3
) -> DataFrame:
    """For each zone's complete days, find its most similar day in the prior ``lookback_days``.

    Days are scaled and compared as in ``daily_time_shift``, and the search is exact. Ties resolve
    to the latest ``analogue_date``; days without a candidate are dropped. A task holds at most two
    lookback periods for one zone, at one row per day.
    """
    if band < 0 or lookback_days < 1:
        raise ValueError("the band cannot be negative, and the lookback needs a day")
    chunk_id = floor(unix_date("load_date") / lookback_days)
    return (
        _non_constant_days(readings)
        .withColumn("stretch", explode(array(chunk_id, chunk_id + 1)))
        .withColumn("asks", col("stretch") == chunk_id)
        .groupBy("location", "stretch")
        .applyInArrow(
            make_task_function(_find_analogues_in_chunk, lookback_days, band),
            _ANALOGUE_SCHEMA,
        )
    )


def compute_dtw(
    queries: np.ndarray, references: np.ndarray, band: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cost and mean lag of the optimal warping path for each pair of columns."""
    length, n_pairs = queries.shape
    # For each cell of the previous row: the cost, total lag and length of the best path to it.
    prev_row = {-1: np.zeros((3, n_pairs))}
    for i in range(length):
        row = {}
        for j in range(max(i - band, 0), min(i + band + 1, length)):
            predecessors = prev_row.get(j - 1), prev_row.get(j), row.get(j - 1)
            best, *alternatives = (path for path in predecessors if path is not None)
            for alternative in alternatives:
                best = np.where(alternative[0] < best[0], alternative, best)
            row[j] = best + [[0], [i - j], [1]]
            row[j][0] += (queries[i] - references[j]) ** 2
        prev_row = row
    cost, total_lag, path_length = prev_row[length - 1]
    return cost, total_lag / path_length


def compute_dtw_lower_bounds(
    queries: np.ndarray, candidates: np.ndarray, band: int
) -> np.ndarray:
    """Return a lower bound on the ``compute_dtw`` cost of each query and candidate column pair.

    Every candidate point is matched within the band, so it costs at least its squared distance from
    the query's envelope there. The first points are always matched together, as are the last.
    """
    bounds = np.zeros((queries.shape[1], candidates.shape[1]))
    for row, values in enumerate(candidates):
        radius = band if 0 < row < len(candidates) - 1 else 0
        window = queries[max(row - radius, 0) : row + radius + 1, :, None]
        bounds += (values - values.clip(window.min(axis=0), window.max(axis=0))) ** 2
    return bounds


def compute_pruned_dtw_costs(
    queries: np.ndarray, candidates: np.ndarray, allowed: np.ndarray, band: int
) -> np.ndarray:
    """Return pairwise ``compute_dtw`` costs, with infinity where pruned or not ``allowed``.

    Candidates are evaluated in order of lower bound, until it exceeds the query's best cost so far.
    """
    bounds = np.where(
        allowed, compute_dtw_lower_bounds(queries, candidates, band), np.inf
    )
    bounds = np.maximum(bounds, compute_dtw_lower_bounds(candidates, queries, band).T)
    order = np.argsort(bounds, axis=1)
    costs = np.full(bounds.shape, np.inf)
    for start in range(0, candidates.shape[1], _CANDIDATES_AT_ONCE):
        batch_idx = order[:, start : start + _CANDIDATES_AT_ONCE]
        batch_bounds = np.take_along_axis(bounds, batch_idx, axis=1)
        rows, offsets = np.nonzero(
            np.isfinite(batch_bounds)
            & (batch_bounds <= costs.min(axis=1, keepdims=True))
        )
        if not len(rows):
            break
        columns = batch_idx[rows, offsets]
        costs[rows, columns] = compute_dtw(
            queries[:, rows], candidates[:, columns], band
        )[0]
    return costs


def _non_constant_days(readings: DataFrame) -> DataFrame:
    days = complete_days(hourly_loads(readings), "energy")
    return days.filter(array_max("profile") - array_min("profile") > _LOAD_TOLERANCE)


def _find_analogues_in_chunk(lookback_days: int, band: int, days: pa.Table) -> pa.Table:
    days = days.sort_by([("load_date", "descending")])
    epoch_days = days["load_date"].cast(pa.int32()).to_numpy()
    shapes = _min_max_scale(days["profile"].combine_chunks())
    has_candidate = np.append(-np.diff(epoch_days) <= lookback_days, False)
    query_idx = np.flatnonzero(days["asks"].to_numpy() & has_candidate)
    nearest_idx = np.empty_like(query_idx)
    for start in range(0, len(query_idx), _DAYS_AT_ONCE):
        batch_idx = query_idx[start : start + _DAYS_AT_ONCE]
        age = epoch_days[batch_idx, None] - epoch_days
        costs = compute_pruned_dtw_costs(
            shapes[:, batch_idx], shapes, (age > 0) & (age <= lookback_days), band
        )
        nearest_idx[start : start + _DAYS_AT_ONCE] = costs.argmin(axis=1)
    cost, shift = compute_dtw(shapes[:, query_idx], shapes[:, nearest_idx], band)
    return pa.table(
        {
            "location": days["location"].take(query_idx),
            "load_date": days["load_date"].take(query_idx),
            "analogue_date": days["load_date"].take(nearest_idx),
            "distance": np.sqrt(cost),
            "shift_hours": shift,
        }
    )


def _compare_days(
    band: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        zone_shapes = _min_max_scale(batch["profile"])
        main_shapes = _min_max_scale(batch["main"])
        cost, shift = compute_dtw(zone_shapes, main_shapes, band)
        yield pa.record_batch(
            {
                "location": batch["location"],
                "load_date": batch["load_date"],
                "distance": np.sqrt(cost),
                "unshifted_distance": np.linalg.norm(zone_shapes - main_shapes, axis=0),
                "shift_hours": shift,
            }
        )


def _min_max_scale(profiles: pa.ListArray) -> np.ndarray:
    """Return a matrix with one column per day, each scaled to [0, 1]."""
    loads = profiles.flatten().to_numpy().reshape(-1, HOURS_PER_DAY).T.copy()
    return (loads - loads.min(axis=0)) / np.ptp(loads, axis=0)
