"""Hourly load time series per non-null zone: gap detection, interpolation and simplification.

Readings are first aggregated to one load per zone and hour. The rows per zone in any window or task
are then bounded by the calendar length, regardless of how often the zone reports.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    lead,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from gridload.functions.clock import (
    HOURS_PER_DAY,
    epoch_hour_to_date,
    epoch_hour,
    hour_start,
)
from gridload.functions.tasks import make_task_function
from gridload.operators.arrays import repeat_rows
from gridload.operators.joins import attach
from gridload.operators.selection import drop_missing
from gridload.schema import READING_KEY
from gridload.scratch import checkpoint

_HOURS_PER_CHUNK = 4096
# Hours packed into one row. Must divide _HOURS_PER_CHUNK so that no array spans two chunks.
_HOURS_PER_ARRAY = 32


def aggregate_by_clock_hour(
    readings: DataFrame, *aggregates: Column, span: int = 1
) -> DataFrame:
    """Aggregate by zone and ``clock_hour``, the epoch hour of the timestamp.

    ``span`` groups that many consecutive hours into one row, keyed by the first hour.
    """
    hour = epoch_hour(col("datetime_hourly"))
    first_hour = (hour if span == 1 else hour - pmod(hour, lit(span))).alias(
        "clock_hour"
    )
    return (
        drop_missing(readings, READING_KEY)
        .groupBy("location", first_hour)
        .agg(*aggregates)
    )


def hourly_loads(readings: DataFrame) -> DataFrame:
    """Return the mean ``energy`` for each zone and clock hour with a non-null load."""
    return aggregate_by_clock_hour(
        drop_missing(readings, ["energy"]), avg("energy").alias("energy")
    )


def complete_days(hourly: DataFrame, value_column: str, *extra_keys: str) -> DataFrame:
    """Return a ``profile`` array for each zone and ``load_date`` with a value for every hour.

    ``value_column`` holds either a single hour's value or a full day's array with nulls for missing
    hours. Array input needs no shuffle.
    """
    day_key = [
        *extra_keys,
        "location",
        epoch_hour_to_date(col("clock_hour")).alias("load_date"),
    ]
    non_null = drop_missing(hourly, [value_column])
    if isinstance(hourly.schema[value_column].dataType, ArrayType):
        days = non_null.select(*day_key, array_compact(value_column).alias("profile"))
    else:
        profile = sort_array(collect_list(struct("clock_hour", value_column)))[
            value_column
        ]
        days = non_null.groupBy(*day_key).agg(profile.alias("profile"))
    return days.filter(size("profile") == HOURS_PER_DAY)


def with_system_means(hourly: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``system_<column>``, the hourly mean over all zones.

    Expects the output of ``aggregate_by_clock_hour``.
    """
    hourly = checkpoint(hourly)
    means = [avg(name).alias(f"system_{name}") for name in columns]
    return attach(hourly, hourly.groupBy("clock_hour").agg(*means), ["clock_hour"])


def _with_next_load(readings: DataFrame) -> DataFrame:
    window = Window.partitionBy("location").orderBy("clock_hour")
    n_missing = lead("clock_hour").over(window) - col("clock_hour") - 1
    return hourly_loads(readings).withColumns(
        {
            "n_missing": coalesce(n_missing, lit(0)),
            "next_energy": lead("energy").over(window),
        }
    )


def find_load_gaps(readings: DataFrame) -> DataFrame:
    """Return each run of consecutive missing hours between two hours that have a load."""
    hour = col("clock_hour")
    n_missing = col("n_missing")
    return (
        _with_next_load(readings)
        .filter(n_missing > 0)
        .select(
            "location",
            hour_start(hour + 1).alias("gap_start"),
            hour_start(hour + n_missing).alias("gap_end"),
            n_missing.alias("n_hours"),
        )
    )


def fill_load_series(readings: DataFrame) -> DataFrame:
    """Return a continuous hourly series per zone, filling gaps by linear interpolation.

    ``gap_hours`` is 0 for a measured hour and the gap length for an interpolated one. Very long
    gaps (one outlier timestamp can create a gap of centuries) are distributed across many tasks.
    """
    step = col("step")
    n_missing = col("n_missing")
    energy = col("energy")
    interpolated = energy + (col("next_energy") - energy) * (step / (n_missing + 1))
    return repeat_rows(
        _with_next_load(readings), n_missing + 1, "step", spread=True
    ).select(
        "location",
        hour_start(col("clock_hour") + step).alias("hour_start"),
        when(step == 0, energy).otherwise(interpolated).alias("energy"),
        when(step == 0, 0).otherwise(n_missing).alias("gap_hours"),
    )


def simplify_load_series(readings: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Downsample each zone's hourly loads to the points needed to plot the series.

    Linear interpolation between the retained points has an error of at most ``tolerance`` times the
    zone's maximum absolute load. Each chunk of a few months is simplified independently.
    """
    max_abs_load = greatest(array_max("loads"), -array_min("loads"))
    allowed_error = F.max(max_abs_load).over(Window.partitionBy("location")) * tolerance
    chunk_id = floor(col("first_hour") / _HOURS_PER_CHUNK)
    simplified = (
        _pack_hourly_loads(readings)
        .withColumns({"allowed": allowed_error, "stretch": chunk_id})
        .groupBy("location", "stretch")
        .applyInArrow(
            make_task_function(_simplify_chunk),
            "location string, clock_hour long, energy double",
        )
    )
    return simplified.select(
        "location", hour_start(col("clock_hour")).alias("hour_start"), "energy"
    )


def _pack_hourly_loads(readings: DataFrame) -> DataFrame:
    """Pack hourly mean loads into ``loads`` arrays starting at ``first_hour``, with nulls for gaps.

    With one row per hour, the zone name and per-row overhead take far more space than the load.
    """
    hour = epoch_hour(col("datetime_hourly"))
    position = col("place")
    means = [avg(when(position == i, col("energy"))) for i in range(_HOURS_PER_ARRAY)]
    return (
        drop_missing(readings, [*READING_KEY, "energy"])
        .withColumn("place", pmod(hour, lit(_HOURS_PER_ARRAY)))
        .groupBy("location", (hour - position).alias("first_hour"))
        .agg(array(*means).alias("loads"))
    )


def _simplify_chunk(stretch: pa.Table) -> pa.Table:
    """Apply Douglas-Peucker on vertical distance, splitting all segments over tolerance per pass."""
    stretch = stretch.sort_by("first_hour")
    flat_loads = stretch["loads"].combine_chunks().flatten()
    hours = np.add.outer(
        stretch["first_hour"].to_numpy(), np.arange(_HOURS_PER_ARRAY)
    ).ravel()
    hours = hours[np.asarray(flat_loads.is_valid())]
    loads = flat_loads.drop_null().to_numpy()
    allowed_error = stretch["allowed"][0].as_py()
    keep = np.zeros(len(hours), dtype=bool)
    keep[[0, -1]] = True
    while True:
        vertices = np.flatnonzero(keep)
        error = np.where(
            keep,
            0.0,
            np.abs(loads - np.interp(hours, hours[vertices], loads[vertices])),
        )
        segment = np.cumsum(keep) - 1
        segment_max_error = np.maximum.reduceat(error, vertices)[segment]
        split_indices = np.flatnonzero(
            (error > allowed_error) & (error == segment_max_error)
        )
        if not len(split_indices):
            zone = pa.repeat(stretch["location"][0], len(vertices))
            return pa.table(
                {"location": zone, "clock_hour": hours[keep], "energy": loads[keep]}
            )
        keep[split_indices[np.unique(segment[split_indices], return_index=True)[1]]] = (
            True
        )
