"""Extreme load estimation with a peaks-over-threshold model and a generalised Pareto tail.

The hours of one heat wave are not independent, so they are declustered into one event. The tail is
fitted to the events by L-moments (Hosking and Wallis, 1987), which need a sort but no iteration.
All windows run over a zone's hourly loads, so partition size is bounded by the number of hours.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    explode,
    expm1,
    hypot,
    lag,
    lit,
    ln,
    log1p,
    row_number,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from gridload.functions.clock import hour_start
from gridload.functions.numbers import int_div
from gridload.operators.series import hourly_loads

RETURN_YEARS = (1, 2, 5, 10)

_HOURS_PER_YEAR = 8760
_MIN_EVENTS = 5
# Absolute tolerance for treating loads as equal.
_LOAD_TOLERANCE = 1e-6
# A tail whose shape parameter is within this tolerance of 0 is treated as exponential.
_ZERO_SHAPE_TOLERANCE = 1e-8


def peak_events(
    readings: DataFrame, top_percent: int = 5, gap_hours: int = 24
) -> DataFrame:
    """Return each zone's high-load events with the ``excess`` of their peak over ``threshold``.

    The threshold is the load at ``top_percent`` on the duration curve of the zone's ``n_hours``.
    Hours above it that start at most ``gap_hours`` apart belong to the same ``event``.
    """
    events = peak_events_with_timing(readings, top_percent, gap_hours)
    return events.select("location", "n_hours", "threshold", "event", "excess")


def peak_events_with_timing(
    readings: DataFrame, top_percent: int = 5, gap_hours: int = 24
) -> DataFrame:
    """Return ``peak_events`` plus ``first_hour``, ``last_hour``, ``n_high_hours`` and ``peak``."""
    zone_window = Window.partitionBy("location")
    energy = col("energy")
    hour = col("clock_hour")
    time_window = zone_window.orderBy(hour)
    is_threshold_row = col("position") == int_div(
        (col("n_hours") - 1) * top_percent, 100
    )
    return (
        hourly_loads(readings)
        .withColumn(
            "position", row_number().over(zone_window.orderBy(energy.desc())) - 1
        )
        .withColumn("n_hours", F.count("*").over(zone_window))
        .withColumn(
            "threshold", F.max(when(is_threshold_row, energy)).over(zone_window)
        )
        .filter(energy - col("threshold") > _LOAD_TOLERANCE)
        .withColumn("is_apart", hour - lag(hour).over(time_window) > gap_hours)
        .withColumn("event", count_if("is_apart").over(time_window))
        .groupBy("location", "n_hours", "threshold", "event")
        .agg(
            (F.max(energy) - col("threshold")).alias("excess"),
            hour_start(F.min(hour)).alias("first_hour"),
            hour_start(F.max(hour)).alias("last_hour"),
            F.count("*").alias("n_high_hours"),
            F.max(energy).alias("peak"),
        )
    )


def fit_tails(events: DataFrame) -> DataFrame:
    """Fit ``tail_shape`` and ``tail_scale`` per zone with five or more ``peak_events``.

    Zones whose excesses are all equal are excluded. The L-scale (half the mean pairwise difference
    between excesses) is computed from sorted cumulative sums, which avoids a self-join.
    """
    zone_fits = _with_tail_fits(events).filter(
        col("tail").isNotNull() & (col("rank") == 1)
    )
    return zone_fits.select("location", "n_hours", "threshold", "n_events", "tail.*")


def return_levels(tails: DataFrame, years: Sequence[int] = RETURN_YEARS) -> DataFrame:
    """Compute the load exceeded on average once per ``return_years`` for each ``fit_tails`` row."""
    return _explode_return_periods(tails, years).select(
        *(
            "location",
            "return_years",
            "threshold",
            "n_events",
            "tail_shape",
            "tail_scale",
        ),
        _return_level(struct("tail_shape", "tail_scale")).alias("return_level"),
    )


def return_level_errors(
    events: DataFrame, years: Sequence[int] = RETURN_YEARS
) -> DataFrame:
    """Compute ``return_levels`` and their ``standard_error`` from ``peak_events``.

    The error has two independent components. ``tail_error`` is the jackknife estimate (Quenouille,
    1956) from leave-one-out tail fits; it is null if removing an event leaves all other excesses
    equal. ``rate_error`` models the number of events as a Poisson count. The threshold is treated
    as known.
    """
    n, tail = col("n_events"), col("tail")
    log_rate_derivative = tail.tail_scale * exp(
        tail.tail_shape * _log_expected_events()
    )
    fitted_events = _with_tail_fits(events).filter(tail.isNotNull())
    refits = _explode_return_periods(fitted_events, sorted(set(years))).withColumns(
        {
            "level": _return_level(tail),
            "refit": _return_level(col("tail_of_others")),
            "slope": log_rate_derivative,
        }
    )
    jackknife_error = when(F.count("refit") == n, sqrt(n - 1) * stddev_pop("refit"))
    errors = refits.groupBy("location", "return_years", "n_events").agg(
        F.max("level").alias("return_level"),
        jackknife_error.alias("tail_error"),
        (F.max("slope") / sqrt(n)).alias("rate_error"),
    )
    return errors.withColumn("standard_error", hypot("tail_error", "rate_error"))


def event_rarity(events: DataFrame) -> DataFrame:
    """Estimate the annual exceedance rate of each event from ``peak_events_with_timing``.

    ``events_per_year`` is 0 for a peak beyond the upper limit of a bounded tail, and null for a
    zone with no fitted tail.
    """
    shape = col("tail.tail_shape")
    scaled_excess = try_divide("excess", "tail.tail_scale")
    exceedance_prob = (
        when(F.abs(shape) < _ZERO_SHAPE_TOLERANCE, exp(-scaled_excess))
        .when(shape * scaled_excess <= -1, 0.0)
        .otherwise(exp(try_divide(-log1p(shape * scaled_excess), shape)))
    )
    annual_rate = exceedance_prob * _HOURS_PER_YEAR * col("n_events") / col("n_hours")
    return _with_tail_fits(events).select(
        *("location", "first_hour", "last_hour", "n_high_hours", "peak", "excess"),
        annual_rate.alias("events_per_year"),
    )


def _with_tail_fits(events: DataFrame) -> DataFrame:
    """Add each event's ``rank``, its zone's ``tail`` fit and the leave-one-out ``tail_of_others``.

    Both fits are null in a zone with too few events; each is null if its excesses are all equal.
    """
    zone_window = Window.partitionBy("location")
    excess = col("excess")
    n = col("n_events")
    cumulative_window = zone_window.orderBy(excess, "event").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_excess = col("total")
    event_distance = col("own_distances")
    total_distance = col("all_distances")

    def fit_tail(count: Column, excess_sum: Column, distance_sum: Column) -> Column:
        mean = try_divide(excess_sum, count)
        l_scale = try_divide(distance_sum, count * (count - 1))
        shape = 2 - try_divide(mean, l_scale)
        tail_params = struct(
            shape.alias("tail_shape"), ((1 - shape) * mean).alias("tail_scale")
        )
        return when((n >= _MIN_EVENTS) & (l_scale > _LOAD_TOLERANCE), tail_params)

    window_cols = {
        "n_events": F.count("*").over(zone_window),
        "total": F.sum(excess).over(zone_window),
        "rank": row_number().over(cumulative_window),
        "through": F.sum(excess).over(cumulative_window),
    }
    distance_to_others = (
        (2 * col("rank") - n) * excess + total_excess - 2 * col("through")
    )
    return (
        events.withColumns(window_cols)
        .withColumn("own_distances", distance_to_others)
        .withColumn("all_distances", F.sum(event_distance).over(zone_window) / 2)
        .withColumn("tail", fit_tail(n, total_excess, total_distance))
        .withColumn(
            "tail_of_others",
            fit_tail(n - 1, total_excess - excess, total_distance - event_distance),
        )
    )


def _explode_return_periods(df: DataFrame, years: Sequence[int]) -> DataFrame:
    if not years or min(years) < 1:
        raise ValueError("give at least one return period, each of a year or more")
    return df.withColumn("return_years", explode(lit(list(years))))


def _log_expected_events() -> Column:
    """Return the natural log of the zone's expected event count over ``return_years``."""
    hours = col("return_years").cast("double") * _HOURS_PER_YEAR
    return ln(hours * col("n_events") / col("n_hours"))


def _return_level(tail: Column) -> Column:
    shape = tail.tail_shape
    log_events = _log_expected_events()
    pareto_growth = try_divide(expm1(shape * log_events), shape)
    growth = when(F.abs(shape) < _ZERO_SHAPE_TOLERANCE, log_events).otherwise(
        pareto_growth
    )
    return col("threshold") + tail.tail_scale * growth
