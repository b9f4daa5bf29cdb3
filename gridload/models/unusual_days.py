"""Detect days with anomalous load for the zone, its weather and the day of the week.

Each zone gets its own robust regression, iteratively reweighted so that outliers do not bias the
baseline. Its coefficients are shrunk towards a model pooled over all zones, so the same method
scores a zone with three days and one with three hundred. Each zone's task receives one row per day.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    row_number,
    try_divide,
    weekday,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from gridload.functions.clock import (
    HOURS_PER_DAY,
    epoch_hour_to_date,
    hour_of_day,
    is_weekend,
)
from gridload.functions.numbers import clamp
from gridload.functions.tasks import make_task_function
from gridload.functions.weather import cooling_degrees, heating_degrees
from gridload.operators.selection import drop_missing
from gridload.operators.series import aggregate_by_clock_hour, with_system_means
from gridload.scratch import checkpoint

_PREDICTORS = ("heating", "cooling", "weekend")
_IRLS_ITERATIONS = 15
# For the intercept, each predictor and each weekday. The intercept is unpenalised, while a weekday
# effect needs several days of data to outweigh its penalty.
_RIDGE_PENALTIES = (0.0, 25.0, 25.0, 0.5, *[4.0] * 7)
# The pooled noise estimate has the same weight as this many days of a zone's own data.
_PRIOR_STRENGTH_DAYS = 3.0
# Ratio of the standard deviation to the median absolute deviation for a normal distribution.
_MAD_TO_STDDEV = 1.4826
# Residuals beyond this many standard deviations are downweighted.
_HUBER_THRESHOLD = 1.5
# Noise floor as a fraction of typical load, so tiny residuals in very stable zones are not flagged.
_MIN_NOISE = 0.005


class _PooledModel(NamedTuple):
    """Predictor coefficients and full-day noise, as fractions of a zone's typical load."""

    effects: np.ndarray
    noise: float


def unusual_load_days(readings: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return the ``expected_load`` and anomaly score for each zone and day with load data.

    ``score`` is the residual divided by the zone's noise, so it is comparable across zones.
    ``unusual`` flags absolute scores of at least ``threshold``, and ``departure_rank`` ranks a
    zone's days by absolute score. All three are populated for every day. Days with fewer hours get
    a larger noise estimate, and days with no temperature in any zone are imputed with the zone's
    average weather.
    """
    days = checkpoint(_daily_loads(readings))
    schema = (
        StructType([*days.schema]).add("expected_load", "double").add("noise", "double")
    )
    residual = col("mean_load") - col("expected_load")
    score = when(residual == 0, 0.0).otherwise(residual / col("noise"))
    score_window = Window.partitionBy("location").orderBy(
        F.abs(score).desc(), "load_date"
    )
    fit_zone = make_task_function(_fit_zone_model, _fit_pooled_model(days))
    anomaly_cols = {
        "unusual": F.abs(score) >= threshold,
        "departure_rank": row_number().over(score_window),
    }
    scored = days.groupBy("location").applyInArrow(fit_zone, schema)
    return scored.withColumns({"score": score, **anomaly_cols}).drop(
        *_PREDICTORS, "weekday", "noise"
    )


def _daily_loads(readings: DataFrame) -> DataFrame:
    """Aggregate to one row per zone and date, with each predictor centred on its zone mean."""
    hours = aggregate_by_clock_hour(
        readings, avg("energy").alias("energy"), avg("t_f").alias("t_f")
    )
    t_f = coalesce("t_f", "system_t_f")
    zone_window = Window.partitionBy("location")
    # Remove the zone's daily seasonality, or a day missing its night hours would be biased high.
    adjusted_load = col("energy") - col("usual_at_hour") + col("usual")
    is_complete = count("*") == HOURS_PER_DAY
    return (
        drop_missing(with_system_means(hours, ["t_f"]), ["energy"])
        .withColumn("hour", hour_of_day(col("clock_hour")))
        .withColumn("usual", avg("energy").over(zone_window))
        .withColumn(
            "usual_at_hour", avg("energy").over(Window.partitionBy("location", "hour"))
        )
        .groupBy("location", epoch_hour_to_date(col("clock_hour")).alias("load_date"))
        .agg(
            count("*").alias("n_hours"),
            avg(t_f).alias("mean_t_f"),
            when(is_complete, avg("energy"))
            .otherwise(avg(adjusted_load))
            .alias("mean_load"),
            avg(heating_degrees(t_f)).alias("heating"),
            avg(cooling_degrees(t_f)).alias("cooling"),
        )
        .withColumn("weekday", weekday("load_date"))
        .withColumn("weekend", is_weekend("load_date").cast("double"))
        .withColumns(
            {c: zeroifnull(col(c) - avg(c).over(zone_window)) for c in _PREDICTORS}
        )
    )


def _fit_pooled_model(days: DataFrame) -> _PooledModel:
    """Fit least squares over all zones' days, using a single aggregation of cross products."""
    zone_mean = avg("mean_load").over(Window.partitionBy("location"))
    relative_change = clamp(try_divide("mean_load", zone_mean) - 1, -1.0, 1.0)
    terms = (*_PREDICTORS, "change")
    products = (zeroifnull(avg(col(a) * col(b))) for a in terms for b in terms)
    means = (
        drop_missing(days.withColumn("change", relative_change), ["change"])
        .agg(*products)
        .first()
    )
    moments = np.nan_to_num(np.reshape(means, (len(terms), -1)), posinf=0.0, neginf=0.0)
    coefs = np.linalg.lstsq(moments[:-1, :-1], moments[:-1, -1])[0]
    return _PooledModel(
        coefs, max(moments[-1, -1] - coefs @ moments[:-1, -1], 0.0) ** 0.5
    )


def _fit_zone_model(pooled: _PooledModel, days: pa.Table) -> pa.Table:
    """Fit a ridge regression with Huber weights to the residuals of the pooled model."""
    days = days.sort_by("load_date")
    load = days["mean_load"].to_numpy()
    median_load = np.median(days["mean_load"])
    predictors = np.column_stack([days[name] for name in _PREDICTORS])
    design = np.column_stack(
        [np.ones(len(load)), predictors, np.eye(7)[days["weekday"].to_numpy()]]
    )
    baseline = median_load * (1 + predictors @ pooled.effects)
    sqrt_coverage = np.sqrt(days["n_hours"].to_numpy() / HOURS_PER_DAY)
    zone_weight = (len(load) - 1) / (len(load) - 1 + _PRIOR_STRENGTH_DAYS)
    huber_weights = np.ones(len(load))
    for _ in range(_IRLS_ITERATIONS):
        weighted = design.T * huber_weights * sqrt_coverage**2
        coefs = np.linalg.solve(
            weighted @ design + np.diag(_RIDGE_PENALTIES), weighted @ (load - baseline)
        )
        expected = baseline + design @ coefs
        abs_residuals = np.abs(load - expected) * sqrt_coverage
        noise_estimates = _MAD_TO_STDDEV * np.median(abs_residuals), pooled.noise * abs(
            median_load
        )
        noise = max(
            np.dot(noise_estimates, [zone_weight, 1 - zone_weight]),
            _MIN_NOISE * abs(load).mean(),
        )
        cutoff = _HUBER_THRESHOLD * noise
        huber_weights = np.divide(
            cutoff, abs_residuals, out=np.ones(len(load)), where=abs_residuals > cutoff
        )
    days = days.append_column("expected_load", pa.array(expected))
    return days.append_column("noise", pa.array(noise / sqrt_coverage))
