"""Day-ahead hourly load forecasting.

The baseline is the load 24 hours earlier, corrected for changes in weather and weekend status
relative to that and other lagged days. Corrections are scaled by the zone's recent load, so zones
of any size can be pooled. Each zone has its own weights, regularised towards shared weights fitted
on all zones. The shared weights are also the fallback for zones not seen in training.
"""

from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    first,
    greatest,
    isnull,
    lit,
    posexplode,
    struct,
    try_divide,
    zeroifnull,
)

from gridload.functions.clock import (
    encode_cyclical_hour,
    epoch_hour_to_date,
    hour_start,
    is_weekend,
    start_of_day,
)
from gridload.functions.numbers import clamp, finite_or_null
from gridload.functions.tasks import make_task_function
from gridload.functions.weather import cooling_degrees, heating_degrees
from gridload.operators.joins import attach, attach_scalars
from gridload.operators.selection import drop_missing
from gridload.operators.series import aggregate_by_clock_hour
from gridload.schema import ZONE_KEY
from gridload.scratch import checkpoint

# Lags, in hours, of the loads available to a forecast.
_DAY, _TWO_DAYS, _WEEK = _LAGS = (24, 48, 168)
_PASSTHROUGH_COLUMNS = ("location", "clock_hour", "actual", "baseline", "scale")
# The shared weights act as a prior equivalent to this many hours of a zone's own data.
_PRIOR_STRENGTH_HOURS = 200
_RIDGE_PENALTY = 0.001


def train_forecast(readings: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on the hours before ``cutoff_date`` and return the ``weights`` per ``location``.

    The row with a null location holds the shared weights.
    """
    examples = _build_examples(
        readings.filter(col("datetime_hourly") < start_of_day(cutoff_date))
    )
    feature_names = examples.columns[len(_PASSTHROUGH_COLUMNS) :]
    # Clip the label to limit outlier influence: a load that more than doubles is a data error.
    label = clamp((col("actual") - col("baseline")) / col("scale"), -1.0, 1.0)
    zone_equations = checkpoint(
        examples.filter(col("scale") > 0)
        .select("location", *feature_names, label.alias("change"))
        .groupBy("location")
        .applyInArrow(
            make_task_function(_normal_equations),
            "location string, n long, sums array<double>",
        )
    )
    penalty_matrix, shared_weights = _fit_shared_model(
        zone_equations, len(feature_names)
    )
    fit_zones = make_task_function(_fit_zone_models, penalty_matrix, shared_weights)
    zone_models = zone_equations.mapInArrow(
        fit_zones, "location string, fit array<double>"
    )
    shared_model = readings.sparkSession.range(1, numPartitions=1).select(
        lit(None).cast("string"), lit(shared_weights.tolist())
    )
    weights = struct(
        *(col("fit")[index].alias(name) for index, name in enumerate(feature_names))
    )
    return zone_models.union(shared_model).select("location", weights.alias("weights"))


def predict_loads(readings: DataFrame, model: DataFrame, start_date: date) -> DataFrame:
    """Return the hourly ``actual``, ``baseline`` and ``predicted`` load from ``start_date`` on."""
    is_recent = col("datetime_hourly") >= start_of_day(
        start_date - timedelta(hours=_WEEK)
    )
    examples = _build_examples(readings.filter(is_recent))
    shared_model = model.filter(isnull("location")).select(
        col("weights").alias("shared")
    )
    examples_with_weights = attach_scalars(
        attach(examples, drop_missing(model, ZONE_KEY), ZONE_KEY, "left"), shared_model
    )
    correction = sum(
        col(name) * coalesce("weights", "shared")[name]
        for name in examples.columns[len(_PASSTHROUGH_COLUMNS) :]
    )
    corrected_load = finite_or_null(col("baseline") + col("scale") * correction)
    return examples_with_weights.select(
        "location",
        hour_start(col("clock_hour")).alias("hour_start"),
        "actual",
        "baseline",
        coalesce(corrected_load, "baseline").alias("predicted"),
    ).filter(col("hour_start") >= start_of_day(start_date))


def _build_examples(readings: DataFrame) -> DataFrame:
    """Build a row for each zone and hour that has both a load and a load 24 hours earlier.

    The feature columns follow the passthrough columns.
    """
    hourly_readings = aggregate_by_clock_hour(
        readings,
        avg("energy").alias("actual"),
        heating_degrees(avg("t_f")).alias("heating"),
        cooling_degrees(avg("t_f")).alias("cooling"),
    )
    time_window = Window.partitionBy("location").orderBy("clock_hour")
    lagged_values = first(struct("actual", "heating", "cooling", "weekend"))
    lag_cols = {
        f"back_{lag}": lagged_values.over(time_window.rangeBetween(-lag, -lag))
        for lag in _LAGS
    }
    scale = greatest(*(F.abs(f"{name}.actual") for name in lag_cols))
    return (
        drop_missing(hourly_readings, ["actual"])
        .withColumn(
            "weekend", is_weekend(epoch_hour_to_date(col("clock_hour"))).cast("double")
        )
        .withColumns(lag_cols)
        .withColumns({"baseline": col(f"back_{_DAY}.actual"), "scale": scale})
        .transform(drop_missing, ["baseline"])
        .select(*_PASSTHROUGH_COLUMNS, *_features())
    )


def _features() -> list[Column]:
    def diff_from_lag(name: str, lag: int) -> Column:
        return col(name) - col(f"back_{lag}.{name}")

    # The weekend flag needs no weekly lag, which always falls on the same day of the week.
    feature_lags = {"heating": _LAGS, "cooling": _LAGS, "weekend": (_DAY, _TWO_DAYS)}
    features = {
        f"{name}_{lag}": diff_from_lag(name, lag)
        for name in feature_lags
        for lag in feature_lags[name]
    }
    # Add interaction terms because weekends change the daily profile's shape as well as its level.
    for name, hour_encoding in encode_cyclical_hour(col("clock_hour")).items():
        features[f"weekend_{name}"] = diff_from_lag("weekend", _DAY) * hour_encoding
    for lag in (_TWO_DAYS, _WEEK):
        load_diff = col(f"back_{lag}.actual") - col("baseline")
        features[f"load_{lag}"] = finite_or_null(try_divide(load_diff, col("scale")))
    return [zeroifnull(value).alias(name) for name, value in features.items()]


def _normal_equations(examples: pa.Table) -> pa.Table:
    """Compute one zone's row count and flattened normal equations, ``[X'X | X'y]``."""
    values = np.column_stack(examples.columns[1:])
    sums = (values[:, :-1].T @ values).ravel()
    return pa.table(
        {"location": examples["location"][:1], "n": [len(values)], "sums": [sums]}
    )


def _fit_shared_model(
    zone_equations: DataFrame, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a ridge regression pooled over all zones.

    Return the diagonal penalty matrix of feature mean squares and the fitted weights.
    """
    pooled_means = (
        zone_equations.select("n", posexplode("sums"))
        .groupBy("pos")
        .agg(F.sum("col") / F.sum("n"))
    )
    means = np.zeros((n_features, n_features + 1))
    for index, mean in pooled_means.collect():
        means.flat[index] = mean
    # An all-zero feature still gets a penalty, which fixes its weight at 0.
    penalty_matrix = np.diag(np.where(means.diagonal() > 0, means.diagonal(), 1.0))
    return penalty_matrix, np.linalg.solve(
        means[:, :-1] + _RIDGE_PENALTY * penalty_matrix, means[:, -1]
    )


def _fit_zone_models(
    spread: np.ndarray, shared: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    prior_terms = _PRIOR_STRENGTH_HOURS * np.column_stack([spread, spread @ shared])
    for batch in batches:
        sums = (
            batch["sums"].flatten().to_numpy().reshape(-1, *prior_terms.shape)
            + prior_terms
        )
        weights = np.linalg.solve(sums[:, :, :-1], sums[:, :, -1:])[:, :, 0]
        weights_array = pa.array(list(weights), pa.list_(pa.float64()))
        yield pa.record_batch({"location": batch["location"], "fit": weights_array})
