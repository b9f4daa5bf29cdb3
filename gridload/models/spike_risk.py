"""Estimate the hourly probability of a price spike with logistic regression.

Prices are set in a single market, so spikes track system-wide stress more closely than zonal
stress. The features therefore include the hourly mean weather and load across all zones.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    dayofmonth,
    exp,
    explode,
    lit,
    map_from_arrays,
    zeroifnull,
)

from gridload.functions.clock import (
    encode_cyclical_hour,
    epoch_hour_to_date,
    hour_start,
    is_weekend,
)
from gridload.functions.numbers import clamp
from gridload.functions.weather import cooling_degrees, heating_degrees
from gridload.operators.prices import SPIKE_PRICE
from gridload.operators.selection import drop_missing
from gridload.operators.series import aggregate_by_clock_hour, with_system_means

# Imputed when no zone has a value: mild weather and a mid-range normalised load.
_FEATURE_DEFAULTS = {"heating": 0.0, "cooling": 0.0, "load": 0.5}
_PASSTHROUGH_COLUMNS = ("location", "clock_hour", "spike")
_INTERCEPT = "(intercept)"
_RIDGE_PENALTY = 0.001


def spike_examples(readings: DataFrame, threshold: float = SPIKE_PRICE) -> DataFrame:
    """Build a ``spike`` label and price-independent features for each zone-hour with a price."""
    hours = aggregate_by_clock_hour(
        readings,
        (F.max("lmp") >= threshold).alias("spike"),
        heating_degrees(avg("t_f")).alias("heating"),
        cooling_degrees(avg("t_f")).alias("cooling"),
        clamp(avg("energy_normalized"), 0.0, 2.0).alias("load"),
    )
    features = encode_cyclical_hour(col("clock_hour"))
    features["weekend"] = is_weekend(epoch_hour_to_date(col("clock_hour"))).cast(
        "double"
    )
    for name, default in _FEATURE_DEFAULTS.items():
        features[f"system_{name}"] = coalesce(f"system_{name}", lit(default))
        features[f"zone_{name}"] = zeroifnull(col(name) - col(f"system_{name}"))
    labelled = drop_missing(
        with_system_means(hours, list(_FEATURE_DEFAULTS)), ["spike"]
    )
    return labelled.select(
        *_PASSTHROUGH_COLUMNS, *(value.alias(name) for name, value in features.items())
    )


def day_of_month() -> Column:
    """Return an example's day of the month, used for the train/test split."""
    return dayofmonth(epoch_hour_to_date(col("clock_hour")))


def train_spike_risk(examples: DataFrame) -> DataFrame:
    """Train on ``spike_examples`` and return each ``feature`` with its log-odds ``weight``."""
    n_positive, n_negative = examples.agg(
        count_if("spike"), count_if(~col("spike"))
    ).first()
    if n_positive and n_negative:
        feature_cols = examples.columns[len(_PASSTHROUGH_COLUMNS) :]
        assembled = VectorAssembler(
            inputCols=feature_cols, outputCol="features"
        ).transform(examples)
        labelled = assembled.select(
            "features", col("spike").cast("double").alias("label")
        )
        model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-5).fit(labelled)
        intercept = model.intercept
        weights = model.coefficients.tolist()
    else:
        # Feature weights cannot be learnt from a single class, so use a smoothed intercept only.
        feature_cols = []
        weights = []
        intercept = math.log((n_positive + 1) / (n_negative + 1))
    weight_map = map_from_arrays(
        lit([_INTERCEPT, *feature_cols]), lit([intercept, *weights])
    )
    one_row = examples.sparkSession.range(1, numPartitions=1)
    return one_row.select(explode(weight_map).alias("feature", "weight"))


def score_spike_risk(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Return each example's predicted spike ``probability`` alongside its actual label."""
    weights = dict(model.select("feature", "weight").collect())
    intercept = lit(weights.pop(_INTERCEPT))
    log_odds = sum(
        (col(name) * weight for name, weight in sorted(weights.items())), intercept
    )
    return examples.select(
        "location",
        hour_start(col("clock_hour")).alias("hour_start"),
        "spike",
        (1 / (1 + exp(-log_odds))).alias("probability"),
    )
