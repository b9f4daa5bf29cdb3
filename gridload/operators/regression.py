"""Linear regression of normalised load on temperature, fitted for all zones at once.

A pair is a reading in which both values are non-null. Each fit aggregates pairs into moments in a
single pass, so a skewed zone with a third of all readings shuffles no more data than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    first,
    lit,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from gridload.functions.clock import is_weekend, month_of
from gridload.functions.moments import Moments, aggregate_moments
from gridload.operators.arrays import repeat_rows
from gridload.operators.joins import attach, attach_scalars
from gridload.operators.selection import drop_missing
from gridload.schema import ZONE_KEY

X, Y = "t_f", "energy_normalized"


def pair_moments(df: DataFrame, *by: str | Column, x: str = X, y: str = Y) -> DataFrame:
    """Aggregate each group's non-null pairs into ``moments``, omitting groups with no pairs."""
    return (
        drop_missing(df, [x, y])
        .groupBy(*by)
        .agg(aggregate_moments(x, y).alias("moments"))
    )


def fitted_value(x: str = X) -> Column:
    """Return the prediction at ``x`` from the row's ``intercept`` and ``slope``."""
    return col("intercept") + col("slope") * col(x)


def fit_ols(df: DataFrame, x: str = X, y: str = Y, by: str = "location") -> DataFrame:
    """Fit one least-squares model per zone. If ``x`` is constant, it predicts the mean of ``y``."""
    return pair_moments(df, by, x=x, y=y).select(by, *Moments().line())


def value_extent(df: DataFrame, value_col: str = X) -> DataFrame:
    """Return one row with the minimum (``lo``) and maximum (``hi``) value across all zones."""
    return df.agg(F.min(value_col).alias("lo"), F.max(value_col).alias("hi"))


def value_grid(extent: DataFrame, step: float = 1.0) -> DataFrame:
    """Expand each row into grid points ``x = lo + grid_index * step`` in ``[lo, hi)``."""
    if step <= 0:
        raise ValueError(f"the step must be positive, not {step}")
    grid = repeat_rows(
        extent, ceil((col("hi") - col("lo")) / step), "grid_index", spread=True
    )
    return grid.withColumn("x", col("lo") + col("grid_index") * step).drop("lo", "hi")


def fit_lines(models: DataFrame, extent: DataFrame, step: float = 1.0) -> DataFrame:
    """Evaluate every model on a grid over ``extent``, generating the grid per model row."""
    grid = value_grid(attach_scalars(models, extent), step)
    return grid.select("location", "grid_index", "x", fitted_value("x").alias("y_fit"))


def fit_lines_wide(
    models: DataFrame, extent: DataFrame, locations: Sequence[str], step: float = 1.0
) -> DataFrame:
    """Return the grid with one column of fitted values per listed zone, null if it has no model."""
    coeffs = struct("intercept", "slope")
    model_cols = [f"line_{index}" for index in range(len(locations))]
    pivoted = models.agg(
        *(F.max(when(col("location") == zone, coeffs)) for zone in locations)
    )
    grid = value_grid(attach_scalars(pivoted.toDF(*model_cols), extent), step)
    predictions = [
        col(name)["intercept"] + col(name)["slope"] * col("x") for name in model_cols
    ]
    return grid.select("grid_index", "x", *predictions).toDF(
        "grid_index", "x", *locations
    )


def fit_residuals(readings: DataFrame) -> DataFrame:
    """Return each reading's fitted value and residual under its zone's model."""
    points = readings.select("location", "datetime_hourly", X, Y)
    return (
        attach(points, fit_ols(points), ZONE_KEY, "left")
        .select(*points.columns, fitted_value().alias("y_fit"))
        .withColumn("residual", col(Y) - col("y_fit"))
    )


def fit_by_hour(readings: DataFrame) -> DataFrame:
    """Fit a model and its ``r2`` per zone, hour label and weekend flag.

    Fitting each hour separately controls for daily seasonality.
    """
    group_stats = (
        drop_missing(readings, ["day", "hour", X, Y])
        .groupBy("location", is_weekend("day").alias("weekend"), "hour")
        .agg(
            aggregate_moments(X, Y).alias("moments"),
            (F.min(Y) < F.max(Y)).alias("y_varies"),
        )
    )
    moments = Moments()
    r2 = when(col("y_varies"), 1 - try_divide(moments.least_squared_error, moments.syy))
    return group_stats.select(
        "location", "weekend", "hour", *moments.line(), r2.alias("r2")
    )


def rolling_fit(readings: DataFrame, window_days: int = 30) -> DataFrame:
    """Fit a model over the trailing ``window_days`` days for each zone and day that has pairs."""
    if window_days < 1:
        raise ValueError(f"the window must hold at least one day, not {window_days}")
    window = Window.partitionBy("location").orderBy("day_number")
    rolling_moments = Moments().pooled(over=window.rangeBetween(1 - window_days, 0))
    return (
        pair_moments(drop_missing(readings, ["day"]), "location", "day")
        .withColumn("day_number", unix_date("day"))
        .withColumn("recent", rolling_moments)
        .select("location", "day", *Moments("recent").line())
    )


def fit_backtest(readings: DataFrame) -> DataFrame:
    """Return each zone's leave-one-month-out RMSE for the model and a training-mean baseline."""
    valid_readings = drop_missing(readings, ["location", "day"])
    window = Window.partitionBy("location").orderBy("month")
    preceding_moments = Moments().pooled(
        over=window.rowsBetween(Window.unboundedPreceding, -1)
    )
    following_moments = Moments().pooled(
        over=window.rowsBetween(1, Window.unboundedFollowing)
    )
    folds = (
        pair_moments(valid_readings, "location", month_of("day").alias("month"))
        .withColumn("sides", array(preceding_moments, following_moments))
        .withColumn("side", explode("sides"))
        .groupBy("location", "month")
        .agg(Moments("side").pooled().alias("train"), first("moments").alias("test"))
    )
    train, test = Moments("train"), Moments("test")
    return folds.filter(train.n > 0).select(
        "location",
        "month",
        train.n.alias("n_train"),
        test.n.alias("n_test"),
        sqrt(test.squared_error(train.intercept, train.slope) / test.n).alias("rmse"),
        sqrt(test.squared_error(train.y_mean, lit(0.0)) / test.n).alias(
            "baseline_rmse"
        ),
    )
