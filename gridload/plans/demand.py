"""Jobs that model demand as a function of temperature."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridload.days import CALENDAR, DayRange
from gridload.models import balance_point, bootstrap, convex_lines
from gridload.operators import prepare, regression, scatter
from gridload.operators.selection import select_locations
from gridload.schema import DEFAULT_ZONE_PAIR, make_zone_column_names
from gridload.sources.store import publish_table
from gridload.sources.tables import load_readings


def fit_ols(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: DayRange = CALENDAR,
) -> DataFrame:
    """Regress normalised load on temperature per zone using OLS, and write ``demand_models``."""
    models = regression.fit_ols(load_readings(spark, data_dir, days))
    return publish_table(models, out_dir, "demand_models")


def value_extent(
    spark: SparkSession, data_dir: str, *, days: DayRange = CALENDAR
) -> DataFrame:
    """Return the minimum and maximum temperature across all zones."""
    return regression.value_extent(load_readings(spark, data_dir, days))


def value_grid(
    spark: SparkSession, data_dir: str, *, days: DayRange = CALENDAR, step: float = 1.0
) -> DataFrame:
    """Build the temperature grid on which the regression lines are evaluated."""
    return regression.value_grid(value_extent(spark, data_dir, days=days), step)


def fit_lines(
    spark: SparkSession, data_dir: str, *, days: DayRange = CALENDAR, step: float = 1.0
) -> DataFrame:
    """Fit each zone's regression line and evaluate it on a shared temperature grid."""
    readings = load_readings(spark, data_dir, days)
    models = regression.fit_ols(readings)
    return regression.fit_lines(models, regression.value_extent(readings), step)


def fit_lines_wide(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DayRange = CALENDAR,
    locations: Sequence[str] = DEFAULT_ZONE_PAIR,
) -> DataFrame:
    """Return the selected zones' regression lines in wide format, one column per zone."""
    readings = load_readings(spark, data_dir, days)
    models = regression.fit_ols(select_locations(readings, locations))
    wide_df = regression.fit_lines_wide(
        models, regression.value_extent(readings), locations
    )
    return wide_df.toDF(
        "grid_index",
        "x",
        *(f"{name}_fit" for name in make_zone_column_names(locations)),
    )


def melt_fit_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DayRange = CALENDAR,
    locations: Sequence[str] = DEFAULT_ZONE_PAIR,
) -> DataFrame:
    """Unpivot the output of ``fit_lines_wide`` to long format, one series per value column."""
    wide_df = fit_lines_wide(spark, data_dir, days=days, locations=locations)
    return prepare.melt(wide_df, ["grid_index"])


def fit_residuals(
    spark: SparkSession, data_dir: str, *, days: DayRange = CALENDAR
) -> DataFrame:
    """Compute each reading's residual from its zone's regression of load on temperature."""
    return regression.fit_residuals(load_readings(spark, data_dir, days))


def fit_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a demand model per zone and hour of day, separately for weekdays and weekends."""
    return regression.fit_by_hour(load_readings(spark, data_dir))


def rolling_fit(
    spark: SparkSession, data_dir: str, *, window_days: int = 30
) -> DataFrame:
    """Fit each zone's demand model over a rolling window of days to track seasonal changes."""
    return regression.rolling_fit(load_readings(spark, data_dir), window_days)


def fit_backtest(
    spark: SparkSession, data_dir: str, *, days: DayRange = CALENDAR
) -> DataFrame:
    """Backtest each zone's demand model on held-out months against a mean baseline."""
    return regression.fit_backtest(load_readings(spark, data_dir, days))


def slope_confidence(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DayRange = CALENDAR,
    level: float = 0.95,
) -> DataFrame:
    """Bootstrap a confidence interval for each zone's temperature slope, resampling whole days."""
    return bootstrap.slope_confidence(load_readings(spark, data_dir, days), level)


def balance_point_fit(
    spark: SparkSession, data_dir: str, *, days: DayRange = CALENDAR
) -> DataFrame:
    """Fit each zone's heating and cooling response and its balance point temperature."""
    return balance_point.balance_point_fit(load_readings(spark, data_dir, days))


def robust_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DayRange = CALENDAR,
    threshold: float = 0.05,
) -> DataFrame:
    """Fit a demand model per zone that is robust to outliers such as dropouts and glitches."""
    return convex_lines.robust_fit(load_readings(spark, data_dir, days), threshold)


def high_load_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DayRange = CALENDAR,
    quantile: float = 0.95,
) -> DataFrame:
    """Fit an upper-quantile regression of load on temperature per zone, for capacity planning."""
    return convex_lines.high_load_fit(load_readings(spark, data_dir, days), quantile)


def demand_temperature_density(
    spark: SparkSession, data_dir: str, *, days: DayRange = CALENDAR
) -> DataFrame:
    """Compute a 2D histogram of demand against temperature for each zone."""
    return scatter.demand_temperature_density(load_readings(spark, data_dir, days))


def scatter_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DayRange = CALENDAR,
    size: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Sample the same number of scatter points per zone, so zones with more rows don't dominate."""
    return scatter.scatter_sample(load_readings(spark, data_dir, days), size, seed)
