"""Jobs for cost and price analysis."""

from pyspark.sql import DataFrame, SparkSession

from gridload.days import CALENDAR, DayRange
from gridload.operators import cost, prices
from gridload.sources.tables import load_readings


def total_cost(
    spark: SparkSession, data_dir: str, *, days: DayRange = CALENDAR
) -> DataFrame:
    """Compute the total cost per zone."""
    return cost.total_cost(load_readings(spark, data_dir, days))


def cost_share(
    spark: SparkSession, data_dir: str, *, days: DayRange = CALENDAR
) -> DataFrame:
    """Return each reading with its share of the zone's total cost."""
    return cost.cost_share(load_readings(spark, data_dir, days))


def zone_totals(
    spark: SparkSession, data_dir: str, *, days: DayRange = CALENDAR
) -> DataFrame:
    """Compute total cost, peak load and temperature range per zone, plus the overall range."""
    return cost.zone_totals(load_readings(spark, data_dir, days))


def cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cost by zone and month, with subtotals, shares and the price paid per MWh."""
    return cost.cost_rollup(load_readings(spark, data_dir))


def cost_by_load_decile(
    spark: SparkSession, data_dir: str, *, days: DayRange = CALENDAR
) -> DataFrame:
    """Break down each zone's cost by decile of its load duration curve."""
    return cost.cost_by_load_decile(load_readings(spark, data_dir, days))


def price_duration_curve(
    spark: SparkSession, data_dir: str, *, days: DayRange = CALENDAR
) -> DataFrame:
    """Compute the share of time and cost at or above each price, per zone."""
    return prices.price_duration_curve(load_readings(spark, data_dir, days))


def approx_price_bands(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.005
) -> DataFrame:
    """Estimate the low, median and high price quantiles per zone and hour of day."""
    return prices.approx_price_bands(load_readings(spark, data_dir), rank_error)


def price_spike_episodes(
    spark: SparkSession, data_dir: str, *, threshold: float = prices.SPIKE_PRICE
) -> DataFrame:
    """Find runs of consecutive high-price hours per zone, with their share of the zone's cost."""
    return prices.price_spike_episodes(load_readings(spark, data_dir), threshold)
