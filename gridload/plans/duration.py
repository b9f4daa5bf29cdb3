"""Jobs for load duration curves. Peaks and ranks are computed within the selected date range."""

from pyspark.sql import DataFrame, SparkSession

from gridload.days import CALENDAR, DayRange
from gridload.models import neighbours
from gridload.operators import duration, peaks
from gridload.operators.selection import select_locations
from gridload.schema import DEFAULT_ZONE_PAIR, make_zone_column_names
from gridload.sources.tables import load_readings, load_requests


def peak_load(
    spark: SparkSession, data_dir: str, *, days: DayRange = CALENDAR
) -> DataFrame:
    """Compute the peak load per zone."""
    return duration.peak_load(load_readings(spark, data_dir, days))


def peak_normalize(
    spark: SparkSession, data_dir: str, *, days: DayRange = CALENDAR
) -> DataFrame:
    """Return each reading with its load as a fraction of the zone's peak."""
    return duration.peak_normalize(load_readings(spark, data_dir, days))


def rank_load(
    spark: SparkSession, data_dir: str, *, days: DayRange = CALENDAR
) -> DataFrame:
    """Rank each zone's loads in descending order."""
    return duration.rank_load(load_readings(spark, data_dir, days))


def duration_index(
    spark: SparkSession, data_dir: str, *, days: DayRange = CALENDAR
) -> DataFrame:
    """Return each zone's ranked loads in MWh on a normalised time axis from 0 to 1."""
    return load_duration_curve(spark, data_dir, days=days).drop("peak_fraction")


def load_duration_curve(
    spark: SparkSession, data_dir: str, *, days: DayRange = CALENDAR
) -> DataFrame:
    """Compute each zone's full load duration curve, normalised by its peak."""
    return duration.load_duration_curve(load_readings(spark, data_dir, days))


def align_curves(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DayRange = CALENDAR,
    pair: tuple[str, str] = DEFAULT_ZONE_PAIR,
) -> DataFrame:
    """Align two zones' duration curves, with one column named after each zone."""
    pair_readings = select_locations(load_readings(spark, data_dir, days), pair)
    curves = duration.load_duration_curve(pair_readings)
    return duration.align_curves(curves, *pair).toDF(
        "position", "ldc_index", *make_zone_column_names(pair)
    )


def monthly_duration_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact 101-point duration curve per zone and month."""
    return duration.monthly_duration_curves(load_readings(spark, data_dir))


def approx_duration_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DayRange = CALENDAR,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate a 101-point duration curve per zone without ranking all of its loads."""
    return duration.approx_duration_curve(
        load_readings(spark, data_dir, days), rank_error
    )


def load_exceedance(
    spark: SparkSession, data_dir: str, *, days: DayRange = CALENDAR, step: int = 5
) -> DataFrame:
    """Compute the share of readings at or above each fraction of peak load, per zone."""
    return duration.load_exceedance(load_readings(spark, data_dir, days), step)


def system_duration_curve(
    spark: SparkSession, data_dir: str, *, days: DayRange = CALENDAR
) -> DataFrame:
    """Compute the duration curve of the hourly system load, summed across all zones."""
    return peaks.system_duration_curve(load_readings(spark, data_dir, days))


def pair_curve_gaps(
    spark: SparkSession, data_dir: str, *, days: DayRange = CALENDAR
) -> DataFrame:
    """Compute the distance between the duration curves of each requested zone pair."""
    readings = load_readings(spark, data_dir, days)
    return duration.pair_curve_gaps(readings, load_requests(spark, data_dir))


def similar_zones(
    spark: SparkSession, data_dir: str, *, days: DayRange = CALENDAR, count: int = 3
) -> DataFrame:
    """Find each zone's ``count`` nearest neighbours by duration curve similarity."""
    return neighbours.similar_zones(load_readings(spark, data_dir, days), count)
