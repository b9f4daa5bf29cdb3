"""Jobs on per-zone load time series: gap detection, peak analysis and downsampling for plots."""

from pyspark.sql import DataFrame, SparkSession

from gridload.days import CALENDAR, DayRange
from gridload.operators import clocks, peaks, series, silence
from gridload.operators.utc import LOCAL_TIME_ZONE
from gridload.sources.tables import load_feed, load_readings


def load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hours with missing load for each zone."""
    return series.find_load_gaps(load_readings(spark, data_dir))


def feed_availability(
    spark: SparkSession, data_dir: str, *, hours: int = 3
) -> DataFrame:
    """Compute each zone's daily feed availability, with ``hours`` as the inactivity timeout."""
    return silence.daily_availability(load_feed(spark, data_dir), hours)


def utc_hourly_loads(
    spark: SparkSession, data_dir: str, *, time_zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Return each zone's load by UTC hour, so that loads can be summed across time zones."""
    return clocks.utc_hourly_loads(load_readings(spark, data_dir), time_zone)


def fill_load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a continuous hourly load series per zone, filling gaps by linear interpolation."""
    return series.fill_load_series(load_readings(spark, data_dir))


def simplify_load_series(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.05
) -> DataFrame:
    """Downsample each zone's load series while approximately preserving its shape."""
    return series.simplify_load_series(load_readings(spark, data_dir), tolerance)


def compute_daily_load_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's daily load range, peak time and load factor."""
    return peaks.daily_load_envelope(load_readings(spark, data_dir))


def top_peak_hours(
    spark: SparkSession, data_dir: str, *, days: DayRange = CALENDAR, count: int = 10
) -> DataFrame:
    """Return each zone's top ``count`` hours by load, with their temperature and price."""
    return peaks.top_peak_hours(load_readings(spark, data_dir, days), count)


def coincident_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's system peak hour and each zone's contribution to it."""
    return peaks.coincident_peaks(load_readings(spark, data_dir))
