"""Jobs that filter and export readings and build the calendar spine."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from gridload.days import CALENDAR, DayRange
from gridload.operators import calendar, selection
from gridload.schema import DEFAULT_ZONE_PAIR, READING_KEY
from gridload.sources.store import publish_table
from gridload.sources.tables import load_readings

_PAIR_COLUMNS = ("t_f", "energy_normalized")


def filter_day_range(
    spark: SparkSession, data_dir: str, *, days: DayRange = CALENDAR
) -> DataFrame:
    """Return the readings whose ``day`` is within the date range."""
    return selection.filter_day_range(
        load_readings(spark, data_dir), days.first, days.last
    )


def filter_day_offsets(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: date = CALENDAR.first,
    lo: int = 0,
    hi: int = len(CALENDAR) - 1,
) -> DataFrame:
    """Return the readings whose ``day`` is between ``lo`` and ``hi`` days from ``origin``."""
    return selection.filter_day_offsets(load_readings(spark, data_dir), origin, lo, hi)


def select_locations(
    spark: SparkSession, data_dir: str, *, locations: Sequence[str] = DEFAULT_ZONE_PAIR
) -> DataFrame:
    """Return all readings for the given zones."""
    return selection.select_locations(load_readings(spark, data_dir), locations)


def drop_missing(
    spark: SparkSession, data_dir: str, *, required: Sequence[str] = _PAIR_COLUMNS
) -> DataFrame:
    """Return the readings with no missing values in the required columns."""
    return selection.drop_missing(load_readings(spark, data_dir), required)


def extract_selection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    origin: date = CALENDAR.first,
    lo: int = 0,
    hi: int = len(CALENDAR) - 1,
    locations: Sequence[str] = DEFAULT_ZONE_PAIR,
    required: Sequence[str] = _PAIR_COLUMNS,
) -> DataFrame:
    """Filter readings by day offset and zone, drop incomplete rows and write to ``extract``."""
    extract_df = (
        load_readings(spark, data_dir)
        .transform(selection.filter_day_offsets, origin, lo, hi)
        .transform(selection.select_locations, locations)
        .transform(selection.drop_missing, required)
    )
    return publish_table(extract_df, out_dir, "extract")


def load_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: DayRange = CALENDAR,
) -> DataFrame:
    """Write each zone's load time series to ``load_series``, ordered by zone and time."""
    series_df = selection.load_series(load_readings(spark, data_dir, days))
    # The extra sort keys let a skewed hour's rows, even exact duplicates, span several files.
    tagged_df = series_df.withColumn("source", spark_partition_id())
    sorted_df = tagged_df.orderBy(*READING_KEY, "energy", "source")
    return publish_table(sorted_df.drop("source"), out_dir, "load_series")


def get_demand_temperature_points(
    spark: SparkSession, data_dir: str, *, days: DayRange = CALENDAR
) -> DataFrame:
    """Return scatter plot points of normalised load against temperature for all zones."""
    return selection.demand_temperature_points(load_readings(spark, data_dir, days))


def calendar_spine(
    spark: SparkSession, data_dir: str, *, days: DayRange = CALENDAR
) -> DataFrame:
    """Build the calendar spine with month markers and daily data coverage."""
    return calendar.calendar_coverage(load_readings(spark, data_dir), days)


def get_month_start_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings for the first day of each month, with the calendar's month labels."""
    return calendar.month_starts(load_readings(spark, data_dir))
