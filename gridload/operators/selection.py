"""Select days, zones and columns. All filters here support Parquet predicate pushdown."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridload.days import DayRange


def filter_day_range(df: DataFrame, start: date, end: date) -> DataFrame:
    """Keep rows with ``day`` from ``start`` to ``end`` inclusive. Raises on reversed bounds."""
    days = DayRange(start, end)
    return df.filter(col("day").between(days.first, days.last))


def filter_day_offsets(df: DataFrame, origin: date, lo: int, hi: int) -> DataFrame:
    """Keep rows whose ``day`` label is ``lo`` to ``hi`` days after ``origin``."""
    days = DayRange.from_offsets(origin, lo, hi)
    return filter_day_range(df, days.first, days.last)


def select_locations(
    df: DataFrame, locations: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep the listed zones (exact match) and optionally select a subset of columns."""
    filtered = df.filter(col("location").isin(*locations))
    return filtered if columns is None else filtered.select(*columns)


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the listed columns."""
    for name in columns:
        df = df.filter(col(name).isNotNull())
    return df


def load_series(readings: DataFrame) -> DataFrame:
    """Return the load time series as reported, without resampling or dropping nulls."""
    return readings.select("location", "datetime_hourly", "energy")


def demand_temperature_points(readings: DataFrame) -> DataFrame:
    """Return scatter points of normalised load against temperature, including rows with nulls."""
    return readings.select("location", "t_f", "energy_normalized")
