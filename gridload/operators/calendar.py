"""Calendar tables used for date range selection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    date_add,
    dayofmonth,
    lit,
)

from gridload.days import DayRange
from gridload.functions.clock import format_month_start
from gridload.operators.selection import filter_day_range


def calendar_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one row per ``day`` from ``start`` to ``end``, with a zero-based ``day_offset``."""
    offset = col("id").cast("int")
    offsets = spark.range(0, len(DayRange(start, end)), numPartitions=1)
    return offsets.select(
        offset.alias("day_offset"), date_add(lit(start), offset).alias("day")
    )


def month_starts(df: DataFrame, date_col: str = "day") -> DataFrame:
    """Filter to rows dated the first of a month and add a ``label`` column."""
    return df.filter(dayofmonth(date_col) == 1).withColumn(
        "label", format_month_start(date_col)
    )


def calendar_coverage(readings: DataFrame, days: DayRange) -> DataFrame:
    """Return each day with its month-start label and counts of readings and non-null zones."""
    coverage = (
        filter_day_range(readings, days.first, days.last)
        .groupBy("day")
        .agg(
            count("*").alias("n_readings"), count_distinct("location").alias("n_zones")
        )
    )
    spine = calendar_spine(readings.sparkSession, days.first, days.last)
    # Safe to broadcast: the coverage has at most one row per day in the range.
    return (
        spine.join(broadcast(coverage), "day", "left")
        .select(
            "day_offset",
            "day",
            format_month_start("day").alias("label"),
            "n_readings",
            "n_zones",
        )
        .fillna(0, ["n_readings", "n_zones"])
    )
