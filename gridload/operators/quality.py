"""Data quality profiling and deduplication of readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnull, lit, when

from gridload.functions.clock import hour_start
from gridload.operators.joins import join_on, find_skewed_groups
from gridload.operators.series import aggregate_by_clock_hour
from gridload.schema import MEASURE_COLUMNS, READING_COLUMNS, READING_KEY

_MISSING_COUNTS = {
    "energy": "n_missing_energy",
    "energy_normalized": "n_missing_normalized",
    "t_f": "n_missing_t_f",
    "lmp": "n_missing_lmp",
    "total_lmp": "n_missing_cost",
}


def has_key() -> Column:
    """Return a predicate that is true when both the zone and the timestamp are non-null."""
    return col("location").isNotNull() & col("datetime_hourly").isNotNull()


def keyless_rows(df: DataFrame) -> DataFrame:
    """Return the rows with a null zone or timestamp, adding a ``reason`` column."""
    reason = when(col("location").isNull(), "no_location").otherwise("no_timestamp")
    return df.filter(~has_key()).withColumn("reason", reason)


def profile_readings(readings: DataFrame) -> DataFrame:
    """Count duplicates, nulls and label/timestamp mismatches per zone; flag reportable zones."""

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    timestamp = col("datetime_hourly")
    day = col("day")
    hour = col("hour")
    n_pairs = count_where(col("t_f").isNotNull() & col("energy_normalized").isNotNull())
    flagged = _flag_first_occurrences(readings.select(*READING_COLUMNS))
    return flagged.groupBy("location").agg(
        F.sum("copies").alias("n_rows"),
        (F.sum("copies") - count_if("new_row")).alias("n_repeats"),
        count_if(col("new_time") & timestamp.isNotNull()).alias("n_times"),
        count_where(timestamp.isNull() | day.isNull() | hour.isNull()).alias(
            "n_missing_label"
        ),
        *(
            count_where(isnull(measure)).alias(name)
            for measure, name in _MISSING_COUNTS.items()
        ),
        count_where(day != timestamp.cast("date")).alias("n_day_mismatch"),
        count_where(hour != F.hour(timestamp)).alias("n_hour_mismatch"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        ((count("energy") > 0) & (n_pairs > 0)).alias("reportable"),
    )


def _flag_first_occurrences(readings: DataFrame) -> DataFrame:
    """Set ``new_row`` once per distinct reading and ``new_time`` once per zone and timestamp.

    ``copies`` is the number of input rows that an output row represents. Duplicates share a
    timestamp, so one shuffle by zone and timestamp computes both flags. Skewed keys that are too
    large for one task are grouped by all columns instead, and get ``new_time`` on a separate row.
    """
    skewed_keys = find_skewed_groups(readings, READING_KEY)
    if skewed_keys is None:
        return _flag_first_by_timestamp(readings)
    unskewed_rows = _flag_first_by_timestamp(
        join_on(readings, skewed_keys.table, READING_KEY, "left_anti")
    )
    skewed_rows = (
        join_on(readings, skewed_keys.table, READING_KEY, "left_semi")
        .groupBy(*READING_COLUMNS)
        .agg(count("*").alias("copies"), lit(True).alias("new_row"))
    )
    timestamp_flags = skewed_keys.table.select(
        *READING_KEY, lit(True).alias("new_time")
    )
    flagged = unskewed_rows.unionByName(skewed_rows, allowMissingColumns=True)
    return flagged.unionByName(timestamp_flags, allowMissingColumns=True)


def _flag_first_by_timestamp(readings: DataFrame) -> DataFrame:
    window = Window.partitionBy("datetime_hourly", "location").orderBy(
        "day", "hour", *MEASURE_COLUMNS
    )
    row_number = F.row_number().over(window)
    rank = F.rank().over(window)
    return readings.withColumns(
        {"copies": lit(1), "new_row": row_number == rank, "new_time": row_number == 1}
    )


def collapse_zone_hours(readings: DataFrame) -> DataFrame:
    """Deduplicate readings, then average each measure per zone and clock hour."""
    mean_exprs = [avg(measure).alias(measure) for measure in MEASURE_COLUMNS]
    deduplicated = readings.select(*READING_COLUMNS).distinct()
    return aggregate_by_clock_hour(
        deduplicated, count("*").alias("n_reports"), *mean_exprs
    ).select(
        "location",
        hour_start(col("clock_hour")).alias("hour_start"),
        "n_reports",
        *MEASURE_COLUMNS,
    )
