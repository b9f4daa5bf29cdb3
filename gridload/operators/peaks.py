"""Daily and annual peak load, per zone and system-wide."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    lit,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from gridload.functions.clock import epoch_hour_to_date, hour_start, month_of
from gridload.functions.sums import total
from gridload.operators.duration import load_duration_curve
from gridload.operators.joins import join_on
from gridload.operators.selection import drop_missing
from gridload.operators.series import aggregate_by_clock_hour, hourly_loads
from gridload.scratch import checkpoint

# Relative tolerance for ties with the system peak, to allow for floating-point error in the sums.
_TIE_TOLERANCE = 1e-9


def daily_load_envelope(readings: DataFrame) -> DataFrame:
    """Return min, max and mean load, earliest peak time and load factor per zone and day."""
    timestamp = col("datetime_hourly")
    first_peak = F.min(struct(-col("energy"), timestamp.isNull(), timestamp))
    daily_stats = (
        drop_missing(readings, ["day", "energy"])
        .groupBy("location", "day")
        .agg(
            F.count("*").alias("n_loads"),
            F.min("energy").alias("low"),
            F.max("energy").alias("peak"),
            avg("energy").alias("mean_load"),
            first_peak["datetime_hourly"].alias("peak_at"),
        )
    )
    peak = col("peak")
    return daily_stats.withColumn(
        "load_factor", when(peak > 0, col("mean_load") / peak)
    )


def top_peak_hours(readings: DataFrame, count: int = 10) -> DataFrame:
    """Return each zone's top ``count`` hours by peak load, with mean temperature and price."""
    hourly_stats = aggregate_by_clock_hour(
        readings,
        F.max("energy").alias("peak"),
        avg("t_f").alias("mean_t_f"),
        avg("lmp").alias("mean_lmp"),
    )
    rank_window = Window.partitionBy("location").orderBy(desc("peak"), "clock_hour")
    return (
        drop_missing(hourly_stats, ["peak"])
        .select(
            "location",
            row_number().over(rank_window).alias("peak_rank"),
            hour_start(col("clock_hour")).alias("hour_start"),
            "peak",
            "mean_t_f",
            "mean_lmp",
        )
        .filter(col("peak_rank") <= count)
    )


def _system_loads(zone_loads: DataFrame) -> DataFrame:
    return zone_loads.groupBy("clock_hour").agg(total("energy").alias("system_load"))


def system_duration_curve(readings: DataFrame) -> DataFrame:
    """Return the duration curve of hourly load summed across all zones."""
    system_loads = _system_loads(hourly_loads(readings)).withColumn(
        "location", lit("system")
    )
    curve = load_duration_curve(checkpoint(system_loads), "system_load")
    return curve.select("position", "ldc_index", "system_load", "peak_fraction")


def coincident_peaks(readings: DataFrame) -> DataFrame:
    """Return each zone's load at the monthly system peak hour, along with its own monthly peak."""
    hour = col("clock_hour")
    system_load = col("system_load")
    month = month_of(epoch_hour_to_date(hour))
    zone_loads = hourly_loads(readings)
    monthly_peak = F.max(system_load).over(Window.partitionBy("month"))
    system_peaks = (
        _system_loads(zone_loads)
        .withColumn("month", month)
        .withColumn(
            "is_peak",
            monthly_peak - system_load <= _TIE_TOLERANCE * F.abs(monthly_peak),
        )
        .filter("is_peak")
        .groupBy("month")
        .agg(
            F.min(hour).alias("peak_hour"),
            min_by(system_load, hour).alias("system_load"),
        )
    )
    # Safe to broadcast: one row per calendar month, regardless of the number of zones and readings.
    joined = join_on(
        zone_loads.withColumn("month", month), broadcast(system_peaks), ["month"]
    )
    return (
        joined.groupBy("month", "location", "peak_hour", "system_load")
        .agg(
            F.max("energy").alias("own_peak"),
            F.max(when(hour == col("peak_hour"), col("energy"))).alias("load_at_peak"),
        )
        .withColumn("peak_hour", hour_start(col("peak_hour")))
        .withColumn("system_share", try_divide("load_at_peak", system_load))
        .drop("system_load")
    )
