"""Jobs that profile, repair, aggregate, impute and reshape the readings."""

from pyspark.sql import DataFrame, SparkSession

from gridload.days import CALENDAR, DayRange
from gridload.operators import clocks, prepare, quality, repair, utc
from gridload.operators.selection import filter_day_range
from gridload.schema import DIMENSION_COLUMNS, MEASURE_COLUMNS
from gridload.scratch import resolve_separate_output_dir, resolve_output_dir
from gridload.sources.store import Table, publish_table
from gridload.sources.tables import load_readings


def profile_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each zone's readings for duplicates, missing values and inconsistent time columns."""
    return quality.profile_readings(load_readings(spark, data_dir))


def zone_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelt zone names, whose readings are missing from the correct zone's reports."""
    return repair.zone_name_variants(load_readings(spark, data_dir))


def load_glitches(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DayRange = CALENDAR,
    factor: float = 1.5,
) -> DataFrame:
    """Detect isolated load spikes and dropouts, which distort a zone's peak and duration curve."""
    return repair.load_glitches(load_readings(spark, data_dir, days), factor)


def repair_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    factor: float = 1.5,
) -> DataFrame:
    """Write ``readings`` with misspelt zone names corrected and load glitches set to null.

    Report jobs can then use the output directory as their data directory. Each changed reading is
    recorded in ``repairs`` with its original values and the reason.
    """
    out_dir = resolve_separate_output_dir(spark, data_dir, out_dir)
    flagged_df = repair.mark_repairs(load_readings(spark, data_dir), factor)
    return Table(spark, f"{out_dir}/readings", dated_by="day").replace(
        repair.apply_repairs(flagged_df),
        on_aside=lambda audit_df: publish_table(audit_df, out_dir, "repairs"),
    )


def collapse_zone_hours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``zone_hours``, with one row per zone and clock hour.

    Rows missing a zone or timestamp are quarantined in ``unplaced_readings``.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    readings = load_readings(spark, data_dir)
    publish_table(quality.keyless_rows(readings), out_dir, "unplaced_readings")
    return publish_table(quality.collapse_zone_hours(readings), out_dir, "zone_hours")


def readings_utc(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    time_zone: str = utc.LOCAL_TIME_ZONE,
    own_clocks: bool = False,
) -> DataFrame:
    """Convert all readings to UTC, flag DST gaps and overlaps, and write ``readings_utc``.

    A reading in a repeated hour is ambiguous, so it is emitted twice at half weight. With
    ``own_clocks=True``, zones that ``zone_clocks`` detects as staying on standard time are
    converted using the standard offset.
    """
    convert = clocks.to_utc_by_own_clock if own_clocks else utc.to_utc
    return publish_table(
        convert(load_readings(spark, data_dir), time_zone), out_dir, "readings_utc"
    )


def zone_clocks(
    spark: SparkSession, data_dir: str, *, time_zone: str = utc.LOCAL_TIME_ZONE
) -> DataFrame:
    """Infer from each zone's readings whether its timestamps observe daylight saving time."""
    return clocks.zone_clocks(load_readings(spark, data_dir), time_zone)


def impute_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings with missing measures imputed using the zone mean."""
    return prepare.impute_group_mean(load_readings(spark, data_dir), MEASURE_COLUMNS)


def imputation_effect(
    spark: SparkSession, data_dir: str, *, days: DayRange = CALENDAR
) -> DataFrame:
    """Measure how zone-mean imputation would change each zone's cost and regression slope."""
    readings = load_readings(spark, data_dir)
    return prepare.imputation_effect(
        filter_day_range(readings, days.first, days.last), readings
    )


def melt_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the readings to one row per measure, for charts and time series stores."""
    return prepare.melt(load_readings(spark, data_dir), DIMENSION_COLUMNS)
