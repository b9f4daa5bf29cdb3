"""Jobs for hour-by-day heatmaps of temperature and price."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridload.days import CALENDAR, DayRange
from gridload.models import completion
from gridload.operators import heatmaps
from gridload.schema import MAIN_ZONE
from gridload.scratch import resolve_output_dir
from gridload.sources.store import Table, publish_table
from gridload.sources.tables import load_readings


def temperature_heatmap(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: DayRange = CALENDAR,
    location: str = MAIN_ZONE,
) -> DataFrame:
    """Write a zone's mean temperature matrix to ``temperature_heatmap`` and return it unpivoted."""
    matrix = heatmaps.temperature_heatmap(
        load_readings(spark, data_dir, days), location
    )
    return heatmaps.unpivot_heatmap(
        publish_table(matrix, out_dir, "temperature_heatmap"), "mean_t_f"
    )


def price_heatmap(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: DayRange = CALENDAR,
    location: str = MAIN_ZONE,
) -> DataFrame:
    """Write a zone's mean price matrix to ``price_heatmap`` and return it unpivoted."""
    matrix = heatmaps.price_heatmap(load_readings(spark, data_dir, days), location)
    return heatmaps.unpivot_heatmap(
        publish_table(matrix, out_dir, "price_heatmap"), "mean_lmp"
    )


def hour_day_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature and price heatmaps of all zones in long format."""
    return heatmaps.hour_day_mean(
        load_readings(spark, data_dir), *heatmaps.HEATMAP_MEASURES
    )


def monthly_price_sheets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: date | None = None,
) -> DataFrame:
    """Write every zone's price matrix to ``price_sheets``, partitioned by month.

    If ``month`` is given, only the month containing that date is overwritten; otherwise the whole
    table is replaced. Returns all stored months.
    """
    days = None if month is None else DayRange.month_of(month)
    matrices = heatmaps.monthly_price_sheets(load_readings(spark, data_dir, days))
    table = Table(
        spark, f"{resolve_output_dir(spark, out_dir)}/price_sheets", dated_by="month"
    )
    if month is None:
        return table.replace(matrices)
    table.replace_month(matrices, month)
    return table.read()


def price_spread(
    spark: SparkSession, data_dir: str, *, main_zone: str = MAIN_ZONE
) -> DataFrame:
    """Compute each zone's price spread against the main zone, by month and hour of day."""
    return heatmaps.price_spread(load_readings(spark, data_dir), main_zone)


def heatmap_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between the price and temperature heatmaps per zone and month."""
    return heatmaps.heatmap_correlation(load_readings(spark, data_dir))


def complete_heatmaps(
    spark: SparkSession, data_dir: str, *, hold_out_every: int = 10
) -> DataFrame:
    """Impute missing cells in each zone's heatmaps, holding out some known cells for evaluation."""
    return completion.complete_heatmaps(load_readings(spark, data_dir), hold_out_every)
