"""Jobs that process all date range requests at once. Offsets are relative to the calendar start."""

from pyspark.sql import DataFrame, SparkSession

from gridload.days import CALENDAR, DayRange
from gridload.operators import requests
from gridload.sources.store import publish_table
from gridload.sources.tables import load_feed, load_readings, load_requests


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_requests(spark, data_dir), load_readings(spark, data_dir)


def compute_request_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    calendar: DayRange = CALENDAR
) -> DataFrame:
    """Compute the total cost, peak load and temperature range for each requested zone.

    Invalid requests are quarantined in ``invalid_requests`` with the reason.
    """
    requests_df, readings = _load_inputs(spark, data_dir)
    publish_table(
        requests.invalid_requests(requests_df, calendar), out_dir, "invalid_requests"
    )
    return requests.request_totals(requests_df, readings, calendar)


def request_fits(
    spark: SparkSession, data_dir: str, *, calendar: DayRange = CALENDAR
) -> DataFrame:
    """Refit each requested zone's demand model on the requested date range."""
    return requests.request_fits(*_load_inputs(spark, data_dir), calendar)


def request_peak_shares(
    spark: SparkSession, data_dir: str, *, calendar: DayRange = CALENDAR
) -> DataFrame:
    """Compute the share of time each zone's load was near its peak within the requested range."""
    return requests.request_peak_shares(*_load_inputs(spark, data_dir), calendar)


def request_hour_profiles(
    spark: SparkSession, data_dir: str, *, calendar: DayRange = CALENDAR
) -> DataFrame:
    """Aggregate each request's temperature and price heatmaps into hour-of-day profiles."""
    return requests.request_hour_profiles(*_load_inputs(spark, data_dir), calendar)


def estimate_request_curves(
    spark: SparkSession, data_dir: str, *, calendar: DayRange = CALENDAR, step: int = 10
) -> DataFrame:
    """Estimate the load duration curves of both zones in each request."""
    return requests.approx_request_curves(
        *_load_inputs(spark, data_dir), calendar, step
    )


def outdated_requests(
    spark: SparkSession, data_dir: str, *, calendar: DayRange = CALENDAR
) -> DataFrame:
    """Report the new and corrected readings received for each request's zones since it was made."""
    requests_df = load_requests(spark, data_dir)
    feed = load_feed(spark, data_dir)
    return requests.outdated_requests(requests_df, feed, calendar)
