"""Streaming alert jobs that compare live readings with historical baselines.

Baselines are computed from the stored readings and persisted on the first run, so a restart uses
the same thresholds.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, sqrt

from gridload.days import CALENDAR, DayRange
from gridload.functions.clock import month_of
from gridload.functions.moments import Moments
from gridload.operators.corrections import MESSAGE_ORDER
from gridload.operators.joins import Lookup
from gridload.operators.ranking import running_max
from gridload.operators.regression import X, Y, fitted_value, pair_moments
from gridload.operators.revisions import keep_latest_revisions
from gridload.operators.selection import drop_missing
from gridload.schema import ZONE_KEY
from gridload.scratch import checkpoint
from gridload.sources.tables import load_readings, stream_feed
from gridload.streaming.runner import StreamJob

_ZONE_MONTH_KEY = ("location", "month")
_PEAK_ALERT_SCHEMA = (
    "message_id long, location string, month date, energy double, previous_peak double, "
    "published_at timestamp_ntz"
)
_RESIDUAL_ALERT_SCHEMA = (
    "message_id long, location string, y_fit double, residual double, rmse double, "
    "published_at timestamp_ntz"
)
# Below this RMSE the fit is effectively exact and gives no usable residual threshold.
_MIN_RMSE = 1e-6


def stream_new_peaks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``peak_alerts``: the messages that set a new monthly peak load for their zone.

    An out-of-order message updates the alerts published after it, retracting those that no longer
    exceed their ``previous_peak``. A message that did not trigger an alert can never do so later,
    so the active alerts are the only state required.
    """
    job = StreamJob(spark, "new_peaks", out_dir, every)
    alerts = job.table("peak_alerts", _PEAK_ALERT_SCHEMA, dated_by="month")
    peaks_table = job.table("stored_peaks")
    if not peaks_table.exists():
        by_month = _get_loads_with_month(load_readings(spark, data_dir)).groupBy(
            *_ZONE_MONTH_KEY
        )
        peaks_table.replace(by_month.agg(F.max("energy").alias("stored_peak")))
    stored_peaks = Lookup(peaks_table.read(), _ZONE_MONTH_KEY)

    def get_active_alerts(keys: DataFrame | None = None) -> DataFrame:
        latest_alerts = keep_latest_revisions(alerts.history(keys), ["message_id"])
        return latest_alerts.filter(_exceeds_peak("previous_peak"))

    def update_alerts(messages: DataFrame, batch_id: int) -> None:
        active = get_active_alerts(messages.select(*_ZONE_MONTH_KEY)).withColumn(
            "alerted", lit(True)
        )
        combined = stored_peaks.join(
            active.unionByName(messages, allowMissingColumns=True), "left"
        )
        candidates = checkpoint(
            combined.filter(_exceeds_peak("stored_peak"))
            .groupBy(*messages.columns, "stored_peak")
            .agg(count("alerted").alias("n_alerted"))
        )
        updates = (
            running_max(candidates, "energy", _ZONE_MONTH_KEY, MESSAGE_ORDER)
            .withColumn("previous_peak", greatest("energy_before", "stored_peak"))
            .filter(_exceeds_peak("previous_peak") | (col("n_alerted") > 0))
        )
        alerts.revise(updates.select(*messages.columns, "previous_peak"), batch_id)

    loads = _get_loads_with_month(stream_feed(spark, data_dir))
    job.follow(loads.select(*_ZONE_MONTH_KEY, *MESSAGE_ORDER, "energy"), update_alerts)
    return get_active_alerts().drop("published_at")


def _get_loads_with_month(df: DataFrame) -> DataFrame:
    return drop_missing(df, ["location", "day", "energy"]).withColumn(
        "month", month_of("day")
    )


def _exceeds_peak(peak_column: str) -> Column:
    return col(peak_column).isNull() | (col("energy") > col(peak_column))


def stream_residual_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
    days: DayRange = CALENDAR,
    sigmas: float = 3.0,
) -> DataFrame:
    """Append messages whose load deviates from their zone's demand model to ``residual_alerts``.

    The linear models are fitted to the stored readings in ``days`` and saved as ``alert_models``.
    A message triggers an alert if its absolute residual exceeds ``sigmas`` times the model's RMSE.
    """
    job = StreamJob(spark, "residual_alerts", out_dir, every)
    alerts = job.table(
        "residual_alerts", schema=_RESIDUAL_ALERT_SCHEMA, dated_by="published_at"
    )
    models_table = job.table("alert_models")
    if not models_table.exists():
        models_table.replace(_fit_alert_models(load_readings(spark, data_dir, days)))
    models = Lookup(models_table.read(), ZONE_KEY)

    def score_batch(messages: DataFrame, batch_id: int) -> None:
        outliers = checkpoint(
            models.join(messages)
            .withColumns({"y_fit": fitted_value(), "residual": col(Y) - fitted_value()})
            .filter(F.abs("residual") > sigmas * col("rmse"))
            .select(*MESSAGE_ORDER, "location", "y_fit", "residual", "rmse")
            .distinct()
        )
        # Only alerts need deduplicating on redelivery, so the alerts table is sufficient state.
        existing_alerts = alerts.read(matching=outliers.select(*MESSAGE_ORDER))
        alerts.append(
            outliers.join(existing_alerts, "message_id", "left_anti"), batch_id
        )

    job.follow(
        stream_feed(spark, data_dir).select(*MESSAGE_ORDER, "location", X, Y),
        score_batch,
    )
    return alerts.read().drop("published_at")


def _fit_alert_models(readings: DataFrame) -> DataFrame:
    moments = Moments()
    return (
        pair_moments(drop_missing(readings, ZONE_KEY), "location")
        .withColumn("rmse", sqrt(moments.least_squared_error / moments.n))
        .filter(col("rmse") >= _MIN_RMSE)
        .select("location", *moments.line(), "rmse")
    )
