"""Streaming job that detects when a zone stops reporting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridload.days import DayRange
from gridload.operators.revisions import keep_latest_revisions
from gridload.operators.silence import (
    ACTIVITY_INTERVAL_SCHEMA,
    silence_changes,
    merge_intervals_by_zone,
    build_activity_intervals,
    filter_affected_silences,
)
from gridload.scratch import checkpoint
from gridload.sources.tables import stream_feed
from gridload.streaming.runner import StreamJob

# Including resumed_at in the key keeps all versions of an alert in the same monthly partition.
_ALERT_KEY = ["location", "last_heard", "resumed_at"]
_ALERT_SCHEMA = """location string, last_heard timestamp_ntz,
    alert_at timestamp_ntz, resumed_at timestamp_ntz, stands boolean"""


def stream_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
    hours: int = 3,
) -> DataFrame:
    """Maintain ``silence_alerts``: gaps in which a zone published nothing for more than ``hours``.

    An alert opens once any message is published after its ``alert_at`` and closes when the zone
    resumes reporting. Timers would require a watermark, which drops late messages. Instead, each
    micro-batch is compared with ``zone_spans`` (each zone's first and last publish time) and the
    alerts that ended since the zone's earliest message in the batch. A late message can shorten,
    split or retract any alert. Only changes are written, and alerts predating the batch are not read.
    """
    if hours < 1:
        raise ValueError("a zone must be allowed at least an hour of silence")
    job = StreamJob(spark, "silence_alerts", out_dir, every)
    alerts = job.table("silence_alerts", _ALERT_SCHEMA, dated_by="resumed_at")
    spans = job.table("zone_spans", ACTIVITY_INTERVAL_SCHEMA)

    def get_valid_alerts(versions: DataFrame) -> DataFrame:
        return (
            keep_latest_revisions(versions, _ALERT_KEY).filter("stands").drop("stands")
        )

    def update_alerts(messages: DataFrame, batch_id: int) -> None:
        intervals = checkpoint(build_activity_intervals(messages, hours))
        previous_spans = spans.read()
        first_day = (
            intervals.agg(F.min("first_heard").cast("date")).first()[0] or date.max
        )
        affected = filter_affected_silences(
            alerts.history(days=DayRange(first_day, date.max)), intervals
        )
        alerts.revise(
            silence_changes(
                previous_spans, get_valid_alerts(affected), intervals, hours
            ),
            batch_id,
        )
        # Write spans last, so a replay sees either the old spans or its alerts already committed.
        spans.replace(merge_intervals_by_zone(intervals.union(previous_spans)))

    job.follow(
        stream_feed(spark, data_dir).select("location", "published_at"), update_alerts
    )
    return get_valid_alerts(alerts.history())
