"""Detect silences: periods in which a zone publishes no messages for longer than a threshold.

A zone's activity is a set of intervals, none containing a gap longer than the threshold. New
messages can only add or merge intervals. The only state needed per zone is therefore its first and
last timestamp and the silences between them, no matter how late a message arrives.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    stack,
    when,
    zeroifnull,
)

from gridload.functions.clock import epoch_hour, seconds_between
from gridload.operators.arrays import repeat_rows
from gridload.operators.joins import attach, attach_scalars
from gridload.operators.selection import drop_missing
from gridload.scratch import checkpoint

ACTIVITY_INTERVAL_SCHEMA = (
    "location string, first_heard timestamp_ntz, last_heard timestamp_ntz"
)


def build_activity_intervals(messages: DataFrame, hours: int) -> DataFrame:
    """Return each zone's first and last publication per non-empty tumbling window of ``hours``.

    A gap longer than ``hours`` cannot fit inside a window, so no silence is lost. Downstream, the
    rows per zone are bounded by the calendar length.
    """
    window_id = floor(epoch_hour(col("published_at")) / hours).alias("slot")
    bounds = F.min("published_at").alias("first_heard"), F.max("published_at").alias(
        "last_heard"
    )
    return messages.groupBy("location", window_id).agg(*bounds).drop("slot")


def merge_intervals_by_zone(intervals: DataFrame) -> DataFrame:
    """Merge each zone's intervals into one, spanning its first to its last message."""
    bounds = F.min("first_heard").alias("first_heard"), F.max("last_heard").alias(
        "last_heard"
    )
    return intervals.groupBy("location").agg(*bounds)


def detect_silences(
    intervals: DataFrame, hours: int, known: DataFrame | None = None
) -> DataFrame:
    """Return ``last_heard``, ``alert_at`` and ``resumed_at`` for each gap longer than ``hours``.

    An ongoing gap is measured against the latest timestamp across all intervals. Intervals with a
    null zone contribute only to that timestamp. ``known`` supplies the silences inside any
    intervals already merged by ``merge_intervals_by_zone``.
    """

    def to_boundary_events(
        df: DataFrame, open_column: str, close_column: str
    ) -> DataFrame:
        boundaries = stack(lit(2), open_column, lit(1), close_column, lit(-1))
        non_null = drop_missing(df, ["location", open_column, close_column])
        return non_null.select("location", boundaries.alias("time", "step"))

    events = to_boundary_events(intervals, "first_heard", "last_heard")
    if known is not None:
        events = events.union(to_boundary_events(known, "resumed_at", "last_heard"))
    window = Window.partitionBy("location").orderBy("time")
    gaps = events.select(
        "location",
        col("time").alias("last_heard"),
        (col("time") + expr("INTERVAL 1 HOUR") * hours).alias("alert_at"),
        lead("time").over(window).alias("resumed_at"),
        F.sum("step").over(window).alias("n_open"),
    ).filter(col("n_open") == 0)
    with_latest_time = attach_scalars(
        gaps, intervals.agg(F.max("last_heard").alias("clock"))
    )
    exceeds_threshold = coalesce("resumed_at", "clock") > col("alert_at")
    return with_latest_time.filter(exceeds_threshold).drop("n_open", "clock")


def filter_affected_silences(closed: DataFrame, heard: DataFrame) -> DataFrame:
    """Keep the ``closed`` silences that their zone's new intervals in ``heard`` could change.

    Filtering per zone stops one very late message from shuffling every other zone's old silences.
    """
    zone_starts = merge_intervals_by_zone(heard).select("location", "first_heard")
    is_affected = col("resumed_at") >= col("first_heard")
    return (
        attach(closed, zone_starts, ["location"])
        .filter(is_affected)
        .drop("first_heard")
    )


def silence_changes(
    spans: DataFrame, closed: DataFrame, heard: DataFrame, hours: int
) -> DataFrame:
    """Return the silences added or retracted by the new intervals in ``heard``.

    ``stands`` is true for an addition and false for a retraction. ``closed`` holds the silences
    inside the previous ``spans``. It may omit those dropped by ``filter_affected_silences``, since
    they cannot have changed.
    """
    previous = closed.unionByName(detect_silences(spans, hours))
    current = detect_silences(spans.unionByName(heard), hours, known=closed)
    signed = current.withColumn("sign", lit(1)).unionByName(
        previous.withColumn("sign", lit(-1))
    )
    diff = signed.groupBy(current.columns).agg(F.sum("sign").alias("net"))
    return diff.filter(col("net") != 0).select(
        *current.columns, (col("net") > 0).alias("stands")
    )


def daily_availability(messages: DataFrame, hours: int) -> DataFrame:
    """Compute the fraction of time with no active alert, per non-null zone and ``feed_date``.

    A zone is monitored from its first message to the last message in the feed, and is overdue from
    ``hours`` after a message until its next one. ``n_alerts`` counts the alerts raised on the date.
    Dates with no monitored time are omitted; monitored dates with no messages are included.
    """
    if hours < 1:
        raise ValueError("a zone must be allowed at least an hour of silence")
    intervals = checkpoint(build_activity_intervals(messages, hours))
    monitored_periods = drop_missing(
        merge_intervals_by_zone(intervals), ["location"]
    ).select("location", col("first_heard").alias("start"), lit(False).alias("overdue"))
    alerts = detect_silences(intervals, hours).select(
        "location",
        col("alert_at").alias("start"),
        lit(True).alias("overdue"),
        "resumed_at",
    )
    periods = attach_scalars(
        alerts.unionByName(monitored_periods, allowMissingColumns=True),
        intervals.agg(F.max("last_heard").alias("clock")),
    )
    daily_periods = _split_at_midnight(
        periods, col("start"), coalesce("resumed_at", "clock")
    )
    is_overdue = col("overdue")
    seconds = col("seconds")
    starts_on_date = col("start").cast("date") == col("feed_date")
    daily = daily_periods.groupBy("location", "feed_date").agg(
        F.sum(when(~is_overdue, seconds)).cast("double").alias("watched_seconds"),
        zeroifnull(F.sum(when(is_overdue, seconds)))
        .cast("double")
        .alias("overdue_seconds"),
        count_if(is_overdue & starts_on_date).alias("n_alerts"),
    )
    return daily.withColumn(
        "availability", 1 - col("overdue_seconds") / col("watched_seconds")
    )


def _split_at_midnight(periods: DataFrame, start: Column, end: Column) -> DataFrame:
    """Split each period into one row per ``feed_date`` with a positive duration in ``seconds``."""
    first_day = start.cast("date")
    last_day = end.cast("date")
    day = date_add(first_day, col("step").cast("int"))
    clipped_start = greatest(start, day.cast("timestamp_ntz"))
    clipped_end = least(end, date_add(day, 1).cast("timestamp_ntz"))
    return (
        repeat_rows(periods, datediff(last_day, first_day) + 1, "step", spread=True)
        .withColumns(
            {"feed_date": day, "seconds": seconds_between(clipped_start, clipped_end)}
        )
        .filter(col("seconds") > 0)
    )
