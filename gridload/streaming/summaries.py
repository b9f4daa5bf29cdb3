"""Streaming aggregations that count each distinct message once, including corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, when

from gridload.functions.sums import total
from gridload.operators.corrections import ZONE_DAY
from gridload.operators.duration import explode_curves, sketch_curves
from gridload.operators.heatmaps import HEATMAP_MEASURES, heatmap_cells
from gridload.operators.revisions import keep_latest_revisions
from gridload.operators.selection import drop_missing
from gridload.schema import ZONE_KEY
from gridload.sources.tables import stream_feed
from gridload.streaming.runner import StreamJob, deduplicate_messages

_ZONE_HOUR_KEY = ("location", "day", "hour")
_CURVE_STEP, _CURVE_RANK_ERROR = 5, 0.002
_TOTALS_SCHEMA = "location string, day date, n_on_time long, n_late long, total_cost double, peak double"


def stream_heatmap_cells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``heatmap_cells``: the feed's mean temperature and price per zone, day and hour."""
    job = StreamJob(spark, "heatmap_cells", out_dir, every)
    feed = stream_feed(spark, data_dir).select(
        "message_id", *_ZONE_HOUR_KEY, *HEATMAP_MEASURES
    )
    cells = heatmap_cells(
        deduplicate_messages(feed.filter(coalesce(*HEATMAP_MEASURES).isNotNull()))
    )
    table = job.table("heatmap_cells", cells.schema, dated_by="day")
    job.follow_state(cells, table.revise)
    return keep_latest_revisions(table.history(), _ZONE_HOUR_KEY)


def stream_duration_curve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``duration_curves``: each zone's approximate curve, from a bounded-size sketch."""
    job = StreamJob(spark, "duration_curve", out_dir, every)
    loads = stream_feed(spark, data_dir).select("message_id", "location", "energy")
    curves = sketch_curves(deduplicate_messages(loads), _CURVE_STEP, _CURVE_RANK_ERROR)
    points = explode_curves(curves, _CURVE_STEP).select(
        "location", "percent", "n_loads", "energy"
    )
    table = job.table("duration_curves", points.schema)
    job.follow_state(points, table.revise)
    return keep_latest_revisions(table.history(), [*ZONE_KEY, "percent"])


def stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
    grace_days: int = 1,
) -> DataFrame:
    """Maintain ``daily_totals``: the total cost and peak load per zone and day.

    Messages published more than ``grace_days`` after their day only count towards ``n_late`` and go
    to ``late_messages``. Lateness depends on publish time, not on arrival time or order.
    """
    job = StreamJob(spark, "daily_totals", out_dir, every)
    totals = job.table("daily_totals", _TOTALS_SCHEMA, dated_by="day")
    late_messages = job.table("late_messages")
    is_late = datediff(col("published_at").cast("date"), "day") > grace_days

    def update_totals(messages: DataFrame, batch_id: int) -> None:
        late_messages.append(messages.filter(is_late), batch_id)
        increments = messages.select(
            *ZONE_DAY,
            (~is_late).cast("long").alias("n_on_time"),
            is_late.cast("long").alias("n_late"),
            when(~is_late, col("total_lmp")).alias("total_cost"),
            when(~is_late, col("energy")).alias("peak"),
        )
        previous_totals = keep_latest_revisions(
            totals.history(matching=messages.select(*ZONE_DAY)), ZONE_DAY
        )
        updated_totals = (
            previous_totals.unionByName(increments)
            .groupBy(*ZONE_DAY)
            .agg(
                F.sum("n_on_time").alias("n_on_time"),
                F.sum("n_late").alias("n_late"),
                total("total_cost").alias("total_cost"),
                F.max("peak").alias("peak"),
            )
        )
        totals.revise(updated_totals, batch_id)

    job.follow_state(
        deduplicate_messages(drop_missing(stream_feed(spark, data_dir), ["day"])),
        update_totals,
    )
    return keep_latest_revisions(totals.history(), ZONE_DAY)
