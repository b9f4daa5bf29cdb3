"""Jobs that sync stored tables with the feed of new and corrected readings.

The merge and refresh jobs track which message was applied to each key. They can safely be rerun
with the same feed, an extended feed or only its latest messages, and an older message never
overwrites a newer one.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridload.operators import corrections, history
from gridload.operators.quality import keyless_rows
from gridload.operators.revisions import keep_latest_revisions
from gridload.schema import BATCH_COLUMN, FEED_SCHEMA, READING_COLUMNS
from gridload.scratch import checkpoint, resolve_separate_output_dir, resolve_output_dir
from gridload.sources.store import CHANGES, FULL, Table, publish_table
from gridload.sources.tables import current_readings, load_feed, load_readings


def merge_reading_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the ``readings`` table and return the stored result.

    The first run initialises the table from the data directory, unless an ingest job or stream has
    already created it. Messages missing a zone or timestamp are written to ``feed_quarantine``.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    feed = load_feed(spark, data_dir)
    target = Table(spark, f"{out_dir}/readings", FEED_SCHEMA, dated_by="day")
    if not target.exists():
        target.replace(load_readings(spark, data_dir))
    _quarantine_keyless_rows(feed, out_dir)
    latest_messages = corrections.get_latest_messages(feed)
    pending = checkpoint(
        corrections.not_yet_applied(
            latest_messages, _read_merged_batches(spark, out_dir)
        )
    )
    if not pending.isEmpty():
        target.revise(pending)
    return current_readings(target).select(*READING_COLUMNS, "message_id")


def refresh_daily_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recompute the ``daily_summary`` zone-days affected by the feed and return the stored table.

    The first run builds the summary from the readings. Each restated day is rewritten, with a count
    of 0 if it has no rows left. Corrections are recorded in ``applied_corrections`` only after the
    summary is updated, so a failure between the two writes can be recovered by rerunning the job.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    readings_loader = partial(load_readings, spark, data_dir)
    summary = Table(spark, f"{out_dir}/daily_summary", dated_by="day")
    if not summary.exists():
        initial_summary = corrections.daily_summary(readings_loader())
        summary.replace(initial_summary.withColumn("restated", lit(False)))
    applied = Table(
        spark, f"{out_dir}/applied_corrections", FEED_SCHEMA, dated_by="datetime_hourly"
    )
    latest_messages = corrections.get_latest_messages(load_feed(spark, data_dir))
    latest_applied = corrections.get_latest_messages(applied.read())
    pending = checkpoint(corrections.not_yet_applied(latest_messages, latest_applied))
    if not pending.isEmpty():
        restated = corrections.restate_days(readings_loader, latest_applied, pending)
        summary.revise(restated.withColumn("restated", lit(True)))
        applied.revise(pending)
    return keep_latest_revisions(summary.history(), corrections.ZONE_DAY).filter(
        col("n_rows") > 0
    )


def reading_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every version of each reading, with its validity interval, to ``reading_history``.

    Messages missing a zone or timestamp are written to ``feed_quarantine``.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    _quarantine_keyless_rows(load_feed(spark, data_dir), out_dir)
    return publish_table(
        _build_reading_history(spark, data_dir),
        out_dir,
        "reading_history",
        dated_by="day",
    )


def readings_as_of(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = datetime(2022, 1, 1),
) -> DataFrame:
    """Write a point-in-time snapshot of ``readings`` at ``as_of``, for reproducing past reports.

    The snapshot is built from the data directory's ``reading_history`` if it exists, otherwise from
    its readings and feed. Report jobs can then use the output directory as their data directory.
    """
    history_table = Table(spark, f"{data_dir}/reading_history")
    versions = (
        history_table.read()
        if history_table.exists()
        else _build_reading_history(spark, data_dir)
    )
    snapshot = history.get_snapshot_as_of(versions, as_of)
    return publish_table(
        snapshot,
        resolve_separate_output_dir(spark, data_dir, out_dir),
        "readings",
        dated_by="day",
    )


def _read_merged_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the ``readings`` batches that may contain feed messages.

    These are the change batches and any full batch compacted from them. The initial load, which
    makes up most of the table, is not scanned.
    """
    table = Table(spark, f"{out_dir}/readings", FEED_SCHEMA)
    is_merged = (
        "message_id" in Table(spark, f"{out_dir}/readings").history(kind=FULL).columns
    )
    batches = table.batches(CHANGES) + (table.batches(FULL) if is_merged else [])
    return table.history().filter(
        col(BATCH_COLUMN).isin([batch.number for batch in batches])
    )


def _build_reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.reading_history(
        load_readings(spark, data_dir), load_feed(spark, data_dir)
    )


def _quarantine_keyless_rows(feed: DataFrame, out_dir: str) -> None:
    table = Table(feed.sparkSession, f"{out_dir}/feed_quarantine")
    table.append_new(keyless_rows(feed).distinct(), ["message_id"])
