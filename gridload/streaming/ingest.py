"""Streaming jobs that ingest readings into tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from gridload.functions.sums import total
from gridload.operators import ingest
from gridload.operators.corrections import get_latest_per_key
from gridload.operators.quality import has_key, keyless_rows
from gridload.operators.revisions import keep_latest_revisions
from gridload.schema import (
    FEED_SCHEMA,
    READING_COLUMNS,
    READING_KEY,
    READINGS_SCHEMA,
    REJECT_REASON_COLUMN,
)
from gridload.sources.exports import (
    CSV_FILE_PATTERN,
    ExportArchive,
    ExportFiles,
    open_exports,
)
from gridload.sources.store import Table
from gridload.sources.tables import current_readings, stream_feed
from gridload.streaming.runner import StreamJob


def export_quarantine(job: StreamJob, exports: ExportArchive | ExportFiles) -> Table:
    """Return the job's quarantine table, first recording any files the stream will never read."""
    table = job.table(
        "export_quarantine", schema="file_name string, reason string, detail string"
    )
    if isinstance(exports, ExportFiles):
        skipped = ingest.split_readings_and_errors(
            ingest.validate_lines(exports.unread_files())
        )
        table.append(
            skipped.select(f"{REJECT_REASON_COLUMN}.*").join(
                table.read(), "file_name", "left_anti"
            )
        )
    return table


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
    day_format: str | None = None,
    ts_format: str | None = None,
    file_pattern: str = CSV_FILE_PATTERN,
) -> DataFrame:
    """Append incoming CSV exports to ``readings``, processing each file exactly once.

    Rejected files and lines go to ``export_quarantine``. The feed may be merged into the same
    readings table between runs. Returns a summary of that table per zone and day.
    """
    job = StreamJob(spark, "csv_ingest", out_dir, every)
    exports = open_exports(spark, data_dir, file_pattern)
    readings = job.table(
        "readings",
        schema=f"file_name string, {READINGS_SCHEMA.toDDL()}",
        dated_by="day",
    )
    quarantine = export_quarantine(job, exports)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = ingest.validate_lines(
            exports.lines_of(batch_df), day_format, ts_format
        )
        quarantine_rejects = partial(quarantine.append, batch=batch_id)
        readings.append(
            ingest.split_readings_and_errors(validated), batch_id, quarantine_rejects
        )

    job.follow(exports.arrivals(), ingest_batch)
    return (
        current_readings(readings)
        .groupBy("location", "day")
        .agg(
            count_distinct("file_name").alias("n_files"),
            count("*").alias("n_rows"),
            F.max("energy").alias("peak"),
            total("total_lmp").alias("total_cost"),
        )
    )


def stream_upsert_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest feed message for each zone and timestamp into ``current_readings``.

    The state store holds the latest message per key, and each micro-batch writes those that
    changed. Messages missing a zone or timestamp go to ``keyless_messages``.
    """
    job = StreamJob(spark, "upsert_readings", out_dir, every)
    readings = job.table("current_readings", FEED_SCHEMA, dated_by="datetime_hourly")
    quarantine = job.table("keyless_messages")

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        quarantine.append_new(keyless_rows(updates), ["message_id"])
        readings.revise(updates.filter(has_key()), batch_id)

    # Deduplicate messages with a missing key by message_id, so distinct ones are not collapsed.
    feed = stream_feed(spark, data_dir).withColumn(
        "stray", when(~has_key(), col("message_id"))
    )
    job.follow_state(
        get_latest_per_key(feed, *READING_KEY, "stray").drop("stray"), upsert_batch
    )
    latest_readings = keep_latest_revisions(readings.history(), READING_KEY)
    return latest_readings.select(*READING_COLUMNS, "message_id", "published_at")
