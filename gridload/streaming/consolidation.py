"""Streaming job that merges CSV exports and the live feed into a single readings table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from gridload.operators import ingest
from gridload.operators.joins import attach
from gridload.operators.quality import has_key, keyless_rows
from gridload.schema import (
    READING_COLUMNS,
    READING_KEY,
    READINGS_SCHEMA,
    REJECT_REASON_COLUMN,
)
from gridload.scratch import checkpoint
from gridload.sources.exports import CSV_FILE_PATTERN, open_exports
from gridload.sources.tables import current_readings, stream_feed
from gridload.streaming.ingest import export_quarantine
from gridload.streaming.runner import StreamJob

_SOURCE_COLUMNS = ("file_name", "message_id", "issued_at")
_SOURCE_SCHEMA = "file_name string, message_id long, issued_at timestamp_ntz"
_KEY_SCHEMA = "location string, datetime_hourly timestamp_ntz"


def consolidate_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed_dir: str | None = None,
    every: str | None = None,
    day_format: str | None = None,
    ts_format: str | None = None,
    file_pattern: str = CSV_FILE_PATTERN,
) -> DataFrame:
    """Upsert incoming exports and messages into ``readings`` without double-counting overlaps.

    Each zone and timestamp keeps the rows from its latest source, by received time for files and
    publish time for messages. Ties prefer messages, then the highest message ID or file name. The
    feed is read from ``feed_dir``, which defaults to ``data_dir``. Invalid files and lines go to
    ``export_quarantine``, and rows missing a zone or timestamp go to ``keyless_rows``.

    Micro-batches never scan ``readings``. They look up their keys in the narrow ``reading_sources``
    table, reading only the days that contain their timestamps.
    """
    job = StreamJob(spark, "consolidate_readings", out_dir, every)
    exports = open_exports(spark, data_dir, file_pattern)
    readings = job.table(
        "readings", f"{READINGS_SCHEMA.toDDL()}, {_SOURCE_SCHEMA}", dated_by="day"
    )
    sources = job.table(
        "reading_sources", f"{_KEY_SCHEMA}, {_SOURCE_SCHEMA}", "datetime_hourly"
    )
    quarantine = export_quarantine(job, exports)
    keyless_table = job.table("keyless_rows", dated_by="issued_at")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        files, messages = (
            _flatten_struct(batch_df, column) for column in ("export", "message")
        )
        lines = ingest.validate_lines(exports.lines_of(files), day_format, ts_format)
        parsed = checkpoint(ingest.split_readings_and_errors(lines))
        quarantine.append(_flatten_struct(parsed, REJECT_REASON_COLUMN), batch_id)
        file_times = files.groupBy("file_name").agg(
            F.max("received_at").alias("issued_at")
        )
        file_rows = attach(
            parsed.filter(isnull(REJECT_REASON_COLUMN)), file_times, ["file_name"]
        )
        feed_rows = messages.distinct().withColumnRenamed("published_at", "issued_at")
        rows = file_rows.unionByName(feed_rows, True).select(
            *READING_COLUMNS, *_SOURCE_COLUMNS
        )
        keyless_table.append_new(keyless_rows(rows), _SOURCE_COLUMNS)
        candidates = rows.filter(has_key())
        source_updates = checkpoint(
            _prevailing(candidates, sources.read(candidates.select(*READING_KEY)))
        )
        readings.revise(
            attach(candidates, source_updates, source_updates.columns), batch_id
        )
        # Write sources last, so a replay sees either the old sources or its rows already committed.
        sources.revise(source_updates, batch_id)

    files = exports.arrivals().select(struct("*").alias("export"))
    feed = stream_feed(spark, feed_dir or data_dir).select(struct("*").alias("message"))
    job.follow(files.unionByName(feed, allowMissingColumns=True), upsert_batch)
    return current_readings(readings).drop("issued_at")


def _flatten_struct(df: DataFrame, struct_column: str) -> DataFrame:
    return df.filter(col(struct_column).isNotNull()).select(f"{struct_column}.*")


def _precedence_key() -> Column:
    # Files have a null message_id and nulls sort first, so messages take precedence on ties.
    return struct("issued_at", "message_id", "file_name")


def _prevailing(entrants: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each key's latest incoming source, unless the stored source is at least as recent."""

    def get_latest_sources(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(*READING_KEY).agg(F.max(_precedence_key()).alias(alias))

    joined = get_latest_sources(entrants, "best").join(
        get_latest_sources(stored, "held"), list(READING_KEY), "left"
    )
    updates = joined.filter(col("held").isNull() | (col("best") > col("held")))
    return updates.select(*READING_KEY, "best.*")
