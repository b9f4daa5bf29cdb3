"""Readers for the input tables in a data directory, with validation and cleaning on load.

NaN and infinite measures are converted to null here, so downstream code only has to handle nulls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from gridload.days import DayRange
from gridload.functions.numbers import finite_or_null
from gridload.operators.revisions import drop_superseded
from gridload.operators.selection import filter_day_range
from gridload.schema import (
    FEED_SCHEMA,
    MEASURE_COLUMNS,
    READING_KEY,
    READINGS_SCHEMA,
    REQUESTS_SCHEMA,
)
from gridload.settings import BATCH_BYTES
from gridload.sources.store import CHANGES, Table


def conform_to_schema(df: DataFrame, schema: StructType = READINGS_SCHEMA) -> DataFrame:
    """Select and cast the columns in ``schema``, replacing non-finite measures with null."""
    available_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in schema.names if name not in available_columns]
    if missing_columns:
        raise ValueError(f"the input lacks the columns {', '.join(missing_columns)}")
    typed_df = df.select([col(field.name).cast(field.dataType) for field in schema])
    measure_exprs = {
        name: finite_or_null(col(name))
        for name in MEASURE_COLUMNS
        if name in schema.names
    }
    return typed_df.toDF(*schema.names).withColumns(measure_exprs)


def load_readings(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Load the readings from a data directory, optionally filtered to ``days``.

    Uses the ``readings`` table written by an ingest or merge job if it exists, and otherwise falls
    back to the Parquet file or directory ``readings.parquet``.
    """
    table = Table(spark, f"{data_dir}/readings", READINGS_SCHEMA)
    if table.exists():
        readings_df = conform_to_schema(current_readings(table, days))
    else:
        readings_df = conform_to_schema(
            spark.read.parquet(f"{data_dir}/readings.parquet")
        )
    return (
        readings_df
        if days is None
        else filter_day_range(readings_df, days.first, days.last)
    )


def current_readings(table: Table, days: DayRange | None = None) -> DataFrame:
    """Return the readings that have not been superseded by a later correction for the same key."""
    if not table.batches(CHANGES):
        return table.read(days=days)
    return drop_superseded(
        table.history(days=days), table.history(kind=CHANGES), READING_KEY
    )


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed messages received so far, which contain new and corrected readings."""
    return conform_to_schema(
        spark.read.parquet(f"{data_dir}/reading_feed.parquet"), FEED_SCHEMA
    )


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load user requests for date ranges and zone pairs."""
    return conform_to_schema(
        spark.read.parquet(f"{data_dir}/range_requests.parquet"), REQUESTS_SCHEMA
    )


def build_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Build a stream reader that caps micro-batch size and lifts the default file age limit."""
    return spark.readStream.options(
        maxBytesPerTrigger=BATCH_BYTES.get(spark), maxFileAge="36500d"
    )


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file, or a directory of incoming Parquet files, as a stream."""
    # The file stream source rejects a single file's path but accepts a glob matching only that file.
    parent, _, name = path.rpartition("/")
    return conform_to_schema(
        build_file_stream_reader(spark).schema(schema).parquet(f"{parent}/{{{name}}}"),
        schema,
    )


def stream_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed in ``data_dir`` as a stream."""
    return stream_parquet(spark, f"{data_dir}/reading_feed.parquet", FEED_SCHEMA)


def stream_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the requests in ``data_dir`` as a stream."""
    return stream_parquet(spark, f"{data_dir}/range_requests.parquet", REQUESTS_SCHEMA)
