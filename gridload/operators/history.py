"""Version history of readings with validity intervals (SCD Type 2)."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gridload.functions.clock import start_of_day
from gridload.operators.corrections import get_latest_per_key
from gridload.operators.joins import attach
from gridload.operators.quality import has_key
from gridload.operators.ranking import running_max
from gridload.schema import READING_COLUMNS, READING_KEY
from gridload.scratch import checkpoint


def reading_history(readings: DataFrame, feed: DataFrame) -> DataFrame:
    """Return all readings and corrections with their ``[valid_from, valid_to)`` intervals.

    A stored reading is the initial version, and a message is valid from its publication time. If a
    key's messages share a publication time, only the highest ``message_id`` is kept. Each version
    is valid until the key's next one, and unbounded ends are null. Messages with a null zone or
    timestamp are dropped.

    The stored readings are not sorted, and a skewed key with many versions is split across tasks.
    """
    epoch = start_of_day(date(1970, 1, 1))
    versions = checkpoint(
        get_latest_per_key(feed.filter(has_key()), *READING_KEY, "published_at")
    )
    # Age reverses the time order, so the next version has the maximum age among newer versions.
    with_age = versions.withColumn("age", epoch - col("published_at"))
    corrections = running_max(with_age, "age", READING_KEY, ["age"]).select(
        *READING_COLUMNS,
        "message_id",
        col("published_at").alias("valid_from"),
        (epoch - col("age_before")).alias("valid_to"),
    )
    first_updates = versions.groupBy(*READING_KEY).agg(
        F.min("published_at").alias("valid_to")
    )
    stored = attach(
        readings.select(*READING_COLUMNS), first_updates, READING_KEY, "left"
    )
    return corrections.unionByName(stored, allowMissingColumns=True)


def get_snapshot_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the readings in a ``reading_history`` that were valid at the given wall-clock time."""
    as_of_ts = lit(as_of.isoformat()).cast("timestamp_ntz")
    has_started = col("valid_from").isNull() | (col("valid_from") <= as_of_ts)
    not_expired = col("valid_to").isNull() | (col("valid_to") > as_of_ts)
    return history.filter(has_started & not_expired).select(*READING_COLUMNS)
