"""Input table schemas and column names shared by all jobs."""

import re
from collections.abc import Sequence

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DIMENSION_COLUMNS = ("location", "datetime_hourly", "day", "hour")
MEASURE_COLUMNS = ("energy", "energy_normalized", "t_f", "lmp", "total_lmp")
READING_COLUMNS = DIMENSION_COLUMNS + MEASURE_COLUMNS

ZONE_KEY = ("location",)
# Upsert key: a correction replaces all stored rows that match on these two columns.
READING_KEY = ("location", "datetime_hourly")

# Default zones: the pair compared in reports, and the single zone for heat maps and spreads.
DEFAULT_ZONE_PAIR = ("VT", "NEMA")
MAIN_ZONE = "NEMA"

# Struct column, non-null for rejected rows. They are written with the table but excluded on read.
REJECT_REASON_COLUMN = "set_aside"

# The number of the batch that wrote a row. It increases with each write.
BATCH_COLUMN = "batch"

READINGS_SCHEMA = StructType(
    [
        StructField("location", StringType()),
        StructField("datetime_hourly", TimestampNTZType()),
        StructField("day", DateType()),
        StructField("hour", IntegerType()),
        *(StructField(measure, DoubleType()) for measure in MEASURE_COLUMNS),
    ]
)

FEED_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("published_at", TimestampNTZType()),
        *READINGS_SCHEMA,
    ]
)

REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("requested_at", TimestampNTZType()),
        StructField("lo_offset", IntegerType()),
        StructField("hi_offset", IntegerType()),
        StructField("left_location", StringType()),
        StructField("right_location", StringType()),
    ]
)

EXPORT_ARCHIVE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("content", StringType()),
    ]
)

RECEIVED_EXPORTS_SCHEMA = StructType(
    [*EXPORT_ARCHIVE_SCHEMA, StructField("received_at", TimestampNTZType())]
)


def make_zone_column_names(zones: Sequence[str]) -> list[str]:
    """Return sanitised lower-case column names for zones, numbering them all if any collide."""
    names = [re.sub(r"\W+", "_", zone.lower()) for zone in zones]
    if len(set(names)) == len(names):
        return names
    return [f"{name}_{index}" for index, name in enumerate(names, start=1)]
