"""Read web archive replicas from their folders in byte ranges.

Tasks list and open files directly through PyArrow file systems. As a result, hidden and empty files
are not skipped, file reads bypass the JVM, and there is no file size limit.
"""

import io
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from gridload.functions.numbers import ceil_div
from gridload.llm.tasks import Columns, map_batches
from gridload.llm.warc import RECORD_COLUMNS, ArchiveFile, to_column_batches
from gridload.operators.arrays import repeat_rows
from gridload.operators.joins import attach
from gridload.scratch import checkpoint
from gridload.settings import SHUFFLE_PARTITIONS
from gridload.sources.folders import Folder

# Matches WARC files and their text and metadata extracts, including those a crawler still has open.
ARCHIVE_NAME_PATTERN = r"(?i)\.(warc|wet|wat)(\.gz)?(\.open)?$"

_FILE_SCHEMA = "replica string, folder string, file_name string, size long"
_RANGE_KEY = ["replica", "file_name", "start"]
_BUFFER_BYTES = 2**22


def list_files(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Recursively list the files in each ``replica``'s ``folder`` with ``size`` and ``is_archive``.

    ``file_name`` is the path relative to the folder.
    """
    # Hadoop and PyArrow use different URI schemes for S3.
    uris = [
        re.sub("^s3a:", "s3:", Folder(spark, path).uri()) for path in folders.values()
    ]
    roots = spark.createDataFrame(pa.table({"replica": list(folders), "folder": uris}))
    files = map_batches(roots, _list_folders, _FILE_SCHEMA)
    return checkpoint(
        files.withColumn("is_archive", col("file_name").rlike(ARCHIVE_NAME_PATTERN))
    )


def read_files(files: DataFrame, range_bytes: int = 2**27) -> DataFrame:
    """Read the files from ``list_files``, matching ``warc.list_records`` for any ``range_bytes``.

    Each task speculatively starts at the first valid record in its range. That offset can be wrong
    after corrupt data or inside a record containing a nested archive. If it differs from where the
    previous range ended, the range is re-read from that end offset.
    """
    start = col("number") * range_bytes
    size = col("size")
    ranges = repeat_rows(files, greatest(ceil_div(size, range_bytes), lit(1)), "number")
    ranges = ranges.withColumns(
        {"start": start, "stop": least(start + range_bytes, size)}
    )
    records = checkpoint(
        _read_ranges(ranges.withColumn("entry", when(start == 0, start)))
    )
    while not (
        misaligned := checkpoint(_find_misaligned_ranges(ranges, records))
    ).isEmpty():
        aligned_records = attach(
            records, misaligned.select(_RANGE_KEY), _RANGE_KEY, "left_anti"
        )
        records = checkpoint(
            aligned_records.union(_read_ranges(misaligned.filter("entry < stop")))
        )
    return records.drop("start")


def _find_misaligned_ranges(ranges: DataFrame, records: DataFrame) -> DataFrame:
    """Return ranges whose first record is not at ``entry``, the end offset of earlier records."""
    extents = records.groupBy(_RANGE_KEY).agg(
        F.min("offset").alias("first"),
        F.max(col("offset") + col("length")).alias("end"),
    )
    file_window = Window.partitionBy("replica", "file_name").orderBy("start")
    entry_offset = F.max("end").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_misaligned = coalesce("first", "stop") != least("entry", "stop")
    with_entry = ranges.join(extents, _RANGE_KEY, "left").withColumn(
        "entry", entry_offset
    )
    return with_entry.filter((col("entry") >= col("start")) & is_misaligned)


def _read_ranges(ranges: DataFrame) -> DataFrame:
    repartitioned = ranges.repartition(
        SHUFFLE_PARTITIONS.get(ranges.sparkSession), *_RANGE_KEY
    )
    return map_batches(
        repartitioned, _read_range_batch, f"{RECORD_COLUMNS}, start long"
    )


def _read_range_batch(ranges: pa.RecordBatch) -> Iterator[Columns]:
    for row in ranges.to_pylist():
        filesystem, root = fs.FileSystem.from_uri(row["folder"])
        with filesystem.open_input_file(
            f"{root.rstrip('/')}/{row['file_name']}"
        ) as file:
            archive = ArchiveFile(
                io.BufferedReader(file, _BUFFER_BYTES), row["file_name"]
            )
            if (entry_offset := row["entry"]) is None:
                entry_offset = archive.first_sound(row["start"], row["stop"])
            if entry_offset is not None:
                range_key = {name: row[name] for name in _RANGE_KEY}
                yield from to_column_batches(
                    archive.records(entry_offset, row["stop"]), range_key
                )


def _list_folders(roots: pa.RecordBatch) -> Iterator[Columns]:
    for row in roots.to_pylist():
        filesystem, root = fs.FileSystem.from_uri(row["folder"])
        entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        files = [entry for entry in entries if entry.is_file]
        yield {
            **{name: [value] * len(files) for name, value in row.items()},
            "file_name": [file.path.removeprefix(root).lstrip("/") for file in files],
            "size": [file.size for file in files],
        }
