"""Read CSV exports as lines, each annotated with the header layout of its file.

Exports come from a directory of CSV files or from an archive: a Parquet table with the
``file_name`` and ``content`` of each file. Column order can vary between files, which rules out
Spark's CSV reader because it applies a single header to all of its input.

Both sources return the columns ``file_name``, ``line``, ``width`` (the header's field count) and
``places`` (the 1-based header position of each required column, or 0 if missing). Each file also
has exactly one marker row with a null ``line``, which represents the file itself. That row has a
``skip_reason`` if the whole file is skipped.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    floor,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    parse_url,
    posexplode_outer,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    url_decode,
    when,
    xxhash64,
)

from gridload.functions import text
from gridload.operators.arrays import repeat_rows
from gridload.operators.ingest import (
    HEADER_NAMES,
    parse_number_columns,
    parse_time_columns,
)
from gridload.operators.joins import Lookup
from gridload.schema import (
    EXPORT_ARCHIVE_SCHEMA,
    READING_COLUMNS,
    RECEIVED_EXPORTS_SCHEMA,
)
from gridload.settings import SHUFFLE_PARTITIONS
from gridload.sources.tables import (
    build_file_stream_reader,
    conform_to_schema,
    stream_parquet,
)
from gridload.sources.folders import Folder

# Default file name pattern for exports; jobs can override it.
CSV_FILE_PATTERN = r"\.csv(\.gz|\.bz2)?$"

_ARCHIVE_NAME = "reading_files.parquet"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_LINE_COLUMNS = ("file_name", "line", "width", "places")
_LINES_PER_BLOCK = 1000
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def read_readings_csv(
    spark: SparkSession,
    path: str,
    day_format: str | None = None,
    ts_format: str | None = None,
) -> DataFrame:
    """Read typed readings from trusted CSV files that share the same header.

    Columns are matched by name and extra ones are ignored. A missing column or unparseable value
    raises an error; use ``open_exports`` for input that may be malformed.
    """
    raw_df = spark.read.csv(
        path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    missing_columns = [name for name in HEADER_NAMES if name not in raw_df.columns]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    fields_df = raw_df.select(
        [text.null_if_missing(col(name)) for name in HEADER_NAMES]
    ).toDF(*READING_COLUMNS)
    return parse_number_columns(parse_time_columns(fields_df, day_format, ts_format))


class ExportArchive:
    """An export source backed by a Parquet table with one row per file."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def lines(self) -> DataFrame:
        """Return the lines of all exports currently in the archive."""
        return self.lines_of(
            conform_to_schema(
                self._spark.read.parquet(self._path), EXPORT_ARCHIVE_SCHEMA
            )
        )

    def arrivals(self) -> DataFrame:
        """Return a stream of incoming exports whose micro-batches can be passed to ``lines_of``."""
        return stream_parquet(self._spark, self._path, RECEIVED_EXPORTS_SCHEMA)

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when an export is added, modified or removed."""
        return _compute_fingerprint(_list_file_metadata(self._spark, self._path))

    def lines_of(self, files_df: DataFrame) -> DataFrame:
        """Explode exports into lines, repartitioned by block to spread large files across tasks."""
        content = replace(concat("content", lit("\n")), lit("\r\n"), lit("\n"))
        start_pos = col("content").startswith(_BYTE_ORDER_MARK).cast("int") + 1
        lines = array_remove(split(substr(content, start_pos), "\n"), "")
        line_number = col("number")
        block_id = floor(line_number / _LINES_PER_BLOCK)
        return (
            _with_header_layout(files_df.withColumn("lines", lines), get("lines", 0))
            .select("*", posexplode_outer("lines").alias("number", "line"))
            .select(*_LINE_COLUMNS, line_number)
            .repartition(SHUFFLE_PARTITIONS.get(self._spark), "file_name", block_id)
            .withColumn("line", when(line_number > 0, col("line")))
            .select(*_LINE_COLUMNS, lit(None).cast("string").alias("skip_reason"))
        )


class ExportFiles:
    """An export source backed by the files in a directory tree, identified by relative path.

    A file is skipped as ``other_name`` unless that path matches ``pattern`` (case-insensitive).
    Spark cannot read files or directories starting with ``_`` or ``.``; their reason is ``hidden``.
    """

    def __init__(self, spark: SparkSession, folder: Folder, pattern: str):
        self._spark, self._folder = spark, folder
        self._is_export = col("file_name").rlike(f"(?i){pattern}")

    def lines(self) -> DataFrame:
        """Return the lines of all current exports, plus a marker row for each skipped file."""
        scan_df = self._spark.read.options(**_TEXT_OPTIONS).text(self._folder.path)
        return self.lines_of(self._with_origin(scan_df)).unionByName(
            self.unread_files()
        )

    def arrivals(self) -> DataFrame:
        """Return a stream of incoming exports whose micro-batches can be passed to ``lines_of``.

        Files must appear atomically, e.g. via a rename. The stream excludes ``unread_files``.
        """
        reader = build_file_stream_reader(self._spark).options(**_TEXT_OPTIONS)
        return self._with_origin(reader.text(self._folder.path))

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when an export is added, modified or removed."""
        files_df = _list_file_metadata(self._spark, self._folder.path)
        return _compute_fingerprint(
            files_df.select("*", self._name(col("path"))).filter(self._is_export)
        )

    def unread_files(self) -> DataFrame:
        """Return a marker row for each skipped or empty file, as these yield no lines in a scan."""
        visible_df = _list_visible_paths(self._spark, self._folder.path).select(
            self._name(col("path"))
        )
        non_empty_df = _list_file_metadata(self._spark, self._folder.path).select(
            self._name(col("path"))
        )
        unread_df = visible_df.join(
            non_empty_df.filter(self._is_export), "file_name", "left_anti"
        )
        hidden_names = pa.table(
            {"file_name": pa.array(self._folder.hidden_names(), pa.string())}
        )
        hidden_df = self._spark.createDataFrame(hidden_names).withColumn(
            "skip_reason", lit("hidden")
        )
        files_df = hidden_df.union(
            unread_df.select("file_name", when(~self._is_export, "other_name"))
        )
        return _with_header_layout(files_df, lit("")).withColumn(
            "line", lit(None).cast("string")
        )

    def lines_of(self, scan_df: DataFrame) -> DataFrame:
        """Join lines to their file's header, so that a file's splits can be read in parallel.

        Row IDs are not stable across scans, so the header is matched by its text. All lines with
        the header's ``kind`` are removed, then all but one are restored. Lines that cannot be a
        valid header share one ``kind``, so rejected files lose their text but keep their line count.
        """
        line = col("line")
        lines_df = scan_df.withColumn(
            "kind", when((line == "") | line.contains(HEADER_NAMES[1]), line)
        )
        sort_key = struct(line == "", "split_start", "row", line)
        headers_df = (
            lines_df.withColumn("row", monotonically_increasing_id())
            .groupBy("file_name", "kind")
            .agg(F.min(sort_key).alias("first"), count_if(line != "").alias("n_lines"))
            .groupBy("file_name")
            .agg(F.min(struct("first", "kind", "n_lines")).alias("header"))
        )
        layout_lookup = Lookup(
            _with_header_layout(headers_df, col("header.first.line")), ["file_name"]
        )
        is_body = (line != "") & ~col("kind").eqNullSafe(col("header.kind"))
        body_df = layout_lookup.join(lines_df).filter(is_body)
        restored_df = repeat_rows(
            layout_lookup.table, greatest("header.n_lines", lit(1)), "copy"
        ).withColumn("line", when(col("copy") > 0, col("header.first.line")))
        combined_df = body_df.select(*_LINE_COLUMNS).union(
            restored_df.select(*_LINE_COLUMNS)
        )
        return combined_df.withColumn("skip_reason", lit(None).cast("string"))

    def _name(self, url: Column) -> Column:
        path_parts = split(parse_url(url, lit("PATH")), "/", self._folder.depth() + 2)
        escaped_path = replace(element_at(path_parts, -1), lit("+"), lit("%2B"))
        return url_decode(escaped_path).alias("file_name")

    def _with_origin(self, scan_df: DataFrame) -> DataFrame:
        return scan_df.select(
            self._name(col("_metadata.file_path")),
            col("_metadata.file_block_start").alias("split_start"),
            col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("received_at"),
            regexp_replace("value", "\r\\z", "").alias("line"),
        ).filter(self._is_export)


def open_exports(
    spark: SparkSession, path: str, file_pattern: str = CSV_FILE_PATTERN
) -> ExportArchive | ExportFiles:
    """Return a directory's export source: its archive if present, otherwise its CSV files."""
    folder = Folder(spark, path)
    if folder.has(_ARCHIVE_NAME):
        return ExportArchive(spark, f"{folder.path}/{_ARCHIVE_NAME}")
    return ExportFiles(spark, folder, file_pattern)


def _list_file_metadata(spark: SparkSession, path: str) -> DataFrame:
    """List the path, size and mtime of each non-empty file visible to Spark, without opening it."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files_df.select(
        col("_metadata.file_path").alias("path"), "length", "modificationTime"
    )


def _list_visible_paths(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` of every file in Spark's JVM file index, including empty files."""
    jvm = spark._jvm
    paths = spark.read.options(**_TEXT_OPTIONS).text(path)._jdf.inputFiles()
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    path_seq = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(paths)
    jvm_dataset = spark._jsparkSession.createDataset(path_seq, string_encoder)
    return DataFrame(jvm_dataset.toDF(), spark).toDF("path")


def _compute_fingerprint(files_df: DataFrame) -> str:
    file_count, digest = files_df.agg(
        count("*"), bit_xor(xxhash64(*files_df.columns))
    ).first()
    return f"{file_count} files, {digest}"


def _with_header_layout(files_df: DataFrame, header: Column) -> DataFrame:
    column_names = coalesce(text.split_fields(header), array())
    positions = [
        array_position("header_names", name).cast("int") for name in HEADER_NAMES
    ]
    return (
        files_df.withColumn("header_names", column_names)
        .withColumns({"width": size("header_names"), "places": array(*positions)})
        .drop("header_names")
    )
