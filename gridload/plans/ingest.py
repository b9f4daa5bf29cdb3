"""Jobs that validate and ingest CSV exports from a directory or an archive.

In a directory, exports are the files whose names match the case-insensitive regular expression
``file_pattern``; all other files are reported. Dates are parsed as ``yyyy-MM-dd`` or ``M/d/yyyy``
unless ``day_format`` or ``ts_format`` specifies another Spark datetime pattern.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridload.operators import ingest
from gridload.operators.joins import attach
from gridload.operators.reconciliation import Reconciliation, changed_fields
from gridload.scratch import resolve_output_dir
from gridload.sources import exports
from gridload.sources.exports import CSV_FILE_PATTERN, open_exports
from gridload.sources.store import Table, publish_table
from gridload.sources.tables import current_readings, load_readings


def read_readings_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    day_format: str | None = None,
    ts_format: str | None = None,
) -> DataFrame:
    """Read trusted CSV files with a common header as typed readings, failing on invalid input."""
    return exports.read_readings_csv(spark, data_dir, day_format, ts_format)


def ingest_readings_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day_format: str | None = None,
    ts_format: str | None = None,
    file_pattern: str = CSV_FILE_PATTERN,
    reload: bool = True,
) -> DataFrame:
    """Load all CSV exports into the typed ``readings`` table and return it.

    Rejected files and lines are written to ``export_quarantine`` with the reason. A rerun replaces
    both tables; with ``reload=False``, it does so only if an export or option has changed. Other
    jobs can then use the output directory as their data directory.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    source = open_exports(spark, data_dir, file_pattern)
    fingerprint = repr((source.fingerprint(), day_format, ts_format))
    table = Table(spark, f"{out_dir}/readings")
    if not reload and table.is_made_from(fingerprint):
        return current_readings(table)
    if not reload and table.is_streamed():
        raise ValueError(
            f"a stream keeps {out_dir}/readings; report on that folder, or reload"
        )
    return _write_readings_and_quarantine(
        ingest.validate_lines(source.lines(), day_format, ts_format),
        out_dir,
        fingerprint,
    )


def infer_export_dates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    file_pattern: str = CSV_FILE_PATTERN,
) -> DataFrame:
    """Infer each export's date format and use it to load the file.

    Writes ``readings`` and ``export_quarantine`` as ``ingest_readings_csv`` does. Returns the
    ``export_dates`` table, which flags a file as ``ambiguous`` if another format fits equally well.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    lines = open_exports(spark, data_dir, file_pattern).lines()
    formats = publish_table(ingest.infer_date_formats(lines), out_dir, "export_dates")
    lines_with_format = attach(
        lines, formats.select("file_name", "date_format"), ["file_name"]
    )
    _write_readings_and_quarantine(
        ingest.validate_lines(
            lines_with_format, col("date_format"), col("date_format")
        ),
        out_dir,
    )
    return formats


def validate_readings_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day_format: str | None = None,
    ts_format: str | None = None,
    file_pattern: str = CSV_FILE_PATTERN,
) -> DataFrame:
    """Report each export's missing columns and invalid lines without ingesting it.

    For a directory, the report also includes a ``skip_reason`` for each file that would be skipped.
    """
    source = open_exports(spark, data_dir, file_pattern)
    report = ingest.validation_report(
        ingest.validate_lines(source.lines(), day_format, ts_format)
    )
    if isinstance(source, exports.ExportArchive):
        report = report.drop("skip_reason")
    return publish_table(report, out_dir, "export_validation")


def reconcile_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    readings_dir: str | None = None,
    day_format: str | None = None,
    ts_format: str | None = None,
    file_pattern: str = CSV_FILE_PATTERN,
) -> DataFrame:
    """Compare exports with stored readings per zone and day, and write ``reconciliation``.

    Stored readings come from ``readings_dir``, which defaults to ``data_dir``. Readings whose row
    counts differ between the two sources are written to ``reading_differences``. The exports are
    parsed once, into ``exported_readings`` and ``export_quarantine``.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    source = open_exports(spark, data_dir, file_pattern)
    validated_lines = ingest.validate_lines(source.lines(), day_format, ts_format)
    exported = _write_readings_and_quarantine(
        validated_lines, out_dir, name="exported_readings"
    )
    reconciliation = Reconciliation(
        exported, load_readings(spark, readings_dir or data_dir)
    )
    differences = publish_table(
        reconciliation.differences(), out_dir, "reading_differences"
    )
    return publish_table(reconciliation.summary(differences), out_dir, "reconciliation")


def changed_export_fields(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    readings_dir: str | None = None,
    day_format: str | None = None,
    ts_format: str | None = None,
    file_pattern: str = CSV_FILE_PATTERN,
) -> DataFrame:
    """Write ``changed_fields``: the columns where exports and stored readings differ, per zone.

    This distinguishes systematic errors that affect one column in every row, such as a wrong unit
    or shifted hour label, from remeasured values. Also writes the ``reconcile_exports`` tables.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    csv_options = {
        "day_format": day_format,
        "ts_format": ts_format,
        "file_pattern": file_pattern,
    }
    reconcile_exports(
        spark, data_dir, out_dir, readings_dir=readings_dir, **csv_options
    )
    differences = Table(spark, f"{out_dir}/reading_differences").read()
    return publish_table(changed_fields(differences), out_dir, "changed_fields")


def parse_time_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    day_format: str | None = None,
    ts_format: str | None = None,
    file_pattern: str = CSV_FILE_PATTERN,
) -> DataFrame:
    """Return the raw and parsed time columns of each well-formed export line.

    A skipped file produces one row of nulls; ``validate_readings_csv`` reports the reason.
    """
    fields = ingest.extract_fields(open_exports(spark, data_dir, file_pattern).lines())
    raw_times = fields.filter(
        col("well_shaped") | col("skip_reason").isNotNull()
    ).select(
        "file_name",
        col("datetime_hourly").alias("datetime_text"),
        col("day").alias("day_text"),
        "datetime_hourly",
        "day",
    )
    return ingest.parse_time_columns(raw_times, day_format, ts_format, strict=False)


def _write_readings_and_quarantine(
    validated_lines: DataFrame,
    out_dir: str,
    fingerprint: str = "",
    name: str = "readings",
) -> DataFrame:
    table = Table(validated_lines.sparkSession, f"{out_dir}/{name}", dated_by="day")
    return table.replace(
        ingest.split_readings_and_errors(validated_lines),
        fingerprint,
        on_aside=lambda errors: publish_table(errors, out_dir, "export_quarantine"),
    )
