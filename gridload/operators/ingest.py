"""Parse CSV export lines into typed readings and report validation errors.

See ``gridload.sources.exports`` for the input schema.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    from_csv,
    get,
    isnull,
    lit,
    raise_error,
    size,
    split,
    struct,
    transform,
    when,
)

from gridload.functions import text
from gridload.schema import MEASURE_COLUMNS, READING_COLUMNS, REJECT_REASON_COLUMN

# Required export headers, in the same order as the reading columns.
HEADER_NAMES = ("Location", *READING_COLUMNS[1:])

# A Spark datetime pattern, a column naming one of ``DATE_FORMATS``, or None for the default.
TimeFormat = str | Column | None

_TIME_COLUMNS = ("datetime_hourly", "day")
_NUMBER_COLUMNS = ("hour", *MEASURE_COLUMNS)
_ACCEPTED = "accepted"
_REFUSED = "missing_columns"
_LINE_ERRORS = ("bad_shape", "bad_time", "bad_number")


def parse_time_columns(
    df: DataFrame,
    day_format: TimeFormat = None,
    ts_format: TimeFormat = None,
    strict: bool = True,
) -> DataFrame:
    """Parse ``datetime_hourly`` as a wall-clock timestamp and ``day`` as a date.

    Both ISO and US formats are accepted by default. Unparseable values raise an error, or become
    null if ``strict`` is false.
    """

    def parse_column(name: str, pattern: TimeFormat) -> Column:
        if pattern is None:
            return text.parse_timestamp(col(name))
        if isinstance(pattern, Column):
            return text.parse_timestamp(col(name), pattern)
        options = {"timestampNTZFormat": pattern, "sep": "\u001f"}
        return from_csv(name, lit("moment timestamp_ntz"), options)["moment"]

    parsed = {
        "datetime_hourly": parse_column("datetime_hourly", ts_format),
        "day": parse_column("day", day_format).cast("date"),
    }
    return _apply_parsed_columns(df, parsed, strict)


def parse_number_columns(df: DataFrame, strict: bool = True) -> DataFrame:
    """Parse ``hour`` and the measures as numbers. See ``parse_time_columns`` for ``strict``."""
    measures = {name: text.parse_decimal(col(name)) for name in MEASURE_COLUMNS}
    return _apply_parsed_columns(
        df, {"hour": text.parse_int(col("hour")), **measures}, strict
    )


def _apply_parsed_columns(
    df: DataFrame, parsed: Mapping[str, Column], strict: bool
) -> DataFrame:
    def parse_or_raise(name: str) -> Column:
        parse_error = raise_error(concat(lit(f"unreadable {name}: "), col(name)))
        return when(col(name).isNotNull(), coalesce(parsed[name], parse_error))

    return df.withColumns(
        {name: parse_or_raise(name) if strict else parsed[name] for name in parsed}
    )


def extract_fields(lines: DataFrame) -> DataFrame:
    """Add the nine reading columns as strings (null if missing) and a ``well_shaped`` flag."""
    fields = col("fields")
    # Loop over the field positions once; nine copies would generate too much code for the JIT.
    raw_values = transform(
        "places", lambda pos: text.null_if_missing(get(fields, pos - 1))
    )
    return (
        lines.withColumn("fields", text.split_fields(col("line")))
        .withColumn("well_shaped", array_size(fields).eqNullSafe(col("width")))
        .withColumn("texts", raw_values)
        .withColumns(
            {name: get("texts", index) for index, name in enumerate(READING_COLUMNS)}
        )
        .drop("fields", "texts")
    )


def validate_lines(
    lines: DataFrame, day_format: TimeFormat = None, ts_format: TimeFormat = None
) -> DataFrame:
    """Parse each line and set ``verdict`` to its first validation error, or to ``accepted``.

    A file-level row has a verdict only if the file is skipped or rejected.
    """
    raw_df = extract_fields(lines).withColumns(
        {
            f"has_{name}": col(name).isNotNull()
            for name in _TIME_COLUMNS + _NUMBER_COLUMNS
        }
    )
    with_times = parse_time_columns(raw_df, day_format, ts_format, strict=False)
    parsed_df = parse_number_columns(with_times, strict=False)

    def has_parse_error(names: Sequence[str]) -> Column:
        return reduce(or_, (col(f"has_{name}") & col(name).isNull() for name in names))

    is_file = col("line").isNull()
    bad_shape, bad_time, bad_number = _LINE_ERRORS
    verdict = (
        when(array_contains("places", 0), _REFUSED)
        .when(is_file, None)
        .when(~col("well_shaped"), bad_shape)
        .when(has_parse_error(_TIME_COLUMNS), bad_time)
        .when(has_parse_error(_NUMBER_COLUMNS), bad_number)
        .otherwise(_ACCEPTED)
    )
    missing_cols = [
        when(col("places")[i] == 0, name) for i, name in enumerate(HEADER_NAMES)
    ]
    is_processed_file = is_file & isnull("skip_reason")
    return parsed_df.withColumn("verdict", coalesce("skip_reason", verdict)).select(
        "file_name",
        is_file.alias("is_file"),
        "verdict",
        "skip_reason",
        when(is_processed_file, concat_ws(",", *missing_cols)).alias("absent"),
        when(col("verdict").isin(*_LINE_ERRORS), col("line")).alias("line"),
        *READING_COLUMNS,
    )


def split_readings_and_errors(validated: DataFrame) -> DataFrame:
    """Convert validated lines to typed readings and error records, each with its file name.

    An error record holds the ``file_name``, the ``reason`` and a ``detail`` field containing either
    the rejected line or the missing columns of a rejected file.
    """
    detail = coalesce("line", "absent").alias("detail")
    error = struct("file_name", col("verdict").alias("reason"), detail)
    verdict = col("verdict")
    is_error = verdict.isin(*_LINE_ERRORS) | (col("is_file") & verdict.isNotNull())
    # Filter with a generator, since predicate pushdown on the verdict would repeat the parsing.
    outcome = when(verdict == _ACCEPTED, array(lit(None))).when(is_error, array(error))
    return validated.select(
        "file_name", *READING_COLUMNS, explode(outcome).alias(REJECT_REASON_COLUMN)
    )


def validation_report(validated: DataFrame) -> DataFrame:
    """Report each file's missing columns, line counts by verdict, and any ``skip_reason``."""
    counts = [
        count_if(col("verdict") == verdict).alias(f"n_{verdict}")
        for verdict in (*_LINE_ERRORS, _ACCEPTED)
    ]
    return validated.groupBy("file_name").agg(
        array_remove(split(F.max("absent"), ","), "").alias("missing_columns"),
        count_if(~col("is_file")).alias("n_lines"),
        *counts,
        F.max("skip_reason").alias("skip_reason"),
    )


def infer_date_formats(lines: DataFrame) -> DataFrame:
    """Infer the ``date_format`` that parses the most time values per file, with parse statistics.

    Only well-formed lines in files with all required columns are considered. Ties resolve to the
    earliest entry in ``DATE_FORMATS`` and mark the file as ``ambiguous``.
    """
    is_well_formed = col("well_shaped") & ~array_contains("places", 0)
    time_values = explode_outer(when(is_well_formed, array(*_TIME_COLUMNS))).alias(
        "label"
    )
    format_stats = []
    for index, name in enumerate(text.DATE_FORMATS):
        day = text.parse_timestamp(col("label"), [name]).cast("date")
        metrics = {"n_read": count(day), "earliness": lit(-index), "name": lit(name)}
        metrics |= {"first_date": F.min(day), "last_date": F.max(day)}
        format_stats.append(
            struct(*(metric.alias(key) for key, metric in metrics.items()))
        )
    n_parsed = col("best.n_read")
    n_best_formats = size(
        F.filter("tallies", lambda stats: stats["n_read"] == n_parsed)
    )
    return (
        extract_fields(lines)
        .select("file_name", time_values)
        .groupBy("file_name")
        .agg(count("label").alias("n_values"), array(*format_stats).alias("tallies"))
        .withColumn("best", array_max("tallies"))
        .select(
            "file_name",
            when(n_parsed > 0, col("best.name")).alias("date_format"),
            "n_values",
            *(f"best.{name}" for name in ("n_read", "first_date", "last_date")),
            ((n_parsed > 0) & (n_best_formats > 1)).alias("ambiguous"),
        )
    )
