"""Strict parsers for text in CSV exports. Each returns null for malformed input.

Spark's casts alone are too lenient: they accept ``2021`` as a date and ``1d`` as a number.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    when,
)

from gridload.functions.numbers import finite_or_null

# Strings that represent a missing value in exports.
MISSING_TOKENS = ("", "NA", "N/A", "#N/A", "NaN", "nan", "NULL", "null")

_FIELD = r'(?:"((?:[^"]++|"")*+)"|([^",]*+))'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_YEAR = r"(?!0000)\d{4}"
_TIME_OF_DAY = r"(?:[ T](?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)?"
_INTEGER = r" *+[+-]?\d++(?:\.0*+)? *+"
_DECIMAL = r" *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+"

# Supported date formats, each with a regex and the replacement that converts it to year-month-day.
DATE_FORMATS = {
    "yyyy-MM-dd": (rf"{_YEAR}-\d\d-\d\d", None),
    "yyyy/M/d": (rf"({_YEAR})/(\d\d?)/(\d\d?)", "$1-$2-$3"),
    "yyyyMMdd": (rf"({_YEAR})(\d\d)(\d\d)", "$1-$2-$3"),
    "M/d/yyyy": (rf"(\d\d?)/(\d\d?)/({_YEAR})", "$3-$1-$2"),
    "d/M/yyyy": (rf"(\d\d?)/(\d\d?)/({_YEAR})", "$3-$2-$1"),
}
DEFAULT_DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy")


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    # A line never contains a newline, so newline is safe to use as a temporary field delimiter.
    delimited = regexp_replace(concat(lit(","), line), f",{_FIELD}", "\n$1$2")
    unquoted = replace(substr(delimited, lit(2)), lit('""'), lit('"'))
    fast_path = when(~line.contains('"'), split(line, ","))
    return fast_path.when(_matches(line, _RECORD), split(unquoted, "\n"))


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(~text.isin(*MISSING_TOKENS), text)


def parse_timestamp(
    text: Column, formats: Sequence[str] | Column = DEFAULT_DATE_FORMATS
) -> Column:
    """Parse a date with an optional ``H:mm[:ss]`` time as a wall-clock timestamp.

    ``formats`` lists the ``DATE_FORMATS`` keys to try, or is a column giving each row's format.
    """
    is_per_row = isinstance(formats, Column)
    candidates = []
    for name in DATE_FORMATS if is_per_row else formats:
        pattern, replacement = DATE_FORMATS[name]
        is_match = _matches(text, pattern + _TIME_OF_DAY)
        iso = regexp_replace(text, pattern, replacement) if replacement else text
        candidates.append(
            when((formats == name) & is_match if is_per_row else is_match, iso)
        )
    return coalesce(*candidates).try_cast("timestamp_ntz")


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer such as ``7`` or ``7.0``, allowing surrounding spaces."""
    return when(_matches(text, _INTEGER), substring_index(text, ".", 1).try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent, allowing surrounding spaces."""
    return when(_matches(text, _DECIMAL), finite_or_null(text.try_cast("double")))
