"""Wall-clock time functions. Every day has 24 hours, regardless of the session time zone.

``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts hours that
fall in a daylight saving gap. Computing epoch hours from the date and hour fields avoids this.
"""

import math
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    date_format,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    hour,
    lit,
    pmod,
    sin,
    trunc,
    unix_date,
    weekday,
    when,
)

HOURS_PER_DAY = 24
_EPOCH = date(1970, 1, 1)
_SATURDAY = 5


def epoch_hour(timestamp: Column) -> Column:
    """Convert a timestamp to whole wall-clock hours since 1970-01-01."""
    return unix_date(timestamp.cast("date")).cast("long") * HOURS_PER_DAY + hour(
        timestamp
    )


def start_of_day(day: date) -> Column:
    """Return the timestamp at the start of ``day``."""
    return lit(day).cast("timestamp_ntz")


def hour_start(hour_index: Column) -> Column:
    """Return the timestamp at the start of an epoch hour."""
    return start_of_day(_EPOCH) + expr("INTERVAL 1 HOUR") * hour_index


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("interval second").cast("decimal(20, 6)")


def hour_of_day(hour_index: Column) -> Column:
    """Return the hour of day (0 to 23) for an epoch hour."""
    return pmod(hour_index, lit(HOURS_PER_DAY)).cast("int")


def encode_cyclical_hour(hour_index: Column) -> dict[str, Column]:
    """Encode an epoch hour's time of day as sine and cosine features for linear models."""
    angle = hour_of_day(hour_index) * (2 * math.pi / HOURS_PER_DAY)
    return {"hour_sine": sin(angle), "hour_cosine": cos(angle)}


def epoch_hour_to_date(hour_index: Column) -> Column:
    """Convert an epoch hour to a date."""
    return date_from_unix_date(floor(hour_index / HOURS_PER_DAY).cast("int"))


def month_of(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def is_weekend(day: Column | str) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return weekday(day) >= _SATURDAY


def format_month_start(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM-dd`` if it is the first of the month, otherwise return null."""
    return when(dayofmonth(day) == 1, date_format(day, "yyyy-MM-dd"))
