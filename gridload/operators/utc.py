"""Convert local timestamps to UTC, handling hours skipped or repeated by daylight saving (DST)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    convert_timezone,
    expr,
    greatest,
    inline,
    lit,
    make_date,
    struct,
    when,
    year,
)

LOCAL_TIME_ZONE = "America/New_York"

# Longer than any historical backward clock shift, and shorter than the time between transitions.
_DST_SAFETY_MARGIN = "INTERVAL 2 DAYS"


def to_utc(
    df: DataFrame,
    time_zone: str = LOCAL_TIME_ZONE,
    moment: str = "datetime_hourly",
    in_standard_time: Column | bool = False,
) -> DataFrame:
    """Add ``utc_time``, a ``clock_case`` describing how it was resolved, and a ``weight``.

    - ``normal``: the local time is unambiguous.
    - ``missing``: the local time is null, and so is ``utc_time``.
    - ``skipped``: the local time does not exist and is converted with the pre-transition offset.
    - ``repeated``: the local time is ambiguous, so each instant gets a row with weight 0.5.
    - ``standard``: the row is flagged by ``in_standard_time``, so DST is never applied.

    Weights therefore sum to the input row count. The conversion uses the time zone rules for each
    row's year, is independent of the session time zone, and needs no shuffle.
    """
    local = col(moment)
    zone = lit(time_zone)
    utc = lit("UTC")

    def matches_local_time(instant: Column) -> Column:
        return convert_timezone(utc, zone, instant) == local

    def build_rows(case: str, *instants: Column) -> Column:
        extra_fields = lit(case).alias("clock_case"), lit(1 / len(instants)).alias(
            "weight"
        )
        return array(
            *(struct(instant.alias("utc_time"), *extra_fields) for instant in instants)
        )

    margin = expr(_DST_SAFETY_MARGIN)
    old_offset_utc = convert_timezone(zone, utc, local)
    new_offset_utc = convert_timezone(zone, utc, local + margin) - margin
    is_ambiguous = (new_offset_utc != old_offset_utc) & matches_local_time(
        new_offset_utc
    )
    instants = (
        when(local.isNull(), build_rows("missing", local))
        .when(
            lit(in_standard_time),
            build_rows("standard", local + _standard_utc_lag(local, zone)),
        )
        .when(
            ~matches_local_time(old_offset_utc), build_rows("skipped", old_offset_utc)
        )
        .when(is_ambiguous, build_rows("repeated", old_offset_utc, new_offset_utc))
        .otherwise(build_rows("normal", old_offset_utc))
    )
    return df.select("*", inline(instants))


def _standard_utc_lag(local: Column, zone: Column) -> Column:
    """Return how far standard time is behind UTC in the timestamp's year, in either hemisphere."""
    reference_dates = (make_date(year(local), lit(month), lit(1)) for month in (1, 7))
    timestamps = [day.cast("timestamp_ntz") for day in reference_dates]
    return greatest(*(convert_timezone(zone, lit("UTC"), ts) - ts for ts in timestamps))
