"""Test per-zone daylight saving detection on synthetic readings with known UTC timestamps."""

from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest

from gridload.operators.clocks import utc_hourly_loads, zone_clocks
from gridload.plans.preparation import readings_utc
from tests.support import reading, create_readings_df, collect_sorted_rows, write_tables


def generate_hourly_timestamps(*days):
    return [
        datetime.fromisoformat(day) + timedelta(hours=n)
        for day in days
        for n in range(72)
    ]


def make_clock_readings(zone, tz, utc_times):
    """Build one reading per UTC timestamp in ``tz`` local time, using its index as the load."""
    local_times = (ts.replace(tzinfo=timezone.utc).astimezone(tz) for ts in utc_times)
    return [
        reading(zone, ts.replace(tzinfo=None), energy=float(n))
        for n, ts in enumerate(local_times)
    ]


@pytest.mark.parametrize(
    ("time_zone", "standard_hours", "days"),
    [
        ("America/New_York", -5, ("2021-03-13", "2021-11-06")),
        ("Australia/Sydney", 10, ("2021-04-02", "2021-10-01")),
    ],
)
def test_standard_time_and_dst_zones_align_in_utc(
    spark, time_zone, standard_hours, days
):
    utc_times = generate_hourly_timestamps(*days)
    rows = make_clock_readings(
        "fixed", timezone(timedelta(hours=standard_hours)), utc_times
    )
    rows += make_clock_readings("changing", ZoneInfo(time_zone), utc_times)
    loads = collect_sorted_rows(
        utc_hourly_loads(create_readings_df(spark, rows), time_zone)
    )
    expected = [
        (zone, ts, n, 1)
        for zone in ("changing", "fixed")
        for n, ts in enumerate(utc_times)
    ]
    assert [(zone, ts, n) for zone, ts, _, n in loads] == [
        (zone, ts, 1) for zone, ts, *_ in expected
    ]
    # The two readings in the repeated DST hour are ambiguous, so both UTC hours get their mean.
    errors = [
        (row[0], row[2] - ref[2]) for row, ref in zip(loads, expected) if row != ref
    ]
    assert errors == [("changing", 0.5), ("changing", -0.5)]


def test_dst_detection_requires_readings_on_both_sides_of_transition(spark):
    spring = generate_hourly_timestamps("2021-03-13")
    autumn = generate_hourly_timestamps("2021-11-06")
    dst_tz = ZoneInfo("America/New_York")
    fixed_tz = timezone(timedelta(hours=-5))
    resent = make_clock_readings("resent", fixed_tz, autumn)
    rows = [
        *make_clock_readings("changing", dst_tz, spring + autumn),
        *make_clock_readings("fixed", fixed_tz, spring + autumn),
        *make_clock_readings("down", dst_tz, spring[:30] + spring[36:]),
        *make_clock_readings("replaced", dst_tz, spring),
        *make_clock_readings("replaced", fixed_tz, autumn),
        *resent,
        *[row for row in resent if row["hour"] == 1] * 50,
        *make_clock_readings(None, dst_tz, spring),
        {"location": "undated"},
    ]
    assert collect_sorted_rows(zone_clocks(create_readings_df(spark, rows))) == [
        ("changing", 2, 0, "daylight_saving"),
        ("down", 0, 0, "unknown"),
        ("fixed", 0, 2, "standard"),
        ("replaced", 1, 1, "unknown"),
        ("resent", 0, 1, "standard"),
        ("undated", 0, 0, "unknown"),
    ]


def test_utc_conversion_does_not_duplicate_standard_time_readings(
    spark, at_scale, tmp_path
):
    utc_times = generate_hourly_timestamps("2021-11-06")
    rows = [
        *make_clock_readings("A", timezone(timedelta(hours=-5)), utc_times),
        {"location": "A"},
    ]
    result = readings_utc(spark, write_tables(tmp_path, readings=rows), own_clocks=True)
    expected = [(None, "missing", 1), *((ts, "standard", 1) for ts in utc_times)]
    assert collect_sorted_rows(result, "utc_time", "clock_case", "weight") == expected
