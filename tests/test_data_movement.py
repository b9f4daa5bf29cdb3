"""Tests for broadcast and shuffle volume, which determines each job's memory and disk usage."""

import re
from datetime import date, datetime, timedelta
from unittest import mock

import pytest
from pyspark.sql import functions as F

from gridload.catalog import get_all_jobs
from gridload.models.patterns import daily_profiles
from gridload.operators import requests
from gridload.operators.heatmaps import monthly_price_sheets
from gridload.operators.quality import profile_readings
from gridload.operators.ranges import RangeSummary
from gridload.operators.reconciliation import changed_fields
from gridload.operators.series import simplify_load_series
from gridload.sources.store import Table
from tests.support import (
    configured,
    get_physical_plan,
    message,
    reading,
    create_readings_df,
    collect_sorted_rows,
    write_tables,
)

JOBS = get_all_jobs()


def get_join_types(df, join_key):
    """Return the strategy of each join on ``join_key`` in the physical plan."""
    joins = re.findall(r"\) (\w+Join).*\nLeft keys.*?: (.*)", get_physical_plan(df))
    return [strategy for strategy, left_keys in joins if f"{join_key}#" in left_keys]


def make_request(request_id, lo_offset, hi_offset):
    zones = {"left_location": "A", "right_location": "A"}
    offsets = {"lo_offset": lo_offset, "hi_offset": hi_offset}
    return {
        "request_id": request_id,
        "requested_at": datetime(2022, 1, 1),
        **zones,
        **offsets,
    }


def test_request_blocks_are_not_broadcast(spark, tmp_path):
    feed = [
        message(day, f"2022-01-0{day}", reading("A", f"2021-02-0{day}"))
        for day in (1, 2, 3)
    ]
    request_rows = [make_request(1, 1, 362), make_request(2, 100, 200)]
    data_dir = write_tables(tmp_path, range_requests=request_rows, reading_feed=feed)
    outdated = JOBS["outdated_requests"](spark, data_dir)
    assert get_join_types(outdated, "moment") == ["SortMergeJoin"]
    assert collect_sorted_rows(outdated, "request_id", "n_messages") == [(1, 2), (2, 0)]


def count_shuffled_rows(df):
    """Execute the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned = df.select("*")
        replanned.collect()
        return sum_shuffle_records(replanned._jdf.queryExecution().executedPlan())


def make_hourly_readings(n_hours, **values):
    start = datetime(2021, 1, 1)
    return [reading("A", start + timedelta(hours=n), **values) for n in range(n_hours)]


def differences(spark, exported, stored):
    exported_df = create_readings_df(spark, exported).selectExpr(
        "*", "1L AS n_exported", "0L AS n_stored"
    )
    return exported_df.union(
        create_readings_df(spark, stored).selectExpr("*", "0L", "1L")
    )


def test_changed_fields_shuffles_per_reading_not_per_field(spark):
    changed = changed_fields(
        differences(
            spark,
            make_hourly_readings(2000, lmp=3.0),
            make_hourly_readings(2000, lmp=1.0),
        )
    )
    assert collect_sorted_rows(changed.filter("n_differing > 0")) == [
        ("A", "lmp", 2000, 2000, 2, 2)
    ]
    assert 4000 <= count_shuffled_rows(changed) < 6000


def test_changed_fields_handles_skewed_timestamp_keys(spark, either_scale):
    def make_loads(zone, day, values):
        return [
            reading(zone, f"2021-01-0{day}", energy=float(value)) for value in values
        ]

    exported = (
        make_loads("A", 1, range(100))
        + make_loads("A", 2, [0])
        + make_loads("B", 1, range(100))
    )
    stored = [
        row | {"lmp": 1.0}
        for row in make_loads("A", 1, range(30, 130)) + make_loads("A", 2, [30])
    ]
    changed = changed_fields(differences(spark, exported, stored))
    assert collect_sorted_rows(changed.filter("field = 'energy'")) == [
        ("A", "energy", 101, 31, -30, 30)
    ]


def test_simplify_load_series_avoids_per_hour_shuffle(spark):
    start, peak = datetime(1969, 10, 1), 1000
    hours = [hour for hour in range(2001) if not 100 < hour < 200]
    rows = [
        reading("A", start + timedelta(hours=h), energy=-1.0 - abs(h - peak))
        for h in hours
    ]
    simplified = simplify_load_series(create_readings_df(spark, rows))
    vertices = [(0, -1001), (peak, -1), (2000, -1001)]
    assert collect_sorted_rows(simplified) == [
        ("A", start + timedelta(hours=h), load) for h, load in vertices
    ]
    assert 0 < count_shuffled_rows(simplified) < len(rows) / 4


def test_hour_profiles_accept_out_of_range_hours_and_avoid_per_cell_shuffle(
    spark, tmp_path
):
    invalid_hours = [-(2**31), -14, -1, 24, 26, 2**31 - 1]
    rows = [
        row | {"lmp": float(row["hour"])}
        for row in make_hourly_readings(2400, t_f=50.0)
    ]
    rows += [
        reading("A", "2021-01-05", hour=hour, t_f=7.0)
        for hour in [*invalid_hours, None]
    ]
    data_dir = write_tables(
        tmp_path, range_requests=[make_request(1, 3, 90)], readings=rows
    )
    with mock.patch.object(requests, "attach", wraps=requests.attach) as spy:
        profiles = JOBS["request_hour_profiles"](spark, data_dir)
    valid = [(1, h, 50, h) for h in range(24)]
    invalid = [(1, hour, 7, None) for hour in invalid_hours]
    assert collect_sorted_rows(profiles) == sorted(valid + invalid)
    assert 0 < count_shuffled_rows(spy.call_args.args[1]) < len(rows) / 2


def test_range_summary_does_not_broadcast_blocks_for_few_ranges(spark):
    summary = RangeSummary(365, [], [F.sum("n").alias("n")])
    ranges = spark.range(300).selectExpr("id AS lo_offset", "362 AS hi_offset")
    result = summary.over(ranges, spark.range(365).selectExpr("id AS offset", "1 AS n"))
    assert get_join_types(result, "block") == ["SortMergeJoin"]
    assert collect_sorted_rows(result) == [(lo, 362, 363 - lo) for lo in range(300)]


def test_price_sheets_avoid_per_cell_shuffle(spark):
    rows = [
        row | {"lmp": float(row["day"].day)} for row in make_hourly_readings(31 * 24)
    ]
    sheets = monthly_price_sheets(create_readings_df(spark, rows).coalesce(2))
    assert [row[2:] for row in collect_sorted_rows(sheets)] == [
        (hour, *range(1, 32)) for hour in range(24)
    ]
    assert 0 < count_shuffled_rows(sheets) <= 2 * 24


def test_profile_readings_shuffles_each_reading_once(spark):
    rows = (
        make_hourly_readings(2000, energy=1.0)
        + make_hourly_readings(5, energy=1.0)
        + make_hourly_readings(3, energy=2.0)
    )
    profile = profile_readings(create_readings_df(spark, rows))
    assert collect_sorted_rows(profile, "n_rows", "n_repeats", "n_times") == [
        (2008, 5, 2000)
    ]
    assert 0 < count_shuffled_rows(profile) < 1.1 * len(rows)


def test_profile_readings_counts_nulls_and_duplicates_with_and_without_skew(
    spark, either_scale
):
    overrides = [
        {"lmp": 0.0},
        {"lmp": -0.0},
        {"t_f": 0.0},
        {},
        {},
        {"hour": 24},
        {"day": None},
    ]
    cold_key_rows = [reading("A", "2021-01-01", **fields) for fields in overrides]
    hot_key_rows = [
        reading("A", "2021-01-01 00:00:01", energy=float(n % 30)) for n in range(100)
    ]
    rows = cold_key_rows + hot_key_rows
    rows += [row | {"datetime_hourly": None} for row in rows]
    rows += [row | {"location": None} for row in rows]
    rows += [row | {"location": ""} for row in hot_key_rows]
    count_cols = [
        "n_rows",
        "n_repeats",
        "n_times",
        "n_missing_label",
        "n_missing_energy",
    ]
    assert collect_sorted_rows(
        profile_readings(create_readings_df(spark, rows)), "location", *count_cols
    ) == [
        (None, 214, 144, 2, 108, 14),
        ("", 100, 70, 1, 0, 0),
        ("A", 214, 144, 2, 108, 14),
    ]
    assert collect_sorted_rows(profile_readings(create_readings_df(spark, []))) == []


def test_daily_profiles_shuffle_one_row_per_day(spark):
    profiles = daily_profiles(
        create_readings_df(
            spark, make_hourly_readings(50 * 24, t_f=1.0, lmp=2.0)
        ).coalesce(2)
    )
    assert profiles.count() == 2 * 50
    assert 0 < count_shuffled_rows(profiles) <= 2 * 50


@pytest.mark.parametrize("n_tasks", [1, 12])
def test_daily_profiles_handle_edge_cases_regardless_of_partitioning(spark, n_tasks):
    start = datetime(1969, 12, 31)
    rows = [
        reading("A", start + timedelta(hours=h), t_f=float(h), lmp=1.0)
        for h in range(71)
    ]
    rows[30]["lmp"] = None
    rows += [row | {"location": None} for row in rows]
    rows += [reading("A", "1969-12-31 00:59:59", t_f=3.0, day=None, hour=7)] * 2
    rows += [rows[5] | {"datetime_hourly": None, "t_f": 99.0}]
    profiles = daily_profiles(create_readings_df(spark, rows).repartition(n_tasks))
    assert collect_sorted_rows(profiles) == [
        ("lmp", "A", date(1969, 12, 31), [1] * 24),
        ("t_f", "A", date(1969, 12, 31), [2, *range(1, 24)]),
        ("t_f", "A", date(1970, 1, 1), list(range(24, 48))),
    ]
    # Hours scattered across partitions are shuffled individually, not as sparse full-day rows.
    assert ("collect_list" in get_physical_plan(profiles)) == (n_tasks > 1)


def test_streaming_ols_shuffles_one_set_of_moments_per_day(spark, tmp_path):
    rows = [
        row | {"t_f": float(row["hour"])}
        for row in make_hourly_readings(20 * 24, energy_normalized=0.5)
    ]
    feed = [
        message(message_id, "2022-01-01", row) for message_id, row in enumerate(rows)
    ]
    with mock.patch.object(
        Table, "revise", autospec=True, side_effect=Table.revise
    ) as spy:
        models = JOBS["stream_fit_ols"](
            spark, write_tables(tmp_path, reading_feed=feed)
        )
    assert collect_sorted_rows(models) == [pytest.approx(("A", len(rows), 0.5, 0))]
    _, daily_moments, _, _ = (call.args[1] for call in spy.call_args_list)
    assert count_shuffled_rows(daily_moments) == len(rows) + 20
