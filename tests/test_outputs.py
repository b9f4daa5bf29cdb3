"""Tests for batch job outputs and their idempotency across reruns and restarts."""

import math
import re
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridload.days import DayRange
from gridload.plans import (
    corrections,
    demand,
    heatmaps,
    preparation,
    reports,
    requests,
    selection,
)
from gridload.sources.store import Table
from gridload.sources.tables import load_readings
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    message,
    reading,
    collect_sorted_rows,
    write_tables,
)

FEED_JOBS = {
    corrections.merge_reading_feed: "readings",
    corrections.refresh_daily_summary: "daily_summary",
}


def read_written_rows(table_dir):
    """Read the rows of a single-batch table in file order."""
    files = sorted(table_dir.glob("batch=*/*.parquet"))
    return pa.concat_tables(pq.read_table(file, partitioning=None) for file in files)


def test_load_series_is_written_in_sorted_order(spark, at_scale, awkward_dir, tmp_path):
    selection.load_series(spark, awkward_dir, str(tmp_path))
    keys = read_written_rows(tmp_path / "load_series").select(
        ["location", "datetime_hourly"]
    )
    sort_order = [(name, "ascending") for name in keys.column_names]
    assert keys.equals(keys.sort_by(sort_order, null_placement="at_start"))


@pytest.mark.parametrize("job", [heatmaps.temperature_heatmap, heatmaps.price_heatmap])
def test_heatmap_is_written_with_both_axes_ascending(
    spark, at_scale, awkward_dir, tmp_path, job
):
    cells = job(spark, awkward_dir, str(tmp_path)).collect()
    matrix = read_written_rows(tmp_path / job.__name__)
    assert matrix["hour"].to_pylist() == sorted({cell.hour for cell in cells})
    assert matrix.column_names[1:] == sorted({str(cell.day) for cell in cells})


def test_extract_accepts_custom_origin_zones_and_required_columns(
    spark, awkward_dir, tmp_path
):
    options = {
        "origin": date(2020, 12, 1),
        "locations": ["CT", ""],
        "required": ["lmp"],
    }
    selection.extract_selection(
        spark, awkward_dir, str(tmp_path), lo=30, hi=31, **options
    )
    sql = """SELECT * FROM clean_readings
             WHERE day IN ('2020-12-31', '2021-01-01')
               AND location IN ('CT', '') AND lmp IS NOT NULL"""
    assert_matches_sql(Table(spark, f"{tmp_path}/extract").read(), sql, awkward_dir)
    with pytest.raises(ValueError, match="reversed"):
        selection.extract_selection(spark, awkward_dir, str(tmp_path), lo=2, hi=1)


def test_readings_missing_location_or_timestamp_are_quarantined(
    spark, awkward_dir, tmp_path
):
    preparation.collapse_zone_hours(spark, awkward_dir, str(tmp_path))
    sql = """SELECT *, if(location IS NULL, 'no_location', 'no_timestamp') AS reason
             FROM clean_readings WHERE location IS NULL OR datetime_hourly IS NULL"""
    assert_matches_sql(
        Table(spark, f"{tmp_path}/unplaced_readings").read(), sql, awkward_dir
    )


def test_invalid_requests_are_quarantined_with_reason(spark, tmp_path):
    offsets = [(0, 364), (None, 3), (4, 3), (-1, 3), (3, 365)]
    request_rows = [
        {
            "request_id": request_id,
            "lo_offset": lo,
            "hi_offset": hi,
            "left_location": "VT",
        }
        for request_id, (lo, hi) in enumerate(offsets)
    ]
    data_dir = write_tables(tmp_path, readings=[], range_requests=request_rows)
    totals = requests.compute_request_totals(spark, data_dir, data_dir)
    assert collect_sorted_rows(totals) == [(0, "VT", 0, 0.0, None, None, None)]
    reasons = [
        "missing_offset",
        "reversed_offsets",
        "outside_calendar",
        "outside_calendar",
    ]
    invalid = Table(spark, f"{tmp_path}/invalid_requests").read()
    assert collect_sorted_rows(invalid, "request_id", "reason") == list(
        enumerate(reasons, start=1)
    )


def test_republishing_a_month_overwrites_only_that_partition(spark, tmp_path):
    def write_prices(name, lmp, months):
        rows = [reading("A", datetime(2021, month, 2), lmp=lmp) for month in months]
        return write_tables(tmp_path / name, readings=rows)

    def publish(data_dir, **options):
        sheets = heatmaps.monthly_price_sheets(
            spark, data_dir, str(tmp_path), **options
        )
        return [(row.month.month, row.d02) for row in sheets.orderBy("month").collect()]

    old_dir = write_prices("old", 10.0, [1, 2, 3])
    new_dir = write_prices("new", 20.0, [1, 2])
    assert publish(old_dir) == [(1, 10), (2, 10), (3, 10)]
    assert len(list(tmp_path.glob("price_sheets/batch=*/in_month=2021-*"))) == 3
    assert publish(new_dir, month=date(2021, 2, 14)) == [(1, 10), (2, 20), (3, 10)]
    assert publish(new_dir, month=date(2021, 3, 1)) == [(1, 10), (2, 20)]
    assert publish(old_dir) == [(1, 10), (2, 10), (3, 10)]
    assert publish(new_dir) == [(1, 20), (2, 20)]


@pytest.mark.parametrize("job", [reports.range_report, reports.csv_range_report])
@pytest.mark.parametrize(("lo", "hi"), [(9, 8), (-1, 8), (0, 365)])
def test_report_rejects_invalid_offsets_before_writing(
    spark, awkward_dir, tmp_path, job, lo, hi
):
    with pytest.raises(ValueError):
        job(spark, awkward_dir, str(tmp_path), lo=lo, hi=hi)
    assert not list(tmp_path.iterdir())


def test_report_accepts_custom_date_range_and_zones(spark, awkward_dir, tmp_path):
    options = {"lo": 57, "hi": 73, "pair": ("CT", "nowhere"), "heatmap_zone": "VT"}
    points = reports.range_report(
        spark, awkward_dir, str(tmp_path), also=["models"], **options
    )
    zones = collect_sorted_rows(
        points.filter("dataset NOT IN ('load', 'demand')"), "dataset", "location"
    )
    assert set(zones) == {("fit", "CT"), ("price", "VT"), ("temperature", "VT")}
    datasets = reports.read_report(spark, str(tmp_path))
    assert set(datasets) == {
        "load",
        "demand",
        "fit",
        "duration",
        "temperature",
        "price",
        "models",
    }
    sql = """SELECT location, datetime_hourly, energy FROM selected
             WHERE day BETWEEN '2021-02-27' AND '2021-03-15'"""
    assert_matches_sql(datasets["load"], sql, awkward_dir)


def test_subsequent_reports_reuse_ingested_readings(spark, awkward_dir, tmp_path):
    for lo in (0, 100):
        reports.csv_range_report(spark, awkward_dir, str(tmp_path), lo=lo)
    assert len(list(tmp_path.glob("readings/batch=*"))) == 1


def test_repairs_are_recorded_and_zone_names_are_normalized(spark, tmp_path):
    loads = {
        "Süd": [100.0, 100.0, None, 100.0],
        "su\u0308d ": [None, None, 400.0],
        "SÜD": [101.0],
    }
    rows = [
        reading(name, f"2021-05-01 0{hour}:00", energy=load, total_lmp=7.0, t_f=50.0)
        for name, hourly_loads in loads.items()
        for hour, load in enumerate(hourly_loads)
        if load
    ]
    data_dir = write_tables(tmp_path, readings=rows)
    out_dir = f"{tmp_path}/out"
    for _ in range(2):
        repaired = preparation.repair_readings(spark, data_dir, out_dir)
    assert collect_sorted_rows(
        repaired, "location", "energy", "total_lmp", "t_f", "renamed", "glitch"
    ) == [
        ("Süd", None, None, 50, True, "spike"),
        *[("Süd", 100, 7, 50, False, None)] * 3,
        ("Süd", 101, 7, 50, True, None),
    ]
    assert collect_sorted_rows(
        Table(spark, f"{out_dir}/repairs").read(), "location", "energy", "reason"
    ) == [
        ("SÜD", 101, "renamed"),
        ("su\u0308d ", 400, "renamed+spike"),
    ]
    assert preparation.zone_name_variants(spark, out_dir).collect() == []
    with pytest.raises(ValueError, match="another folder"):
        preparation.repair_readings(spark, data_dir, data_dir)


@pytest.mark.parametrize("job", FEED_JOBS)
def test_applying_feed_incrementally_matches_single_batch(
    spark, awkward_dir, tmp_path, job
):
    tables = awkward.generate_tables()
    stored = tables["readings"]
    feed = tables["reading_feed"]
    for batch in range(3):
        data_dir = write_tables(
            tmp_path / str(batch), readings=stored, reading_feed=feed[batch::3]
        )
        result = job(spark, data_dir, f"{tmp_path}/out")
    # A day stays marked as restated even if a later batch supersedes the message that affected it.
    expected = job(spark, awkward_dir)
    assert_same_rows(
        result.drop("restated").toArrow(), expected.drop("restated").toArrow()
    )


def test_refresh_writes_only_affected_days_and_deletes_empty_days(spark, tmp_path):
    mislabelled = reading("A", "2021-05-02 00:00", day=date(2021, 5, 1), energy=1.0)
    correction = message(
        1, "2021-06-01", reading("A", "2021-05-02 00:00", energy=math.nan)
    )
    stored = [mislabelled, reading("A", "2021-05-03 00:00", energy=3.0)]
    data_dir = write_tables(tmp_path, readings=stored, reading_feed=[correction])
    summary = corrections.refresh_daily_summary(spark, data_dir, data_dir)
    assert collect_sorted_rows(summary, "day", "peak", "restated") == [
        (date(2021, 5, 2), None, True),
        (date(2021, 5, 3), 3.0, False),
    ]
    changes = spark.read.parquet(
        *map(str, tmp_path.glob("daily_summary/batch=*-changes-*"))
    )
    assert set(collect_sorted_rows(changes, "day")) == {
        (date(2021, 5, 1),),
        (date(2021, 5, 2),),
    }


def test_merged_table_is_pruned_when_correction_changes_partition(
    spark, at_scale, tmp_path
):
    may, june = (DayRange.month_of(date(2021, month, 1)) for month in (5, 6))
    mislabelled = reading("A", "2021-06-01 00:00", day=may.last, energy=1.0)
    stored = [*[mislabelled] * 500, reading("A", "2021-05-03 00:00", energy=3.0)]
    feed = [message(1, "2021-07-01", reading("A", "2021-06-01 00:00", energy=2.0))]
    data_dir = write_tables(tmp_path, readings=stored, reading_feed=feed)
    corrections.merge_reading_feed(spark, data_dir, data_dir)
    plan = get_physical_plan(load_readings(spark, data_dir, may))
    assert "SortMergeJoin" in plan and re.search(
        r"PartitionFilters: .*in_month#\d+ >= 2021-05", plan
    )
    assert "GreaterThanOrEqual(day,2021-05-01), LessThanOrEqual(day,2021-05-31)" in plan
    assert collect_sorted_rows(load_readings(spark, data_dir, may), "energy") == [(3,)]
    assert collect_sorted_rows(load_readings(spark, data_dir, june), "energy") == [(2,)]
