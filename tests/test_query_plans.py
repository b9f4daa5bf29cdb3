"""Tests for the physical plan properties that determine whether a job scales on a large cluster."""

import re
from unittest import mock

import pytest

from gridload.catalog import get_all_jobs
from gridload.days import CALENDAR
from gridload.operators import corrections
from gridload.sources.tables import load_readings
from tests.support import (
    get_physical_plan,
    message,
    reading,
    collect_sorted_rows,
    write_tables,
)

JOBS = get_all_jobs()
# Jobs whose result exposes the full plan, apart from any pass that computes zone sizes.
CORE_JOBS = [
    *(
        "align_curves",
        "load_duration_curve",
        "monthly_duration_curves",
        "peak_normalize",
    ),
    *("cost_share", "cost_by_load_decile", "price_duration_curve", "impute_group_mean"),
    *(
        "fit_lines",
        "fit_lines_wide",
        "fit_residuals",
        "balance_point_fit",
        "rolling_fit",
    ),
    *("hour_day_mean", "coincident_peaks", "calendar_spine", "scatter_sample"),
    *(
        "feed_availability",
        "utc_hourly_loads",
        "return_level_errors",
        "peak_event_rarity",
    ),
]


@pytest.fixture
def plan_of(spark, awkward_dir):
    return lambda name, data_dir=awkward_dir: get_physical_plan(
        JOBS[name](spark, data_dir)
    )


@pytest.mark.parametrize("name", CORE_JOBS)
def test_core_jobs_avoid_python_udfs_and_cross_joins(either_scale, plan_of, name):
    assert not re.search(
        "Python|Arrow|Pandas|CartesianProduct|NestedLoop", plan_of(name)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("align_curves")
    assert "GreaterThanOrEqual(day,2021-01-01), LessThanOrEqual(day,2021-12-31)" in plan
    assert "In(location, [NEMA,VT])" in plan
    read_schemas = re.findall("ReadSchema: struct<(.*)>", plan)
    assert read_schemas == ["location:string,day:date,energy:double"]


def test_readings_partitioned_by_day_are_pruned(spark, awkward_dir, tmp_path, plan_of):
    writer = load_readings(spark, awkward_dir).write.partitionBy("day")
    writer.parquet(f"{tmp_path}/readings.parquet")
    plan = plan_of("peak_load", str(tmp_path))
    assert re.search(r"PartitionFilters: .*day#\d+ >= 2021-01-01", plan)


def test_load_duration_curve_shuffles_once(plan_of):
    assert plan_of("load_duration_curve").count("hashpartitioning") == 1


def test_cost_share_avoids_shuffle_when_zones_can_be_broadcast(plan_of):
    assert "hashpartitioning" not in plan_of("cost_share")


def test_cost_share_uses_salting_when_zones_cannot_be_broadcast(at_scale, plan_of):
    assert re.search("hashpartitioning.*_salt", plan_of("cost_share"))


def test_per_zone_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of("top_peak_hours"))


def test_reading_one_month_of_ingested_csv_scans_one_partition(
    spark, awkward_dir, tmp_path
):
    JOBS["ingest_readings_csv"](spark, awkward_dir, str(tmp_path))
    march = load_readings(spark, str(tmp_path), CALENDAR.choose(59, 89))
    assert re.search(
        r"PartitionFilters: .*>= 2021-03\).*<= 2021-03\)", get_physical_plan(march)
    )


def test_duration_index_scans_readings_once(plan_of):
    plan = plan_of("duration_index")
    assert plan.count("ReadSchema") == 1 and "ExistingRDD" not in plan


@pytest.mark.parametrize(
    "name", ["peak_return_levels", "return_level_errors", "peak_event_rarity"]
)
def test_tail_fitting_reuses_zone_partitioning(plan_of, name):
    plan = plan_of(name)
    assert (plan.count("ReadSchema"), plan.count("hashpartitioning")) == (1, 2)


def test_merge_prunes_partitions_when_looking_up_applied_messages(spark, tmp_path):
    stored = [
        reading("A", f"2021-{month:02d}-01", energy=1.0) for month in range(1, 13)
    ]
    out_dir = f"{tmp_path}/out"

    def merge_message(message_id):
        feed = [
            message(
                message_id,
                f"2022-01-0{message_id}",
                reading("A", "2021-01-01", energy=2.0),
            )
        ]
        data_dir = write_tables(
            tmp_path / str(message_id), readings=stored, reading_feed=feed
        )
        merged = JOBS["merge_reading_feed"](spark, data_dir, out_dir)
        return collect_sorted_rows(merged.where("day = '2021-01-01'"), "message_id")

    assert merge_message(5) == [(5,)]
    patcher = mock.patch.object(
        corrections, "not_yet_applied", wraps=corrections.not_yet_applied
    )
    with patcher as spy:
        assert merge_message(4) == [(5,)]
    applied_messages = spy.call_args.args[1]
    assert applied_messages.count() == 1
    assert re.search(
        r"PartitionFilters: .*substring_index\(batch",
        get_physical_plan(applied_messages),
    )
    JOBS["compact_table"](spark, out_dir, out_dir)
    assert (merge_message(3), merge_message(6)) == ([(5,)], [(6,)])
