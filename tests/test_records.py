"""Tests for UTC conversion, reading history and export reconciliation, with hand-computed cases."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import permutations

import pytest
from pyspark.sql.functions import col

from gridload.operators.history import get_snapshot_as_of, reading_history
from gridload.operators.reconciliation import Reconciliation, changed_fields
from gridload.operators.utc import to_utc
from gridload.plans import corrections, ingest
from gridload.sources.store import Table
from gridload.sources.tables import load_feed, load_readings
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    message,
    reading,
    create_readings_df,
    collect_sorted_rows,
    write_tables,
)


@pytest.mark.parametrize(
    ("time_zone", "local", "case", "instants"),
    [
        ("America/New_York", "2021-03-14 01:59:59", "normal", ["06:59:59"]),
        ("America/New_York", "2021-03-14 02:30", "skipped", ["07:30:00"]),
        ("America/New_York", "2021-03-14 03:00", "normal", ["07:00:00"]),
        ("America/New_York", "2021-11-07 01:00", "repeated", ["05:00:00", "06:00:00"]),
        ("America/New_York", "2021-11-07 02:00", "normal", ["07:00:00"]),
        ("America/New_York", "2021-11-05 01:30", "normal", ["05:30:00"]),
        ("America/New_York", "2006-10-29 01:30", "repeated", ["05:30:00", "06:30:00"]),
        (
            "Australia/Lord_Howe",
            "2021-04-04 01:45",
            "repeated",
            ["14:45:00", "15:15:00"],
        ),
    ],
)
def test_to_utc_applies_historical_dst_rules(spark, time_zone, local, case, instants):
    utc_df = to_utc(create_readings_df(spark, [reading("A", local)]), time_zone)
    assert "Exchange" not in get_physical_plan(utc_df)
    actual = [
        (str(utc.time()), *rest)
        for utc, *rest in collect_sorted_rows(utc_df, *utc_df.columns[-3:])
    ]
    assert actual == [(instant, case, 1 / len(instants)) for instant in instants]


def test_each_version_is_valid_until_superseded(spark, tmp_path):
    def make_reading(energy):
        return reading("A", "2021-03-01 00:00", energy=energy)

    dst_gap_ts = datetime(2021, 3, 14, 2, 30)
    later_ts = datetime(2021, 11, 7, 1, 30)
    publish_times = {2: later_ts, 7: dst_gap_ts, 8: dst_gap_ts}
    feed = [
        message(message_id, str(ts), make_reading(float(message_id)))
        for message_id, ts in publish_times.items()
    ]
    data_dir = write_tables(
        tmp_path, readings=[make_reading(1.0)] * 2, reading_feed=feed * 2
    )
    history_df = reading_history(
        load_readings(spark, data_dir), load_feed(spark, data_dir)
    )
    assert collect_sorted_rows(
        history_df, "energy", "message_id", "valid_from", "valid_to"
    ) == [
        *[(1, None, None, dst_gap_ts)] * 2,
        (2, 2, later_ts, None),
        (8, 8, dst_gap_ts, later_ts),
    ]
    as_of_times = dst_gap_ts - timedelta(microseconds=1), dst_gap_ts, later_ts
    snapshots = [
        collect_sorted_rows(get_snapshot_as_of(history_df, ts), "energy")
        for ts in as_of_times
    ]
    assert snapshots == [[(1,), (1,)], [(8,)], [(2,)]]


def test_history_is_contiguous_for_key_with_many_versions(spark, at_scale, tmp_path):
    times = [datetime(2021, 5, 1) + timedelta(seconds=n) for n in range(2000)]
    feed = [
        message(n, str(ts), reading("A", "2021-04-01 00:00"))
        for n, ts in enumerate(times)
    ]
    data_dir = write_tables(tmp_path, readings=[], reading_feed=feed)
    history_df = corrections.reading_history(spark, data_dir)
    assert collect_sorted_rows(history_df, "valid_from", "valid_to") == list(
        zip(times, [*times[1:], None])
    )


def test_reconciliation_matches_equal_rows_before_changed_rows(spark):
    def make_rows(*loads):
        return [
            reading("A", datetime(2021, 5, 1, h), energy=e, total_lmp=1.0)
            for h, e in loads
        ]

    exported = make_rows(
        (0, 5.0), (0, 5.0), (0, 5.0), (1, -0.0), (2, 7.0), (2, None), (3, None)
    )
    stored = make_rows((0, 5.0), (1, 0.0), (2, 8.0), (3, None), (4, 1.0))
    exported.append(reading(None, "2021-05-02 00:00", t_f=9.0))
    stored.append(reading(None, "2021-05-02 00:00", lmp=9.0))
    reconciliation = Reconciliation(
        create_readings_df(spark, exported), create_readings_df(spark, stored)
    )
    assert collect_sorted_rows(
        reconciliation.summary(reconciliation.differences())
    ) == [
        (None, date(2021, 5, 2), 0, 1, 0, 0, 0, 0),
        ("A", date(2021, 5, 1), 3, 1, 3, 1, 7, 5),
    ]


def test_row_level_diff_only_covers_mismatched_days(spark, either_scale, awkward_dir):
    stored_df = load_readings(spark, awkward_dir)
    is_duplicated = (col("location") == "VT") & (col("day") == date(2021, 3, 14))
    exported_df = stored_df.union(
        stored_df.filter(is_duplicated & (col("hour") < 9))
    ).repartition(3)
    reconciliation = Reconciliation(exported_df, stored_df)
    assert set(collect_sorted_rows(reconciliation.suspects(), "location", "day")) == {
        ("VT", date(2021, 3, 14))
    }
    extra_counts = Counter(collect_sorted_rows(exported_df)) - Counter(
        collect_sorted_rows(stored_df)
    )
    assert {
        row[:-2]: row[-2] - row[-1]
        for row in collect_sorted_rows(reconciliation.differences())
    } == extra_counts


def test_reconciliation_writes_differences_and_quarantine_tables(
    spark, awkward_dir, tmp_path
):
    ingest.reconcile_exports(
        spark, awkward_dir, str(tmp_path), readings_dir=awkward_dir
    )
    mismatch_sql = "SELECT * FROM export_counts WHERE n_exported <> n_stored"
    assert_matches_sql(
        Table(spark, f"{tmp_path}/reading_differences").read(),
        mismatch_sql,
        awkward_dir,
    )
    assert Table(spark, f"{tmp_path}/export_quarantine").read().count() > 0


def get_field_changes(spark, exported, stored):
    reconciliation = Reconciliation(
        create_readings_df(spark, exported), create_readings_df(spark, stored)
    )
    return changed_fields(reconciliation.differences())


def test_changed_fields_reports_shifted_hour_and_missing_value(spark):
    stored = [
        reading("A", datetime(2021, 5, 1, hour), energy=5.0, lmp=9.0)
        for hour in range(4)
    ]
    exported = [row | {"hour": row["hour"] + 1} for row in stored[:3]]
    exported[0] |= {"energy": 2.0, "lmp": None}
    exported.append(reading("only exported", "2021-05-01 00:00"))
    assert collect_sorted_rows(get_field_changes(spark, exported, stored)) == [
        ("A", "energy", 3, 1, -1, 3),
        ("A", "energy_normalized", 3, 0, None, None),
        ("A", "hour", 3, 3, 1, 1),
        ("A", "lmp", 3, 1, 0, 0),
        ("A", "t_f", 3, 0, None, None),
        ("A", "total_lmp", 3, 0, None, None),
    ]


def test_field_mismatch_count_equals_minimum_over_all_pairings(spark):
    rng = random.Random(0)
    datasets = ([], [])
    expected = []
    for zone in "ABCDEFGHIJKL":
        load_lists = [
            rng.choices([1.0, 2.0, 3.0, None], k=rng.randint(1, 5)) for _ in datasets
        ]
        for price, (rows, loads) in enumerate(zip(datasets, load_lists)):
            rows += [
                reading(zone, "2021-05-01", energy=load, lmp=float(price))
                for load in loads
            ]
        shorter, longer = sorted(load_lists, key=len)
        pairings = (
            zip(shorter, candidates)
            for candidates in permutations(longer, len(shorter))
        )
        expected.append(
            (
                zone,
                len(shorter),
                min(sum(a != b for a, b in pairing) for pairing in pairings),
            )
        )
    changes_df = get_field_changes(spark, *datasets).filter("field = 'energy'")
    assert (
        collect_sorted_rows(changes_df, "location", "n_changed", "n_differing")
        == expected
    )
