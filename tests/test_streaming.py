"""Test that streaming output is independent of batching, arrival order and restarts."""

import os
import re
import time
from datetime import datetime
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pytest import approx

from gridload.catalog import get_all_jobs
from gridload.operators.ingest import HEADER_NAMES
from gridload.plans.corrections import merge_reading_feed
from gridload.plans.ingest import ingest_readings_csv
from gridload.plans.maintenance import compact_table
from gridload.sources.store import Table
from gridload.sources.tables import load_readings
from gridload.statements import get_job_sql
from gridload.streaming import (
    alerts,
    consolidation,
    ingest,
    restatements,
    silence,
    summaries,
)
from tests import awkward
from tests.support import (
    assert_curves_within_tolerance,
    assert_matches_job_sql,
    assert_same_rows,
    get_physical_plan,
    message,
    run_sql_with_views,
    reading,
    collect_sorted_rows,
    write_tables,
)

# Number of writes each streaming job performs per micro-batch after a restart.
WRITE_COUNTS = {
    "consolidate_readings": 4,
    "stream_csv_ingest": 2,
    "stream_daily_totals": 2,
    "stream_duration_curve": 1,
    "stream_fit_ols": 4,
    "stream_heatmap_cells": 1,
    "stream_new_peaks": 1,
    "stream_price_spread": 2,
    "stream_range_requests": 2,
    "stream_residual_alerts": 1,
    "stream_silence_alerts": 2,
    "stream_upsert_readings": 2,
}
STREAMING_JOBS = {
    name: job for name, job in get_all_jobs().items() if ".streaming." in job.__module__
}


def arrivals(data_dir, n_batches):
    """Write the edge-case streaming tables in batches, yielding the data directory after each."""
    tables = awkward.generate_tables()
    write_tables(data_dir, readings=tables.pop("readings"))
    for i in range(n_batches):
        yield write_tables(
            data_dir, **{name: rows[i::n_batches] for name, rows in tables.items()}
        )


def assert_final_result(result, job, data_dir):
    if get_job_sql(job):
        assert_matches_job_sql(result, job, data_dir)
    else:
        loads = run_sql_with_views(
            data_dir, "SELECT * FROM messages WHERE energy IS NOT NULL"
        )
        assert_curves_within_tolerance(result, loads, ["location"], 5, 0.01)


def test_csv_files_in_landing_dir_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    files = awkward.generate_tables()["reading_files"]
    landing_dir.mkdir()
    assert (
        ingest.stream_csv_ingest(spark, str(landing_dir), f"{tmp_path}/live").collect()
        == []
    )
    for file_batch in (files[::2], files[1::2]):
        for file in [
            *file_batch,
            *({"file_name": name, "content": "?"} for name in ("a.txt", "_b.csv")),
        ]:
            (landing_dir / file["file_name"]).write_bytes(file["content"].encode())
        ingest.stream_csv_ingest(spark, str(landing_dir), f"{tmp_path}/live")
    ingest_readings_csv(spark, str(landing_dir), f"{tmp_path}/batch")
    for name in ("readings", "export_quarantine"):
        streamed_df, batch_df = (
            Table(spark, f"{tmp_path}/{run}/{name}").read() for run in ("live", "batch")
        )
        assert_same_rows(streamed_df.toArrow(), batch_df.toArrow())


def test_files_are_ingested_regardless_of_age(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    content = awkward.generate_tables()["reading_files"][2]["content"]
    landing_dir.mkdir()
    for name, file_times in (("new.csv", None), ("years late.csv", (1e9, 1e9))):
        (landing_dir / name).write_bytes(content.encode())
        os.utime(landing_dir / name, file_times)
        summary_df = ingest.stream_csv_ingest(
            spark, str(landing_dir), f"{tmp_path}/out"
        )
    assert set(collect_sorted_rows(summary_df, "n_files")) == {(2,)}


def test_stream_rejects_table_written_by_another_job(spark, awkward_dir, tmp_path):
    ingest_readings_csv(spark, awkward_dir, str(tmp_path))
    with pytest.raises(StreamingQueryException, match="filled by another job"):
        ingest.stream_csv_ingest(spark, awkward_dir, str(tmp_path))


def test_stream_resumes_after_feed_is_merged_into_its_table(spark, tmp_path):
    def run_and_get_loads(job):
        job(spark, str(tmp_path), f"{tmp_path}/out")
        return collect_sorted_rows(
            load_readings(spark, f"{tmp_path}/out"), "hour", "energy"
        )

    write_tables(tmp_path, reading_files=[export("a", (0, 1), (1, 2))])
    assert run_and_get_loads(ingest.stream_csv_ingest) == [(0, 1), (1, 2)]
    write_tables(tmp_path, reading_feed=[make_hourly_message(1, "VT", 1, energy=9.0)])
    assert run_and_get_loads(merge_reading_feed) == [(0, 1), (1, 9)]
    compact_table(spark, f"{tmp_path}/out", f"{tmp_path}/out")
    write_tables(tmp_path, reading_files=[export("b", (2, 3))])
    for job in (ingest.stream_csv_ingest, merge_reading_feed, ingest.stream_csv_ingest):
        assert run_and_get_loads(job) == [(0, 1), (1, 9), (2, 3)]


def test_consolidation_keeps_all_rows_from_latest_source_per_hour(spark, tmp_path):
    def run_and_get_loads(files, feed):
        data_dir = write_tables(tmp_path, reading_files=files, reading_feed=feed)
        result_df = consolidation.consolidate_readings(
            spark, data_dir, f"{tmp_path}/out"
        )
        return collect_sorted_rows(
            result_df, "hour", "energy", "file_name", "message_id"
        )

    resent_files = [export(name, (0, 1), (0, 1), (1, 2), received=5) for name in "ab"]
    duplicates = [(0, 1, "b", None)] * 2
    assert run_and_get_loads(
        resent_files, [make_hourly_message(4, "VT", 1, energy=8.0)]
    ) == [*duplicates, (1, 2, "b", None)]
    late_file = export("c", (0, 7), (2, 3), received=2)
    tied_messages = [
        make_hourly_message(5, "VT", 1, energy=9.0),
        make_hourly_message(6, None, 1),
    ] * 2
    assert run_and_get_loads([late_file], tied_messages) == [
        *duplicates,
        (1, 9, None, 5),
        (2, 3, "c", None),
    ]
    newer_file = export("d", (0, 4), received=9)
    assert run_and_get_loads([newer_file], tied_messages)[:2] == [
        (0, 4, "d", None),
        (1, 9, None, 5),
    ]
    null_key_df = Table(spark, f"{tmp_path}/out/keyless_rows").read()
    assert collect_sorted_rows(null_key_df, "message_id", "reason") == [
        (6, "no_location")
    ]


def test_consolidating_one_day_prunes_sources_to_one_month_partition(spark, tmp_path):
    initial_feed = [
        message(n, "2021-12-01", reading("VT", datetime(2021, n, 1)))
        for n in range(9, 13)
    ]
    patcher = mock.patch.object(
        consolidation, "_prevailing", wraps=consolidation._prevailing
    )
    for feed in (initial_feed, [make_hourly_message(1, "VT", 1)]):
        data_dir = write_tables(tmp_path, reading_files=[], reading_feed=feed)
        with patcher as spy:
            consolidation.consolidate_readings(spark, data_dir, f"{tmp_path}/out")
    plan = get_physical_plan(spy.call_args.args[1])
    assert (
        re.search(r"PartitionFilters: .*in_month#\d+ = 2021-12", plan)
        and "energy" not in plan
    )


def test_consolidates_exports_with_feed_from_separate_dir(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for name, load, mtime in (("new.csv", 1, 2e9), ("old.csv", 2, 1e9)):
        (tmp_path / "landing" / name).write_text(
            export(name, (0, load), (load, load))["content"]
        )
        os.utime(tmp_path / "landing" / name, (mtime, mtime))
    feed_dir = write_tables(
        tmp_path,
        reading_feed=[make_hourly_message(n, "VT", n, energy=9.0) for n in (1, 2)],
    )
    job = consolidation.consolidate_readings
    result_df = job(spark, f"{tmp_path}/landing", f"{tmp_path}/out", feed_dir=feed_dir)
    assert collect_sorted_rows(result_df, "hour", "energy") == [(0, 1), (1, 1), (2, 9)]


def test_state_store_defaults_to_rocksdb(spark, awkward_dir, tmp_path):
    session = spark.newSession()
    summaries.stream_heatmap_cells(session, awkward_dir, str(tmp_path))
    assert (
        session.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    )
    offset_log = (tmp_path / "progress/heatmap_cells/offsets/0").read_text()
    assert "RocksDBStateStoreProvider" in offset_log


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends feed messages, runs a job and returns its current output."""
    write_tables(tmp_path, readings=[reading("VT", "2021-12-01 00:00", energy=100.0)])
    return lambda job, *messages: job(
        spark, write_tables(tmp_path, reading_feed=messages), f"{tmp_path}/out"
    )


def make_hourly_message(message_id, location, hour, **measures):
    """Build a feed message for one hour of 2021-12-30. Higher IDs are published later."""
    row = reading(location, f"2021-12-30 {hour:02d}:00", **measures)
    return message(message_id, f"2021-12-31 {message_id:02d}:00", row)


def export(name, *loads, received=0):
    """Build a CSV file record from (hour, load) pairs for 2021-12-30, received the next day."""
    lines = [
        f"VT,2021-12-30 {hour}:00,2021-12-30,{hour},{load},,,," for hour, load in loads
    ]
    content = "\n".join([",".join(HEADER_NAMES), *lines])
    return {
        "file_name": name,
        "content": content,
        "received_at": datetime(2021, 12, 31, received),
    }


def test_late_message_retracts_and_updates_peak_alerts(deliver):
    def run_and_get_alerts(*loads):
        messages = [
            make_hourly_message(message_id, "VT", message_id, energy=energy)
            for message_id, energy in loads
        ]
        return collect_sorted_rows(
            deliver(alerts.stream_new_peaks, *messages), "message_id", "previous_peak"
        )

    assert run_and_get_alerts((1, 100.0), (3, 110.0), (4, 110.0), (5, 130.0)) == [
        (3, 100),
        (5, 110),
    ]
    assert run_and_get_alerts((2, 120.0)) == [(2, 100), (5, 120)]
    assert run_and_get_alerts((3, 110.0), (5, 130.0)) == [(2, 100), (5, 120)]


def test_silence_alerts_fire_on_event_time_and_update_on_late_messages(deliver):
    def run_and_get_alerts(*events):
        messages = [make_hourly_message(hour, zone, 0) for zone, hour in events]
        alerts_df = deliver(silence.stream_silence_alerts, *messages)
        return [
            (zone, *(ts and ts.hour for ts in times))
            for zone, *times in collect_sorted_rows(alerts_df)
        ]

    assert run_and_get_alerts(("VT", 5), (None, 8)) == []
    assert run_and_get_alerts((None, 9)) == [("VT", 5, 8, None)]
    assert run_and_get_alerts(("VT", 20), ("VT", 0)) == [
        ("VT", 0, 3, 5),
        ("VT", 5, 8, 20),
    ]
    assert run_and_get_alerts(("VT", 2), ("VT", 12), ("VT", 20)) == [
        ("VT", 5, 8, 12),
        ("VT", 12, 15, 20),
    ]
    assert run_and_get_alerts(("VT", 7), ("VT", 15), ("VT", 17)) == [("VT", 7, 10, 12)]


def test_spreads_update_when_either_price_is_corrected(deliver):
    def run_and_get_spreads(*messages):
        return collect_sorted_rows(
            deliver(restatements.stream_price_spread, *messages), "location", "spread"
        )

    assert (
        run_and_get_spreads(
            make_hourly_message(1, "VT", 0, lmp=30.0),
            make_hourly_message(2, "CT", 0, lmp=50.0),
        )
        == []
    )
    assert run_and_get_spreads(make_hourly_message(4, "NEMA", 0, lmp=20.0)) == [
        ("CT", 30),
        ("VT", 10),
    ]
    assert run_and_get_spreads(
        make_hourly_message(3, "NEMA", 0, lmp=99.0), make_hourly_message(5, "CT", 0)
    ) == [("VT", 10)]
    assert run_and_get_spreads(make_hourly_message(6, "NEMA", 0)) == []


def test_superseded_values_do_not_affect_ols_fit(deliver):
    def run_and_get_fits(*observations):
        messages = [
            make_hourly_message(n, "VT", hour, t_f=x, energy_normalized=y)
            for n, hour, x, y in observations
        ]
        return collect_sorted_rows(deliver(restatements.stream_fit_ols, *messages))

    run_and_get_fits((1, 0, 10.0, 0.2), (2, 1, 1e100, -1e100))
    assert run_and_get_fits((3, 1, 20.0, 0.3)) == [approx(("VT", 2, 0.1, 0.01))]
    assert run_and_get_fits((4, 0, None, 0.2), (5, 1, 20.0, None)) == []


def test_ols_fit_counts_irregular_timestamps_and_duplicate_messages_once(deliver):
    def make_message(message_id, ts, x, y):
        return message(
            message_id, "2022-01-01", reading("VT", ts, t_f=x, energy_normalized=y)
        )

    def run_and_get_fits(*messages):
        return collect_sorted_rows(deliver(restatements.stream_fit_ols, *messages))

    timestamps = [
        "1969-12-31 23:30",
        "2021-03-14 02:00",
        "2021-03-14 02:00:00.000001",
        "2021-03-14",
    ]
    initial_feed = [
        make_message(n, ts, float(n), 1.0) for n, ts in enumerate(timestamps)
    ]
    template = make_message(8, timestamps[0], 9.0, 9.0)
    null_key_messages = [
        template | {"location": None},
        template | {"message_id": 9, "datetime_hourly": None},
    ]
    assert run_and_get_fits() == []
    assert run_and_get_fits(*initial_feed, *initial_feed, *null_key_messages) == [
        approx(("VT", 4, 1, 0))
    ]
    corrections = [
        make_message(4, timestamps[0], 0.0, -1.0),
        make_message(5, timestamps[2], 2.0, 3.0),
    ]
    retraction = make_message(6, timestamps[3], None, 1.0)
    assert run_and_get_fits(*corrections, retraction, *initial_feed) == [
        approx(("VT", 3, -1, 2))
    ]
