"""Test silence alerts and availability on synthetic feeds against brute-force and manual results."""

import random
import re
from datetime import date, datetime, timedelta
from unittest import mock

from pytest import approx

from gridload.plans.maintenance import compact_table
from gridload.plans.series import feed_availability
from gridload.sources.store import Table
from gridload.streaming import silence
from tests.support import get_physical_plan, message, collect_sorted_rows, write_tables

MAX_SILENCE = timedelta(hours=3)


def write_feed(data_dir, events):
    feed = [
        message(n, str(ts), {"location": zone}) for n, (zone, ts) in enumerate(events)
    ]
    return write_tables(data_dir, reading_feed=feed)


def brute_force_alerts(events):
    max_event_ts = max(ts for _, ts in events)
    alerts = []
    for zone in sorted({zone for zone, _ in events} - {None}):
        times = sorted({ts for event_zone, ts in events if event_zone == zone})
        for last_ts, next_ts in zip(times, [*times[1:], None]):
            if (next_ts or max_event_ts) > last_ts + MAX_SILENCE:
                alerts.append((zone, last_ts, last_ts + MAX_SILENCE, next_ts))
    return alerts


def test_alerts_match_brute_force_across_restarts_and_compaction(spark, tmp_path):
    rng = random.Random(0)
    out_dir = f"{tmp_path}/out"
    events = []
    for first_hour in (0, 100, 60, 20):
        hours = (first_hour + rng.randrange(48) for _ in range(40))
        zones = rng.choices(["A", "A", "B", None], k=40)
        batch = list(
            zip(zones, (datetime(2021, 1, 29) + timedelta(hours=n) for n in hours))
        )
        events += batch
        alerts_df = silence.stream_silence_alerts(
            spark, write_feed(tmp_path, batch), out_dir
        )
        assert collect_sorted_rows(alerts_df) == brute_force_alerts(events)
        if first_hour == 60:
            key_cols = ["location", "last_heard", "resumed_at"]
            compact_table(spark, out_dir, out_dir, table="silence_alerts", key=key_cols)


def test_batch_does_not_read_or_rewrite_earlier_closed_alerts(spark, tmp_path):
    patcher = mock.patch.object(
        silence, "silence_changes", wraps=silence.silence_changes
    )
    for months in ([1, 2, 3], [4]):
        data_dir = write_feed(
            tmp_path, [("A", datetime(2021, month, 1)) for month in months]
        )
        with patcher as spy:
            alerts_df = silence.stream_silence_alerts(
                spark, data_dir, f"{tmp_path}/out"
            )
    assert re.search(
        r"PartitionFilters: .*>= 2021-04", get_physical_plan(spy.call_args.args[1])
    )
    assert (
        alerts_df.count()
        == Table(spark, f"{tmp_path}/out/silence_alerts").history().count()
        == 3
    )


def test_late_message_only_reprocesses_alerts_for_its_zone(spark, tmp_path):
    events = [
        (zone, datetime(2021, month, 1)) for zone in "ABC" for month in (1, 2, 3, 4)
    ]
    silence.stream_silence_alerts(
        spark, write_feed(tmp_path, events), f"{tmp_path}/out"
    )
    late_events = [
        ("A", datetime(2021, 2, 15)),
        ("B", datetime(2021, 5, 1)),
        (None, datetime(2020, 1, 1)),
    ]
    with mock.patch.object(
        silence, "silence_changes", wraps=silence.silence_changes
    ) as spy:
        alerts_df = silence.stream_silence_alerts(
            spark, write_feed(tmp_path, late_events), f"{tmp_path}/out"
        )
    reprocessed = collect_sorted_rows(spy.call_args.args[1], "location", "last_heard")
    assert reprocessed == [("A", datetime(2021, 2, 1)), ("A", datetime(2021, 3, 1))]
    assert collect_sorted_rows(alerts_df) == brute_force_alerts(events + late_events)


def test_feed_availability_splits_overdue_time_by_date(spark, tmp_path):
    events = [
        *[("A", "2021-03-13 18:00"), ("A", "2021-03-13 21:00")] * 2,
        ("A", "2021-03-15 06:00:00.5"),
        ("B", "2021-03-15 21:00"),
        ("only at the end", "2021-03-16 00:00"),
        (None, "2021-03-01 00:00"),
    ]
    overdue_seconds = 21 * 3600
    assert collect_sorted_rows(
        feed_availability(spark, write_feed(tmp_path, events))
    ) == [
        ("A", date(2021, 3, 13), 6 * 3600, 0, 0, 1),
        ("A", date(2021, 3, 14), 24 * 3600, 24 * 3600, 1, 0),
        ("A", date(2021, 3, 15), 24 * 3600, overdue_seconds, 1, approx(3 / 24)),
        ("B", date(2021, 3, 15), 3 * 3600, 0, 0, 1),
    ]
