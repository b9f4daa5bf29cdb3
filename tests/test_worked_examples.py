"""Hand-computed examples on synthetic readings, to catch errors the reference SQL might share."""

from datetime import date, datetime, timedelta

import pytest
from pytest import approx

from gridload.catalog import get_all_jobs
from tests.support import message, reading, collect_sorted_rows, write_tables

JOBS = get_all_jobs()
JAN, FEB = date(2021, 1, 1), date(2021, 2, 1)


def at(hour=0, day=1, month=1):
    return datetime(2021, month, day) + timedelta(hours=hour)


def hours(zone, day=1, month=1, **columns):
    """Build consecutive hourly readings for a zone, starting at midnight on the given day."""
    rows = (dict(zip(columns, row)) for row in zip(*columns.values(), strict=True))
    return [reading(zone, at(hour, day, month), **row) for hour, row in enumerate(rows)]


def make_request(
    request_id, lo_offset, hi_offset, left_location, right_location, requested_at=None
):
    columns = (
        "request_id",
        "lo_offset",
        "hi_offset",
        "left_location",
        "right_location",
    )
    return dict(
        zip(columns, (request_id, lo_offset, hi_offset, left_location, right_location)),
        requested_at=requested_at,
    )


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a job and checks selected columns against sorted expected rows."""

    def assert_job_output(job_name, columns, expected, **tables):
        actual = collect_sorted_rows(
            JOBS[job_name](spark, write_tables(tmp_path, **tables)), *columns.split()
        )
        expected_approx = [
            [approx(v) if isinstance(v, int | float) else v for v in row]
            for row in expected
        ]
        assert list(map(list, actual)) == expected_approx

    return assert_job_output


def test_hour_day_mean_groups_by_labels_and_weights_readings_equally(check):
    readings = [
        *(reading("A", at(3), t_f=t_f) for t_f in (10.0, 10.0, 40.0)),
        reading("A", at(9, day=5), day=JAN, hour=3, lmp=-5.0),
        reading("A", at(4), hour=None, lmp=99.0),
    ]
    expected = [("lmp", JAN, 3, 1, -5), ("t_f", JAN, 3, 3, 20)]
    check(
        "hour_day_mean",
        "measure day hour n_values mean_value",
        expected,
        readings=readings,
    )


def test_cost_rollup(check):
    readings = [
        *hours("A", energy=[2.0, None], total_lmp=[20.0, 10.0]),
        *hours("A", month=2, energy=[3.0], total_lmp=[10.0]),
        *hours("B", energy=[4.0, 100.0], total_lmp=[60.0, None]),
    ]
    expected = [
        ("all", None, None, 100, 90 / 9, 1),
        ("month", None, JAN, 90, 80 / 6, 0.9),
        ("month", None, FEB, 10, 10 / 3, 0.1),
        ("zone", "A", None, 40, 30 / 5, 0.4),
        ("zone", "B", None, 60, 15, 0.6),
        ("zone_month", "A", JAN, 30, 10, 0.75),
        ("zone_month", "A", FEB, 10, 10 / 3, 0.25),
        ("zone_month", "B", JAN, 60, 15, 1),
    ]
    columns = "level location month total_cost unit_cost cost_share"
    check("cost_rollup", columns, expected, readings=readings)


def test_tied_loads_share_a_decile(check):
    readings = hours(
        "A", energy=[9.0, 5.0, 5.0, 1.0, None], total_lmp=[50.0, 20.0, 30.0, None, 7.0]
    )
    expected = [(1, 1, 9, 9, 50, 0.5), (3, 2, 5, 5, 50, 0.5), (8, 1, 1, 1, 0, 0)]
    columns = "decile n_loads low high total_cost cost_share"
    check("cost_by_load_decile", columns, expected, readings=readings)


def test_price_duration_curve(check):
    readings = hours(
        "A",
        lmp=[90.0, 20.0, 20.0, -5.0, None],
        total_lmp=[60.0, 60.0, None, -20.0, 9.0],
    )
    expected = [(-5, 4, 1, 1), (20, 3, 0.75, 1.2), (90, 1, 0.25, 0.6)]
    columns = "lmp n_at_or_above time_share cost_share"
    check("price_duration_curve", columns, expected, readings=readings)


def test_hour_with_null_price_ends_spike_episode(check):
    readings = [
        *hours(
            "A",
            lmp=[100.0, 150.0, None, 120.0, 99.9],
            total_lmp=[10.0, 20.0, 5.0, 40.0, 15.0],
        ),
        reading("A", at(1.5), lmp=3.0, total_lmp=10.0),
    ]
    expected = [(at(0), at(1), 2, 150, 40, 0.4), (at(3), at(3), 1, 120, 40, 0.4)]
    columns = "first_hour last_hour n_hours max_lmp total_cost cost_share"
    check("price_spike_episodes", columns, expected, readings=readings)


def test_price_spread_weights_days_equally(check):
    prices = [
        ("NEMA", 1, 10),
        ("NEMA", 1, 30),
        ("NEMA", 2, 50),
        ("A", 1, 24),
        ("A", 2, 40),
        ("A", 3, 0),
    ]
    readings = [reading(zone, at(day=day), lmp=float(lmp)) for zone, day, lmp in prices]
    columns = "location month hour n_days mean_spread max_abs_spread"
    check(
        "price_spread", columns, [("A", JAN, 0, 2, (4 - 10) / 2, 10)], readings=readings
    )


def test_heatmap_correlation(check):
    readings = [
        *hours("A", t_f=[1.0, 2.0, 3.0, 4.0], lmp=[1.0, 3.0, 2.0, None]),
        *hours("flat", t_f=[1.0, 2.0], lmp=[7.0, 7.0]),
    ]
    expected = [("A", 3, 0.5), ("flat", 2, None)]
    check(
        "heatmap_correlation",
        "location n_cells correlation",
        expected,
        readings=readings,
    )


def test_weekends_and_weekdays_are_fitted_separately(check):
    pairs_by_day = {
        4: (0.0, 1.0),
        5: (1.0, 3.0),
        6: (2.0, 2.0),
        9: (5.0, 4.0),
        10: (6.0, 4.0),
    }
    readings = [
        reading("A", at(7, day), t_f=x, energy_normalized=y)
        for day, (x, y) in pairs_by_day.items()
    ]
    expected = [(False, 7, 3, 1.5, 0.5, 0.25), (True, 7, 2, 4, 0, None)]
    check(
        "fit_by_hour",
        "weekend hour n_pairs intercept slope r2",
        expected,
        readings=readings,
    )


def test_backtest_uses_leave_one_month_out_validation(check):
    readings = [
        *hours("A", t_f=[0.0, 2.0], energy_normalized=[0.0, 2.0]),
        *hours("A", month=2, t_f=[5.0], energy_normalized=[8.0]),
    ]
    expected = [(JAN, 1, 2, 50**0.5, 50**0.5), (FEB, 2, 1, 3, 7)]
    check(
        "fit_backtest",
        "month n_train n_test rmse baseline_rmse",
        expected,
        readings=readings,
    )


def test_negative_load_meets_no_exceedance_threshold(check):
    counts = {
        percent: 3 if percent <= 20 else 2 if percent <= 50 else 1
        for percent in range(0, 101, 5)
    }
    expected = [(percent, n, n / 4) for percent, n in counts.items()]
    readings = hours("A", energy=[200.0, 100.0, 49.0, -1.0])
    check(
        "load_exceedance",
        "percent n_at_or_above time_share",
        expected,
        readings=readings,
    )


def test_system_load_is_not_weighted_by_zone_reporting_frequency(check):
    readings = [
        *hours("A", energy=[10.0, 20.0, 5.0]),
        *hours("B", energy=[20.0, None]),
        reading("B", at(0.5), energy=40.0),
    ]
    expected = [(0, 0, 40, 1), (1, 0.5, 20, 0.5), (2, 1, 5, 0.125)]
    columns = "position ldc_index system_load peak_fraction"
    check("system_duration_curve", columns, expected, readings=readings)


def test_top_peak_hours_breaks_ties_by_earliest_hour(check):
    readings = hours("A", energy=[1.0] * 12, t_f=[50.0] * 12)
    readings.append(reading("A", at(11.5), energy=9.0, t_f=70.0))
    expected = [
        (1, at(11), 9, 60, None),
        *((n + 2, at(n), 1, 50, None) for n in range(9)),
    ]
    check(
        "top_peak_hours",
        "peak_rank hour_start peak mean_t_f mean_lmp",
        expected,
        readings=readings,
    )


def test_curve_comparison_truncates_to_shorter_curve(check):
    check(
        "pair_curve_gaps",
        "left_location right_location n_left n_right mean_gap max_gap",
        [("A", "A", 3, 3, 0, 0), ("A", "B", 3, 2, 0.125, 0.25)],
        readings=[*hours("A", energy=[5.0, 10.0, 1.0]), *hours("B", energy=[3.0, 4.0])],
        range_requests=[
            make_request(n, 9, 0, "A", zone) for n, zone in enumerate("ABBC")
        ],
    )


def test_profile_readings(check):
    base_row = reading("A", at(0), energy=1.0, t_f=2.0)
    readings = [
        base_row,
        base_row,
        {**base_row, "day": FEB, "hour": 1},
        reading("A", at(5), hour=None, lmp=1.0),
    ]
    columns = """n_rows n_repeats n_times n_missing_label n_missing_energy n_missing_normalized
        n_missing_lmp n_day_mismatch n_hour_mismatch first_day last_day reportable"""
    expected = [(4, 1, 2, 1, 1, 4, 3, 1, 1, JAN, FEB, False)]
    check("profile_readings", columns, expected, readings=readings)


def test_request_fit_grid_spans_temperatures_of_all_zones(check):
    readings = [
        *hours("A", t_f=[10.0, 20.0], energy_normalized=[1.0, 2.0]),
        *hours("A", day=3, t_f=[15.0], energy_normalized=[4.5]),
        *hours(None, day=2, t_f=[-4.0]),
    ]
    check(
        "request_fits",
        "request_id location n_pairs intercept slope grid_lo grid_hi",
        [
            (1, "A", 2, 0, 0.1, 10, 20),
            (2, "A", 3, 1, 0.1, -4, 20),
            (3, "A", 1, 4.5, 0, -4, 15),
        ],
        readings=readings,
        range_requests=[
            make_request(n, *offsets, "A", "B")
            for n, offsets in enumerate([(1, 1), (0, 0), (0, 2), (1, 9)])
        ],
    )


def test_peak_shares_use_peak_within_requested_range(check):
    check(
        "request_peak_shares",
        "request_id n_loads peak share_50 share_75 share_90",
        [(1, 4, 100, 0.75, 0.5, 0.25), (2, 5, 200, 0.4, 0.2, 0.2)],
        readings=[
            *hours("A", energy=[100.0, 75.0, 50.0, 49.0]),
            *hours("A", 2, energy=[200.0]),
        ],
        range_requests=[
            make_request(1, 0, 0, "A", "A"),
            make_request(2, 0, 1, None, "A"),
        ],
    )


def test_hour_profile_weights_days_equally(check):
    temperatures = (1, 0.0), (1, 20.0), (2, 40.0), (3, 99.0)
    readings = [reading("B", at(6, day), t_f=t_f) for day, t_f in temperatures]
    check(
        "request_hour_profiles",
        "request_id hour mean_t_f mean_lmp",
        [(1, 0, None, 8), (1, 6, 25, None)],
        readings=[*readings, *hours("B", lmp=[8.0]), *hours("A", lmp=[1.0])],
        range_requests=[make_request(1, 0, 1, "A", "B")],
    )


def test_request_is_outdated_only_by_later_messages_for_its_zones_and_days(check):
    events = [
        ("A", 1, 10),
        ("A", 2, 12),
        ("B", 2, 11),
        ("B", 20, 13),
        ("B", 21, 13),
        ("C", 3, 13),
    ]
    feed = [
        message(message_id, f"2022-01-{publish_day}", reading(zone, at(day=day)))
        for message_id, (zone, day, publish_day) in enumerate(events)
    ]
    requested_at = datetime(2022, 1, 10)
    check(
        "outdated_requests",
        "request_id n_messages n_days first_day last_day outdated_at",
        [
            (1, 3, 2, date(2021, 1, 2), date(2021, 1, 20), datetime(2022, 1, 11)),
            (2, 0, 0, None, None, None),
        ],
        reading_feed=feed * 2,
        range_requests=[
            make_request(1, 0, 19, "A", "B", requested_at),
            make_request(2, 0, 0, "A", "A", requested_at),
        ],
    )


def test_zone_name_variants(check):
    decomposed = "Su\u0308d"
    fullwidth = "ＳＵ\u0308Ｄ"
    names = ["Süd"] * 4 + [decomposed, " süd", fullwidth, fullwidth, "Sud"]
    expected = [
        (" süd", "Süd", 1, 1 / 8),
        (decomposed, "Süd", 1, 1 / 8),
        (fullwidth, "Süd", 2, 2 / 8),
    ]
    readings = [reading(name, at()) for name in names]
    columns = "location usual_location n_rows row_share"
    check("zone_name_variants", columns, expected, readings=readings)


@pytest.mark.parametrize(
    ("loads", "expected"),
    [
        ([100, 100, 400, 100, 400, 100, 100], [(2, "spike", 100), (4, "spike", 100)]),
        ([100, 100, 400, None, 100], [(2, "spike", 100)]),
        ([100, 110, 0, 0, 120, 130, 140], [(2, "dropout", 100), (3, "dropout", 110)]),
        ([100, 100, 100, 100, 400, 400, 400, 400], []),
        ([100, 400], []),
    ],
)
def test_load_glitches(check, loads, expected):
    readings = hours("A", energy=[load and float(load) for load in loads])
    expected_rows = [
        (at(n), kind, loads[n], baseline, kind == "spike")
        for n, kind, baseline in expected
    ]
    check(
        "load_glitches",
        "hour_start kind energy usual_load sets_peak",
        expected_rows,
        readings=readings,
    )
