"""Tests for change points, cycles, tail fits, PCA and dynamic time warping (DTW).

Results are checked against brute-force or dense computation. Readings with known structure are synthetic.
"""

from datetime import date, datetime, timedelta
from functools import cache
from itertools import pairwise

import numpy as np
import pytest
from pytest import approx

from gridload.models.change_points import (
    SegmentationConfig,
    demand_change_points,
    demand_changes,
)
from gridload.models.cycles import load_cycles, load_waves, periodogram
from gridload.models.extremes import (
    event_rarity,
    fit_tails,
    peak_events,
    return_level_errors,
    return_levels,
    peak_events_with_timing,
)
from gridload.models.patterns import daily_profiles, pattern_scores, principal_patterns
from gridload.models.warping import (
    analogue_days,
    daily_time_shift,
    compute_pruned_dtw_costs,
    compute_dtw,
)
from gridload.plans import patterns
from gridload.scratch import checkpoint
from tests.support import (
    get_physical_plan,
    run_sql_with_views,
    reading,
    create_readings_df,
    collect_sorted_rows,
    to_pandas,
)


def make_readings(zone, hours, **measures):
    """Build readings at hour offsets from 2021-01-01, given an array of values per measure."""
    timestamps = (datetime(2021, 1, 1) + timedelta(hours=int(hour)) for hour in hours)
    rows = (
        dict(zip(measures, map(float, values))) for values in zip(*measures.values())
    )
    return [reading(zone, timestamp, **row) for timestamp, row in zip(timestamps, rows)]


def enumerate_segmentations(start, n_days, min_days):
    """Yield every segmentation of the days from ``start`` onward, earliest breakpoints first."""
    if start == n_days:
        yield []
    for stop in range(start + min_days, n_days + 1):
        yield from (
            [(start, stop), *rest]
            for rest in enumerate_segmentations(stop, n_days, min_days)
        )


def fit_line(points):
    """Return the intercept, slope and sum of squared errors of the least-squares line."""
    x = points.t_f.to_numpy()
    y = points.energy_normalized.to_numpy()
    slope, intercept = np.polyfit(x, y, 1) if np.ptp(x) else (0, y.mean())
    return intercept, slope, ((y - intercept - slope * x) ** 2).sum()


def find_optimal_segmentation(points, min_days):
    days = sorted(set(points.day))

    @cache
    def fit_segment(start, stop):
        segment_points = points[points.day.between(days[start], days[stop - 1])]
        return (
            days[start],
            days[stop - 1],
            len(segment_points),
            *fit_line(segment_points),
        )

    penalty = 1e-6 + 0.02 * fit_segment(0, len(days))[-1]
    candidates = [
        [fit_segment(*bounds) for bounds in segments]
        for segments in enumerate_segmentations(0, len(days), min(min_days, len(days)))
    ]
    costs = np.array(
        [sum(segment[-1] + penalty for segment in segments) for segments in candidates]
    )
    return candidates[np.argmax(costs <= costs.min() * (1 + 1e-9))]


def test_change_point_is_detected_and_ties_use_earliest_breakpoint(spark):
    hours = np.arange(0, 365 * 24, 6)
    t_f = np.random.default_rng(0).uniform(0, 90, len(hours))
    load = np.where(hours < 100 * 24, 0.9 - 0.005 * t_f, 0.1 + 0.008 * t_f)
    step = [-1] * 14 + [0] + [1] * 14
    rows = [
        *make_readings("changing", hours, t_f=t_f, energy_normalized=load),
        *make_readings("steady", hours, t_f=t_f, energy_normalized=0.2 + 0.001 * t_f),
        *make_readings(
            "tied", range(0, 29 * 24, 24), t_f=[5] * 29, energy_normalized=step
        ),
    ]
    segments = demand_change_points(
        create_readings_df(spark, rows), SegmentationConfig()
    )
    assert collect_sorted_rows(segments, "location", "first_day", "slope") == [
        ("changing", date(2021, 1, 1), approx(-0.005)),
        ("changing", date(2021, 4, 11), approx(0.008)),
        ("steady", date(2021, 1, 1), approx(0.001)),
        ("tied", date(2021, 1, 1), 0),
        ("tied", date(2021, 1, 15), 0),
    ]


def test_load_step_is_decomposed_into_weather_and_demand_effects(spark):
    days = np.arange(60)
    is_after_change = np.arange(60) >= 30
    t_f = 40 + days % 10 + 20 * is_after_change
    rows = [
        *make_readings(
            "A",
            24 * days,
            t_f=t_f,
            energy_normalized=0.01 * t_f + 0.3 * is_after_change,
        ),
        *make_readings(
            "indoors",
            24 * days,
            t_f=[68.1] * 60,
            energy_normalized=0.5 - 0.1 * is_after_change,
        ),
        *make_readings("only warmer", 24 * days, t_f=t_f, energy_normalized=0.01 * t_f),
    ]
    assert collect_sorted_rows(demand_changes(create_readings_df(spark, rows))) == [
        ("A", date(2021, 1, 31), *map(approx, (0.01, 0.01, 0.2, 0.3)), True, approx(1)),
        ("indoors", date(2021, 1, 31), 0, 0, 0, approx(-0.1), False, approx(1)),
    ]


@pytest.mark.parametrize(
    "hours", [np.r_[-40:300:3, 10**7 : 10**7 + 99], np.r_[5:9000:24]]
)
def test_periodogram_matches_least_squares_fit_per_period(hours):
    loads = np.random.default_rng(0).normal(1000, 5, len(hours))
    periods = np.arange(3, 337)

    def compute_power(period):
        angles = 2 * np.pi * (hours % period) / period
        terms = np.column_stack([np.ones(len(hours)), np.cos(angles), np.sin(angles)])
        return 1 - np.var(
            loads - terms @ np.linalg.lstsq(terms, loads, 1e-9)[0]
        ) / np.var(loads)

    assert periodogram(hours, loads, periods) == approx(
        [*map(compute_power, periods)], abs=1e-10
    )


def test_daily_and_weekly_cycles_are_recovered_despite_gaps(spark):
    rng = np.random.default_rng(1)
    hours = np.sort(rng.choice(np.r_[0:2000, 3000:6000], 3000, replace=False))
    waves = 30 * np.sin(2 * np.pi * hours / 24) + 15 * np.cos(2 * np.pi * hours / 168)
    rows = [
        *make_readings("A", hours, energy=500 + waves + rng.normal(0, 5, len(hours))),
        *make_readings("flat", hours, energy=[40.1] * len(hours)),
        *make_readings("short", hours[:335], energy=waves),
    ]
    top_cycles = load_cycles(create_readings_df(spark, rows)).where("cycle_rank <= 2")
    assert collect_sorted_rows(top_cycles) == [
        ("A", 24, approx(0.77, abs=0.03), 1),
        ("A", 168, approx(0.19, abs=0.03), 2),
    ]


def test_waves_are_recovered_without_aliases_from_missing_weekends(spark):
    hours = np.arange(20 * 168)
    # 2021 began on a Friday.
    hours_since_monday = hours + 4 * 24
    daily = 30 * np.cos(2 * np.pi * (hours_since_monday - 17.5) / 24)
    weekly = 12 * np.cos(2 * np.pi * (hours_since_monday - 60) / 168)
    is_weekday = hours_since_monday % 168 < 120
    loads = 500 + daily + weekly
    rows = [
        *make_readings("A", hours[is_weekday], energy=loads[is_weekday]),
        *make_readings(
            "four a day", hours[::6], energy=7 + np.cos(2 * np.pi * hours[::6] / 24)
        ),
        *make_readings("flat", hours, energy=[40.1] * len(hours)),
        *make_readings(
            "noise", hours, energy=np.random.default_rng(0).random(len(hours))
        ),
        *make_readings("short", hours[:335], energy=loads),
    ]
    readings = create_readings_df(spark, rows)
    cycles = load_cycles(readings).where(
        "location = 'A' AND cycle_rank > 0 AND power > 0.05"
    )
    assert {(21,), (28,)} < set(collect_sorted_rows(cycles, "period_hours"))
    waves = load_waves(readings)
    assert collect_sorted_rows(waves.drop("added_share")) == [
        approx(("A", 1, 24, 500, 30, 17.5)),
        approx(("A", 2, 168, 500, 12, 60)),
        approx(("four a day", 1, 24, 7, 1, 0)),
    ]
    assert collect_sorted_rows(waves.groupBy().sum("added_share")) == [(approx(2),)]


def test_wave_shares_sum_to_explained_variance_per_zone(spark, sample_dir):
    sql = "SELECT *, epoch(hour_start - TIMESTAMP '1970-01-05') / 3600 AS t FROM hourly_loads"
    loads = run_sql_with_views(sample_dir, sql)
    result = to_pandas(patterns.load_waves(spark, sample_dir))
    assert ("NEMA", 24) in zip(result.location, result.period_hours)
    for zone, waves in result.groupby("location"):
        zone_loads = loads[loads.location == zone]
        residuals = zone_loads.energy - waves.base_load.iloc[0]
        for wave in waves.itertuples():
            phase = (zone_loads.t - wave.crest_hour) / wave.period_hours
            residuals -= wave.amplitude * np.cos(2 * np.pi * phase)
        assert waves.added_share.min() >= 0.01
        assert 1 - (residuals**2).mean() / zone_loads.energy.var(ddof=0) == approx(
            waves.added_share.sum()
        )


def test_exceedances_up_to_24_hours_apart_form_one_event(spark):
    loads = np.full(200, 10.0)
    loads[[3, 27, 52, 100]] = 12, 15, 11, 10.0000005
    events = peak_events(
        create_readings_df(spark, make_readings("A", range(200), energy=loads))
    )
    assert collect_sorted_rows(events) == [("A", 200, 10, 0, 5), ("A", 200, 10, 1, 1)]


@pytest.mark.parametrize("shape", [-0.3, 0.2])
def test_tail_fit_recovers_known_parameters(spark, shape):
    def compute_excess(return_period):
        return 20 * (return_period**shape - 1) / shape

    loads = np.full(30_000, 100.0)
    loads[::30] += np.random.default_rng(0).permutation(
        compute_excess(1000 / np.arange(0.5, 1000))
    )
    events = peak_events(
        create_readings_df(spark, make_readings("A", range(len(loads)), energy=loads))
    )
    (level,) = return_levels(fit_tails(events), [2]).collect()
    assert (level.n_events, level.tail_shape) == (1000, approx(shape, abs=0.01))
    assert (level.tail_scale, level.return_level) == approx(
        (20, 100 + compute_excess(584)), rel=0.02
    )


def make_isolated_peaks(zone, excesses):
    """Build a fifth of a year of readings at a base load of 10, with excesses 48 hours apart."""
    loads = np.full(1752, 10.0)
    loads[48 * np.arange(len(excesses))] += excesses
    return make_readings(zone, range(len(loads)), energy=loads)


@pytest.mark.parametrize("shape", [-0.3, 0.1])
def test_standard_errors_match_return_level_stddev_across_simulated_zones(spark, shape):
    rng = np.random.default_rng(0)
    rows = [
        (
            str(zone),
            3 * 8760,
            100.0,
            event,
            float(20 * (rng.random() ** -shape - 1) / shape),
        )
        for zone in range(500)
        for event in range(rng.poisson(90))
    ]
    schema = (
        "location string, n_hours long, threshold double, event long, excess double"
    )
    errors = to_pandas(
        return_level_errors(spark.createDataFrame(rows, schema), [1, 10, 10])
    )
    assert len(errors) == 1000
    for _, group in errors.groupby("return_years"):
        assert (group.standard_error**2).mean() ** 0.5 == approx(
            group.return_level.std(), rel=0.15
        )


def test_standard_error_is_null_when_tail_fit_depends_on_one_event(spark):
    rows = [
        *make_isolated_peaks("A", [1, 1, 1, 1, 9]),
        *make_isolated_peaks("few", [1, 2, 3, 4]),
    ]
    errors = return_level_errors(peak_events(create_readings_df(spark, rows)), [1])
    assert collect_sorted_rows(errors, "location", "tail_error", "standard_error") == [
        ("A", None, None)
    ]


def test_event_rate_follows_tail_to_upper_bound_and_is_null_without_fit(spark):
    zones = {"even": [1, 2, 3, 4, 5], "bounded": [10, 10, 10, 10, 11], "few": [7]}
    rows = [
        row
        for zone, excesses in zones.items()
        for row in make_isolated_peaks(zone, excesses)
    ]
    events = event_rarity(peak_events_with_timing(create_readings_df(spark, rows)))
    rates = {
        (row.location, row.excess): row.events_per_year for row in events.collect()
    }
    # Excesses of 1 to 5 fit a uniform tail on [0, 6], and five events annualize to 25 per year.
    assert [rates["even", n] for n in range(1, 6)] == approx(
        25 * (1 - np.arange(1, 6) / 6)
    )
    assert (rates["bounded", 11], rates["few", 7]) == (0, None)


def load_complete_days(data_dir, measure):
    """Pivot a measure to one row per zone and date and one column per hour, dropping incomplete days."""
    sql = f"""SELECT location, datetime_hourly::DATE AS date, hour(datetime_hourly) AS hour,
                     avg({measure}) AS mean FROM clean_readings GROUP BY ALL"""
    cells = run_sql_with_views(data_dir, sql).dropna()
    return cells.pivot(
        index=["location", "date"], columns="hour", values="mean"
    ).dropna()


def test_principal_patterns_match_dense_svd(spark, either_scale, sample_dir):
    result = to_pandas(patterns.heatmap_patterns(spark, sample_dir))
    for measure in ("t_f", "lmp"):
        days = load_complete_days(sample_dir, measure)
        _, singular_values, vectors = np.linalg.svd(
            days - days.mean(), full_matrices=False
        )
        components = (
            result[result.measure == measure].sort_values("hour").groupby("component")
        )
        assert [*components.groups] == [1, 2, 3]
        for (_, actual), singular_value, vector in zip(
            components, singular_values, vectors
        ):
            sign = np.sign(vector[np.abs(vector).argmax()])
            np.testing.assert_allclose(actual.loading, sign * vector, atol=1e-8)
            np.testing.assert_allclose(
                actual.variance_share, singular_value**2 / (singular_values**2).sum()
            )
            np.testing.assert_allclose(actual.mean_value, days.mean())
            assert set(actual.n_profiles) == {len(days)}


def test_identical_or_incomplete_days_yield_no_pattern(spark):
    rows = make_readings("A", range(71), t_f=np.arange(71) % 24, lmp=np.arange(71) == 7)
    result = principal_patterns(daily_profiles(create_readings_df(spark, rows)), 1)
    assert collect_sorted_rows(result.where("abs(loading) > 1e-9")) == [
        approx(("lmp", 1, 7, 2, 0.5, 1, 1))
    ]


def test_scores_and_residuals_match_truncated_svd(spark, either_scale, data_dir):
    result = to_pandas(patterns.heatmap_pattern_scores(spark, data_dir))
    result = result.set_index(
        ["measure", "component", "location", "load_date"]
    ).sort_index()
    for measure in ("t_f", "lmp"):
        days = load_complete_days(data_dir, measure)
        residuals = (days - days.mean()).to_numpy()
        for component, vector in enumerate(
            np.linalg.svd(residuals, full_matrices=False)[2][:3], 1
        ):
            vector = vector * np.sign(vector[np.abs(vector).argmax()])
            actual = result.loc[measure, component]
            scores = residuals @ vector
            residuals = residuals - np.outer(scores, vector)
            assert list(actual.index) == list(days.index)
            np.testing.assert_allclose(actual.score, scores, atol=1e-6)
            np.testing.assert_allclose(
                actual.residual_rmse, (residuals**2).mean(axis=1) ** 0.5, atol=1e-5
            )


def test_unseen_days_are_scored_without_shuffle_and_new_shapes_leave_residual(spark):
    def build_profiles(rows):
        return checkpoint(daily_profiles(create_readings_df(spark, rows)))

    components = principal_patterns(
        build_profiles(make_readings("A", range(48), t_f=[0] * 24 + [2] * 24)), 1
    )
    unseen_profiles = build_profiles(
        make_readings("B", range(24), t_f=[1, 7] * 12, lmp=range(24))
    )
    scores = pattern_scores(unseen_profiles, components)
    assert "hashpartitioning" not in get_physical_plan(scores)
    assert collect_sorted_rows(scores) == [
        ("t_f", "B", date(2021, 1, 1), 1, approx(3 * 24**0.5), approx(3))
    ]


def enumerate_warping_paths(i, j, band):
    """Return every warping path from (0, 0) to (i, j) that stays within the band."""
    if min(i, j) < 0 or abs(i - j) > band:
        return []
    prefixes = [
        *enumerate_warping_paths(i - 1, j - 1, band),
        *enumerate_warping_paths(i - 1, j, band),
        *enumerate_warping_paths(i, j - 1, band),
    ]
    return [[*path, (i, j)] for path in prefixes or [[]]]


@pytest.mark.parametrize("band", [0, 2, 9])
def test_dtw_matches_brute_force_search(band):
    query, reference = np.random.default_rng(band).random((2, 6, 20))
    paths = enumerate_warping_paths(5, 5, band)
    costs = np.array(
        [sum((query[i] - reference[j]) ** 2 for i, j in path) for path in paths]
    )
    lags = np.array([np.mean([i - j for i, j in path]) for path in paths])
    np.testing.assert_allclose(
        compute_dtw(query, reference, band), [costs.min(0), lags[costs.argmin(0)]]
    )


def test_later_peak_gives_positive_shift_regardless_of_load_scale(spark):
    def make_day(zone, peak_hour, scale=1, n_hours=24):
        return make_readings(
            zone, range(n_hours), energy=scale * (1 + (np.arange(24) == peak_hour))
        )

    rows = [
        *make_day("NEMA", 10),
        *make_day("late", 12, 50),
        *make_day("early", 9),
        *make_day("too far", 14),
    ]
    rows += [
        *make_day("same", 10, 7),
        *make_day("flat", 99),
        *make_day("incomplete", 10, n_hours=23),
    ]
    shifts = daily_time_shift(create_readings_df(spark, rows))
    actual = {
        row.location: (*row[2:4], np.sign(row.shift_hours)) for row in shifts.collect()
    }
    unaligned_distance = approx(2**0.5)
    assert actual == {
        "late": (0, unaligned_distance, 1),
        "early": (0, unaligned_distance, -1),
        "same": (0, 0, 0),
        "too far": (unaligned_distance, unaligned_distance, 0),
    }


def test_every_complete_day_is_compared_with_reference_zone(
    spark, either_scale, sample_dir
):
    sql = """WITH days AS (
                 SELECT location, hour_start::DATE AS day, list(energy ORDER BY hour_start) AS loads
                 FROM hourly_loads GROUP BY ALL
                 HAVING count(*) = 24 AND max(energy) - min(energy) > 1e-6)
             SELECT own.location, day, own.loads, main.loads
             FROM days own JOIN days main USING (day)
             WHERE main.location = 'NEMA' AND own.location <> 'NEMA'"""
    actual = {
        row[:2]: row[2:]
        for row in patterns.daily_time_shift(spark, sample_dir).collect()
    }
    expected = {}
    for zone, day, *profiles in run_sql_with_views(sample_dir, sql).itertuples(
        index=False
    ):
        query, reference = (
            (loads[:, None] - loads.min()) / np.ptp(loads) for loads in profiles
        )
        (cost,), (lag,) = compute_dtw(query, reference, 3)
        expected[zone, day] = approx(
            (cost**0.5, np.linalg.norm(query - reference), lag)
        )
    assert expected and actual == expected


def generate_shifted_peak_days(n_days):
    """Generate one column per day, scaled to [0, 1], with a single peak of random time and width."""
    rng = np.random.default_rng(0)
    hours = np.arange(24)[:, None]
    peak_offsets = (hours - rng.uniform(0, 24, n_days)) / rng.uniform(2, 6, n_days)
    loads = np.exp(-(peak_offsets**2)) + rng.normal(0, 0.02, peak_offsets.shape)
    return (loads - loads.min(axis=0)) / np.ptp(loads, axis=0)


@pytest.mark.parametrize("band", [0, 3, 30])
def test_lower_bound_prunes_most_pairs_and_preserves_nearest_neighbours(band):
    days = generate_shifted_peak_days(150)
    candidate_mask = ~np.eye(150, dtype=bool)
    rows, columns = np.nonzero(candidate_mask)
    unpruned = np.full(candidate_mask.shape, np.inf)
    unpruned[rows, columns] = compute_dtw(days[:, rows], days[:, columns], band)[0]
    costs = compute_pruned_dtw_costs(days, days, candidate_mask, band)
    np.testing.assert_array_equal(costs.argmin(axis=1), unpruned.argmin(axis=1))
    assert np.isfinite(costs).mean() < 0.5


@pytest.mark.parametrize("lookback", [1, 40, 36_500])
def test_analogues_match_unpruned_search_and_ties_use_latest_day(spark, lookback):
    days = generate_shifted_peak_days(600)
    days[:, [20, 30]] = days[:, [10]]
    day_offsets = np.delete(np.arange(650), np.s_[100:150])
    hours = (24 * day_offsets[:, None] + np.arange(24)).ravel()
    rows = make_readings("A", hours, energy=days.T.ravel()) + make_readings(
        "flat", range(72), energy=[1] * 72
    )
    expected = []
    for index, offset in enumerate(day_offsets.tolist()):
        candidates = np.flatnonzero(
            (day_offsets < offset) & (day_offsets >= offset - lookback)
        )[::-1]
        if len(candidates):
            costs, lags = compute_dtw(
                days[:, [index] * len(candidates)], days[:, candidates], 3
            )
            best = costs.argmin()
            dates = (
                date(2021, 1, 1) + timedelta(int(n))
                for n in (offset, day_offsets[candidates[best]])
            )
            expected.append(
                ("A", *dates, approx(costs[best] ** 0.5), approx(lags[best]))
            )
    assert (
        collect_sorted_rows(analogue_days(create_readings_df(spark, rows), lookback))
        == expected
    )
