"""Tests for degenerate and extreme inputs with unambiguous expected results."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import avg, count, count_distinct
from pytest import approx

from gridload.days import CALENDAR, DayRange
from gridload.operators import (
    cost,
    duration,
    heatmaps,
    peaks,
    prepare,
    regression,
    scatter,
    series,
)
from gridload.operators.prices import price_duration_curve, price_spike_episodes
from gridload.operators.selection import filter_day_range
from gridload.schema import make_zone_column_names
from gridload.sources.tables import conform_to_schema
from tests.support import configured, reading, create_readings_df, collect_sorted_rows

START = datetime(2021, 3, 14)


def create_hourly_df(spark, **columns):
    """Create consecutive hourly readings for one zone, beginning just before DST starts."""
    rows = [
        dict(zip(columns, row, strict=True))
        for row in zip(*columns.values(), strict=True)
    ]
    return create_readings_df(
        spark,
        [reading("A", START + timedelta(hours=i), **row) for i, row in enumerate(rows)],
    )


def test_non_finite_measures_become_null(spark):
    cleaned = conform_to_schema(
        create_hourly_df(spark, energy=[math.nan, math.inf, -math.inf, -1e308])
    )
    assert collect_sorted_rows(cleaned, "energy") == [
        (None,),
        (None,),
        (None,),
        (-1e308,),
    ]


def test_schema_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="t_f, lmp"):
        conform_to_schema(create_hourly_df(spark, energy=[1.0]).drop("t_f", "lmp"))


def test_reversed_day_range_is_rejected(spark):
    with pytest.raises(ValueError, match="reversed"):
        filter_day_range(
            create_hourly_df(spark, energy=[1.0]), date(2021, 2, 1), date(2021, 1, 1)
        )


@pytest.mark.parametrize("offsets", [(5, 4), (-1, 4), (0, 365)])
def test_calendar_rejects_invalid_offsets(offsets):
    with pytest.raises(ValueError):
        CALENDAR.choose(*offsets)


def test_day_ranges():
    assert CALENDAR.choose(31, 58) == DayRange.month_of(date(2021, 2, 14))
    assert DayRange.parse(str(CALENDAR)) == CALENDAR
    assert len(DayRange.month_of(date(2024, 2, 1))) == 29


def test_zone_column_names_are_unique():
    assert make_zone_column_names(["VT", "St. Albans"]) == ["vt", "st_albans"]
    assert make_zone_column_names(["VT", "vt"]) == ["vt_1", "vt_2"]


@pytest.mark.parametrize("costs", [[5.0, -5.0], [0.1, 0.2, -0.3], [None, None]])
def test_cost_shares_are_null_for_zero_sum_or_missing_costs(spark, costs):
    readings = create_hourly_df(spark, total_lmp=costs)
    assert collect_sorted_rows(cost.total_cost(readings)) == [("A", 0.0)]
    assert set(collect_sorted_rows(cost.cost_share(readings), "energy_cost_pct")) == {
        (None,)
    }


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_zero_sum_costs_have_null_shares_for_any_partitioning(
    spark, either_scale, n_partitions
):
    costs = [1234.56] * 500 + [-617.28] * 1000
    readings = create_hourly_df(
        spark, total_lmp=costs, lmp=costs, energy=map(float, range(1500))
    )
    readings = readings.repartition(n_partitions)
    assert collect_sorted_rows(cost.total_cost(readings)) == [("A", 0.0)]
    assert set(collect_sorted_rows(cost.cost_share(readings), "energy_cost_pct")) == {
        (None,)
    }
    for transform in (
        cost.cost_rollup,
        cost.cost_by_load_decile,
        price_duration_curve,
        price_spike_episodes,
    ):
        assert set(collect_sorted_rows(transform(readings), "cost_share")) == {(None,)}


@pytest.mark.parametrize(
    ("costs", "expected"),
    [
        ([1e15, -1e15, 1.0], 1),
        ([1.7e308, 0.25, -1.7e308], 0.25),
        ([3e-30, 1e-30], 4e-30),
    ],
)
def test_total_cost_preserves_precision_of_small_values(spark, costs, expected):
    assert cost.total_cost(create_hourly_df(spark, total_lmp=costs)).first()[
        1
    ] == approx(expected, 1e-12, 0)


def test_total_cost_keeps_small_residual_when_large_costs_cancel(spark):
    readings = create_hourly_df(spark, total_lmp=[1e9, -1e9, 0.01])
    assert cost.total_cost(readings).first().total_cost == approx(0.01, rel=1e-4)


def test_peak_fraction_is_null_when_peak_is_zero(spark):
    curve = duration.load_duration_curve(create_hourly_df(spark, energy=[0.0, -2.0]))
    assert collect_sorted_rows(curve, "position", "energy", "peak_fraction") == [
        (0, 0, None),
        (1, -2, None),
    ]


def test_constant_temperature_gives_zero_slope(spark):
    readings = create_hourly_df(
        spark, t_f=[0.1] * 60, energy_normalized=[3.0, 5.0] * 30
    ).repartition(7)
    assert collect_sorted_rows(regression.fit_ols(readings)) == [("A", 60, 4.0, 0.0)]
    assert set(
        collect_sorted_rows(regression.rolling_fit(readings), "intercept", "slope")
    ) == {(4.0, 0.0)}


def test_imputation_adds_no_variance_to_constant_temperature(spark):
    readings = create_hourly_df(
        spark, t_f=[0.1, 0.1, 0.1, None], energy_normalized=[1.0, 2.0, 3.0, 9.0]
    )
    assert prepare.imputation_effect(readings, readings).first().slope_filled == 0.0


def test_pooled_moments_are_numerically_stable_for_large_values(spark):
    offsets = [i / 64 for i in range(72)]
    readings = create_hourly_df(
        spark, t_f=[1e5 + x for x in offsets], energy_normalized=offsets
    )
    assert (
        collect_sorted_rows(regression.rolling_fit(readings), "slope")
        == [approx((1.0,), abs=1e-9)] * 3
    )


@pytest.mark.parametrize(
    ("temperatures", "grid"),
    [
        ([None, 13.0, 10.0], [10, 11, 12]),
        ([10.0, 10.0], []),
        ([None], []),
        ([1.5, 1.6], [1.5]),
    ],
)
def test_value_grid_excludes_max_temperature(spark, temperatures, grid):
    extent = regression.value_extent(create_hourly_df(spark, t_f=temperatures))
    assert collect_sorted_rows(regression.value_grid(extent), "x") == [
        (x,) for x in grid
    ]


def test_density_excludes_points_outside_bin_range(spark):
    readings = create_hourly_df(
        spark, t_f=[-0.5, 1e19, 1.0], energy_normalized=[-0.01, 0.5, 1e307]
    )
    assert collect_sorted_rows(scatter.demand_temperature_density(readings)) == [
        ("A", -1, -1, 1, 1.0)
    ]


def test_skipped_dst_hour_is_treated_as_regular_hour(spark):
    readings = create_hourly_df(spark, energy=[1.0, 2.0, None, 4.0])
    skipped_hour = START + timedelta(hours=2)
    assert collect_sorted_rows(series.find_load_gaps(readings)) == [
        ("A", skipped_hour, skipped_hour, 1)
    ]
    assert collect_sorted_rows(series.fill_load_series(readings))[2] == (
        "A",
        skipped_hour,
        3.0,
        1,
    )


def test_multi_decade_gap_is_fully_interpolated(spark):
    n_hours = 200_000
    endpoints = [
        reading("A", START + timedelta(hours=i), energy=float(i)) for i in (0, n_hours)
    ]
    filled = series.fill_load_series(create_readings_df(spark, endpoints))
    stats = filled.agg(count("*"), count_distinct("hour_start"), avg("energy")).first()
    assert stats == approx((n_hours + 1, n_hours + 1, n_hours / 2))


def test_coincident_peaks_resolve_near_ties_to_earliest_hour(spark):
    readings = create_hourly_df(spark, energy=[0.2, 0.3, 0.1 + 0.2])
    assert peaks.coincident_peaks(readings).first().peak_hour == START + timedelta(
        hours=1
    )


def test_heatmap_rejects_more_days_than_pivot_limit(spark):
    with configured(spark, {"spark.sql.pivotMaxValues": "2"}), pytest.raises(
        ValueError
    ):
        heatmaps.price_heatmap(create_hourly_df(spark, lmp=[1.0] * 72), "A")
