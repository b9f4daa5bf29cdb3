"""Golden tests comparing every dataset built from a 12-row CSV with hand-computed results."""

from datetime import date

import pytest
from pyspark.sql.functions import col
from pytest import approx

from gridload.operators import (
    calendar,
    cost,
    duration,
    heatmaps,
    prepare,
    regression,
    selection,
)
from gridload.operators.report import CHART_DATASETS, SUPPORTING_DATASETS, range_report
from gridload.sources.exports import read_readings_csv
from tests.support import collect_sorted_rows

CSV = """\
Location,datetime_hourly,day,hour,energy,energy_normalized,t_f,lmp,total_lmp
VT,2021-01-01 00:00:00,2021-01-01,0,100,0.5,30,20,2000
VT,2021-01-01 01:00:00,2021-01-01,1,200,1.0,10,30,6000
VT,2021-01-02 00:00:00,2021-01-02,0,150,0.75,20,,
VT,2021-01-02 23:00:00,2021-01-02,23,50,0.25,40,40,2000
VT,2021-01-03 00:00:00,2021-01-03,0,120,0.6,99,50,6000
NEMA,2021-01-01 00:00:00,2021-01-01,0,400,0.4,20,10,4000
NEMA,2021-01-01 01:00:00,2021-01-01,1,800,0.8,40,20,16000
NEMA,2021-01-01 01:00:00,2021-01-01,1,800,0.8,,40,32000
NEMA,2021-01-02 00:00:00,2021-01-02,0,1000,1.0,30,-5,-5000
NEMA,2021-01-02 01:00:00,2021-01-02,1,,,12.5,25,
NEMA,2021-01-02 23:00:00,2021-01-02,23,200,0.2,,15,3000
CT,2021-01-01 00:00:00,2021-01-01,0,500,1.0,9.5,10,5000
"""
JAN_1, JAN_2, JAN_3 = (date(2021, 1, day) for day in (1, 2, 3))


@pytest.fixture(scope="module")
def readings(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("golden") / "readings.csv"
    path.write_text(CSV)
    return read_readings_csv(spark, str(path))


@pytest.fixture
def selected(readings):
    return selection.filter_day_offsets(readings, JAN_1, 0, 1)


def approx_rows(*rows):
    return [approx(row, abs=1e-9) for row in rows]


def test_day_range_includes_full_start_and_end_days(readings, selected):
    assert selected.count() == 11
    assert selection.filter_day_range(readings, JAN_2, JAN_2).count() == 5


def test_selection_keeps_nulls_unless_explicitly_dropped(selected):
    assert selection.load_series(selected).count() == 11
    assert selection.demand_temperature_points(selected).count() == 11
    assert selection.drop_missing(selected, ["t_f", "energy_normalized"]).count() == 8
    assert collect_sorted_rows(
        selection.select_locations(selected, ["CT", "vt"], ["energy"])
    ) == [(500.0,)]


def test_total_cost(selected):
    assert collect_sorted_rows(cost.total_cost(selected)) == [
        ("CT", 5000),
        ("NEMA", 50_000),
        ("VT", 10_000),
    ]


def test_cost_shares_are_computed_per_zone(selected):
    assert collect_sorted_rows(
        cost.cost_share(selected), "location", "energy_cost_pct"
    ) == approx_rows(
        ("CT", 1.0),
        *(("NEMA", share) for share in (None, -0.1, 0.06, 0.08, 0.32, 0.64)),
        *(("VT", share) for share in (None, 0.2, 0.2, 0.6)),
    )


def test_duration_curves(selected):
    curves = duration.load_duration_curve(selected)
    assert collect_sorted_rows(
        curves, "location", "ldc_index", "peak_fraction"
    ) == approx_rows(
        ("CT", 0, 1),
        *(
            ("NEMA", i / 4, fraction)
            for i, fraction in enumerate((1, 0.8, 0.8, 0.4, 0.2))
        ),
        *(("VT", i / 3, fraction) for i, fraction in enumerate((1, 0.75, 0.5, 0.25))),
    )


def test_duration_curve_matches_composed_rank_index_and_normalize_steps(selected):
    composed = duration.peak_normalize(
        duration.duration_index(duration.rank_load(selected))
    )
    assert collect_sorted_rows(composed) == collect_sorted_rows(
        duration.load_duration_curve(selected)
    )


def test_align_curves_truncates_to_shorter_curve_and_uses_left_index(selected):
    curves = duration.load_duration_curve(selected)
    assert collect_sorted_rows(
        duration.align_curves(curves, "VT", "NEMA")
    ) == approx_rows(
        (0, 0, 1, 1), (1, 1 / 3, 0.75, 0.8), (2, 2 / 3, 0.5, 0.8), (3, 1, 0.25, 0.4)
    )
    assert collect_sorted_rows(duration.align_curves(curves, "NEMA", "VT"))[-1] == (
        3,
        0.75,
        0.4,
        0.25,
    )
    assert collect_sorted_rows(duration.align_curves(curves, "CT", "CT")) == [
        (0, 0, 1, 1)
    ]


def test_heatmaps_average_duplicates_and_drop_all_null_hours(selected):
    temperature = heatmaps.temperature_heatmap(selected, "NEMA")
    assert temperature.columns == ["hour", "2021-01-01", "2021-01-02"]
    assert temperature.collect() == [(0, 20, 30), (1, 40, 12.5)]
    price = heatmaps.price_heatmap(selected, "NEMA")
    assert price.collect() == [(0, 10, -5), (1, 30, 25), (23, None, 15)]


def test_heatmap_has_one_column_per_requested_day(selected):
    price = heatmaps.price_heatmap(selected, "NEMA", [JAN_3, JAN_1])
    assert price.columns == ["hour", "2021-01-01", "2021-01-03"]
    assert price.collect() == [(0, 10, None), (1, 30, None)]


def test_demand_regression_coefficients(selected):
    assert collect_sorted_rows(regression.fit_ols(selected)) == approx_rows(
        ("CT", 1, 1, 0), ("NEMA", 3, 2 / 15, 0.02), ("VT", 4, 1.25, -0.025)
    )


def test_zones_share_grid_starting_at_min_temperature(selected):
    extent = regression.value_extent(selected)
    assert collect_sorted_rows(extent) == [(9.5, 40)]
    assert collect_sorted_rows(regression.value_grid(extent)) == [
        (i, 9.5 + i) for i in range(31)
    ]
    lines = regression.fit_lines(regression.fit_ols(selected), extent)
    assert lines.count() == 93
    assert collect_sorted_rows(
        lines.filter("x = 9.5"), "location", "y_fit"
    ) == approx_rows(("CT", 1), ("NEMA", 97 / 300), ("VT", 1.0125))


def test_fitted_lines_pivot_to_wide_and_melt_to_long(selected):
    models = regression.fit_ols(selected)
    extent = regression.value_extent(selected)
    wide = regression.fit_lines_wide(models, extent, ["VT", "St. Nowhere"]).filter(
        "grid_index = 0"
    )
    assert collect_sorted_rows(prepare.melt(wide.drop("grid_index"))) == approx_rows(
        ("St. Nowhere", None), ("VT", 1.0125), ("x", 9.5)
    )


def test_imputation_uses_the_zone_mean(selected):
    energy_imputed = prepare.impute_group_mean(selected, ["energy"]).filter(
        col("t_f") == 12.5
    )
    assert collect_sorted_rows(energy_imputed, "energy", "total_lmp") == [(640, None)]
    all_imputed = prepare.impute_group_mean(selected).filter(col("t_f") == 12.5)
    assert collect_sorted_rows(all_imputed, "energy", "total_lmp") == [(640, 10_000)]


def test_calendar_month_start_offsets_and_labels(spark):
    spine = calendar.calendar_spine(spark, JAN_1, date(2021, 12, 31))
    assert spine.count() == 365
    offsets = [0, 31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334]
    assert collect_sorted_rows(calendar.month_starts(spine), "day_offset", "label") == [
        (offset, f"2021-{month:02d}-01")
        for month, offset in enumerate(offsets, start=1)
    ]


def sizes(report):
    return {name: dataset.count() for name, dataset in report.items()}


def test_report_contains_all_datasets(readings):
    assert sizes(range_report(readings, JAN_1, JAN_2, ("VT", "NEMA"), "NEMA")) == {
        **{
            "load": 11,
            "demand": 11,
            "fit": 62,
            "duration": 4,
            "temperature": 2,
            "price": 3,
        },
        **{"models": 2, "curves": 9, "cost_shares": 11},
    }


def test_zone_without_data_empties_only_dependent_datasets(readings):
    row_counts = sizes(range_report(readings, JAN_1, JAN_2, ("VT", "ME"), "ME"))
    empty_datasets = {name for name, n_rows in row_counts.items() if not n_rows}
    assert empty_datasets == {"duration", "temperature", "price"}


def test_range_without_readings_returns_empty_datasets(readings):
    june = date(2021, 6, 1)
    report = range_report(readings, june, june, ("VT", "NEMA"), "NEMA")
    assert sizes(report) == dict.fromkeys(CHART_DATASETS + SUPPORTING_DATASETS, 0)
