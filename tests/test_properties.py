"""Property-based tests for invariants of the core operators."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pytest import approx

from gridload.operators import cost, duration, peaks, regression
from gridload.sources.tables import load_readings
from tests.support import (
    assert_same_rows,
    few_examples,
    groups,
    create_readings_df,
    collect_sorted_rows,
    to_pandas,
)


def measure(low, high):
    return st.none() | st.integers(low * 4, high * 4).map(lambda quarters: quarters / 4)


readings_strategy = st.lists(
    st.fixed_dictionaries(
        {
            "location": st.sampled_from(["VT", "NEMA", None]),
            "energy": measure(-10, 100),
            "energy_normalized": measure(0, 2),
            "t_f": measure(-20, 110),
            "total_lmp": measure(-100, 100),
        }
    ),
    min_size=5,
    max_size=40,
)


@few_examples
@given(readings_strategy)
def test_cost_shares_sum_to_one_unless_total_is_zero(spark, rows):
    shares = to_pandas(cost.cost_share(create_readings_df(spark, rows)))
    for zone in groups(shares, "location").values():
        assert zone.energy_cost_pct.sum() == approx(1 if zone.total_lmp.sum() else 0)


@few_examples
@given(readings_strategy)
def test_curves_with_positive_peak_start_at_one_and_are_non_increasing(spark, rows):
    curves = to_pandas(duration.load_duration_curve(create_readings_df(spark, rows)))
    for curve in groups(curves.sort_values("position"), "location").values():
        assert list(curve.ldc_index) == approx(list(np.linspace(0, 1, len(curve))))
        if curve.energy.max() > 0:
            assert (
                curve.peak_fraction.iloc[0] == 1
                and curve.peak_fraction.is_monotonic_decreasing
            )


@few_examples
@given(readings_strategy)
def test_aligned_curves_have_length_of_shorter_curve(spark, rows):
    zones = [row["location"] for row in rows if row["energy"] is not None]
    curves = duration.load_duration_curve(create_readings_df(spark, rows))
    aligned = duration.align_curves(curves, "VT", "NEMA")
    assert aligned.count() == min(zones.count("VT"), zones.count("NEMA"))


@few_examples
@given(readings_strategy)
def test_residuals_sum_to_zero_and_are_independent_of_row_order(spark, rows):
    scored = regression.fit_residuals(create_readings_df(spark, rows))
    for zone in groups(to_pandas(scored), "location").values():
        assert zone.residual.sum() == approx(0, abs=1e-9)
    shuffled = create_readings_df(spark, random.Random(0).sample(rows, len(rows)))
    assert_same_rows(regression.fit_residuals(shuffled).toArrow(), scored.toArrow())


def test_operators_compose_with_custom_column_names(spark, awkward_dir):
    readings = load_readings(spark, awkward_dir)
    days = peaks.daily_load_envelope(readings)
    curves = duration.load_duration_curve(days, "peak", by="day")
    fractions = duration.peak_normalize(days, "peak", by="day")
    columns = ("day", "peak", "peak_fraction")
    assert collect_sorted_rows(curves, *columns) == collect_sorted_rows(
        fractions, *columns
    )
    shares = cost.cost_share(cost.zone_totals(readings), "total_cost", by="all_t_min")
    assert to_pandas(shares).energy_cost_pct.sum() == approx(1)
