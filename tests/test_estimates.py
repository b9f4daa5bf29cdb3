"""Check the error bounds of approximate jobs against brute-force results computed without Spark."""

from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, greatest, lit, rand

from gridload.operators import joins
from gridload.operators.scatter import scatter_sample, select_candidate_pairs
from gridload.plans import cost, demand, duration, requests, series
from gridload.sources.tables import load_readings
from gridload.streaming.summaries import stream_duration_curve
from tests.support import (
    assert_curves_within_tolerance,
    assert_within_rank_error,
    assert_same_rows,
    configured,
    get_physical_plan,
    groups,
    run_sql_with_views,
    to_pandas,
)


def test_approximate_duration_curves(spark, data_dir):
    result = duration.approx_duration_curve(spark, data_dir)
    loads = run_sql_with_views(
        data_dir, "SELECT * FROM selected WHERE energy IS NOT NULL"
    )
    assert_curves_within_tolerance(result, loads, ["location"], 1, 0.001)
    for curve in groups(to_pandas(result), "location").values():
        peak = curve.energy.max() or np.nan
        np.testing.assert_allclose(curve.peak_fraction, curve.energy / peak)


def test_requested_duration_curves(spark, data_dir, either_scale):
    loads = run_sql_with_views(
        data_dir, "SELECT request_id, location, energy FROM requested_readings"
    ).dropna()
    result = requests.estimate_request_curves(spark, data_dir)
    assert_curves_within_tolerance(result, loads, ["request_id", "location"], 10, 0.02)


def test_price_bands(spark, data_dir):
    bands = groups(
        to_pandas(cost.approx_price_bands(spark, data_dir)), "location", "hour"
    )
    prices = run_sql_with_views(
        data_dir, "SELECT * FROM clean_readings WHERE hour + lmp IS NOT NULL"
    )
    expected = groups(prices, "location", "hour")
    assert bands.keys() == expected.keys()
    for key, band in bands.items():
        assert list(band.n_prices) == [len(expected[key])]
        estimates = band[["p05", "p50", "p95"]].to_numpy()[0]
        assert (np.diff(estimates) >= 0).all()
        assert_within_rank_error(
            np.sort(expected[key].lmp), estimates, [0.05, 0.5, 0.95], 0.005
        )


def test_scatter_sample_is_independent_of_row_order(spark, awkward_dir):
    readings = load_readings(spark, awkward_dir)
    shuffled = readings.orderBy(rand(1)).repartition(5)
    assert_same_rows(
        scatter_sample(readings, 20).toArrow(), scatter_sample(shuffled, 20).toArrow()
    )


def test_candidate_selection_filters_most_pairs_before_shuffle(spark):
    readings = spark.range(8760).selectExpr(
        "'A' AS location",
        "NULL AS datetime_hourly",
        "id AS t_f",
        "0.5 AS energy_normalized",
    )
    candidates = select_candidate_pairs(readings, size=500, seed=0)
    assert "hashpartitioning" not in get_physical_plan(candidates)
    assert 500 <= candidates.count() < 8760 / 3


def test_salted_join_fallback_for_large_quotas_preserves_candidates_and_shuffle_volume(
    spark,
):
    readings = spark.range(20 * 8760).selectExpr(
        "nullif(string(id % 20), '0') AS location",
        *("NULL AS datetime_hourly", "id AS t_f", "0.5 AS energy_normalized"),
    )
    expected = (
        select_candidate_pairs(readings, size=500, seed=0)
        .drop("datetime_hourly")
        .toArrow()
    )
    join_patch = mock.patch.object(joins, "salted_join", wraps=joins.salted_join)
    with configured(
        spark, {"spark.gridload.broadcastBytes": "8000"}
    ), join_patch as spy:
        candidates = select_candidate_pairs(readings, size=500, seed=0)
    (join_input,) = (call.args[0] for call in spy.call_args_list)
    assert "hashpartitioning" not in get_physical_plan(join_input)
    assert join_input.count() == len(expected)
    assert_same_rows(candidates.drop("datetime_hourly").toArrow(), expected)


def test_duplicate_pairs_are_sampled_uniformly(spark):
    n_zones, n_pairs, n_duplicates = 400, 300, 100
    pairs = spark.range(n_zones * n_pairs).select(
        (col("id") % n_zones).cast("string").alias("location"),
        lit(None).cast("timestamp_ntz").alias("datetime_hourly"),
        greatest(floor(col("id") / n_zones) - n_duplicates + 1.0, lit(0.0)).alias(
            "t_f"
        ),
        lit(0.5).alias("energy_normalized"),
    )
    sample = to_pandas(scatter_sample(pairs, 30))
    duplicate_counts = (sample.t_f == 0).groupby(sample.location).sum()
    # The expected mean and variance are those of a hypergeometric distribution.
    assert duplicate_counts.mean() == pytest.approx(10, abs=0.5)
    assert duplicate_counts.var() == pytest.approx(30 * 2 / 9 * 270 / 299, rel=0.3)


def test_simplified_series_is_within_tolerance_of_full_series(spark, data_dir):
    simplified_by_zone = groups(
        to_pandas(series.simplify_load_series(spark, data_dir)), "location"
    )
    loads_by_zone = groups(
        run_sql_with_views(data_dir, "SELECT * FROM hourly_loads"), "location"
    )
    assert simplified_by_zone.keys() == loads_by_zone.keys()
    for key, loads in loads_by_zone.items():
        full = loads.set_index("hour_start").energy.sort_index()
        simplified = simplified_by_zone[key].set_index("hour_start").energy.sort_index()
        assert simplified.index.is_unique and list(simplified.index[[0, -1]]) == list(
            full.index[[0, -1]]
        )
        np.testing.assert_allclose(simplified, full[simplified.index], atol=1e-9)
        interpolated = np.interp(full.index.asi8, simplified.index.asi8, simplified)
        assert np.abs(interpolated - full).max() <= 0.05 * full.abs().max() + 1e-9


def test_simplify_load_series_reduces_row_count(spark, sample_dir):
    n_hours = len(run_sql_with_views(sample_dir, "SELECT * FROM hourly_loads"))
    assert series.simplify_load_series(spark, sample_dir).count() <= 0.4 * n_hours
