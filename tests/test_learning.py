"""Tests for trained models: out-of-sample accuracy and absence of data leakage."""

from datetime import date, datetime, timedelta
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    dayofmonth,
    expr,
    lit,
    when,
)

from gridload.models.completion import complete_heatmaps
from gridload.models.shapes import cluster_shapes
from gridload.models.unusual_days import unusual_load_days
from gridload.plans import heatmaps, learning
from gridload.sources.store import Table
from gridload.sources.tables import load_readings
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_sql_with_views,
    reading,
    create_readings_df,
    collect_sorted_rows,
    to_pandas,
    write_tables,
)


def altered(spark, data_dir, out_dir, conditions):
    """Copy the readings to ``out_dir``, perturbing each given column where its condition holds."""
    columns = {
        name: when(condition, col(name) * 3 + 50).otherwise(col(name))
        for name, condition in conditions.items()
    }
    load_readings(spark, data_dir).withColumns(columns).write.parquet(
        f"{out_dir}/readings.parquet"
    )
    return str(out_dir)


def test_centroids_equal_cluster_means(spark, sample_dir, tmp_path):
    days = to_pandas(learning.daily_shape_clusters(spark, sample_dir, str(tmp_path)))
    complete_days = run_sql_with_views(
        sample_dir,
        """SELECT location, hour_start::DATE AS load_date, list(energy ORDER BY hour_start) AS loads
           FROM hourly_loads GROUP BY ALL HAVING count(*) = 24 AND max(energy) > 0""",
    )
    days = days.merge(complete_days, how="outer", validate="1:1")
    loads = np.vstack(days.loads)
    labels = days.cluster.to_numpy()
    shapes = loads / loads.max(axis=1, keepdims=True)
    assert set(labels) == set(range(5))
    centroids = np.array([shapes[labels == label].mean(axis=0) for label in range(5)])
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        days.distance, distances[np.arange(len(days)), labels], atol=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.99
    assert (days.distance**2).sum() <= 0.5 * ((shapes - shapes.mean(axis=0)) ** 2).sum()
    stored = to_pandas(Table(spark, f"{tmp_path}/shape_centres").read())
    by_hour = stored.pivot(index="cluster", columns="hour", values="peak_fraction")
    np.testing.assert_allclose(by_hour, centroids)


@pytest.mark.parametrize("n_distinct", [1, 3, 5])
def test_rare_shapes_get_separate_clusters(spark, n_distinct):
    variants = [0] * 500 + list(range(n_distinct))
    rows = [([1.0] + [0.7 + 1e-10 * variant] * 23,) for variant in variants]
    days, _ = cluster_shapes(spark.createDataFrame(rows, "shape array<double>"))
    assert days.agg(count_distinct("cluster"), F.max("distance")).first() == (
        n_distinct,
        0.0,
    )


def test_clustering_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr("gridload.models.shapes._MAX_PASSES", 1)
    rows = [
        ([1.0] + [0.7 + 1e-10 * variant] * 23,)
        for variant in [0] * 500 + list(range(5))
    ]
    with mock.patch.object(KMeansModel, "clusterCenters", return_value=[np.zeros(24)]):
        with pytest.raises(RuntimeError, match="do not converge"):
            cluster_shapes(spark.createDataFrame(rows, "shape array<double>"))


def test_completion_preserves_known_cells_and_imputes_the_rest(
    spark, data_dir, either_scale
):
    estimate = col("estimate")
    result = heatmaps.complete_heatmaps(spark, data_dir).withColumns(
        {
            "is_finite": F.abs(estimate) < float("inf"),
            "estimate": when(col("observed").isNotNull() & ~col("held_out"), estimate),
        }
    )
    sql = """
        SELECT location, measure, day, hour, observed,
               observed IS NOT NULL
                   AND (dayofmonth(day) + greatest(unicode(location), 0)) % 10 = 0 AS held_out,
               CASE WHEN NOT held_out THEN observed END AS estimate,
               nullif(count(estimate) OVER (PARTITION BY location, measure) > 0, false) AS is_finite
        FROM cells UNPIVOT INCLUDE NULLS (observed FOR measure IN (t_f, lmp))
        WHERE location IS NOT NULL"""
    assert_matches_sql(result, sql, data_dir)


def test_completion_beats_zone_mean_on_held_out_cells(spark, sample_dir):
    for _, cells in to_pandas(heatmaps.complete_heatmaps(spark, sample_dir)).groupby(
        "measure"
    ):
        test = cells[cells.held_out]
        means = test.location.map(
            cells[~cells.held_out].groupby("location")["observed"].mean()
        )
        mae = (test.estimate - test.observed).abs().mean()
        assert mae <= 0.4 * (means - test.observed).abs().mean()


def test_completion_has_no_leakage_from_held_out_values_or_costs(
    spark, awkward_dir, tmp_path
):
    held_out = (dayofmonth("day") + F.ascii("location")) % 10 == 0
    conditions = {"t_f": held_out, "lmp": held_out, "total_lmp": lit(True)}
    results = [
        heatmaps.complete_heatmaps(spark, input_dir).drop("observed").toArrow()
        for input_dir in (
            awkward_dir,
            altered(spark, awkward_dir, tmp_path, conditions),
        )
    ]
    assert_same_rows(*results)


def test_single_zone_is_imputed_from_nearby_days(spark):
    temperatures = {"01-01": -50.0, "07-01": 70.0, "07-02": None, "07-03": 80.0}
    rows = [
        reading("A", f"2021-{day} 12:00", t_f=t_f) for day, t_f in temperatures.items()
    ]
    cells = complete_heatmaps(create_readings_df(spark, rows), hold_out_every=0)
    gap = cells.where("day = '2021-07-02'")
    assert collect_sorted_rows(gap, "measure", "estimate") == [
        ("lmp", None),
        ("t_f", 75.0),
    ]


def test_every_hour_with_a_baseline_gets_a_finite_forecast(spark, data_dir):
    result = learning.day_ahead_load_forecast(spark, data_dir)
    sql = """
        SELECT a.location, a.hour_start, a.energy AS actual, b.energy AS baseline, true AS predicted
        FROM hourly_loads a
        JOIN hourly_loads b
          ON a.location = b.location AND a.hour_start = b.hour_start + INTERVAL 1 DAY
        WHERE a.hour_start >= DATE '2021-11-01'"""
    is_finite = F.abs("predicted") < float("inf")
    assert_matches_sql(result.withColumn("predicted", is_finite), sql, data_dir)


def compute_error_ratio(forecast):
    hourly = to_pandas(forecast)
    errors = hourly[["predicted", "baseline"]].sub(hourly.actual, axis=0).abs().sum()
    return errors.predicted / errors.baseline


def test_forecast_beats_previous_day_baseline(spark, sample_dir):
    assert (
        compute_error_ratio(learning.day_ahead_load_forecast(spark, sample_dir)) <= 0.7
    )


def test_forecast_has_no_leakage_from_last_24_hours(spark, sample_dir, tmp_path):
    is_recent = expr("datetime_hourly >= TIMESTAMP_NTZ '2021-11-01 00:00:00'")
    conditions = dict.fromkeys(
        ["energy", "energy_normalized", "lmp", "total_lmp"], is_recent
    )
    conditions["t_f"] = expr("datetime_hourly >= TIMESTAMP_NTZ '2021-11-02 00:00:00'")
    results = [
        learning.day_ahead_load_forecast(spark, input_dir)
        .where("hour_start < TIMESTAMP_NTZ '2021-11-02 00:00:00'")
        .drop("actual")
        .toArrow()
        for input_dir in (sample_dir, altered(spark, sample_dir, tmp_path, conditions))
    ]
    assert results[0].num_rows > 100
    assert_same_rows(*results)


def test_unseen_zone_is_forecast_with_shared_weights(spark, sample_dir, tmp_path):
    is_new = (col("location") == "NEMA") & (
        col("datetime_hourly").cast("date") >= "2021-11-01"
    )
    renamed = load_readings(spark, sample_dir).withColumn(
        "location", when(is_new, "new").otherwise(col("location"))
    )
    renamed.write.parquet(f"{tmp_path}/readings.parquet")
    result = learning.day_ahead_load_forecast(spark, str(tmp_path))
    assert compute_error_ratio(result.where("location = 'new'")) < 0.95


def test_forecast_falls_back_to_baseline_without_training_data(spark, tmp_path):
    rows = [reading("A", f"2021-12-0{day} 08:00", energy=10.0 * day) for day in (1, 2)]
    result = learning.day_ahead_load_forecast(
        spark, write_tables(tmp_path, readings=rows)
    )
    assert collect_sorted_rows(result, "actual", "baseline", "predicted") == [
        (20, 10, 10)
    ]


def test_every_priced_hour_in_test_set_gets_a_spike_probability(spark, data_dir):
    result = learning.price_spike_risk(spark, data_dir)
    sql = """
        SELECT location, date_trunc('hour', datetime_hourly) AS hour_start,
               max(lmp) >= 100 AS spike, true AS probability
        FROM clean_readings
        WHERE location IS NOT NULL AND lmp IS NOT NULL AND dayofmonth(datetime_hourly) >= 22
        GROUP BY ALL"""
    in_range = col("probability").between(0, 1)
    assert_matches_sql(result.withColumn("probability", in_range), sql, data_dir)


def test_spike_risk_meets_minimum_roc_auc(spark, sample_dir):
    hourly = to_pandas(learning.price_spike_risk(spark, sample_dir))
    n_spikes = hourly.spike.sum()
    n_non_spikes = (~hourly.spike).sum()
    u_statistic = (
        hourly.probability.rank()[hourly.spike].sum() - n_spikes * (n_spikes + 1) / 2
    )
    assert u_statistic / (n_spikes * n_non_spikes) >= 0.75


def test_spike_risk_has_no_leakage_from_test_set_prices(spark, sample_dir, tmp_path):
    is_test = dayofmonth(col("datetime_hourly").cast("date")) >= 22
    altered_dir = altered(
        spark, sample_dir, tmp_path, {"lmp": is_test, "total_lmp": is_test}
    )
    results = [
        learning.price_spike_risk(spark, input_dir)
        for input_dir in (sample_dir, altered_dir)
    ]
    assert_same_rows(*(result.drop("spike").toArrow() for result in results))


def test_spike_risk_is_low_but_nonzero_without_training_spikes(spark, tmp_path):
    rows = [reading("A", f"2021-05-{day} 08:00", lmp=30.0) for day in range(14, 23)]
    result = learning.price_spike_risk(spark, write_tables(tmp_path, readings=rows))
    assert collect_sorted_rows(result, "probability") == [pytest.approx((0.1,))]


@pytest.mark.parametrize(
    "job", [learning.day_ahead_load_forecast, learning.price_spike_risk]
)
def test_saved_model_is_reused_without_retraining(spark, sample_dir, tmp_path, job):
    expected = job(spark, sample_dir, f"{tmp_path}/out").toArrow()
    early_july = (
        col("datetime_hourly").cast("date").between(date(2021, 7, 1), date(2021, 7, 5))
    )
    altered_dir = altered(
        spark, sample_dir, tmp_path, {"energy": early_july, "lmp": early_july}
    )
    assert_same_rows(
        job(spark, altered_dir, f"{tmp_path}/out", retrain=False).toArrow(), expected
    )


def test_injected_anomalies_rank_first_and_explained_days_are_not_flagged(spark):
    rng = np.random.default_rng(1)
    start = datetime(2021, 5, 1)
    rows = []
    anomaly_factors = {20: 0.8, 45: 1.12}
    heat_wave_day = 30
    missing_night_day = 50
    four_hour_day = 55
    for day in range(80):
        t_f = 104.0 if day == heat_wave_day else rng.uniform(40, 90)
        weekend = (start + timedelta(days=day)).weekday() >= 5
        level = (
            100
            + 2 * max(t_f - 65, 0)
            + max(60 - t_f, 0)
            - 15 * weekend
            + rng.uniform(-2, 2)
        )
        for hour in range({missing_night_day: 10, four_hour_day: 20}.get(day, 0), 24):
            energy = (level + (30 if hour >= 12 else -30)) * anomaly_factors.get(day, 1)
            timestamp = start + timedelta(days=day, hours=hour)
            rows.append(reading("A", timestamp, energy=energy, t_f=t_f))
    days = unusual_load_days(create_readings_df(spark, rows))
    days = days.withColumn("number", datediff("load_date", lit(start.date())))
    assert collect_sorted_rows(days.where("unusual"), "departure_rank", "number") == [
        (1, 20),
        (2, 45),
    ]
    assert collect_sorted_rows(days, "departure_rank") == [
        (rank,) for rank in range(1, 81)
    ]


def test_zone_with_short_history_is_scored_against_other_zones(spark):
    def generate_readings(zone, temperatures, anomaly_day=None):
        for day, t_f in enumerate(temperatures):
            load = (100 + 2 * (t_f - 65)) * (0.6 if day == anomaly_day else 1)
            for hour in range(24):
                timestamp = datetime(2021, 7, 5) + timedelta(days=day, hours=hour)
                yield reading(zone, timestamp, energy=load, t_f=t_f)

    rows = [
        *generate_readings("long", [66.0 + day * 7 % 30 for day in range(200)]),
        *generate_readings("hot day", [75.0, 75.0, 95.0, 75.0]),
        *generate_readings("outage", [75.0] * 4, anomaly_day=2),
    ]
    unusual = unusual_load_days(create_readings_df(spark, rows)).where("unusual")
    assert collect_sorted_rows(unusual, "location", "load_date") == [
        ("outage", date(2021, 7, 7))
    ]


def test_every_day_with_load_is_scored_and_few_are_flagged(spark, data_dir):
    days = learning.unusual_load_days(spark, data_dir)
    sql = """SELECT location, hour_start::DATE AS load_date, count(*) AS n_hours
             FROM hourly_loads GROUP BY ALL"""
    assert_matches_sql(days.select("location", "load_date", "n_hours"), sql, data_dir)
    assert days.where("unusual").count() <= 0.1 * days.count()
    assert days.where("score IS NULL OR isnan(score)").isEmpty()
