"""Test that ranking, joins and range aggregation are exact and stay balanced under data skew."""

from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from gridload.operators.arrays import count_leading, repeat_rows
from gridload.operators.joins import SALT_COUNT, attach, find_skewed_groups
from gridload.operators.quality import _flag_first_occurrences
from gridload.operators.ranges import RangeSummary
from gridload.operators.ranking import (
    select_percentile_rows,
    rank_values,
    running_max,
    running_totals_by_value,
)
from gridload.operators.regression import fit_lines, fit_ols, value_extent
from gridload.operators.scatter import scatter_sample
from gridload.operators.series import fill_load_series
from gridload.streaming.restatements import _get_latest_versions_by_date
from tests.support import (
    assert_same_rows,
    few_examples,
    reading,
    create_readings_df,
    collect_sorted_rows,
    to_pandas,
)

N_ROWS = 90_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where two thirds of rows have a null zone, half of them identical."""
    bucket = col("id") % 3
    return spark.range(N_ROWS, numPartitions=64).select(
        when(bucket == 0, col("id") % 1000).alias("zone"),
        when(bucket == 1, 7.0).otherwise(xxhash64("id") % 10_000 / 100).alias("value"),
    )


def get_max_partition_fraction(df):
    partition_ids = to_pandas(df.select(spark_partition_id().alias("task")))
    return partition_ids.task.value_counts(normalize=True).max()


def test_ranking_balances_partitions_under_skew(at_scale, skewed):
    ranked_df = rank_values(skewed, "value", ["zone"])
    zone_window = Window.partitionBy("zone")
    expected_df = skewed.select(
        "*",
        (row_number().over(zone_window.orderBy(desc("value"))) - 1).alias("position"),
        count("*").over(zone_window).alias("n_values"),
        F.max("value").over(zone_window).alias("peak"),
    )
    assert_same_rows(ranked_df.toArrow(), expected_df.toArrow())
    assert get_max_partition_fraction(ranked_df.where("value != 7")) < 0.3


def test_join_balances_partitions_under_skew(at_scale, skewed):
    joined_df = attach(
        skewed, skewed.groupBy("zone").agg(count("*").alias("n")), ["zone"]
    )
    assert collect_sorted_rows(joined_df.groupBy("n").count()) == [
        (30, 30_000),
        (60_000, 60_000),
    ]
    assert get_max_partition_fraction(joined_df) < 0.3


def test_large_scatter_sample_balances_partitions_under_skew(at_scale, skewed):
    pairs_df = skewed.selectExpr(
        "'A' AS location",
        "TIMESTAMP_NTZ '2021-01-01' AS datetime_hourly",
        "value AS t_f",
    ).withColumn("energy_normalized", lit(0.5))
    sample_df = scatter_sample(pairs_df, 2000)
    assert collect_sorted_rows(sample_df.groupBy("weight").count()) == [
        (N_ROWS / 2000, 2000)
    ]
    assert sample_df.where("t_f = 7").count() == pytest.approx(2000 / 3, abs=70)
    assert get_max_partition_fraction(sample_df.where("t_f != 7")) < 0.3


def test_duplicate_detection_balances_partitions_under_skew(spark, at_scale, skewed):
    template_df = create_readings_df(spark, [reading("A", "2021-01-01")]).drop(
        "location", "energy"
    )
    loads_df = skewed.selectExpr("string(zone) AS location", "value AS energy")
    readings_df = loads_df.crossJoin(broadcast(template_df))
    flagged_df = _flag_first_occurrences(readings_df)
    totals_df = flagged_df.agg(
        F.sum("copies"), count_if("new_row"), count_if("new_time")
    )
    assert collect_sorted_rows(totals_df) == [
        (N_ROWS, readings_df.distinct().count(), 1001)
    ]
    assert flagged_df.where("location IS NULL AND energy = 7").count() == 1
    assert get_max_partition_fraction(flagged_df.where("location IS NULL")) < 0.3


def test_latest_versions_of_skewed_date_are_spread_across_partitions(spark, at_scale):
    versions_df = spark.range(N_ROWS).selectExpr(
        "'A' AS location",
        "TIMESTAMP_NTZ '2021-01-01' + INTERVAL 1 MICROSECOND * (id DIV 2) AS datetime_hourly",
        "DATE '2021-01-01' AS date",
        "id % 2 AS batch",
        "id % 2 AS t_f",
    )
    latest_df = _get_latest_versions_by_date(versions_df)
    assert collect_sorted_rows(latest_df.groupBy("t_f").count()) == [(1, N_ROWS / 2)]
    assert get_max_partition_fraction(latest_df) < 0.3


def test_expanding_outlier_temperature_or_year_balances_partitions(spark):
    rows = [
        reading("A", "2021-01-01", t_f=0.0, energy_normalized=0.5, energy=1.0),
        reading("A", "2421-01-01", t_f=3e6, energy_normalized=0.6, energy=2.0),
    ]
    readings_df = create_readings_df(spark, rows)
    lines_df = fit_lines(fit_ols(readings_df), value_extent(readings_df))
    filled_df = fill_load_series(readings_df)
    assert (lines_df.count(), filled_df.count()) == (3_000_000, 146_097 * 24 + 1)
    assert (
        max(get_max_partition_fraction(lines_df), get_max_partition_fraction(filled_df))
        < 0.3
    )


def test_only_skewed_groups_are_salted(at_scale, skewed):
    assert collect_sorted_rows(
        find_skewed_groups(skewed, ["zone"]).table, "zone", SALT_COUNT
    ) == [(None, 64)]
    assert find_skewed_groups(skewed.where("zone IS NOT NULL"), ["zone"]) is None


@few_examples
@given(
    st.lists(
        st.tuples(st.floats(-1e6, 1e6), st.integers(1, 90)), min_size=1, max_size=40
    )
)
def test_ranks_percentiles_and_running_totals_match_python_sort(spark, at_scale, runs):
    values = [value for value, run_length in runs for _ in range(run_length)]
    df = spark.createDataFrame(
        [("A", value) for value in values], "zone string, value double"
    )
    sorted_values = sorted(values, reverse=True)
    n = len(values)
    ranked_df = rank_values(df, "value", ["zone"])
    assert collect_sorted_rows(ranked_df, "position", "value") == list(
        enumerate(sorted_values)
    )
    expected_percentiles = [
        (percent, sorted_values[percent * (n - 1) // 100]) for percent in range(101)
    ]
    assert (
        collect_sorted_rows(select_percentile_rows(ranked_df), "percent", "value")
        == expected_percentiles
    )
    expected_totals = [
        (sorted_values.index(value), sorted_values.count(value), n)
        for value in set(values)
    ]
    totals_df = running_totals_by_value(df, "value", ["zone"], [])
    assert collect_sorted_rows(totals_df, "n_before", "n", "n_overall") == sorted(
        expected_totals
    )


def test_running_max_carries_across_partitions(spark, at_scale):
    values = [i * 7919 % 1000 + i for i in range(2000)]
    rows = [("A", i // 9, i, value) for i, value in enumerate(values)]
    df = spark.createDataFrame(rows, ["zone", "day", "id", "value"])
    result_df = running_max(df, "value", ["zone"], ["day", "id"])
    expected = [None, *accumulate(values[:-1], max)]
    assert collect_sorted_rows(result_df, "id", "value_before") == list(
        enumerate(expected)
    )


@pytest.mark.parametrize("n_days", [1, 7, 8, 64, 365])
def test_blocks_cover_every_range_exactly(spark, n_days):
    lo, hi = col("lo_offset"), col("hi_offset")
    days_df = spark.range(n_days).select(
        col("id").alias("offset"), col("id").alias("sum")
    )
    ranges_df = days_df.select(col("offset").alias("lo_offset")).withColumn(
        "hi_offset", explode(sequence(lo, lit(n_days - 1)))
    )
    merge_exprs = [F.sum("sum").alias("sum"), F.sum("n").alias("n")]
    summary = RangeSummary(n_days, [], merge_exprs)
    result_df = summary.over(ranges_df, days_df.withColumn("n", lit(1)))
    is_correct = (col("n") == hi - lo + 1) & (2 * col("sum") == (lo + hi) * col("n"))
    assert result_df.where(is_correct).count() == n_days * (n_days + 1) // 2
    assert (
        summary.cover(ranges_df).groupBy(lo, hi).count().agg(F.max("count")).first()[0]
        <= 33
    )


@pytest.mark.parametrize("spread", [False, True])
def test_repeat_rows_assigns_unique_index_to_each_copy(spark, spread):
    counts_df = spark.createDataFrame(
        [(n,) for n in (None, -1, 0, 1, 65_536, 65_537)], "n long"
    )
    grouped = repeat_rows(counts_df, col("n"), "i", spread).groupBy("n")
    stats_df = grouped.agg(count("*"), count_distinct("i"), F.min("i"), F.max("i"))
    assert collect_sorted_rows(stats_df) == [
        (n, n, n, 0, n - 1) for n in (1, 65_536, 65_537)
    ]


def test_deep_binary_search_result_can_be_filtered(spark):
    probes_df = spark.range(-1, 12).withColumn("array", sequence(lit(0), lit(9)))
    result_df = count_leading(
        probes_df, "array", lambda item: item < col("id"), 2**24, "n"
    )
    assert collect_sorted_rows(result_df.where("n > 0"), "id", "n") == [
        (i, min(i, 10)) for i in range(1, 12)
    ]
