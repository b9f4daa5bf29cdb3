"""Price distributions and the cost of price spikes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    percentile_approx,
    row_number,
    try_divide,
    zeroifnull,
)

from gridload.functions.clock import hour_start
from gridload.functions.sums import SplitSum
from gridload.operators.ranking import running_totals_by_value
from gridload.operators.selection import drop_missing
from gridload.operators.series import aggregate_by_clock_hour
from gridload.schema import ZONE_KEY

# Price per MWh at or above which an hour counts as a spike.
SPIKE_PRICE = 100.0

_BAND_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def price_duration_curve(readings: DataFrame) -> DataFrame:
    """Return the share of time and cost at or above each distinct price, per zone."""
    cost_sum = SplitSum("cost")
    with_costs = readings.withColumns(cost_sum.split(zeroifnull("total_lmp")))

    def sum_at_or_above(name: str) -> Column:
        return col(f"{name}_before") + col(name)

    zone_cost = cost_sum.total(lambda part: col(f"{part}_overall"))
    return running_totals_by_value(with_costs, "lmp", ZONE_KEY, cost_sum.names).select(
        "location",
        "lmp",
        sum_at_or_above("n").alias("n_at_or_above"),
        (sum_at_or_above("n") / col("n_overall")).alias("time_share"),
        try_divide(cost_sum.total(sum_at_or_above), zone_cost).alias("cost_share"),
    )


def approx_price_bands(readings: DataFrame, rank_error: float = 0.005) -> DataFrame:
    """Estimate p05, p50 and p95 prices per zone and hour label, to within ``rank_error``."""
    # Reserve half of the error budget for any error introduced by merging sketches.
    bands = percentile_approx(
        "lmp", list(_BAND_QUANTILES.values()), accuracy=int(2 / rank_error)
    )
    band_cols = [bands[index].alias(name) for index, name in enumerate(_BAND_QUANTILES)]
    grouped = drop_missing(readings, ["hour", "lmp"]).groupBy("location", "hour")
    return grouped.agg(count("*").alias("n_prices"), *band_cols)


def price_spike_episodes(
    readings: DataFrame, threshold: float = SPIKE_PRICE
) -> DataFrame:
    """Return each zone's runs of consecutive hours priced at or above ``threshold``, with costs."""
    cost_sum = SplitSum("cost")
    zone_window = Window.partitionBy("location")
    with_costs = readings.withColumns(cost_sum.split("total_lmp"))
    hourly_stats = aggregate_by_clock_hour(
        with_costs, F.max("lmp").alias("lmp"), *cost_sum.summed()
    )
    # Gaps and islands: hour minus row number is constant across consecutive spike hours.
    run_id = col("clock_hour") - row_number().over(zone_window.orderBy("clock_hour"))
    return (
        hourly_stats.withColumn(
            "zone_cost", cost_sum.total(lambda part: F.sum(part).over(zone_window))
        )
        .filter(col("lmp") >= threshold)
        .withColumn("run", run_id)
        .groupBy("location", "run")
        .agg(
            hour_start(F.min("clock_hour")).alias("first_hour"),
            hour_start(F.max("clock_hour")).alias("last_hour"),
            count("*").alias("n_hours"),
            F.max("lmp").alias("max_lmp"),
            cost_sum.total(F.sum).alias("total_cost"),
            try_divide(cost_sum.total(F.sum), first("zone_cost")).alias("cost_share"),
        )
        .drop("run")
    )
