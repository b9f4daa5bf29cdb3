"""Energy cost totals and breakdowns by reading, month and load decile."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, grouping_id, lit, try_divide, when

from gridload.functions.clock import month_of
from gridload.functions.numbers import int_div
from gridload.functions.sums import SplitSum, total
from gridload.operators.joins import attach, attach_scalars
from gridload.operators.ranking import running_totals_by_value
from gridload.operators.selection import drop_missing
from gridload.schema import ZONE_KEY
from gridload.scratch import checkpoint


def total_cost(
    df: DataFrame, value: str = "total_lmp", by: str = "location"
) -> DataFrame:
    """Sum the cost per zone, returning 0 for zones with no cost values."""
    return df.groupBy(by).agg(total(value).alias("total_cost"))


def cost_share(
    df: DataFrame, value: str = "total_lmp", by: str = "location"
) -> DataFrame:
    """Add ``energy_cost_pct``: the row's fraction of its zone's cost, null if that cost is 0."""
    totals = total_cost(df, value, by).toDF(by, "_total")
    share = try_divide(value, "_total")
    return attach(df, totals, [by]).withColumn("energy_cost_pct", share).drop("_total")


def summary_aggregates() -> list[Column]:
    """Return aggregate expressions for row count, total cost, peak load and temperature range."""
    return [
        count("*").alias("n_rows"),
        total("total_lmp").alias("total_cost"),
        F.max("energy").alias("peak"),
        F.min("t_f").alias("t_min"),
        F.max("t_f").alias("t_max"),
    ]


def zone_totals(readings: DataFrame) -> DataFrame:
    """Compute ``summary_aggregates`` per zone and add the temperature range across all zones."""
    zones = checkpoint(readings.groupBy("location").agg(*summary_aggregates()))
    temp_range = zones.agg(
        F.min("t_min").alias("all_t_min"), F.max("t_max").alias("all_t_max")
    )
    return attach_scalars(zones, temp_range)


def cost_rollup(readings: DataFrame) -> DataFrame:
    """Aggregate cost and price per MWh by non-null zone and month, with subtotals and a grand total.

    ``cost_share`` is relative to the zone total for zone-month rows, and the grand total otherwise.
    """
    is_priced = col("total_lmp").isNotNull() & col("energy").isNotNull()
    measures = {
        "total_cost": col("total_lmp"),
        "priced_cost": when(is_priced, col("total_lmp")),
        "priced_energy": when(is_priced, col("energy")),
    }
    valid_df = drop_missing(readings, ["location", "day"])
    for name, expr in measures.items():
        valid_df = valid_df.withColumns(SplitSum(name).split(expr))
    sum_exprs = [part for name in measures for part in SplitSum(name).summed()]
    monthly = checkpoint(
        valid_df.groupBy("location", month_of("day").alias("month")).agg(*sum_exprs)
    )
    level_names = lit(["zone_month", "zone", "month", "all"])
    cost_cube = monthly.cube("location", "month").agg(
        get(level_names, grouping_id().cast("int")).alias("level"),
        *(SplitSum(name).total(F.sum).alias(name) for name in measures),
    )
    grand_total = monthly.agg(SplitSum("total_cost").total(F.sum).alias("grand_total"))
    zone_subtotal = when(col("level") == "zone", col("total_cost"))
    zone_cost = F.max(zone_subtotal).over(Window.partitionBy("location"))
    denominator = when(col("level") == "zone_month", zone_cost).otherwise(
        col("grand_total")
    )
    return attach_scalars(cost_cube, grand_total).select(
        "level",
        "location",
        "month",
        "total_cost",
        try_divide("priced_cost", "priced_energy").alias("unit_cost"),
        try_divide("total_cost", denominator).alias("cost_share"),
    )


def cost_by_load_decile(readings: DataFrame) -> DataFrame:
    """Aggregate cost by decile of each zone's duration curve. Tied loads share a decile."""
    decile = 1 + int_div(10 * col("n_before"), col("n_overall"))
    cost = SplitSum("cost")
    deciles = (
        running_totals_by_value(
            readings.withColumns(cost.split("total_lmp")),
            "energy",
            ZONE_KEY,
            cost.names,
        )
        .groupBy("location", decile.cast("int").alias("decile"))
        .agg(
            F.sum("n").alias("n_loads"),
            F.min("energy").alias("low"),
            F.max("energy").alias("high"),
            *cost.summed(),
        )
    )
    zone_cost = cost.total(
        lambda part: F.sum(part).over(Window.partitionBy("location"))
    )
    metrics = {
        "total_cost": cost.total(),
        "cost_share": try_divide(cost.total(), zone_cost),
    }
    return deciles.withColumns(metrics).drop(*cost.names)
