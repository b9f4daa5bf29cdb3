"""Hour-by-day heatmaps of temperature and price, and statistics derived from them.

Cells are grouped by the source ``day`` and ``hour`` columns, never by the timestamp.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    dayofmonth,
    explode,
    expr,
    inline,
    least,
    lit,
    map_from_entries,
    map_keys,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from gridload.functions.clock import month_of
from gridload.operators.joins import attach
from gridload.operators.selection import drop_missing, select_locations
from gridload.scratch import checkpoint

HEATMAP_MEASURES = ("t_f", "lmp")

_MAX_DAYS_IN_MONTH = 31
# Means with a range below this tolerance differ only by floating-point error.
_ZERO_RANGE_TOLERANCE = 1e-9


def heatmap_cells(
    df: DataFrame, measures: Sequence[str] = HEATMAP_MEASURES, by: str = "location"
) -> DataFrame:
    """Compute ``n_<measure>`` and ``mean_<measure>`` for each zone, day and hour in the data."""
    agg_exprs = []
    for name in measures:
        agg_exprs += [count(name).alias(f"n_{name}"), avg(name).alias(f"mean_{name}")]
    return drop_missing(df, ["day", "hour"]).groupBy(by, "day", "hour").agg(*agg_exprs)


def hour_day_mean(df: DataFrame, *measures: str, by: str = "location") -> DataFrame:
    """Return each zone's non-empty cells in long format, which scales to any number of days."""
    entries = [
        struct(
            lit(name).alias("measure"),
            "day",
            "hour",
            col(f"n_{name}").alias("n_values"),
            col(f"mean_{name}").alias("mean_value"),
        )
        for name in measures
    ]
    cells = heatmap_cells(df, measures, by).select(by, inline(array(*entries)))
    return cells.filter(col("n_values") > 0)


def heatmap(
    df: DataFrame, measure: str, location: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Pivot one zone's means to a row per hour and a ``yyyy-MM-dd`` column per day, ascending.

    Hours and days with no values are omitted, except that every day in ``days`` gets a column.
    """
    zone = drop_missing(select_locations(df, [location]), [measure])
    cells = heatmap_cells(
        zone if days is None else zone.filter(col("day").isin(*days)), [measure]
    )
    # A map per hour covers a year of days with one aggregate, whereas a pivot needs 365.
    by_day = map_from_entries(collect_list(struct("day", f"mean_{measure}")))
    hourly_maps = cells.groupBy("hour").agg(by_day.alias("by_day"))
    if days is None:
        hourly_maps = checkpoint(hourly_maps)
        days = _days_with_values(hourly_maps)
    columns = [
        f"try_element_at(by_day, DATE '{day}') AS `{day}`" for day in sorted(set(days))
    ]
    return (
        hourly_maps.repartition(1)
        .sortWithinPartitions("hour")
        .selectExpr("hour", *columns)
    )


def _days_with_values(df: DataFrame) -> list[date]:
    max_days = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = (
        df.select(explode(map_keys("by_day")).alias("day"))
        .distinct()
        .take(max_days + 1)
    )
    if len(rows) > max_days:
        raise ValueError(
            f"over {max_days} days are too many columns; use the long form instead"
        )
    return [row.day for row in rows]


def temperature_heatmap(
    df: DataFrame, location: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Build one zone's ``heatmap`` of mean temperature."""
    return heatmap(df, "t_f", location, days)


def price_heatmap(
    df: DataFrame, location: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Build one zone's ``heatmap`` of mean price."""
    return heatmap(df, "lmp", location, days)


def unpivot_heatmap(matrix: DataFrame, value: str) -> DataFrame:
    """Unpivot a ``heatmap`` to one row per hour and day, keeping empty cells as nulls."""
    entries = ", ".join(f"DATE '{day}', `{day}`" for day in matrix.columns[1:])
    by_day = expr(f"CAST(map({entries}) AS MAP<DATE, DOUBLE>)")
    return matrix.select("hour", explode(by_day).alias("day", value))


def monthly_price_sheets(readings: DataFrame) -> DataFrame:
    """Pivot mean prices to a row per zone, month and hour, with day columns ``d01`` to ``d31``."""
    # ``pivot`` would first group and shuffle by individual cell, creating 31 times as many groups.
    means = [
        avg(when(col("date") == day_of_month, col("lmp"))).alias(f"d{day_of_month:02d}")
        for day_of_month in range(1, _MAX_DAYS_IN_MONTH + 1)
    ]
    return (
        drop_missing(readings, ["day", "hour", "lmp"])
        .withColumn("date", dayofmonth("day"))
        .groupBy("location", month_of("day").alias("month"), "hour")
        .agg(*means)
    )


def price_spread(readings: DataFrame, main_zone: str) -> DataFrame:
    """Compute each zone's price spread against the main zone, per month and hour of day."""
    cells = heatmap_cells(drop_missing(readings, ["lmp"]), ["lmp"])
    price = col("mean_lmp")
    main_df = select_locations(cells, [main_zone]).select(
        "day", "hour", price.alias("main_price")
    )
    spread = price - col("main_price")
    return (
        attach(cells.filter(col("location") != main_zone), main_df, ["day", "hour"])
        .groupBy("location", month_of("day").alias("month"), "hour")
        .agg(
            count("*").alias("n_days"),
            avg(spread).alias("mean_spread"),
            F.max(F.abs(spread)).alias("max_abs_spread"),
        )
    )


def heatmap_correlation(readings: DataFrame) -> DataFrame:
    """Correlate temperature and price cells per zone and month; null if either is constant."""
    means = ["mean_t_f", "mean_lmp"]
    ranges = [F.max(name) - F.min(name) for name in means]
    # Computed manually because ``corr`` raises an error on a constant column in ANSI mode.
    pearson = try_divide(covar_pop(*means), stddev_pop(means[0]) * stddev_pop(means[1]))
    return (
        drop_missing(heatmap_cells(readings), means)
        .groupBy("location", month_of("day").alias("month"))
        .agg(
            count("*").alias("n_cells"),
            when(least(*ranges) >= _ZERO_RANGE_TOLERANCE, pearson).alias("correlation"),
        )
    )
