"""Imputation of missing cells in the temperature and price matrices.

Zones share weather and market conditions, so a cell is imputed from the mean of the other zones in
the same hour, plus its zone's average offset from them at that time of day on nearby days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    dayofmonth,
    inline,
    lit,
    struct,
    try_divide,
    try_mod,
    unix_date,
    when,
    zeroifnull,
)

from gridload.operators.heatmaps import HEATMAP_MEASURES, heatmap_cells
from gridload.operators.joins import attach
from gridload.operators.selection import drop_missing
from gridload.schema import ZONE_KEY
from gridload.scratch import checkpoint

_NEARBY_DAYS = 7


def complete_heatmaps(readings: DataFrame, hold_out_every: int = 10) -> DataFrame:
    """Return the ``observed`` mean and an ``estimate`` per measure for every cell with a reading.

    To evaluate the estimates, one day in ``hold_out_every`` is marked ``held_out`` and imputed as
    if it were missing. The holdout days are offset by the first letter of the zone name; 0 disables
    the holdout. A zone with no known values for a measure gets null estimates for it.
    """
    holdout_bucket = try_mod(
        dayofmonth("day") + F.ascii("location"), lit(hold_out_every)
    )
    is_held_out = holdout_bucket.eqNullSafe(0)
    observed = {name: col(f"mean_{name}") for name in HEATMAP_MEASURES}
    cells = heatmap_cells(drop_missing(readings, ZONE_KEY))
    cells = checkpoint(
        cells.select("location", "day", "hour", *observed.values())
    ).withColumns(
        {f"known_{name}": when(~is_held_out, value) for name, value in observed.items()}
    )
    hourly_totals = cells.groupBy("day", "hour").agg(
        *(F.sum(f"known_{name}").alias(f"sum_{name}") for name in observed),
        *(count(f"known_{name}").alias(f"n_{name}") for name in observed),
    )
    measure_structs = [
        struct(
            lit(name).alias("measure"),
            "day",
            "hour",
            value.alias("observed"),
            (is_held_out & value.isNotNull()).alias("held_out"),
            col(f"estimate_{name}").alias("estimate"),
        )
        for name, value in observed.items()
    ]
    return (
        attach(cells, hourly_totals, ["day", "hour"])
        .withColumn("day_number", unix_date("day"))
        .repartition("location")
        .withColumns({f"estimate_{name}": _impute_cell(name) for name in observed})
        .select("location", inline(array(*measure_structs)))
    )


def _impute_cell(measure: str) -> Column:
    """Return the cell's value if known, otherwise impute it from other known values."""
    known_value = col(f"known_{measure}")
    other_zones_mean = try_divide(
        col(f"sum_{measure}") - zeroifnull(known_value),
        col(f"n_{measure}") - known_value.isNotNull().cast("int"),
    )
    zone_window = Window.partitionBy("location")
    hour_window = Window.partitionBy("location", "hour").orderBy("day_number")
    rolling_window = hour_window.rangeBetween(-_NEARBY_DAYS, _NEARBY_DAYS)

    def rolling_or_zone_mean(value: Column) -> Column:
        return coalesce(avg(value).over(rolling_window), avg(value).over(zone_window))

    return coalesce(
        known_value,
        other_zones_mean + rolling_or_zone_mean(known_value - other_zones_mean),
        rolling_or_zone_mean(known_value),
    )
