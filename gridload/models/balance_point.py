"""Piecewise linear heating and cooling model with a breakpoint at the balance temperature.

The model is ``base + heating * max(b - t, 0) + cooling * max(t - b, 0)``. Readings are aggregated
once, into moments per degree, and every candidate ``b`` is then solved from those in closed form.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    explode,
    floor,
    lit,
    map_from_entries,
    row_number,
    sequence,
    signum,
    sqrt,
    struct,
    try_divide,
    zeroifnull,
)

from gridload.functions.moments import Moments
from gridload.functions.numbers import clamp
from gridload.operators.regression import X, pair_moments
from gridload.operators.selection import drop_missing
from gridload.schema import ZONE_KEY

# Candidates within this tolerance of the best RMSE are tied; the lowest balance point is selected.
_RMSE_TOLERANCE = 1e-7


def balance_point_fit(
    readings: DataFrame, min_temp: int = 45, max_temp: int = 75
) -> DataFrame:
    """Fit the best integer balance point for each non-null zone.

    A candidate needs at least two distinct temperatures on each side.
    """
    if min_temp > max_temp:
        raise ValueError(f"the candidates are reversed: {min_temp} is above {max_temp}")
    fits = _fit_candidates(
        _compute_candidate_moments(drop_missing(readings, ZONE_KEY), min_temp, max_temp)
    )
    zone_window = Window.partitionBy("location")
    return (
        fits.withColumn(
            "is_best",
            F.col("rmse") <= F.min("rmse").over(zone_window) + _RMSE_TOLERANCE,
        )
        .filter("is_best")
        .withColumn("place", row_number().over(zone_window.orderBy("balance_point")))
        .filter(F.col("place") == 1)
        .select(fits.columns)
    )


def _compute_candidate_moments(
    readings: DataFrame, min_temp: int, max_temp: int
) -> DataFrame:
    """Compute per-zone moments of the pairs ``below``, ``at`` and ``above`` each candidate."""
    t_f = clamp(F.col(X), min_temp - 1, max_temp + 1)
    # The bucket index is even for integer temperatures and odd for those in between.
    half_degree = (floor(t_f) + ceil(t_f)).alias("half_degree")
    side = signum(F.col("half_degree") - 2 * F.col("balance_point"))
    side_signs = {"below": -1, "at": 0, "above": 1}
    return (
        pair_moments(readings, "location", half_degree)
        .repartition("location")
        .withColumn("balance_point", explode(sequence(lit(min_temp), lit(max_temp))))
        .groupBy("location", "balance_point", side.alias("side"))
        .agg(Moments().pooled().alias("moments"))
        .groupBy("location", "balance_point")
        .agg(map_from_entries(collect_list(struct("side", "moments"))).alias("sides"))
        .withColumns({name: F.col("sides")[sign] for name, sign in side_signs.items()})
        .filter(Moments("below").x_varies & Moments("above").x_varies)
    )


def _fit_candidates(candidates: DataFrame) -> DataFrame:
    """Fit the model by least squares for each candidate balance point.

    Each side's unconstrained fit, evaluated at the balance point, gives an estimate of the base.
    Deviating from it increases the squared error by the squared distance times that estimate's
    precision, so the optimal base is the precision-weighted mean of the estimates.
    """
    b, base = F.col("balance_point"), F.col("base")
    below = Moments("below")
    at = Moments("at")
    above = Moments("above")

    def build_estimate(base_load: Column, precision: Column, sse: Column) -> Column:
        return struct(
            base_load.alias("base"), precision.alias("firmness"), sse.alias("error")
        )

    def estimate_base(side: Moments) -> Column:
        x_offset = b - side.x_mean
        precision = try_divide(
            side.n * side.sxx, side.sxx + side.n * x_offset * x_offset
        )
        return build_estimate(
            side.y_mean + side.slope * x_offset, precision, side.least_squared_error
        )

    def fit_constrained_slope(side: Moments) -> Column:
        x_offset = side.x_mean - b
        cross_product_sum = side.sxy + side.n * x_offset * (side.y_mean - base)
        return try_divide(cross_product_sum, side.sxx + side.n * x_offset * x_offset)

    base_estimates = {
        "wish_below": estimate_base(below),
        "wish_at": build_estimate(*map(zeroifnull, (at.y_mean, at.n, at.syy))),
        "wish_above": estimate_base(above),
    }
    estimate_cols = [F.col(name) for name in base_estimates]
    weighted_sum = sum(col["firmness"] * col["base"] for col in estimate_cols)
    best_base = try_divide(weighted_sum, sum(col["firmness"] for col in estimate_cols))
    total_sse = sum(
        col["error"] + col["firmness"] * (base - col["base"]) ** 2
        for col in estimate_cols
    )
    n_pairs = below.n + zeroifnull(at.n) + above.n
    return (
        candidates.withColumns(base_estimates)
        .withColumn("base", best_base)
        .select(
            "location",
            n_pairs.alias("n_pairs"),
            "balance_point",
            "base",
            (-fit_constrained_slope(below)).alias("heating"),
            fit_constrained_slope(above).alias("cooling"),
            sqrt(total_sse / n_pairs).alias("rmse"),
        )
    )
