"""Huber and quantile regression of demand, neither of which has a closed-form solution.

A zone's raw pairs are never collected into one task. They are aggregated to a bounded grid around
the zone's current line, and a task fits the cell centroids. Since the loss is convex, the optimum
on the centroids is a lower bound for the loss on the pairs. Each iteration either confirms that the
current line is within tolerance or replaces it with the centroid fit. Two or three iterations
usually suffice, and a zone that does not converge raises an error.
(Park and Klabjan, "An aggregate and iterative disaggregate algorithm", 2016.)
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    nullifzero,
    percentile_approx,
    sqrt,
)

from gridload.functions.moments import Moments, aggregate_moments
from gridload.functions.numbers import clamp, stable_mean
from gridload.functions.tasks import make_task_function
from gridload.models import line_solver
from gridload.models.line_solver import Loss, solve_line
from gridload.operators.joins import attach
from gridload.operators.regression import X, Y, fitted_value
from gridload.operators.selection import drop_missing
from gridload.schema import ZONE_KEY
from gridload.scratch import checkpoint

_FIT_COLUMNS = ("location", "n_pairs", "intercept", "slope", "loss")
_FIT_SCHEMA = (
    "location string, n_pairs long, intercept double, slope double, loss double"
)
_GRID_COLUMNS = ("location", "intercept", "slope", "x_centre", "x_unit")
_PASS_SCHEMA = f"{_FIT_SCHEMA}, x_centre double, x_unit double, proven boolean"

# Half-width of the grid on the asinh scale, which widens cells with distance from the centre.
_GRID_EXTENT = 14.0
_X_CELLS_PER_UNIT = 8
_RESIDUAL_CELLS_PER_UNIT = 64
_MAX_PASSES = 20


def robust_fit(readings: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Fit a Huber regression per non-null zone, capping residual influence at ``threshold``."""
    if threshold <= 0:
        raise ValueError(f"the threshold must be positive, not {threshold}")
    loss = Loss(threshold, threshold, smooth=True, relative_gap=1e-4, absolute_gap=1e-9)
    return fit_convex_lines(readings, loss)


def high_load_fit(readings: DataFrame, quantile: float = 0.95) -> DataFrame:
    """Fit a quantile regression of load per non-null zone at the given ``quantile``."""
    if not 0 < quantile < 1:
        raise ValueError(f"the quantile must lie between 0 and 1, not {quantile}")
    loss = Loss(
        1 - quantile, quantile, smooth=False, relative_gap=1e-3, absolute_gap=1e-6
    )
    return fit_convex_lines(readings, loss)


def fit_convex_lines(readings: DataFrame, loss: Loss) -> DataFrame:
    """Return each non-null zone's fitted line, optimal within tolerance, and its mean ``loss``."""
    pairs = drop_missing(readings, ["location", X, Y]).select("location", X, Y)
    return reduce(
        DataFrame.unionByName,
        _fit_iteratively(pairs, _fit_initial_lines(pairs, loss), loss),
    )


def _fit_iteratively(
    pairs: DataFrame, pending_fits: DataFrame, loss: Loss
) -> Iterator[DataFrame]:
    """Yield the fits of the zones that converge in each iteration."""
    refine_fit = make_task_function(_refine_zone_fit, loss, uses=[line_solver])
    for iteration in range(_MAX_PASSES):
        cells = _aggregate_grid_cells(
            attach(pairs, pending_fits, ZONE_KEY),
            loss,
            fineness=1 + min(iteration // 3, 2),
        )
        fits = checkpoint(
            cells.groupBy("location").applyInArrow(refine_fit, _PASS_SCHEMA)
        )
        yield fits.filter("proven").select(*_FIT_COLUMNS)
        pending_fits = fits.filter(~col("proven"))
        first_pending = pending_fits.first()
        if first_pending is None:
            return
    raise RuntimeError(f"the line of zone {first_pending.location!r} does not converge")


def _fit_initial_lines(pairs: DataFrame, loss: Loss) -> DataFrame:
    moments = Moments(aggregate_moments(X, Y))
    deciles = percentile_approx(X, [0.1, 0.5, 0.9], accuracy=100)
    scale_estimates = [(deciles[2] - deciles[0]) / 2, sqrt(moments.sxx / moments.n)]
    initial_loss = sqrt(moments.least_squared_error / moments.n) * min(
        loss.pull_down, loss.pull_up
    )
    return pairs.groupBy("location").agg(
        *moments.line(),
        initial_loss.alias("loss"),
        deciles[1].alias("x_centre"),
        coalesce(*map(nullifzero, scale_estimates), lit(1.0)).alias("x_unit"),
    )


def _aggregate_grid_cells(pairs: DataFrame, loss: Loss, fineness: int) -> DataFrame:
    """Bin pairs around the current line and return each cell's centroid, count and exact loss."""

    def to_cell_index(distance: Column, cells_per_unit: int) -> Column:
        asinh_distance = clamp(asinh(distance), -_GRID_EXTENT, _GRID_EXTENT)
        return floor(asinh_distance * cells_per_unit * fineness)

    residual = col("residual")
    if loss.smooth:
        clipped_residual = clamp(residual, -loss.pull_down, loss.pull_up)
        pair_loss = clipped_residual * (residual - clipped_residual / 2)
    else:
        pair_loss = greatest(loss.pull_up * residual, -loss.pull_down * residual)
    x_index = to_cell_index(
        (col(X) - col("x_centre")) / col("x_unit"), _X_CELLS_PER_UNIT
    )
    residual_index = to_cell_index(
        residual / (col("loss") + loss.absolute_gap), _RESIDUAL_CELLS_PER_UNIT
    )
    return (
        pairs.withColumn("residual", col(Y) - fitted_value())
        .groupBy(*_GRID_COLUMNS, x_index.alias("across"), residual_index.alias("up"))
        .agg(
            count("*").alias("n"),
            stable_mean(X).alias(X),
            avg(Y).alias(Y),
            F.sum(pair_loss).alias("summed_loss"),
        )
    )


def _refine_zone_fit(loss: Loss, cells: pa.Table) -> pa.Table:
    zone_fit = cells.select(_GRID_COLUMNS).slice(0, 1).to_pylist()[0]
    zone_fit["n_pairs"] = int(cells["n"].to_numpy().sum())
    zone_fit["loss"] = cells["summed_loss"].to_numpy().sum() / zone_fit["n_pairs"]
    cells = cells.sort_by([(X, "ascending"), (Y, "ascending")])
    solution = solve_line(*(cells[name].to_numpy() for name in (X, Y, "n")), loss)
    zone_fit["proven"] = bool(
        zone_fit["loss"] - solution.floor <= loss.allowed_gap(solution.floor)
    )
    if not zone_fit["proven"]:
        zone_fit.update(
            intercept=solution.intercept, slope=solution.slope, loss=solution.loss
        )
    return pa.Table.from_pylist([zone_fit])
