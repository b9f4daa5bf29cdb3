"""Find zones with similar duration curves using an exact k-nearest-neighbour join.

Curves are partitioned into the Voronoi cells of sampled pivots. A curve's own cell gives an upper
bound on its search radius, and only cells whose boundary is within that radius are searched.
Duplicate curves are queried once, and skewed cells are split into tiles of bounded size.
(Lu, Shen, Chen and Ooi, "Efficient processing of k nearest neighbor joins using MapReduce", 2012.)
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from gridload.functions.tasks import make_cogroup_function, make_task_function
from gridload.operators.duration import curve_vectors
from gridload.operators.joins import attach
from gridload.scratch import checkpoint

_MAX_PIVOTS = 16_384
_CURVES_PER_BLOCK = 1024
_CURVES_PER_BATCH = 128
# Well above the relative error of squared distances computed by matrix multiplication.
_DISTANCE_TOLERANCE = 1e-12
_CELL_ASSIGNMENT_SCHEMA = "location string, curve array<double>, copy int, cell int"
_NEIGHBOUR_SCHEMA = "location string, neighbour string, distance double"


def similar_zones(readings: DataFrame, count: int = 3) -> DataFrame:
    """Return each zone's ``count`` nearest neighbours by RMS difference of 101-point curves."""
    return nearest_curves(curve_vectors(readings), count)


def nearest_curves(curves: DataFrame, count: int) -> DataFrame:
    """Return the nearest neighbours of each ``location`` by ``curve``, breaking ties by name."""
    curves = checkpoint(curves)
    # A zone matches itself, so search for one extra neighbour. Duplicates of a curve beyond the
    # first k cannot be in any top k, and only the first one needs to be queried.
    k = count + 1
    duplicate_rank = row_number().over(Window.partitionBy("curve").orderBy("location"))
    candidates = curves.withColumn("copy", duplicate_rank).filter(col("copy") <= k)
    pivots = _sample_pivots(curves)
    assigned = checkpoint(
        candidates.mapInArrow(
            make_task_function(_place, pivots), _CELL_ASSIGNMENT_SCHEMA
        )
    )
    with_candidate_cells = checkpoint(
        assigned.join(_block_counts(assigned, "n_blocks"), "cell")
        .withColumn("block", _assign_block("n_blocks"))
        .groupBy("cell", "block")
        .applyInArrow(
            make_task_function(_assign_candidate_cells, pivots, k),
            f"{_CELL_ASSIGNMENT_SCHEMA}, visits array<int>",
        )
    )
    distance_window = Window.partitionBy("location").orderBy("distance", "neighbour")
    nearest = (
        _search_tiles(with_candidate_cells, k)
        .withColumn("place", row_number().over(distance_window))
        .filter(col("place") <= k)
        .groupBy("location")
        .agg(sort_array(collect_list(struct("distance", "neighbour"))).alias("nearest"))
        .join(curves, "location")
    )
    non_self_matches = F.filter(
        "nearest", lambda match: match["neighbour"] != col("location")
    )
    return (
        attach(curves, nearest.select("curve", "nearest"), ["curve"])
        .select(
            "location",
            posexplode(F.slice(non_self_matches, 1, count)).alias("place", "hit"),
        )
        .withColumn("neighbour_rank", col("place") + 1)
        .select("location", "neighbour_rank", "hit.neighbour", "hit.distance")
    )


def _sample_pivots(curves: DataFrame) -> Broadcast:
    n_curves = curves.count()
    n_pivots = min(math.isqrt(n_curves), _MAX_PIVOTS)
    # Downsample first so the task applying the limit need not merge a full top N per partition.
    candidates = curves.sample(
        min((2 * n_pivots + 100) / max(n_curves, 1), 1.0), seed=0
    )
    sample = (
        candidates.orderBy(xxhash64("location"))
        .select("curve")
        .limit(n_pivots)
        .toArrow()
    )
    pivots = np.unique(_to_curve_matrix(sample), axis=0) if n_pivots else None
    return curves.sparkSession.sparkContext.broadcast(pivots)


def _block_counts(df: DataFrame, output_col: str) -> DataFrame:
    """Count the blocks each cell needs. Safe to broadcast: there is at most one cell per pivot."""
    n_blocks = ceil(F.count("*") / _CURVES_PER_BLOCK)
    return broadcast(df.groupBy("cell").agg(n_blocks.alias(output_col)))


def _assign_block(n_blocks_col: str) -> Column:
    return pmod(xxhash64("location"), col(n_blocks_col))


def _explode_blocks(n_blocks_col: str) -> Column:
    return explode(sequence(lit(0), col(n_blocks_col) - 1))


def _search_tiles(residents: DataFrame, wanted: int) -> DataFrame:
    """Return the top matches per tile, a pair of one query and one candidate block in a cell."""
    queries = residents.filter(col("copy") == 1).withColumn("cell", explode("visits"))
    heights = _block_counts(queries, "height")
    widths = _block_counts(residents, "width")

    def group_by_tile(curves: DataFrame, row: Column, column: Column) -> GroupedData:
        with_counts = curves.join(heights, "cell").join(widths, "cell")
        tiled = with_counts.select(
            "cell", row.alias("row"), column.alias("column"), "location", "curve"
        )
        # Both sides share a lineage, so re-alias the columns to avoid ambiguity in the cogroup.
        return tiled.toDF(*tiled.columns).groupBy("cell", "row", "column")

    return (
        group_by_tile(queries, _assign_block("height"), _explode_blocks("width"))
        .cogroup(
            group_by_tile(residents, _explode_blocks("height"), _assign_block("width"))
        )
        .applyInArrow(make_cogroup_function(_search_tile, wanted), _NEIGHBOUR_SCHEMA)
    )


def _to_curve_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["curve"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
    )


def _iter_batches(table: pa.Table) -> Iterator[pa.Table]:
    for start in range(0, table.num_rows, _CURVES_PER_BATCH):
        yield table.slice(start, _CURVES_PER_BATCH)


def _squared_distance_bounds(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the pairwise squared distances between rows of a and b."""
    norms = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)
    estimate = norms - 2 * a @ b.T
    return (
        estimate - _DISTANCE_TOLERANCE * norms,
        estimate + _DISTANCE_TOLERANCE * norms,
    )


def _squared_search_radius(upper: np.ndarray, wanted: int) -> np.ndarray:
    """Return, for each row, a squared radius guaranteed to contain ``wanted`` curves."""
    if upper.shape[1] < wanted:
        return np.full((len(upper), 1), np.inf)
    return np.partition(upper, wanted - 1, axis=1)[:, [wanted - 1]]


def _place(
    pivots: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in _iter_batches(pa.Table.from_batches([batch])):
            cells = _squared_distance_bounds(_to_curve_matrix(chunk), pivots.value)[
                1
            ].argmin(axis=1)
            yield from chunk.append_column(
                "cell", pa.array(cells, pa.int32())
            ).to_batches()


def _assign_candidate_cells(
    pivots: Broadcast, wanted: int, block: pa.Table
) -> pa.Table:
    """Add ``visits``: the cells that may hold a curve's nearest neighbours, including its own."""
    cell = block["cell"][0].as_py()
    block_curves = _to_curve_matrix(block)
    pivot_distances = np.sqrt(
        _squared_distance_bounds(pivots.value[[cell]], pivots.value)[1]
    )
    candidate_cells = []
    for batch in _iter_batches(block):
        curves = _to_curve_matrix(batch)
        lower, upper = _squared_distance_bounds(curves, pivots.value)
        block_upper = _squared_distance_bounds(curves, block_curves)[1]
        radius = np.sqrt(
            np.minimum(
                _squared_search_radius(block_upper, wanted),
                _squared_search_radius(upper, wanted),
            )
        )
        # Distance to a cell boundary = (difference of squared distances) / (2 * pivot distance).
        is_pruned = (
            lower - upper[:, [cell]] - 2 * (upper - lower)
            > 2 * pivot_distances * radius
        )
        candidate_cells += [np.flatnonzero(~row) for row in is_pruned]
    assigned = block.select(["location", "curve", "copy", "cell"])
    return assigned.append_column(
        "visits", pa.array(candidate_cells, pa.list_(pa.int32()))
    )


def _search_tile(wanted: int, visitors: pa.Table, residents: pa.Table) -> pa.Table:
    """Find the nearest candidates (``residents``) for each query curve (``visitors``).

    Candidates are shortlisted by matrix multiplication, then ranked by exact distance.
    """
    residents = residents.sort_by("location")
    candidates = _to_curve_matrix(residents)
    matches = []
    for batch in _iter_batches(visitors):
        queries = _to_curve_matrix(batch)
        lower, upper = _squared_distance_bounds(queries, candidates)
        query_idx, candidate_idx = np.nonzero(
            ~(lower > _squared_search_radius(upper, wanted))
        )
        distance = np.sqrt(
            np.mean((queries[query_idx] - candidates[candidate_idx]) ** 2, axis=1)
        )
        order = np.lexsort((candidate_idx, distance, query_idx))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < wanted
        ]
        names = batch["location"].take(query_idx[top_k]), residents["location"].take(
            candidate_idx[top_k]
        )
        matches.append(
            pa.table([*names, distance[top_k]], ["location", "neighbour", "distance"])
        )
    return pa.concat_tables(matches)
