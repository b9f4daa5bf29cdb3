"""Find typical daily load shapes by k-means clustering over the days of all zones."""

from collections.abc import Mapping

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    avg,
    col,
    collect_list,
    count,
    lit,
    map_entries,
    map_from_arrays,
    max_by,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from gridload.functions.clock import HOURS_PER_DAY, epoch_hour_to_date
from gridload.functions.numbers import stable_mean
from gridload.operators.series import hourly_loads
from gridload.scratch import checkpoint

Centres = Mapping[int, list[float]]

# Clustering has converged once at most this fraction of days is closer to another centre.
_MAX_REASSIGNED_FRACTION = 0.005
_MAX_PASSES = 50


def daily_shapes(readings: DataFrame) -> DataFrame:
    """Return the ``shape`` of each zone's complete days: 24 hourly loads divided by the peak.

    Days without a positive peak are dropped.
    """
    sorted_hours = sort_array(collect_list(struct("clock_hour", "energy")))
    return (
        hourly_loads(readings)
        .groupBy("location", epoch_hour_to_date(col("clock_hour")).alias("load_date"))
        .agg(sorted_hours["energy"].alias("loads"), F.max("energy").alias("peak"))
        .filter((size("loads") == HOURS_PER_DAY) & (col("peak") > 0))
        .withColumn("shape", transform("loads", lambda load: load / col("peak")))
        .select("location", "load_date", "shape")
    )


def cluster_shapes(
    shapes: DataFrame, k: int = 5, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Return the days with their ``cluster`` and ``distance`` to its centre, and centres by hour.

    MLlib provides the initial fit. Its centres may differ from the cluster means and it can leave
    clusters empty, so further passes run until neither is the case. Raises ``RuntimeError`` if the
    clusters do not converge.
    """
    shapes = checkpoint(shapes)
    current_centres = {0: [0.0] * HOURS_PER_DAY}
    if not shapes.isEmpty():
        model = KMeans(k=k, seed=seed, maxIter=40, tol=1e-3).fit(
            shapes.select(array_to_vector(col("shape")).alias("features"))
        )
        current_centres = {
            cluster: centre.tolist()
            for cluster, centre in enumerate(model.clusterCenters())
        }
    for _ in range(_MAX_PASSES):
        assigned = shapes.withColumn(
            "cluster", _nearest_centre(current_centres)["cluster"]
        )
        hourly_centres = checkpoint(_compute_hourly_centres(assigned))
        means = _collect_centres(hourly_centres) or current_centres
        days = assigned.withColumn(
            "distance", _distance_to_centre(_centre_map(means)[col("cluster")])
        )
        reassigned_fraction, max_distance, farthest_shape = days.agg(
            avg((_nearest_centre(means)["distance"] < col("distance")).cast("int")),
            F.max("distance"),
            max_by("shape", "distance"),
        ).first()
        if max_distance and len(means) < k:
            current_centres = dict(enumerate([*means.values(), farthest_shape]))
        elif reassigned_fraction and reassigned_fraction > _MAX_REASSIGNED_FRACTION:
            current_centres = means
        else:
            return days.drop("shape"), hourly_centres
    raise RuntimeError(f"the clusters do not converge within {_MAX_PASSES} passes")


def _compute_hourly_centres(assigned: DataFrame) -> DataFrame:
    hours = assigned.select(
        "cluster", posexplode("shape").alias("hour", "peak_fraction")
    )
    return hours.groupBy("cluster", "hour").agg(
        count("*").alias("n_days"), stable_mean("peak_fraction").alias("peak_fraction")
    )


def _collect_centres(centres: DataFrame) -> Centres:
    shapes: dict[int, list[float]] = {}
    for row in sorted(centres.collect()):
        shapes.setdefault(row.cluster, []).append(row.peak_fraction)
    return shapes


def _centre_map(centres: Centres) -> Column:
    return map_from_arrays(lit(list(centres)), lit(list(centres.values())))


def _distance_to_centre(centre: Column) -> Column:
    squared_diffs = zip_with("shape", centre, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _nearest_centre(centres: Centres) -> Column:
    def to_candidate(entry: Column) -> Column:
        return struct(
            _distance_to_centre(entry["value"]).alias("distance"),
            entry["key"].alias("cluster"),
        )

    return array_min(transform(map_entries(_centre_map(centres)), to_candidate))
