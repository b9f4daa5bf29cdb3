"""Group any number of highly similar sets into bundles.

Sets that share a MinHash form a family. Large families are split into chunks (the ``portion``
column), and each chunk is split into bundles around leaders. These heuristics affect performance
only, never the result: separated sets are still compared if the index marks them as candidates.

Bundles with the same ``group`` are known to be connected and need not be compared. This avoids
quadratic cost for very large families: the most representative set, the hub, is replicated to every
chunk, and all sets connected to it there form one group.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from gridload.functions.numbers import ceil_div
from gridload.llm.groups import map_sorted_groups
from gridload.llm.jaccard.bundles import Bundle, Links, contains
from gridload.llm.jaccard.sets import Similarity
from gridload.llm.ragged import lengths_to_bounds, sums
from gridload.operators.arrays import repeat_rows
from gridload.operators.joins import attach
from gridload.scratch import checkpoint
from gridload.settings import SHUFFLE_PARTITIONS, IntSetting

# Approximate maximum number of sets that one task compares pairwise.
SETS_PER_CHUNK = IntSetting("spark.gridload.portionSets", 192)

# A set with more shingles than this counts as multiple sets when sizing chunks.
_SHINGLES_PER_SET = 2048
# Below this Jaccard similarity, delta encoding saves nothing over storing the full set.
_MIN_BUNDLE_SIMILARITY = 0.5
_CHUNK_KEY = ("family", "portion")
_HUB_CANDIDATE_SCHEMA = (
    "family long, n_portions long, doc_id long, shingles binary, distance double"
)
_BUNDLE_SCHEMA = """
    group long, number long, is_connected boolean, bundle binary, family long, n_members long,
    left_id array<long>, right_id array<long>, jaccard array<double>
"""


def bundle_sets(sets: DataFrame, similarity: Similarity, all_links: bool) -> DataFrame:
    """Bundle distinct sets from ``build_full_sets``, storing intra-bundle links as three arrays.

    Bundles are keyed by ``group`` and ``number``, and every group has a number 0. With
    ``all_links``, each bundle is its own group; otherwise only the links needed to preserve
    connectivity are returned.
    """
    assigned = attach(
        sets.select("doc_id", "shingles"), _assign_family_chunks(sets), ["doc_id"]
    )
    members = assigned.select(
        *_CHUNK_KEY, "doc_id", "shingles", lit(False).alias("is_hub")
    )
    if not all_links:
        members = members.unionByName(_replicate_hubs(assigned))
    build_bundles = partial(_bundle_chunk, similarity, all_links)
    return checkpoint(_map_chunks(members, build_bundles, _BUNDLE_SCHEMA))


def _map_chunks(df: DataFrame, func: Callable, ddl: str) -> DataFrame:
    # Assign a family's chunks to tasks round-robin. Hashing would give some tasks several.
    n_tasks = SHUFFLE_PARTITIONS.get(df.sparkSession)
    partition_id = pmod(F.hash("family") + col("portion"), lit(n_tasks)).cast("int")
    sorted_df = df.repartitionById(n_tasks, partition_id).sortWithinPartitions(
        *_CHUNK_KEY, "doc_id"
    )
    return map_sorted_groups(sorted_df, _CHUNK_KEY, func, ddl)


def _assign_family_chunks(sets: DataFrame) -> DataFrame:
    """Assign each set to a family (its most frequent signature) and a chunk within that family."""
    signatures = sets.select("doc_id", "size", explode("signatures").alias("family"))
    shared_signatures = signatures.groupBy("family").count().filter(col("count") > 1)
    top_family = F.max(struct("count", "family"))["family"].alias("family")
    weight = greatest(F.max("size"), lit(_SHINGLES_PER_SET)).alias("weight")
    assignments = checkpoint(
        attach(signatures, shared_signatures, ["family"], "left")
        .groupBy("doc_id")
        .agg(top_family, weight)
    )
    chunk_weight = SETS_PER_CHUNK.get(sets.sparkSession) * _SHINGLES_PER_SET
    n_chunks = ceil_div(F.sum("weight"), chunk_weight).alias("n_portions")
    large_families = (
        assignments.groupBy("family").agg(n_chunks).filter(col("n_portions") > 1)
    )
    chunk_id = pmod(xxhash64("doc_id"), "n_portions").alias("portion")
    with_counts = attach(assignments, large_families, ["family"], "left").fillna(
        {"n_portions": 1}
    )
    return with_counts.select("doc_id", "family", chunk_id, "n_portions")


def _replicate_hubs(assigned: DataFrame) -> DataFrame:
    """Select a hub for each multi-chunk family and replicate it to each of the family's chunks."""
    candidates = _map_chunks(
        assigned.filter(col("n_portions") > 1),
        _select_representative,
        _HUB_CANDIDATE_SCHEMA,
    )
    sort_key = struct("distance", "doc_id")
    hubs = candidates.groupBy("family", "n_portions").agg(
        *(min_by(name, sort_key).alias(name) for name in ("doc_id", "shingles"))
    )
    replicated = repeat_rows(hubs, col("n_portions"), "portion")
    return replicated.select(
        *_CHUNK_KEY, "doc_id", "shingles", lit(True).alias("is_hub")
    )


def _select_representative(portion: Iterator[dict]) -> Iterator[dict]:
    """Yield the row with the smallest Jaccard distance to the chunk's most frequent shingles."""
    rows = list(portion)
    sets = [np.frombuffer(row["shingles"], np.int64) for row in rows]
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    distances = 1 - _jaccard_with(shingles[2 * counts > counts.max()], sets)
    yield {**rows[distances.argmin()], "distance": distances.min()}


def _jaccard_with(shingles: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    overlaps = sums(contains(shingles, np.concatenate(sets)), lengths_to_bounds(sizes))
    return overlaps / (sizes + len(shingles) - overlaps)


def _bundle_chunk(
    similarity: Similarity, all_links: bool, portion: Iterator[dict]
) -> Iterator[dict]:
    """Greedily bundle a chunk. The first leader is the hub, then the smallest remaining id."""
    remaining, hub = {}, None
    for row in portion:
        remaining[row["doc_id"]] = np.frombuffer(row["shingles"], np.int64)
        hub = row["doc_id"] if row["is_hub"] else hub
    build_bundle = partial(_build_bundle, remaining)
    while remaining:
        ids = np.array(sorted(remaining, key=lambda member: member != hub))
        leader = int(ids[0])
        others = [remaining[member] for member in ids[1:]]
        is_similar = (
            _jaccard_with(remaining[leader], others) >= _MIN_BUNDLE_SIMILARITY
            if others
            else []
        )
        bundle = build_bundle(ids[[True, *is_similar]])
        links = _find_intra_bundle_links(bundle, similarity, all_links)
        if leader == hub:
            roots = dict(zip(links.right_id, links.left_id))
            is_connected = np.array(
                [roots.get(i, i) == roots.get(hub, hub) for i in bundle.ids]
            )
            bundle = build_bundle(bundle.ids[is_connected])
        for member in bundle.ids:
            del remaining[member]
        yield {
            "group": leader,
            "number": row["portion"] if leader == hub else 0,
            "is_connected": leader == hub,
            "bundle": bundle.to_bytes(),
            "family": row["family"],
            "n_members": len(bundle.ids),
            **links._asdict(),
        }


def _build_bundle(sets: dict[int, np.ndarray], ids: np.ndarray) -> Bundle:
    return Bundle.of(ids, [sets[member] for member in ids])


def _find_intra_bundle_links(
    bundle: Bundle, similarity: Similarity, all_links: bool
) -> Links:
    if len(bundle.ids) == 1:
        return Links(bundle.ids[:0], bundle.ids[:0], np.empty(0))
    links = Links.between(bundle, bundle, similarity)
    return links if all_links else links.spanning()
