"""Index-level skipping: posting lists split into blocks by set size, each sorted by position.

Shingles are ordered by group frequency, rarest first. A set is indexed under its first
``slack + 1`` shingles, a prefix that must overlap that of any matching set. The position of the
first shingle that two sets share gives an upper bound on their overlap. A block scan can therefore
stop at the first entry positioned too late to reach the minimum overlap, skipping all later ones.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from gridload.functions.numbers import ceil_div
from gridload.llm.jaccard.bundles import Bundle, contains
from gridload.llm.jaccard.families import SETS_PER_CHUNK
from gridload.llm.jaccard.sets import Similarity, count_unshared
from gridload.llm.ragged import parent_indices, concat_ranges
from gridload.llm.tasks import Columns, bounded_slices, map_batches
from gridload.operators.joins import attach, salted_join
from gridload.scratch import checkpoint

_BUNDLE_KEY = ["group", "number"]
_BUNDLES_PER_BATCH = 64
_PAIRS_PER_BATCH = 2**20
# Index entries are much smaller than sets, so a task can hold this many in place of each set.
_ENTRIES_PER_SET = 2
_POSTING_SCHEMA = "group long, number long, most_unshared int, shingle long"
_INDEXED_BUNDLE_SCHEMA = """
    group long, number long, is_connected boolean, bundle binary,
    shingle array<long>, size array<long>, position array<long>
"""


def index_bundles(bundles: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the bundles that may match another group, with their index entries as three arrays.

    Shingles unique to one group sort first and need no posting list. Most bundles have so many of
    them that they produce no entries, and are pruned before the shingle order is computed.
    """

    def build_postings(df: DataFrame) -> DataFrame:
        return map_batches(df, partial(_emit_postings, similarity), _POSTING_SCHEMA)

    keyed = bundles.select(*_BUNDLE_KEY, "is_connected", "bundle")
    pruned = count_unshared(build_postings(keyed)).filter(
        col("n_unshared") > col("most_unshared")
    )
    candidates = checkpoint(
        attach(keyed, pruned.select(_BUNDLE_KEY), _BUNDLE_KEY, "left_anti")
    )
    postings = build_postings(candidates)
    # Approximate group frequency by counting first bundles: any order yields the same matches.
    frequency = count_if(col("number") == 0).alias("frequency")
    shared = (
        postings.groupBy("shingle")
        .agg(frequency, (F.min("group") < F.max("group")).alias("is_shared"))
        .filter("is_shared")
        .drop("is_shared")
    )
    sorted_shingles = sort_array(collect_list(struct("frequency", "shingle")))[
        "shingle"
    ]
    orderings = (
        salted_join(postings, shared, ["shingle"])
        .groupBy(_BUNDLE_KEY)
        .agg(sorted_shingles)
    )
    with_order = candidates.join(orderings.toDF(*_BUNDLE_KEY, "order"), _BUNDLE_KEY)
    return checkpoint(
        map_batches(
            with_order, partial(_with_index_entries, similarity), _INDEXED_BUNDLE_SCHEMA
        )
    )


def find_candidate_group_pairs(
    indexed_bundles: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return distinct group pairs (``low``, ``high``) that pass the size and position filters."""
    entries = checkpoint(
        indexed_bundles.select(
            "group", inline(arrays_zip("shingle", "size", "position"))
        )
        .groupBy("shingle", "group", "size")
        .agg(F.min("position").alias("position"))
    )
    tiles = build_tiles(entries, ["shingle"], "group", "size", "position")
    return map_batches(
        tiles, partial(_search_tiles, similarity), "low long, high long"
    ).distinct()


def build_tiles(
    entries: DataFrame, key_cols: Sequence[str], owner_col: str, *value_cols: str
) -> DataFrame:
    """Group ``entries`` into bounded tiles covering all same-key pairs with different owners.

    Long posting lists are hash-partitioned into segments. A tile holds one segment or a pair.
    """
    segment_size = _ENTRIES_PER_SET * SETS_PER_CHUNK.get(entries.sparkSession)
    key_stats = entries.groupBy(*key_cols).agg(
        ceil_div(count("*"), segment_size).alias("n_segments"),
        (F.min(owner_col) < F.max(owner_col)).alias("is_shared"),
    )
    segment = col("segment")
    partner = col("partner")
    entry = struct(owner_col, *value_cols, (segment - partner).alias("side"))
    return (
        attach(entries, key_stats.filter("is_shared"), key_cols)
        .withColumn("segment", pmod(xxhash64(owner_col, *value_cols), "n_segments"))
        .withColumn("partner", explode(sequence(lit(0), col("n_segments") - 1)))
        .groupBy(*key_cols, least(segment, partner), greatest(segment, partner))
        .agg(collect_list(entry).alias("entries"))
        .select("entries")
    )


def find_candidate_entry_pairs(
    list_ids: np.ndarray,
    sizes: np.ndarray,
    positions: np.ndarray,
    similarity: Similarity,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct entry pairs in each posting list that pass the size and position filters.

    Entries must be sorted by list id, size and position. Each probes the blocks up to its own.
    """
    block_keys, block_starts, blocks = np.unique(
        list_ids << 32 | sizes, return_index=True, return_inverse=True
    )
    first_blocks = np.searchsorted(
        block_keys, list_ids << 32 | similarity.least_partner(sizes)
    )
    n_blocks = blocks - first_blocks + 1
    probes, probed_blocks = parent_indices(n_blocks), concat_ranges(
        first_blocks, n_blocks
    )
    block_sizes = sizes[block_starts[probed_blocks]]
    min_overlap = similarity.least_overlap(sizes[probes], block_sizes)
    can_match = (min_overlap <= sizes[probes] - positions[probes]) & (
        min_overlap <= block_sizes
    )
    probes, probed_blocks, max_positions = (
        a[can_match] for a in (probes, probed_blocks, block_sizes - min_overlap)
    )
    stops = np.searchsorted(
        blocks << 32 | positions, probed_blocks << 32 | max_positions, "right"
    )
    n_scanned = np.minimum(stops, probes) - block_starts[probed_blocks]
    return np.repeat(probes, n_scanned), concat_ranges(
        block_starts[probed_blocks], n_scanned
    )


def _emit_postings(similarity: Similarity, batch: pa.RecordBatch) -> Iterator[Columns]:
    """Emit each bundle's distinct shingles, with the maximum unshared count that allows a match."""
    for start in range(0, len(batch), _BUNDLES_PER_BATCH):
        rows = batch.slice(start, _BUNDLES_PER_BATCH)
        bundles = [Bundle.from_bytes(payload) for payload in rows["bundle"].to_pylist()]
        unions = [
            np.union1d(b.leader, b.changes) if len(b.changes) else b.leader
            for b in bundles
        ]
        min_sizes = np.array(
            [b.sizes().min() if len(b.changes) else len(b.leader) for b in bundles]
        )
        union_sizes = np.array([len(shingles) for shingles in unions])
        row_indices, max_unshared = parent_indices(
            union_sizes
        ), union_sizes - similarity.least_partner(min_sizes)
        keys = {name: rows[name].take(row_indices) for name in _BUNDLE_KEY}
        yield {
            **keys,
            "most_unshared": max_unshared[row_indices],
            "shingle": np.concatenate(unions),
        }


def _with_index_entries(
    similarity: Similarity, batch: pa.RecordBatch
) -> Iterator[Columns]:
    for row_index, (payload, order) in enumerate(zip(batch["bundle"], batch["order"])):
        bundle = Bundle.from_bytes(payload.as_py())
        entries = list(_member_entries(bundle, order.values.to_numpy(), similarity))
        if entries:
            shingles, sizes, positions = np.unique(
                np.concatenate(entries), axis=0
            ).T.copy()
            row = {name: batch[name].slice(row_index, 1) for name in batch.schema.names}
            yield {
                **row,
                "shingle": [shingles],
                "size": [sizes],
                "position": [positions],
            }


def _member_entries(
    bundle: Bundle, ordered_shared: np.ndarray, similarity: Similarity
) -> Iterator[np.ndarray]:
    """Yield (shingle, size, position) rows for each member with enough shared shingles to match."""
    sizes = bundle.sizes()
    slack = similarity.slack(sizes)
    n_unshared = sizes - bundle.overlaps_with(np.sort(ordered_shared))
    for member in np.flatnonzero(n_unshared <= slack):
        positions = np.arange(n_unshared[member], slack[member] + 1)
        prefix = ordered_shared[contains(bundle.member(member), ordered_shared)][
            : len(positions)
        ]
        yield np.column_stack([prefix, np.full(len(prefix), sizes[member]), positions])


def _search_tiles(similarity: Similarity, batch: pa.RecordBatch) -> Iterator[Columns]:
    lengths = batch["entries"].value_lengths().to_numpy().astype(np.int64)
    for chunk in bounded_slices(lengths**2, _PAIRS_PER_BATCH):
        fields = batch["entries"][chunk].flatten().flatten()
        groups, sizes, positions, sides = (field.to_numpy() for field in fields)
        tile_ids = parent_indices(lengths[chunk])
        order = np.lexsort((positions, sizes, tile_ids))
        pairs = find_candidate_entry_pairs(
            tile_ids, sizes[order], positions[order], similarity
        )
        left, right = order[pairs[0]], order[pairs[1]]
        # Sides are 0 in a single-segment tile and have opposite signs in a two-segment tile.
        is_candidate = (groups[left] != groups[right]) & (sides[left] == -sides[right])
        low, high = np.sort(
            [groups[left[is_candidate]], groups[right[is_candidate]]], axis=0
        )
        yield {"low": low, "high": high}
