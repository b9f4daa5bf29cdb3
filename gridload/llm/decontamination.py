"""Detect documents contaminated with exact or near-duplicate copies of benchmark items.

Uses weighted prefix filtering. An item's prefix (the ``telling`` column) is its highest-weight
shingles, taken until the remaining weight falls below the threshold, so every leak must contain a
prefix shingle. The corpus is scanned once against size-bounded Bloom filters, and the few
candidates are joined to their items and scored exactly. There are no false negatives, regardless
of edit positions or benchmark size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
)

from gridload.llm.bloom import BloomFilter
from gridload.llm.ragged import concat_ranges
from gridload.llm.rows import exclude_documents
from gridload.llm.spans import Spans, TextBytes, roll
from gridload.llm.tasks import Columns, PerWorker, map_batches, map_documents
from gridload.operators.joins import attach, salted_join
from gridload.scratch import checkpoint

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_OTHER_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"
# Weights are fixed-point integers so that cumulative sums do not accumulate rounding errors.
_WEIGHT_SCALE = 2**60
# Each document's candidate items are split into this many buckets, since it may match every item.
_N_BUCKETS = 256
# A shingle hash, the index of its first word, and its start and end offsets in code points.
_HIT_DTYPE = np.dtype([(name, "<i8") for name in ("shingle", "place", "start", "end")])
_HASHED_ITEM_SCHEMA = "item_id long, n_words long, shingles array<long>"
_ITEM_SCHEMA = """item long, item_id long, n_words long, shingles array<long>, units array<long>,
    telling array<long>, fewest_hits long"""
_CANDIDATE_SCHEMA = "doc_id long, telling array<long>, n_hits long, hits binary"
_LEAK_SCHEMA = "doc_id long, item_id long, similarity double, start long, end long"


@dataclass(frozen=True)
class LeakRules:
    """Matching thresholds and memory limits for leak detection.

    A document leaks an item if it contains at least ``similarity`` of the item's total shingle
    weight. Shingles are ``shingle_words`` words long and may be any distance apart. If ``reach`` is
    set, they must fall within a window of ``reach`` times the item's word count. ``filter_bytes``
    caps each of the two Bloom filters; undersized filters produce more candidates to score but do
    not change the result.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    reach: float | None = None
    filter_bytes: int = 16 * 2**20

    def __post_init__(self) -> None:
        if (
            min(
                self.shingle_words,
                self.filter_bytes,
                1 if self.reach is None else self.reach,
            )
            < 1
        ):
            raise ValueError("sizes and the reach must be at least 1")
        if not 0 < self.similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")


def find_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per row of ``docs`` and benchmark item (``item_id``, ``text``) it leaks.

    ``start`` and ``end`` are the code point offsets of the first passage that reaches the reported
    ``similarity``. Words are case-insensitive runs of letters and digits. A shingle shared by n
    items has weight 1 / n, so boilerplate instructions do not trigger matches.

    An item shorter than a shingle must match in full. Null or wordless items and documents never
    match, and duplicate items count once. Document text is read once and is not shuffled.
    """
    prepared = checkpoint(_prepare_items(items, rules))
    candidates = _find_candidates(docs, prepared, rules)
    candidates = checkpoint(candidates.withColumn("row", monotonically_increasing_id()))
    doc_hits = candidates.select("row", "n_hits", explode("telling").alias("shingle"))
    prefixes = prepared.select(
        "item", "fewest_hits", explode("telling").alias("shingle")
    )
    pairs = salted_join(doc_hits, prefixes, ["shingle"]).filter(
        col("n_hits") >= col("fewest_hits")
    )
    item_struct = struct("item_id", "n_words", "shingles", "units").alias("whole")
    buckets = (
        attach(
            pairs.select("row", "item").distinct(),
            prepared.select("item", item_struct),
            ["item"],
        )
        .groupBy("row", pmod(F.hash("item"), lit(_N_BUCKETS)))
        .agg(collect_list("whole").alias("items"))
    )
    to_score = candidates.join(buckets, "row").select("doc_id", "hits", "items")
    return map_batches(to_score, partial(_score_candidates, rules), _LEAK_SCHEMA)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks`` and return the remaining rows unchanged."""
    return exclude_documents(docs, find_leaks(docs, items, rules))


def _tokenize_words(texts: pa.Array) -> tuple[TextBytes, Spans, np.ndarray]:
    """Return normalised texts, word spans and word hashes. Code point counts are preserved."""
    batch = TextBytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_PUNCTUATION, " ")
    )
    words = batch.runs(_IS_WORD_BYTE.take(batch.data))
    return batch, words, batch.hashes(words)


def _hash_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    count = max(len(hashes) - width + 1, 0)
    return reduce(
        roll, (hashes[i : i + count] for i in range(1, width)), hashes[:count]
    )


def _units_to_fraction(units: np.ndarray) -> np.ndarray:
    return (units / _WEIGHT_SCALE).round(12)


def _prepare_items(items: DataFrame, rules: LeakRules) -> DataFrame:
    """Give each item a surrogate key and sorted distinct shingles weighted by inverse frequency."""

    def hash_items(ids: pa.Array, texts: pa.Array) -> Columns:
        _, words, word_hashes = _tokenize_words(texts)
        per_item = np.split(word_hashes, words.bounds[1:-1])
        shingles = (
            _hash_shingles(hashes, min(rules.shingle_words, len(hashes)))
            for hashes in per_item
        )
        distinct_shingles = [np.unique(hashes.view(np.int64)) for hashes in shingles]
        return {"item_id": ids, "n_words": words.counts, "shingles": distinct_shingles}

    distinct_items = items.select(col("item_id").alias("doc_id"), "text").distinct()
    hashed = map_documents(distinct_items, hash_items, _HASHED_ITEM_SCHEMA)
    hashed = checkpoint(hashed.withColumn("item", monotonically_increasing_id()))
    exploded = hashed.select(
        "item", "item_id", "n_words", explode("shingles").alias("shingle")
    )
    weights = exploded.groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
    entries = sort_array(collect_list(struct("shingle", "weight")))
    weighted = (
        attach(exploded, weights, ["shingle"])
        .groupBy("item", "item_id", "n_words")
        .agg(entries["shingle"].alias("shingles"), entries["weight"].alias("weights"))
    )
    return map_batches(
        weighted, partial(_with_prefix_shingles, rules.similarity), _ITEM_SCHEMA
    )


def _with_prefix_shingles(
    similarity: float, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Add each item's prefix shingles and the minimum number of hits required for a leak."""
    items = batch.to_pylist()
    for item in items:
        shingles = np.array(item["shingles"])
        weights = np.array(item["weights"])
        units = (weights / weights.sum() * _WEIGHT_SCALE).astype(np.int64)
        order = np.argsort(units, kind="stable")
        item.update(
            units=units,
            telling=shingles[
                order[_units_to_fraction(units[order].cumsum()) >= similarity]
            ],
            fewest_hits=1
            + np.sum(_units_to_fraction(units[order[::-1]].cumsum()) < similarity),
        )
    yield {name: [item[name] for item in items] for name in items[0]}


def _find_candidates(docs: DataFrame, items: DataFrame, rules: LeakRules) -> DataFrame:
    """Return documents that pass the prefix Bloom filter, with their possible hits on any item."""
    widths = (
        items.select(least("n_words", lit(rules.shingle_words))).distinct().collect()
    )
    shingle_dfs = (items.select(explode(name)) for name in ("shingles", "telling"))
    filters = (BloomFilter.of(shingles, rules.filter_bytes) for shingles in shingle_dfs)
    screen = PerWorker(
        docs.sparkSession, partial, _screen_texts, [n for (n,) in widths], *filters
    )
    return map_documents(
        docs, lambda ids, texts: screen.get()(ids, texts), _CANDIDATE_SCHEMA
    )


def _screen_texts(
    widths: Sequence[int],
    known: BloomFilter,
    telling: BloomFilter,
    ids: pa.Array,
    texts: pa.Array,
) -> Columns:
    batch, words, hashes = _tokenize_words(texts)
    hit_arrays = [np.empty((4, 0), np.int64)]
    for width in widths:
        shingles = _hash_shingles(hashes, width).view(np.int64)
        positions = known.find(shingles)
        doc_indices = np.searchsorted(words.bounds, positions, "right") - 1
        in_bounds = positions + width <= words.bounds[doc_indices + 1]
        hit_arrays.append(
            np.stack(
                [doc_indices, shingles[positions], positions, positions + width - 1]
            )[:, in_bounds]
        )
    hits = np.concatenate(hit_arrays, axis=1)
    doc_indices, shingles, first_words, last_words = hits[:, np.lexsort(hits[1::-1])]
    doc_starts = batch.chars_before(batch.offsets[doc_indices])
    char_offsets = (
        batch.chars_before(pos) - doc_starts
        for pos in (words.starts[first_words], words.ends[last_words])
    )
    hit_records = np.column_stack([shingles, first_words, *char_offsets])
    is_prefix = np.zeros(len(shingles), bool)
    is_prefix[telling.find(shingles)] = True
    candidates = np.unique(doc_indices[is_prefix])
    doc_slices = list(
        map(slice, *np.searchsorted(doc_indices, [candidates, candidates + 1]))
    )
    return {
        "doc_id": ids.take(candidates),
        "telling": [np.unique(shingles[rows][is_prefix[rows]]) for rows in doc_slices],
        "n_hits": [rows.stop - rows.start for rows in doc_slices],
        "hits": [hit_records[rows].tobytes() for rows in doc_slices],
    }


def _score_candidates(rules: LeakRules, cases: pa.RecordBatch) -> Iterator[Columns]:
    leaks = [
        (row["doc_id"], item["item_id"], *passage)
        for row in cases.to_pylist()
        for item in row["items"]
        if (
            passage := _find_best_passage(
                np.frombuffer(row["hits"], _HIT_DTYPE), item, rules
            )
        )
    ]
    if leaks:
        yield dict(
            zip(("doc_id", "item_id", "similarity", "start", "end"), zip(*leaks))
        )


def _find_best_passage(hits: np.ndarray, item: dict, rules: LeakRules) -> tuple | None:
    """Return a leak's (similarity, start, end), or None. ``hits`` must be sorted by shingle."""
    shingles = np.array(item["shingles"])
    units = np.array(item["units"])
    hits = hits[_find_sorted_indices(shingles, hits["shingle"])]
    hits = hits[np.argsort(hits["place"])]
    shingle_indices = np.searchsorted(shingles, hits["shingle"])
    # Each hit starts a window. A hit counts in windows where it is its shingle's first occurrence.
    min_starts = _previous_occurrence_indices(shingle_indices) + 1
    if rules.reach:
        max_distance = int(item["n_words"] * rules.reach) - min(
            rules.shingle_words, item["n_words"]
        )
        min_starts = np.maximum(
            min_starts, np.searchsorted(hits["place"], hits["place"] - max_distance)
        )
    deltas = np.append(0, -units[shingle_indices])
    np.add.at(deltas, min_starts, units[shingle_indices])
    scores = _units_to_fraction(np.cumsum(deltas))
    best = scores.argmax()
    if scores[best] < rules.similarity:
        return None
    # Trim duplicate shingle hits from both ends of the passage.
    last = best + np.flatnonzero(min_starts[best:] <= best)[-1]
    first = (
        last
        - np.unique(shingle_indices[best : last + 1][::-1], return_index=True)[1].max()
    )
    return scores[best], hits["start"][first], hits["end"][last]


def _find_sorted_indices(targets: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return the indices of all occurrences of ``targets`` in ``sorted_values``."""
    starts = np.searchsorted(sorted_values, targets)
    return concat_ranges(
        starts, np.searchsorted(sorted_values, targets, "right") - starts
    )


def _previous_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1 if there is none."""
    order = np.argsort(values, kind="stable")
    previous = np.full(len(values), -1)
    duplicates = np.flatnonzero(np.diff(values[order]) == 0)
    previous[order[duplicates + 1]] = order[duplicates]
    return previous
