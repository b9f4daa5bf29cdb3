"""Packing documents into training sequences, shortest pack first (Krell et al., 2021).

Planning uses only the length histogram, whose size is bounded by the sequence capacity regardless
of corpus size. The plan is a list of patterns, each a combination of lengths and the number of
sequences using it. Chunks are then assigned to sequences by their rank among chunks of equal length.
"""

import heapq
import itertools
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    element_at,
    lit,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
)

from gridload.functions.numbers import int_div
from gridload.llm.ragged import lengths_to_bounds, parent_indices, concat_ranges
from gridload.llm.rows import group_sizes, rank_in_groups, unwrap_rows, wrap_rows
from gridload.llm.tasks import Columns, PerWorker, arrow_schema, map_documents
from gridload.llm.tokenizer import CachedEncoder, Vocabulary
from gridload.operators.arrays import count_leading
from gridload.scratch import checkpoint

# Encoding of token ids in binary columns.
TOKEN_ID_DTYPE = np.dtype("<u4")

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PLACEMENT_SCHEMA = "length long, runs array<struct<rank: long, sequence: long, offset: int, copies: int>>"


class PackingPattern(NamedTuple):
    """``count`` sequences that each hold the same ``(length, copies)`` entries, longest first."""

    entries: tuple[tuple[int, int], ...]
    count: int


def tokenize_into_chunks(
    docs: DataFrame, vocabulary: Vocabulary, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split only if it exceeds ``max_length``.

    Each chunk has ``doc_id``, ``start`` (its token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` encoded as ``TOKEN_ID_DTYPE``. A null or empty text yields one chunk
    containing only ``eos_id``. Duplicate rows yield duplicate chunks.
    """
    encoder = PerWorker(docs.sparkSession, CachedEncoder, vocabulary)

    def tokenize_batch(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        ids, bounds = encoder.get().encode(texts)
        ids = np.insert(ids, bounds[1:], eos_id).astype(TOKEN_ID_DTYPE)
        doc_lengths = np.diff(bounds) + 1
        n_chunks = -(-doc_lengths // max_length)
        doc_indices = parent_indices(n_chunks)
        starts = concat_ranges(0, n_chunks) * max_length
        lengths = np.minimum(doc_lengths[doc_indices] - starts, max_length)
        buffers = [
            None,
            pa.py_buffer(lengths_to_bounds(lengths) * TOKEN_ID_DTYPE.itemsize),
            pa.py_buffer(ids),
        ]
        return {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers),
        }

    return map_documents(docs, tokenize_batch, _CHUNK_SCHEMA)


def pack_chunks(
    chunks: DataFrame, capacity: int, key_columns: Sequence[str] = ("doc_id", "start")
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both contiguous from 0, to rows that have a ``length``.

    Ties between equal lengths are broken by a hash of ``key_columns``, so the result is independent
    of partitioning. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    wrapped = checkpoint(
        wrap_rows(chunks, length=col("length"), identity=struct(*key_columns))
    )
    histogram = group_sizes(wrapped, "length")
    runs = _runs_by_length(plan_patterns(histogram, capacity))
    placements = pa.table(
        [list(runs), list(runs.values())], schema=arrow_schema(_PLACEMENT_SCHEMA)
    )
    # Each length adds at most three patterns, each with under sqrt(2 * capacity) distinct lengths.
    ranked = rank_in_groups(wrapped, "length", histogram, ["identity"]).join(
        broadcast(chunks.sparkSession.createDataFrame(placements)), "length"
    )
    max_runs = max(map(len, runs.values()), default=0)
    with_run_index = count_leading(
        ranked, "runs", lambda run: run["rank"] <= col("rank"), max_runs, "n"
    )
    run = element_at("runs", col("n"))
    rank_in_run = col("rank") - run["rank"]
    return unwrap_rows(
        with_run_index,
        sequence_id=run["sequence"] + int_div(rank_in_run, run["copies"]),
        offset=run["offset"] + rank_in_run % run["copies"] * col("length"),
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Assign lengths in descending order to the shortest existing packs, one pattern at a time.

    New packs are opened only when no existing pack has room. They take as many chunks of the current
    length as fit, so that a dominant length does not produce nearly empty packs.
    """
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    pattern_heap: list[tuple[int, int, PackingPattern]] = []
    insertion_order = itertools.count()

    def push_pattern(
        pack_length: int, entries: tuple[tuple[int, int], ...], count: int
    ) -> None:
        if pack_length and count:
            heapq.heappush(
                pattern_heap,
                (pack_length, next(insertion_order), PackingPattern(entries, count)),
            )

    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining and pattern_heap and pattern_heap[0][0] + length <= capacity:
            pack_length, _, (entries, count) = heapq.heappop(pattern_heap)
            n_assigned = min(n_remaining, count)
            push_pattern(pack_length, entries, count - n_assigned)
            push_pattern(pack_length + length, _add_length(entries, length), n_assigned)
            n_remaining -= n_assigned
        copies = capacity // length
        n_full, remainder = divmod(n_remaining, copies)
        push_pattern(copies * length, ((length, copies),), n_full)
        push_pattern(remainder * length, ((length, remainder),), 1)
    return [pattern for _, _, pattern in sorted(pattern_heap, reverse=True)]


def _add_length(entries: tuple[tuple[int, int], ...], length: int) -> tuple:
    last_length, copies = entries[-1]
    if last_length == length:
        return (*entries[:-1], (length, copies + 1))
    return (*entries, (length, 1))


def _runs_by_length(
    patterns: Sequence[PackingPattern],
) -> dict[int, list[tuple[int, int, int, int]]]:
    """Map each length to its runs: (first rank, first sequence, offset, copies per sequence)."""
    runs = defaultdict(list)
    next_rank = defaultdict(int)
    sequence_id = 0
    for entries, count in patterns:
        offset = 0
        for length, copies in entries:
            runs[length].append((next_rank[length], sequence_id, offset, copies))
            next_rank[length] += copies * count
            offset += copies * length
        sequence_id += count
    return runs


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Concatenate packed ``tokenize_into_chunks`` output into one row per training sequence.

    Each row has ``sequence_id``, ``n_tokens``, ``ids``, and the ``doc_ids`` and ``offsets`` of its
    chunks, which mark attention boundaries. ``ids`` is padded to ``capacity`` unless the token
    count is a power of two, in which case the sequence can be batched without padding.
    """
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    n_tokens = col("n_tokens")
    n_padding = (
        when(bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens).cast("int")
    )
    padding = unhex(
        repeat(lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()), n_padding)
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), chunks)
        .select(
            "sequence_id",
            n_tokens,
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            concat(token_ids, padding).alias("ids"),
        )
    )
