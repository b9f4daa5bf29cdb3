"""Exact map-side token counting with a two-tier cache of token counts per pre-token.

The first tier is a broadcast hash table of the most frequent pre-tokens. Misses fall back to a
cache in each Python worker, and then to the tokenizer. Caching affects only performance, never the
counts, and pre-tokens are never shuffled.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridload.llm.frequent import find_frequent_strings
from gridload.llm.ragged import sums
from gridload.llm.rows import hash_sample, select_id_and_text
from gridload.llm.spans import Spans, TextBytes
from gridload.llm.tasks import Columns, PerWorker, map_documents
from gridload.llm.tokenizer import DirectMappedCache, Vocabulary

_TABLE_LENGTH_TYPE = np.uint16
# Longer pre-tokens go to the second tier, which bounds the memory needed to build the first.
_TABLE_PRE_TOKEN_BYTES = 64


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    table: DirectMappedCache | None = None,
    cache_slots: int = 2**22,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row of ``docs``.

    Counts cover the full text, without BOS or EOS tokens; null or empty text has 0 bytes and tokens.
    ``table`` must come from ``build_token_count_table`` with the same vocabulary. If omitted, it is
    built from a sample of ``docs``. Each worker's cache uses 12 bytes per slot.
    """
    table = table or build_token_count_table(docs, vocabulary)
    worker_cache = PerWorker(
        docs.sparkSession, TokenCountCache, vocabulary, table, cache_slots
    )

    def count_batch(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        cache = worker_cache.get()
        batch, spans = cache.tokenizer.pre_tokens(texts)
        n_tokens = sums(cache.lengths(batch, spans, batch.hashes(spans)), spans.bounds)
        return {
            "doc_id": doc_ids,
            "n_bytes": pc.binary_length(texts),
            "n_tokens": n_tokens,
        }

    return map_documents(docs, count_batch, "doc_id long, n_bytes long, n_tokens long")


def build_token_count_table(
    docs: DataFrame,
    vocabulary: Vocabulary,
    n_slots: int = 2**15,
    sample_size: int | None = 1000,
) -> DirectMappedCache:
    """Build the first-tier lookup table of token counts for the most frequent pre-tokens.

    Uses a hash sample of about ``sample_size`` documents, or all documents if None. The table uses
    10 bytes per slot, so it fits in the CPU cache. It is valid for any corpus and speeds up any
    corpus in the same languages.
    """
    sample_df = select_id_and_text(
        docs if sample_size is None else hash_sample(docs, sample_size)
    )
    table = DirectMappedCache(n_slots, _TABLE_LENGTH_TYPE)
    worker_tokenizer = PerWorker(docs.sparkSession, Vocabulary.open, vocabulary)

    def pre_tokenize(texts: pa.Array) -> pa.Array:
        batch, spans = worker_tokenizer.get().pre_tokens(texts)
        pre_tokens = batch.cut_at(spans.starts)
        return pre_tokens.filter(
            pc.binary_length(pre_tokens).to_numpy() <= _TABLE_PRE_TOKEN_BYTES
        )

    frequent = TextBytes(
        find_frequent_strings(sample_df, pre_tokenize, max(n_slots // 2, 1))
    )
    spans = frequent.runs(np.ones(len(frequent.data), bool))
    encoded = vocabulary.open().encode(frequent.strings(spans, slice(None)))
    table.put(
        frequent.hashes(spans), np.fromiter(map(len, encoded), _TABLE_LENGTH_TYPE)
    )
    return table


class TokenCountCache:
    """A per-worker, two-tier token count cache that falls back to the tokenizer."""

    def __init__(
        self, vocabulary: Vocabulary, table: DirectMappedCache, cache_slots: int
    ):
        self.tokenizer = vocabulary.open()
        self._table = table
        self._cache = DirectMappedCache(cache_slots, np.int32)

    def lengths(self, batch: TextBytes, spans: Spans, keys: np.ndarray) -> np.ndarray:
        """Return the token count of each pre-token, given their hashes as ``keys``."""
        lengths, table_misses = self._table.find(keys)
        lengths = lengths.astype(np.int32)
        lengths[table_misses], cache_misses = self._cache.find(keys[table_misses])
        misses = table_misses[cache_misses]
        new_keys, first, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        encoded = self.tokenizer.encode(batch.strings(spans, misses[first]))
        new_lengths = np.fromiter(map(len, encoded), np.int32, len(encoded))
        self._cache.put(new_keys, new_lengths)
        lengths[misses] = new_lengths[inverse]
        return lengths
