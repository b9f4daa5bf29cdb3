"""Document shingling, and a prefix filter that prunes most documents before the join."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, shiftleft, shiftright

from gridload.llm.ragged import lengths_to_bounds, concat_ranges, sums, to_list_array
from gridload.llm.spans import TextBytes, mix64, roll
from gridload.llm.tasks import Columns, map_documents

# A shingle is a positive int64: max(63 - byte length, 0) in the high bits, followed by its hash.
_HASH_BITS = 57
_MAX_SHINGLE_LENGTH = 63
_N_SIGNATURES = 8


@dataclass(frozen=True)
class Similarity:
    """Match criterion: a Jaccard index of at least ``percent`` over ``words``-word shingles.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with too few words
    yields a single shingle. A text with no words yields the empty set, which never matches.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must be from 1 to 100"
            )

    def least_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of a matching set, which is also the minimum overlap."""
        return -(-size * self.percent // 100)

    def slack(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum number of a set's shingles that a matching set can be missing."""
        return size - self.least_partner(size)

    def least_overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required for sets of the given sizes to match."""
        return -(-(size + other_size) * self.percent // (100 + self.percent))


def compute_shingle_sets(
    texts: pa.Array, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles in one flat array, with the offsets between texts.

    Each set is sorted ascending, which puts its longest (and likely rarest) shingles first.
    """
    batch = TextBytes(pc.ascii_lower(texts))
    words = batch.words()
    counts = np.maximum(words.counts - n_words + 1, np.minimum(words.counts, 1))
    starts = concat_ranges(words.bounds[:-1], counts)
    widths = np.repeat(np.minimum(words.counts, n_words), counts)
    word_hashes = np.pad(batch.hashes(words), (0, n_words))
    ngram_hashes = word_hashes[starts]
    for offset in range(1, n_words):
        ngram_hashes = np.where(
            offset < widths,
            roll(ngram_hashes, word_hashes[starts + offset]),
            ngram_hashes,
        )
    byte_offsets = lengths_to_bounds(words.ends - words.starts)
    length_rank = np.maximum(
        _MAX_SHINGLE_LENGTH - (byte_offsets[starts + widths] - byte_offsets[starts]), 0
    )
    shingles = length_rank << _HASH_BITS | (
        mix64(ngram_hashes) >> (64 - _HASH_BITS)
    ).view(np.int64)
    bounds = lengths_to_bounds(counts)
    for doc_shingles in np.split(shingles, bounds[1:-1]):
        doc_shingles.sort()
    is_first = np.diff(shingles, prepend=-1) != 0
    is_first[bounds[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_bounds(sums(is_first, bounds))


def find_singletons(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``doc_id`` and ``size`` of documents guaranteed to match no other document.

    If two sets match, their k-th common shingle is among the first ``slack + k`` of each. Each
    document therefore emits only a prefix of that length, with k about half its slack, and is a
    singleton if too few of those shingles appear in other documents' prefixes.
    """
    prefixes = map_documents(
        docs,
        partial(_prefix_shingles, similarity),
        "doc_id long, size int, most_unshared int, shingles array<long>",
    )
    # Pack both sizes into one long, since this is the largest shuffle of the join.
    packed_sizes = shiftleft(col("size").cast("long"), 32) + col("most_unshared")
    postings = prefixes.select(
        "doc_id", packed_sizes.alias("sizes"), explode("shingles").alias("shingle")
    )
    max_unshared = col("sizes").bitwiseAND(2**32 - 1)
    singletons = count_unshared(postings).filter(col("n_unshared") > max_unshared)
    return singletons.select("doc_id", shiftright("sizes", 32).alias("size"))


def count_unshared(postings: DataFrame) -> DataFrame:
    """Count the shingles unique to each owner as ``n_unshared``, omitting owners with none.

    An owner is identified by all columns except ``shingle``. There is no join back and both counts
    use map-side partial aggregation, so frequent shingles cannot cause skew.
    """
    owner_cols = [name for name in postings.columns if name != "shingle"]
    return (
        postings.groupBy("shingle")
        .agg(count("*").alias("n"), *(F.max(name).alias(name) for name in owner_cols))
        .filter(col("n") == 1)
        .groupBy(owner_cols)
        .agg(count("*").alias("n_unshared"))
    )


def build_full_sets(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``doc_id``, ``size``, ``shingles``, a 128-bit ``digest`` and MinHash ``signatures``."""
    return map_documents(
        docs,
        partial(_describe_sets, similarity),
        "doc_id long, size long, digest binary, signatures array<long>, shingles binary",
    )


def _prefix_shingles(similarity: Similarity, ids: pa.Array, texts: pa.Array) -> Columns:
    def prefix_extension(size: np.ndarray) -> np.ndarray:
        return 1 + similarity.slack(size) // 2

    shingles, bounds = compute_shingle_sets(texts, similarity.words)
    sizes = np.diff(bounds)
    prefix_lengths = np.minimum(
        similarity.slack(sizes) + prefix_extension(sizes), sizes
    )
    return {
        "doc_id": ids,
        "size": sizes,
        "most_unshared": prefix_lengths
        - prefix_extension(similarity.least_partner(sizes)),
        "shingles": to_list_array(
            shingles[concat_ranges(bounds[:-1], prefix_lengths)],
            lengths_to_bounds(prefix_lengths),
        ),
    }


def _describe_sets(similarity: Similarity, ids: pa.Array, texts: pa.Array) -> Columns:
    shingles, bounds = compute_shingle_sets(texts, similarity.words)
    sizes = np.diff(bounds)
    payloads = [
        doc_shingles.tobytes() for doc_shingles in np.split(shingles, bounds[1:-1])
    ]
    signatures = np.zeros((len(sizes), _N_SIGNATURES), np.uint64)
    permuted = shingles.view(np.uint64)
    for column in signatures.T:
        permuted = mix64(permuted)
        column[sizes > 0] = np.minimum.reduceat(permuted, bounds[:-1][sizes > 0])
    signature_bounds = np.arange(len(bounds)) * _N_SIGNATURES
    return {
        "doc_id": ids,
        "size": sizes,
        "digest": [xxhash.xxh3_128_digest(payload) for payload in payloads],
        "signatures": to_list_array(
            signatures.view(np.int64).ravel(), signature_bounds
        ),
        "shingles": payloads,
    }
