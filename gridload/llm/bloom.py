"""A blocked Bloom filter, built in Spark and queried in NumPy. Each key maps to one 64-bit word."""

from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    lit,
    shiftright,
    shiftrightunsigned,
)

# A key's high bits select its word. The 6-bit field at each offset selects one bit in that word.
_BIT_FIELDS = (0, 6, 12, 18)
# Gives a false positive rate of about 1 in 100,000.
_WORDS_PER_KEY = 4


class BloomFilter(NamedTuple):
    """A set of 64-bit hashes that allows false positives but no false negatives."""

    words: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame, max_bytes: int) -> "BloomFilter":
        """Build a filter from a hash column, collecting only its words (up to ``max_bytes``)."""
        key = hashes[0]
        target_index_bits = (hashes.count() * _WORDS_PER_KEY).bit_length()
        index_bits = max(min(target_index_bits, (max_bytes // 8).bit_length() - 1), 1)
        positions = (
            shiftright(key, offset).bitwiseAND(63).cast("int") for offset in _BIT_FIELDS
        )
        bits = (
            call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions
        )
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        by_word = hashes.groupBy(shiftrightunsigned(key, 64 - index_bits).alias("word"))
        nonzero_words = by_word.agg(bit_or(mask).alias("bits")).toArrow()
        words = np.zeros(2**index_bits, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the signed hashes that may be in the set."""
        words = self.words[
            hashes.view(np.uint64) >> (65 - len(self.words).bit_length())
        ]
        indices = np.flatnonzero(words)
        for offset in _BIT_FIELDS:
            indices = indices[
                (words[indices] >> (hashes[indices] >> offset & 63) & 1).astype(bool)
            ]
        return indices
