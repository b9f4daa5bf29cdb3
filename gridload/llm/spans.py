"""Vectorised splitting and hashing of words and lines over the UTF-8 bytes of a batch of texts.

Hashes are 64-bit and stable across processes. They are compared in place of the original bytes,
with a collision probability of about 1 in 10**19 per pair of distinct spans.
"""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
# Spans up to this length are hashed in bulk, eight bytes at a time; longer ones individually.
_SHORT_SPAN = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def roll(grams: np.ndarray, next_words: np.ndarray) -> np.ndarray:
    """Extend the polynomial rolling hash of each n-gram by one word."""
    return grams * _HASH_MULTIPLIER + next_words


class Spans(NamedTuple):
    """Sorted byte ranges. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)


class TextBytes:
    """Texts concatenated in ``data``; text ``i`` starts at ``offsets[i]``. Nulls count as empty."""

    def __init__(self, texts: pa.Array):
        binary = texts.fill_null("").cast(pa.large_binary())
        _, offsets, content = binary.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
        self.offsets = offsets - offsets[0]
        self._padded = content[offsets[0] : offsets[-1]].to_pybytes() + bytes(8)
        self.data = np.frombuffer(self._padded, np.uint8)[:-8]

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes where ``mask`` is true, split at text boundaries."""
        is_continuation = np.zeros(len(mask) + 1, bool)
        is_continuation[1:-1] = mask[1:] & mask[:-1]
        is_continuation[self.offsets] = False
        starts = np.flatnonzero(mask & ~is_continuation[:-1])
        ends = np.flatnonzero(mask & ~is_continuation[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def words(self) -> Spans:
        """Return word spans, split on ASCII whitespace."""
        is_control_space = (self.data >= ord("\t")) & (self.data <= ord("\r"))
        return self.runs((self.data != ord(" ")) & ~is_control_space)

    def lines(self) -> Spans:
        """Return non-empty line spans, split on line feeds."""
        return self.runs(self.data != ord("\n"))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Hash the bytes of each span."""
        starts = spans.starts
        lengths = spans.ends - spans.starts
        blocks = np.ndarray(len(self.data) + 1, "<u8", self._padded, strides=(1,))
        first_blocks = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(roll(lengths.astype(np.uint64), first_blocks))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_SPAN, 8):
            masks = _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            hashes[pending] = mix64(
                hashes[pending] ^ (blocks[starts[pending] + offset] & masks)
            )
            pending = pending[lengths[pending] > offset + 8]
        digests = map(xxhash.xxh3_64_intdigest, self._slices(spans, pending))
        hashes[pending] = np.fromiter(digests, np.uint64, len(pending))
        return hashes

    def strings(self, spans: Spans, selection: np.ndarray | slice) -> list[str]:
        """Decode the selected spans to strings."""
        return [
            content.decode(errors="replace")
            for content in self._slices(spans, selection)
        ]

    def cut_at(self, starts: np.ndarray) -> pa.Array:
        """Return zero-copy strings from each byte offset to the next, or to the end of ``data``."""
        buffers = [
            None,
            pa.py_buffer(np.append(starts, len(self.data))),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_string(), len(starts), buffers)

    def char_counts(self, spans: Spans) -> np.ndarray:
        """Count the code points in each span."""
        return self.chars_before(spans.ends) - self.chars_before(spans.starts)

    def chars_before(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets."""
        return positions - np.searchsorted(self._continuation_bytes, positions)

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero((self.data & 0xC0) == 0x80)

    def _slices(self, spans: Spans, selection: np.ndarray | slice) -> list[bytes]:
        byte_ranges = zip(
            spans.starts[selection].tolist(), spans.ends[selection].tolist()
        )
        return [self._padded[start:end] for start, end in byte_ranges]
