"""A common interface for pretrained tokenizers, with pre-tokenization to make results cacheable.

Subword tokenizers do not merge a word with the following space or punctuation, or with the previous
line. Text can therefore be split at those boundaries into pre-tokens whose concatenated token IDs
equal those of the full text. Most pre-tokens recur, so their encodings can be cached.
"""

import itertools
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from gridload.llm.ragged import lengths_to_bounds, concat_ranges
from gridload.llm.spans import Spans, TextBytes

# Character pairs that form a split boundary, and an example of each kind.
_SPLIT_BOUNDARY_PATTERN = re.compile(r"\S |[A-Za-z][.,]|\n\S")
_SPLIT_EXAMPLES = ("a b", "a.", "a,", "a\nb")
# Splitting is enabled only if it reproduces the tokenizer's output on these synthetic texts.
_PROBE_TEXTS = [
    " It's  a test,\nof 12 3 ; \t cuts...\n\n  at  ▁ é 中 spaces ",
    "a b  ",
    "c.",
]
# Serialized protobuf for "normalizer_spec { add_dummy_prefix: false }", appended to a model.
_NO_PREFIX = b"\x1a\x02\x18\x00"
_CACHE_SLOTS = 2**21
_CACHE_IDS = 2**24
_SEPARATOR, _WORDS_PER_CALL = " |", 500


class Vocabulary(NamedTuple):
    """Contents of a tokenizer file, read at submit time so executors need no local copy."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a ``.json`` or ``.model`` file. Relative paths resolve against ``TOKENIZER_DIR``."""
        file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        if file.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        return cls(file.suffix, file.read_bytes())

    def open(self) -> "Tokenizer":
        """Load the tokenizer from the file contents."""
        return (_JsonTokenizer if self.suffix == ".json" else _SentencePieceTokenizer)(
            self.content
        )


class Tokenizer(ABC):
    """Encodes text without BOS/EOS tokens, truncation or padding. Token IDs are below ``size``.

    ``prefix`` is prepended by the model to a full text and must not be added to each pre-token.
    """

    def __init__(
        self, size: int, special_strings: Sequence[str], prefix: str, can_split: bool
    ):
        self.size = size
        self.special_strings = tuple(special_strings)
        self._prefix = prefix
        self._cuts = can_split
        batch, spans = self.pre_tokens(pa.array(_PROBE_TEXTS))
        split_ids = self.encode(batch.strings(spans, slice(None)))
        expected_ids = self._encode(_PROBE_TEXTS, are_whole=True)
        self._cuts &= list(itertools.chain(*split_ids)) == list(
            itertools.chain(*expected_ids)
        )

    def pre_tokens(self, texts: pa.Array) -> tuple[TextBytes, Spans]:
        """Split texts into independently encodable spans, or keep them whole if unsupported."""
        if self._cuts and self._prefix:
            prefixed = pc.binary_replace_slice(texts, 0, 0, self._prefix)
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        batch = TextBytes(texts)
        is_boundary = (
            _find_split_boundaries(batch.data)
            if self._cuts
            else np.zeros(len(batch.data) + 1, bool)
        )
        # A boundary after a text's first byte could depend on the end of the previous text.
        is_boundary[np.minimum(batch.offsets + 1, len(batch.data))] = False
        is_boundary[batch.offsets] = True
        splits = np.flatnonzero(is_boundary)
        return batch, Spans(
            splits[:-1], splits[1:], np.searchsorted(splits[:-1], batch.offsets)
        )

    def encode(self, pre_tokens: list[str]) -> list[list[int]]:
        """Return the token IDs for each pre-token."""
        return self._encode(pre_tokens, are_whole=not self._cuts)

    @abstractmethod
    def decode(self, ids: list[list[int]]) -> list[str]:
        """Decode each list of token IDs to text."""

    @abstractmethod
    def _encode(self, texts: list[str], are_whole: bool) -> list[list[int]]: ...


class _SentencePieceTokenizer(Tokenizer):
    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._unprefixed = sentencepiece.SentencePieceProcessor(
            model_proto=content + _NO_PREFIX
        )
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        can_split = not any(
            _SPLIT_BOUNDARY_PATTERN.search(piece.replace("▁", " ")) for piece in pieces
        )
        prefix = "" if self._model.encode("a") == self._unprefixed.encode("a") else " "
        super().__init__(len(pieces), (), prefix, can_split)

    def decode(self, ids: list[list[int]]) -> list[str]:
        return [self._model.decode(sequence) for sequence in ids]

    def _encode(self, texts: list[str], are_whole: bool) -> list[list[int]]:
        return (self._model if are_whole else self._unprefixed).encode(
            texts, num_threads=1
        )


class _JsonTokenizer(Tokenizer):
    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = tokenizers.Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        added_tokens = [
            token.content for token in self._model.get_added_tokens_decoder().values()
        ]
        splitter = self._model.pre_tokenizer
        splits = [
            splitter and splitter.pre_tokenize_str(text)[1:] for text in _SPLIT_EXAMPLES
        ]
        can_split = all(splits) and not any(
            map(_SPLIT_BOUNDARY_PATTERN.search, added_tokens)
        )
        super().__init__(self._model.get_vocab_size(), added_tokens, "", can_split)

    def encode(self, pre_tokens: list[str]) -> list[list[int]]:
        """Encode pre-tokens, concatenating words to amortize the library's per-text overhead."""
        words = [
            tok
            for tok in pre_tokens
            if self._cuts and tok[0] == " " and tok[1:].isalpha()
        ]
        encoded = {}
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoded.update(zip(batch, self._encode_together(batch)))
        remaining = [tok for tok in pre_tokens if tok not in encoded]
        encoded.update(zip(remaining, super().encode(remaining)))
        return [encoded[tok] for tok in pre_tokens]

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self._model.decode_batch(ids, skip_special_tokens=False)

    def _encode(self, texts: list[str], are_whole: bool) -> list[list[int]]:
        return [
            enc.ids
            for enc in self._model.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def _encode_together(self, words: list[str]) -> list[list[int]]:
        """Return each word's token IDs, or an empty list if the separator's IDs are ambiguous."""
        sep_ids, ids = self._encode(
            [_SEPARATOR, _SEPARATOR.join([*words, ""])], are_whole=False
        )
        ends = np.flatnonzero(np.isin(ids, sep_ids)).tolist()
        if len(ends) != len(words):
            return []
        return [
            ids[prev_end + 1 : end] for prev_end, end in itertools.pairwise([-1, *ends])
        ]


def _find_split_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets to split at. A missed boundary only lengthens a pre-token."""
    # Non-ASCII whitespace starts with these UTF-8 lead bytes, so treat them as non-visible.
    is_2byte_lead = data == 0xC2
    is_3byte_lead = (data >= 0xE1) & (data <= 0xE3)
    starts_visible = (data > ord(" ")) & ~is_2byte_lead & ~is_3byte_lead
    ends_visible = data > ord(" ")
    ends_visible[1:] &= ~is_2byte_lead[:-1]
    ends_visible[2:] &= ~is_3byte_lead[:-2]
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible[:-1] & (data[1:] == ord(" "))
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[2:-1] |= (
        ends_visible[:-2] & (data[1:-1] == ord("\n")) & starts_visible[2:]
    )
    return is_boundary


class DirectMappedCache:
    """A fixed-size hash table keyed by 64-bit hashes. A slot collision evicts the old entry."""

    def __init__(self, n_slots: int, dtype: np.dtype | type):
        if n_slots < 1 or n_slots & (n_slots - 1):
            raise ValueError("the number of slots must be a power of two")
        self._keys = np.zeros(n_slots, np.uint64)
        self._values = np.zeros(n_slots, dtype)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a value per key and the indices of cache misses, whose values are undefined."""
        slots = self._slots(keys)
        return self._values.take(slots), np.flatnonzero(self._keys.take(slots) != keys)

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Store entries. If several keys map to the same slot, only the first is stored."""
        slots, first = np.unique(self._slots(keys), return_index=True)
        self._keys[slots], self._values[slots] = keys[first], values[first]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (len(self._keys) - 1)


class CachedEncoder:
    """Encodes texts using a bounded cache of token IDs for previously seen pre-tokens."""

    _PLACE = np.dtype([("start", np.int32), ("length", np.int32)])

    def __init__(self, vocabulary: Vocabulary, cache_ids: int = _CACHE_IDS):
        self.tokenizer = vocabulary.open()
        self._cache_ids = cache_ids
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        if self._used > self._cache_ids:
            self._forget()
        batch, spans = self.tokenizer.pre_tokens(texts)
        keys = batch.hashes(spans)
        entries, misses = self._places.find(keys)
        new_keys, first, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        new_entries = self._keep(
            self.tokenizer.encode(batch.strings(spans, misses[first]))
        )
        self._places.put(new_keys, new_entries)
        entries[misses] = new_entries[inverse]
        ids = self._pool.take(
            concat_ranges(entries["start"], entries["length"])
        ).astype(np.int32)
        return ids, lengths_to_bounds(entries["length"])[spans.bounds]

    def _keep(self, encoded: list[list[int]]) -> np.ndarray:
        entries = np.empty(len(encoded), self._PLACE)
        entries["length"] = [len(ids) for ids in encoded]
        bounds = self._used + lengths_to_bounds(entries["length"])
        entries["start"], self._used = bounds[:-1], bounds[-1]
        if self._used > len(self._pool):
            self._pool = np.pad(self._pool, (0, self._used - len(self._pool)))
        self._pool[bounds[0] : bounds[-1]] = list(
            itertools.chain.from_iterable(encoded)
        )
        return entries

    def _forget(self) -> None:
        self._places = DirectMappedCache(_CACHE_SLOTS, self._PLACE)
        self._pool = np.zeros(
            self._cache_ids * 9 // 8, np.min_scalar_type(self.tokenizer.size)
        )
        self._used = 0
