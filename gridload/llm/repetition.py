"""Quality filters based on repetition within a document.

Word n-grams of increasing length are hashed with a rolling hash, extended one word at a time. An
n-gram can repeat only if its first n - 1 words do, so each pass checks only the duplicates from the
previous one. Each text is measured in full and independently, so no shuffle is needed.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridload.llm.ragged import lengths_to_bounds, parent_indices, sums
from gridload.llm.spans import Spans, TextBytes, mix64, roll
from gridload.llm.tasks import map_documents, map_text

# Byte lookup table for the characters that count as symbols.
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_BASE_WINDOW = 3
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a text must satisfy; a value exactly at a threshold passes.

    ``max_ngram_coverage`` maps an n-gram length to the maximum fraction of word characters allowed
    in duplicate n-grams of that length. The defaults come from Rae et al. (2021), table A1.
    Duplicates covering fewer than ``free_chars`` characters are exempt from the coverage limits, so
    a short text is not rejected for repeating its heading in the footer.
    """

    min_words: int = 50
    max_repeat_word_percent: int = 50
    free_chars: int = 100
    max_line_coverage: float = 0.20
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )

    def __post_init__(self) -> None:
        if min(self.max_ngram_coverage, default=2) < 2:
            raise ValueError("n-grams have at least two words")

    @property
    def coverage_limits(self) -> dict[str, float]:
        """The maximum allowed value of each coverage column."""
        limits = {
            f"dup_{n}gram_coverage": limit
            for n, limit in self.max_ngram_coverage.items()
        }
        return {"dup_line_coverage": self.max_line_coverage, **limits}


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return ``doc_id``, counts, filter flags and coverage metrics for each row of ``docs``.

    - ``n_words``, ``word_chars``: words (split on ASCII whitespace) and their total code points.
    - ``n_symbols``: characters from the set ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by any trigram that occurs more than once in the text.
    - ``base_failed``: the text has too few words, or too many of them are in repeated trigrams.
    - ``kept``: the text passes both the base checks and every coverage limit.
    - ``dup_line_coverage``, ``dup_<n>gram_coverage``: the fraction of ``word_chars`` in lines or
      n-grams seen earlier in the text. Characters in overlapping duplicates are counted once.

    Null or empty text scores 0 on every metric and so fails the minimum word count.
    """
    fields = [
        *(f"{name} long" for name in ("doc_id", *_COUNT_COLUMNS)),
        *(f"{name} boolean" for name in ("base_failed", "kept")),
        *(f"{name} double" for name in rules.coverage_limits),
    ]
    return map_documents(
        docs,
        lambda ids, texts: {"doc_id": ids, **_evaluate_rules(texts, rules)},
        ", ".join(fields),
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows of ``docs`` that ``measure_repetition`` flags as ``kept``, unchanged."""
    is_kept = map_text(
        docs, lambda texts: pa.array(_evaluate_rules(texts, rules)["kept"]), "boolean"
    )
    return docs.filter(is_kept)


def _evaluate_rules(texts: pa.Array, rules: RepetitionRules) -> dict[str, np.ndarray]:
    metrics = _compute_metrics(
        TextBytes(texts), max([_BASE_WINDOW, *rules.max_ngram_coverage])
    )
    base_failed = (metrics["n_words"] < rules.min_words) | (
        100 * metrics["n_repeat_words"]
        > rules.max_repeat_word_percent * metrics["n_words"]
    )
    tolerance = rules.free_chars / np.maximum(metrics["word_chars"], 1)
    limits = rules.coverage_limits.items()
    passed = [
        (metrics[name] <= limit) | (metrics[name] < tolerance) for name, limit in limits
    ]
    return {
        **metrics,
        "base_failed": base_failed,
        "kept": ~base_failed & np.all(passed, axis=0),
    }


def _compute_metrics(batch: TextBytes, max_n: int) -> dict[str, np.ndarray]:
    words = batch.words()
    char_offsets = lengths_to_bounds(batch.char_counts(words))
    word_chars = np.diff(char_offsets[words.bounds])

    def compute_coverage(spans: Spans) -> np.ndarray:
        char_counts = char_offsets[spans.ends] - char_offsets[spans.starts]
        return sums(char_counts, spans.bounds) / np.maximum(word_chars, 1)

    duplicate_lines = _find_duplicate_lines(batch, words)
    symbol_positions = np.flatnonzero(_IS_SYMBOL[batch.data])
    metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": np.diff(np.searchsorted(symbol_positions, batch.offsets)),
        "n_dup_lines": duplicate_lines.counts,
        "dup_line_coverage": compute_coverage(duplicate_lines),
    }
    for ngrams in _find_repeated_ngrams(batch.hashes(words), words, max_n):
        duplicate_spans = _covered_spans(
            ngrams.starts[ngrams.came_before], ngrams.length, words
        )
        metrics[f"dup_{ngrams.length}gram_coverage"] = compute_coverage(duplicate_spans)
        if ngrams.length == _BASE_WINDOW:
            windows = _covered_spans(ngrams.starts, ngrams.length, words)
            metrics["n_repeat_words"] = sums(
                windows.ends - windows.starts, windows.bounds
            )
    return metrics


class _RepeatedNgrams(NamedTuple):
    """Start word indices of all n-grams of one length that occur more than once in their text."""

    length: int
    starts: np.ndarray
    came_before: np.ndarray


def _find_repeated_ngrams(
    hashes: np.ndarray, words: Spans, max_n: int
) -> Iterator[_RepeatedNgrams]:
    text_ends = np.repeat(words.bounds[1:], words.counts)
    starts = np.arange(len(hashes))
    ngram_hashes = _salt_hashes_by_text(hashes, words)
    for length in range(2, max_n + 1):
        in_bounds = starts + length <= text_ends[starts]
        starts = starts[in_bounds]
        ngram_hashes = roll(ngram_hashes[in_bounds], hashes[starts + length - 1])
        duplicate_indices, seen_before = _find_duplicates(ngram_hashes)
        starts = starts[duplicate_indices]
        ngram_hashes = ngram_hashes[duplicate_indices]
        yield _RepeatedNgrams(length, starts, seen_before)


def _find_duplicate_lines(batch: TextBytes, words: Spans) -> Spans:
    """Return the word ranges of non-blank lines that duplicate an earlier line in the same text."""
    lines = batch.lines()
    indices, seen_before = _find_duplicates(
        _salt_hashes_by_text(batch.hashes(lines), lines)
    )
    repeats = indices[seen_before]
    starts, ends = np.searchsorted(
        words.starts, (lines.starts[repeats], lines.ends[repeats])
    )
    starts, ends = starts[ends > starts], ends[ends > starts]
    return Spans(starts, ends, np.searchsorted(starts, words.bounds))


def _salt_hashes_by_text(hashes: np.ndarray, spans: Spans) -> np.ndarray:
    """Salt hashes so they match only within a text, allowing a single sort for the whole batch."""
    return (
        hashes
        + mix64(np.arange(len(spans.counts), dtype=np.uint64))[
            parent_indices(spans.counts)
        ]
    )


def _find_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all duplicated values and a mask of their non-first occurrences."""
    order = np.argsort(values)
    ties = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[ties]] = is_duplicate[order[ties + 1]] = True
    indices = np.flatnonzero(is_duplicate)
    seen_before = np.ones(len(indices), bool)
    seen_before[np.unique(values[indices], return_index=True)[1]] = False
    return indices, seen_before


def _covered_spans(starts: np.ndarray, length: int, words: Spans) -> Spans:
    """Return the words covered by the given n-grams as non-overlapping ranges."""
    ends = starts + length
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return Spans(starts, ends, np.searchsorted(starts, words.bounds))
