"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts in one pass and shuffles only per-task totals.
The model is a log-probability matrix with one row per hash bucket, so its size is independent of
the corpus. It is broadcast to the workers, which multiply it by their sparse n-gram counts.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from gridload.llm.ragged import lengths_to_bounds
from gridload.llm.tasks import (
    Columns,
    PerWorker,
    arrow_schema,
    map_documents,
    map_partitions,
    split_text_batches,
)

# ISO 639 code for an undetermined language.
UNDETERMINED = "und"
# Maximum number of model cells (four bytes each). Limits the broadcast size.
MAX_MODEL_CELLS = 15 * 2**20

# Log-probabilities are quantized to multiples of this step so that sums are order-independent.
_LOG_PROB_QUANTUM = 2.0**-20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_PER_BATCH = 2**14
_SPACE_CODE_POINT = ord(" ")
_MODEL_SCHEMA = "lang string, longest int, log_prior int, log_likelihoods array<int>"


@dataclass(frozen=True)
class NgramFeatures:
    """Character n-grams of 1 to ``longest`` characters, hashed into ``2 ** bits`` buckets.

    Letters are lowercased and combining marks are kept. Runs of other characters collapse to one
    space, and each text is padded with a space on both sides to capture word boundaries.
    """

    longest: int = 4
    bits: int = 17

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.bits <= 23:
            raise ValueError(
                "n-grams need a character, and the buckets from 1 to 23 bits"
            )


class LanguageModel(NamedTuple):
    """Sorted ``languages``, their ``log_priors``, and a row of ``log_likelihoods`` per bucket."""

    features: NgramFeatures
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def train_language_model(
    labelled_df: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a model on the full ``text`` and ``lang`` label of each row, ignoring other columns.

    Rows with no label or no letters are skipped, and duplicate rows are counted each time. If no
    rows remain, the model has no languages. ``smoothing`` is added to every n-gram count.
    """
    if smoothing <= 0:
        raise ValueError("the smoothing must be positive")
    examples = labelled_df.select(
        col("lang").cast("string"), col("text").cast("string")
    )
    examples = examples.filter(col("lang").isNotNull())
    languages = _collect_languages(examples, MAX_MODEL_CELLS >> features.bits)
    counts = _count_ngrams(examples, languages, features)
    has_examples = counts[-1] > 0
    ngram_counts = counts[:-1, has_examples] + smoothing
    n_texts = counts[-1, has_examples]
    trained_languages = tuple(
        language for language, keep in zip(languages, has_examples) if keep
    )
    return LanguageModel(
        features,
        trained_languages,
        _quantized_log_probs(n_texts),
        _quantized_log_probs(ngram_counts),
    )


def model_to_table(spark: SparkSession, model: LanguageModel) -> DataFrame:
    """Convert a model to a DataFrame with one row per language, for storage and reuse."""
    max_ngram_lengths = [model.features.longest] * len(model.languages)
    columns = [
        model.languages,
        max_ngram_lengths,
        model.log_priors,
        list(model.log_likelihoods.T.copy()),
    ]
    return spark.createDataFrame(
        pa.table(columns, schema=arrow_schema(_MODEL_SCHEMA)), _MODEL_SCHEMA
    )


def model_from_table(table: DataFrame) -> LanguageModel:
    """Load a model from ``model_to_table`` output, which may be filtered to fewer languages.

    Raises ``ValueError`` if the table is too large to broadcast or mixes rows from several models.
    """
    n_cells = table.agg(F.sum(size("log_likelihoods"))).first()[0] or 0
    if n_cells > MAX_MODEL_CELLS:
        raise ValueError(
            f"a model of {n_cells} cells is too large to send to every worker"
        )
    rows = table.toArrow().sort_by("lang")
    languages = tuple(rows["lang"].to_pylist())
    log_likelihoods = rows["log_likelihoods"]
    shapes = set(
        zip(
            rows["longest"].to_pylist(),
            pc.list_value_length(log_likelihoods).to_pylist(),
        )
    )
    if len(shapes) > 1 or len(set(languages)) < len(languages):
        raise ValueError("the rows belong to more than one model")
    max_ngram_length, n_buckets = shapes.pop() if shapes else (1, 2)
    features = NgramFeatures(max_ngram_length, n_buckets.bit_length() - 1)
    by_language = (
        pc.list_flatten(log_likelihoods)
        .to_numpy()
        .reshape(len(languages), 2**features.bits)
    )
    return LanguageModel(
        features, languages, rows["log_prior"].to_numpy(), by_language.T.copy()
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred`` and ``score`` for each input row.

    Predictions depend only on the full text, and ties go to the first language by name. The score
    is the posterior probability, tempered because each character appears in several n-grams. Null
    texts and texts with no letters get ``UNDETERMINED`` and score 0, as do all if the model is empty.
    """
    return identify_languages_with_margin(docs, model).select(
        "doc_id", "lang_pred", "score"
    )


def identify_languages_with_margin(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the ``identify_languages`` columns plus ``runner_up`` and ``margin``.

    Filter on the margin, since the score saturates at 1 for long texts. The margin is the gap in
    log-probability per n-gram, so it does not grow with length. It is low for mixed texts, noise and
    unknown languages. Both columns are null for undetermined texts or single-language models.
    """
    scorer = PerWorker(docs.sparkSession, _Scorer, model)
    return map_documents(
        docs,
        lambda doc_ids, texts: {"doc_id": doc_ids, **scorer.get().predict(texts)},
        "doc_id long, lang_pred string, score double, runner_up string, margin double",
    )


class SparseCounts(NamedTuple):
    """Nonzero n-gram counts in coordinate (COO) format, sorted by text index and bucket."""

    texts: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


class NgramOccurrences(NamedTuple):
    """Per-n-gram ``buckets``, with text indices run-length encoded as ``texts`` and ``sizes``."""

    texts: np.ndarray
    sizes: np.ndarray
    buckets: np.ndarray


class NgramCounter:
    """Per-worker extractor of hashed n-gram features."""

    def __init__(self, features: NgramFeatures):
        self._features = features
        self._folded = np.zeros(sys.maxunicode + 1, np.uint32)

    def count(self, texts: pa.Array) -> Iterator[SparseCounts]:
        """Yield partial n-gram counts, one bounded block of characters at a time.

        Aggregating repeats needs a sort, which pays off when scoring against many languages.
        """
        bits = self._features.bits
        for text_indices, sizes, buckets in self.occurrences(texts):
            row_offsets = (text_indices - text_indices[0]) << bits
            row_offsets = row_offsets.astype(
                np.promote_types(np.min_scalar_type(row_offsets[-1]), np.uint32)
            )
            cells, counts = np.unique(
                np.repeat(row_offsets, sizes) | buckets, return_counts=True
            )
            cells = cells.astype(np.int64)
            yield SparseCounts(
                text_indices[0] + (cells >> bits), cells & (2**bits - 1), counts
            )

    def occurrences(self, texts: pa.Array) -> Iterator[NgramOccurrences]:
        """Yield all n-gram occurrences, batched by the block of characters they start in."""
        symbols, bounds = self._symbols(texts)
        bits = self._features.bits
        max_ngram_length = self._features.longest
        for start in range(0, len(symbols), _CHARS_PER_BATCH):
            stop = min(start + _CHARS_PER_BATCH, len(symbols))
            block = symbols[start : stop + max_ngram_length - 1]
            block_bounds = bounds.clip(start, stop)
            text_indices = np.flatnonzero(np.diff(block_bounds))
            lengths = np.diff(block_bounds)[text_indices]
            ends = bounds[text_indices + 1]
            remaining_chars = np.repeat(ends, lengths) - np.arange(start, stop)
            hashes = np.zeros(_CHARS_PER_BATCH, np.uint32)
            sizes = []
            buckets = []
            for offset in range(min(max_ngram_length, len(block))):
                n = min(_CHARS_PER_BATCH, len(block) - offset)
                hashes = (
                    hashes[:n] ^ hashes[:n] >> 15 ^ block[offset : offset + n]
                ) * _HASH_MULTIPLIER
                sizes.append(
                    (ends - offset - block_bounds[text_indices]).clip(0, lengths)
                )
                buckets.append((hashes >> (32 - bits))[remaining_chars[:n] > offset])
            yield NgramOccurrences(
                np.tile(text_indices, len(sizes)),
                *map(np.concatenate, (sizes, buckets)),
            )

    def _symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated, normalised code points and the boundary offsets of the texts."""
        contents = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        padded = [f" {content.decode(errors='replace')} " for content in contents]
        bounds = lengths_to_bounds(np.fromiter(map(len, padded), np.int64, len(padded)))
        symbols = self._fold(
            np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        )
        is_extra_space = (symbols == _SPACE_CODE_POINT) & np.roll(
            symbols == _SPACE_CODE_POINT, 1
        )
        is_extra_space[bounds[:-1]] = False
        return symbols[~is_extra_space], bounds - np.searchsorted(
            np.flatnonzero(is_extra_space), bounds
        )

    def _fold(self, code_points: np.ndarray) -> np.ndarray:
        symbols = self._folded[code_points]
        cache_misses = np.flatnonzero(symbols == 0)
        for code_point in np.unique(code_points[cache_misses]).tolist():
            is_letter_or_mark = unicodedata.category(chr(code_point))[0] in "LM"
            self._folded[code_point] = (
                ord(chr(code_point).lower()[0])
                if is_letter_or_mark
                else _SPACE_CODE_POINT
            )
        symbols[cache_misses] = self._folded[code_points[cache_misses]]
        return symbols


def _has_letter(texts: pa.Array) -> pa.BooleanArray:
    return pc.match_substring_regex(texts, r"\pL").fill_null(False)


def _collect_languages(examples: DataFrame, max_languages: int) -> list[str]:
    languages = sorted(
        lang for (lang,) in examples.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"a model of more than {max_languages} languages needs fewer bits for its buckets"
        )
    return languages


def _count_ngrams(
    examples: DataFrame, languages: list[str], features: NgramFeatures
) -> np.ndarray:
    """Count n-grams by bucket and language. An extra last row holds text counts per language."""
    shape = (2**features.bits + 1, len(languages))
    counter = PerWorker(examples.sparkSession, NgramCounter, features)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(shape, np.int64)
        flat_totals = totals.reshape(-1)
        for batch in batches:
            rows = batch.filter(_has_letter(batch["text"]))
            labels = pc.index_in(
                rows["lang"], pa.array(languages, pa.string())
            ).to_numpy()
            totals[-1] += np.bincount(labels, minlength=len(languages))
            for batch_slice in split_text_batches(rows["text"]):
                for text_indices, sizes, buckets in counter.get().occurrences(
                    rows["text"][batch_slice]
                ):
                    columns = np.repeat(
                        labels[batch_slice][text_indices].astype(np.uint32), sizes
                    )
                    np.add.at(
                        flat_totals,
                        (buckets * len(languages) + columns).astype(np.intp),
                        1,
                    )
        yield {"cell": np.flatnonzero(flat_totals), "n": flat_totals[flat_totals > 0]}

    cell_totals = (
        map_partitions(examples, count_partition, "cell int, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(shape, np.int64)
    counts.flat[cell_totals[0].to_numpy()] = cell_totals[1].to_numpy()
    return counts


def _quantized_log_probs(counts: np.ndarray) -> np.ndarray:
    return np.rint(np.log(counts / counts.sum(axis=0)) / _LOG_PROB_QUANTUM).astype(
        np.int32, order="C"
    )


class _Scorer:
    """Per-worker scorer for a language model."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._counter = NgramCounter(model.features)
        self._ngrams_per_char = sum(range(model.features.longest + 1))

    def predict(self, texts: pa.Array) -> Columns:
        """Return ``lang_pred``, ``score``, ``runner_up`` and ``margin`` for each text."""
        defaults = {
            "lang_pred": UNDETERMINED,
            "score": 0.0,
            "runner_up": None,
            "margin": None,
        }
        predictions = self._ranked(texts) if self._model.languages else {}
        has_letter = _has_letter(texts)
        return {
            name: pc.if_else(has_letter, predictions.get(name, default), default)
            for name, default in defaults.items()
        }

    def _ranked(self, texts: pa.Array) -> Columns:
        (log_joint, n_ngrams), languages = self._log_joint(texts), pa.array(
            self._model.languages
        )
        log_prob_gaps = (
            log_joint.max(axis=1, keepdims=True) - log_joint
        ) * _LOG_PROB_QUANTUM
        order = np.argsort(log_prob_gaps, axis=1, kind="stable")
        predictions = {
            "lang_pred": languages.take(order[:, 0]),
            "score": 1 / np.exp(-log_prob_gaps / self._ngrams_per_char).sum(axis=1),
        }
        if len(languages) > 1:
            predictions["runner_up"] = languages.take(order[:, 1])
            predictions["margin"] = (
                log_prob_gaps[np.arange(len(texts)), order[:, 1]] / n_ngrams
            )
        return predictions

    def _log_joint(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's joint log-probability per language and its n-gram count."""
        log_joint = np.tile(self._model.log_priors.astype(np.int64), (len(texts), 1))
        n_ngrams = np.zeros(len(texts), np.int64)
        for text_indices, buckets, counts in self._counter.count(texts):
            group_starts = np.flatnonzero(np.diff(text_indices, prepend=-1))
            terms = self._model.log_likelihoods.take(buckets, axis=0) * counts[:, None]
            log_joint[text_indices[group_starts]] += np.add.reduceat(
                terms, group_starts
            )
            n_ngrams[text_indices[group_starts]] += np.add.reduceat(
                counts, group_starts
            )
        return log_joint, n_ngrams
