"""Classification of random strings versus ordinary identifiers with two character Markov models.

Both models predict a character from the previous two. A string's score is the log-likelihood ratio
of the random-string model to the identifier model.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridload.llm.ragged import parent_indices, concat_ranges
from gridload.llm.spans import Spans, TextBytes
from gridload.llm.tasks import Columns, map_batches

# Characters allowed in keys and identifiers.
ALPHABET = string.ascii_letters + string.digits + "+/_-"

# Symbol 0 represents both out-of-alphabet characters and start-of-string padding.
_SYMBOL_OF_BYTE = np.array(
    [ALPHABET.find(chr(byte)) + 1 for byte in range(256)], np.uint8
)
_N_SYMBOLS = len(ALPHABET) + 1
_SHAPE = (_N_SYMBOLS,) * 3
# Number of observations at which a context has the same weight as its lower-order context.
_BACK_OFF_WEIGHT = 50.0
# Minimum weight of the lower-order context, since training data never covers every word.
_MIN_BACK_OFF = 0.1


class RandomnessModel(NamedTuple):
    """Log-likelihood ratios for each symbol given the previous two."""

    log_ratios: np.ndarray

    def scores(self, batch: TextBytes, tokens: Spans) -> np.ndarray:
        """Return each token's log-likelihood ratio in nats. Positive suggests a random string."""
        lengths = tokens.ends - tokens.starts
        ratios = self.log_ratios.take(_transition_indices(batch, tokens))
        return np.bincount(parent_indices(lengths), ratios, minlength=len(lengths))


def find_token_spans(batch: TextBytes, min_length: int = 1) -> Spans:
    """Find runs of at least ``min_length`` characters from ``ALPHABET``."""
    starts, ends, _ = batch.runs(_SYMBOL_OF_BYTE.take(batch.data) > 0)
    length_mask = ends - starts >= min_length
    return Spans(
        starts[length_mask],
        ends[length_mask],
        np.searchsorted(starts[length_mask], batch.offsets),
    )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train both models on the ``text`` and ``is_random`` columns of ``samples``.

    Rows with a null in either column are dropped. Only aggregated counts are collected to the
    driver, at most 2 * 67**3 values.
    """

    def count_transitions(rows: pa.RecordBatch) -> Iterator[Columns]:
        batch = TextBytes(rows["text"])
        tokens = find_token_spans(batch)
        labels = rows["label"].to_numpy()[parent_indices(tokens.counts)]
        label_offsets = np.repeat(labels, tokens.ends - tokens.starts) * _N_SYMBOLS**3
        cells, counts = np.unique(
            label_offsets + _transition_indices(batch, tokens), return_counts=True
        )
        yield {"cell": cells, "n": counts}

    labelled_df = samples.select(
        "text", col("is_random").cast("long").alias("label")
    ).dropna()
    totals = (
        map_batches(labelled_df, count_transitions, "cell int, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((2, *_SHAPE))
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    if not (counts[0].any() and counts[1].any()):
        raise ValueError("training needs both random and ordinary samples")
    identifier_probs, random_probs = map(_smoothed_probabilities, counts)
    return RandomnessModel(np.log(random_probs / identifier_probs).astype(np.float32))


def _transition_indices(batch: TextBytes, tokens: Spans) -> np.ndarray:
    """Return the flat transition-table index of the trigram ending at each token character."""
    lengths = tokens.ends - tokens.starts
    symbols = _SYMBOL_OF_BYTE[batch.data[concat_ranges(tokens.starts, lengths)]]
    positions = concat_ranges(0, lengths)
    trigrams = [
        np.where(positions >= lag, np.roll(symbols, lag), 0) for lag in (2, 1, 0)
    ]
    return np.ravel_multi_index(trigrams, _SHAPE)


def _smoothed_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return probabilities along the last axis, backing off to shorter contexts for low counts."""
    prior = (
        _smoothed_probabilities(counts.sum(axis=0))
        if counts.ndim > 1
        else 1 / _N_SYMBOLS
    )
    posterior = (counts + _BACK_OFF_WEIGHT * prior) / (
        counts.sum(-1, keepdims=True) + _BACK_OFF_WEIGHT
    )
    return (1 - _MIN_BACK_OFF) * posterior + _MIN_BACK_OFF * prior
