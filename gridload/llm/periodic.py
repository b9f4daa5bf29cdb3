"""Detect and collapse periodic runs in text, as produced by text generators and broken scrapers.

A run is a maximal span of words, at least two periods long, in which words one period apart are
equal. Detection is exact for any period and includes nested runs. Words are split on ASCII
whitespace and compared byte for byte.

Each task builds one suffix array per small batch of texts, so no shuffle is needed. This uses about
150 bytes per word; an unusually long text is indexed on its own.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    trim,
    when,
)

from gridload.functions.numbers import int_div
from gridload.llm.ragged import lengths_to_bounds, parent_indices
from gridload.llm.spans import TextBytes
from gridload.llm.suffixes import Runs, maximal_runs
from gridload.llm.tasks import Columns, map_documents, map_text

MIN_RUN_WORDS = 12

_RUNS_SCHEMA = """doc_id long, n_words long, n_dropped long,
    runs array<struct<start: long, length: long, period: long>>, collapsed string"""
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def find_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and the collapsed text for each row of ``docs``.

    Only runs of at least ``min_words`` words are reported. Each has a zero-based ``start`` word
    index, a ``length`` and its smallest ``period``; runs are sorted by start, then period.
    ``collapsed`` omits the ``n_dropped`` words that fall after the first period of any run, along
    with their leading whitespace. Null text is treated as empty and has no runs. Duplicate input
    rows produce duplicate output rows.
    """

    def analyse_batch(ids: pa.Array, texts: pa.Array) -> Columns:
        periodic_runs = _PeriodicRuns(texts, min_words)
        return {
            "doc_id": ids,
            "n_words": periodic_runs.words.counts,
            "n_dropped": np.diff(
                np.searchsorted(periodic_runs.dropped, periodic_runs.words.bounds)
            ),
            "runs": periodic_runs.runs_by_text(),
            "collapsed": periodic_runs.collapsed(),
        }

    return map_documents(docs, analyse_batch, _RUNS_SCHEMA)


def collapse_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Collapse the runs in ``text`` as ``find_runs`` does, preserving all rows and columns.

    Text without runs is unchanged, and null text stays null.
    """
    collapsed = map_text(docs, partial(_collapse_texts, min_words), "string")
    return docs.withColumn("text", when(col("text").isNotNull(), collapsed))


def summarise_runs(doc_runs: DataFrame) -> DataFrame:
    """Summarise each ``find_runs`` row as its longest run plus digests of its runs and text.

    Ties on length go to the first run; with no runs, the four longest-run columns are null.
    ``runs_sha256`` hashes one ``start,length,period`` line per run, and ``collapsed_sha256`` hashes
    the remaining words joined by single spaces.
    """

    def sort_key(run: Column) -> Column:
        return struct((-run.length).alias("shortness"), run.alias("run"))

    def format_run(run: Column) -> Column:
        return concat(concat_ws(",", run.start, run.length, run.period), lit("\n"))

    longest = col("longest")
    with_longest = doc_runs.withColumn(
        "longest", array_min(transform("runs", sort_key)).run
    )
    return with_longest.select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "longest.*",
        int_div(1000 * longest.length, longest.period).alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2(trim(regexp_replace("collapsed", _IRREGULAR_WHITESPACE, " ")), 256).alias(
            "collapsed_sha256"
        ),
        "n_words",
        "n_dropped",
    )


def _collapse_texts(min_words: int, texts: pa.Array) -> pa.Array:
    return _PeriodicRuns(texts, min_words).collapsed().cast(texts.type)


class _PeriodicRuns:
    """The runs in a batch of texts, with the batch-wide indices of the ``dropped`` words."""

    def __init__(self, texts: pa.Array, min_words: int):
        self._batch = TextBytes(texts)
        self.words = self._batch.words()
        self._owners = parent_indices(self.words.counts)
        positions = np.arange(len(self._owners)) + self._owners + 1
        runs = maximal_runs(self._symbols(positions))
        start, length, period = (column[runs.length >= min_words] for column in runs)
        self._runs = Runs(np.searchsorted(positions, start), length, period)
        count_at = partial(np.bincount, minlength=len(positions) + 1)
        deltas = count_at(self._runs.start + period) - count_at(
            self._runs.start + length
        )
        self.dropped = np.flatnonzero(np.cumsum(deltas))

    def runs_by_text(self) -> pa.ListArray:
        """Return each text's runs, with zero-based word indices relative to that text."""
        start, length, period = self._runs
        local_start = start - self.words.bounds[self._owners[start]]
        runs = pa.StructArray.from_arrays([local_start, length, period], Runs._fields)
        bounds = pa.array(np.searchsorted(start, self.words.bounds), pa.int32())
        return pa.ListArray.from_arrays(bounds, runs)

    def collapsed(self) -> pa.Array:
        """Return the texts without the dropped words. A text's first word is never dropped."""
        starts = self.words.ends[self.dropped - 1]
        ends = self.words.ends[self.dropped]
        deltas = np.zeros(len(self._batch.data) + 1, np.int8)
        deltas[starts] += 1
        deltas[ends] -= 1
        data = self._batch.data[np.cumsum(deltas[:-1], dtype=np.int8) == 0]
        shifts = lengths_to_bounds(ends - starts)[
            np.searchsorted(self.dropped, self.words.bounds)
        ]
        buffers = [None, pa.py_buffer(self._batch.offsets - shifts), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_string(), len(shifts) - 1, buffers)

    def _symbols(self, positions: np.ndarray) -> np.ndarray:
        """Encode words as per-text ids, with a unique sentinel before and after each text."""
        boundaries = np.column_stack([self.words.starts, self.words.ends]).ravel()
        encoded = self._batch.cut_at(boundaries)[::2].dictionary_encode()
        symbols = -1 - np.arange(len(positions) + len(self.words.bounds))
        symbols[positions] = (
            self._owners * len(encoded.dictionary) + encoded.indices.to_numpy()
        )
        return symbols
