"""Find a corpus's most frequent strings (heavy hitters) in bounded memory, without a shuffle.

Each task maintains a Misra-Gries summary of its input: when the summary exceeds its capacity, all
counts are decremented until enough reach 0. Summaries merge the same way (Agarwal et al., 2012).
They are checkpointed and then tree-reduced by tasks that read them directly.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridload.llm.tasks import Columns, map_partitions, split_text_batches
from gridload.scratch import checkpoint

_SUMMARY_SCHEMA = "strings array<string>, counts array<long>"
# Buffered counts are merged once their row count exceeds this multiple of the summary capacity.
_BUFFER_FACTOR = 8


def find_frequent_strings(
    texts: DataFrame,
    tokenize: Callable[[pa.Array], pa.Array],
    capacity: int,
    fan_in: int = 32,
) -> pa.Array:
    """Tokenize the ``text`` column and return up to ``capacity`` strings, most frequent first.

    Any string with a relative frequency above ``1 / (capacity + 1)`` is included, regardless of how
    it is distributed across the corpus. Each merge task combines about ``fan_in`` summaries.
    """
    if capacity < 1 or fan_in < 2:
        raise ValueError(
            "a summary needs room for a string, and a merge needs two summaries"
        )

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        columns = (batch["text"] for batch in batches)
        chunks = (
            column[rows] for column in columns for rows in split_text_batches(column)
        )
        return _summarise_counts(
            (pc.value_counts(tokenize(chunk)).flatten() for chunk in chunks), capacity
        )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return _summarise_counts(
            ([column.flatten() for column in batch.columns] for batch in batches),
            capacity,
        )

    summaries = checkpoint(
        map_partitions(texts.select("text"), summarise, _SUMMARY_SCHEMA)
    )
    n_tasks = summaries.count()
    while (n_tasks := -(-n_tasks // fan_in)) > 1:
        summaries = checkpoint(
            map_partitions(summaries.coalesce(n_tasks), merge, _SUMMARY_SCHEMA)
        )
    final_summary = map_partitions(
        summaries.coalesce(1), merge, _SUMMARY_SCHEMA
    ).select("strings")
    return final_summary.toArrow()["strings"].combine_chunks().flatten()


def _summarise_counts(
    partial_counts: Iterable[list[pa.Array]], capacity: int
) -> Iterator[Columns]:
    """Merge (strings, counts) array pairs into one summary row. Yield nothing for empty input."""
    buffer = []
    for arrays in partial_counts:
        buffer.append(pa.table(arrays, ["string", "n"]))
        if sum(map(len, buffer)) > _BUFFER_FACTOR * capacity:
            buffer = [_merge_and_prune_counts(buffer, capacity)]
    if buffer:
        strings, counts = (
            _merge_and_prune_counts(buffer, capacity)
            .sort_by([("n", "descending")])
            .columns
        )
        yield {
            "strings": pa.ListArray.from_arrays(
                [0, len(strings)], strings.combine_chunks()
            ),
            "counts": [counts.to_numpy()],
        }


def _merge_and_prune_counts(partial_counts: list[pa.Table], capacity: int) -> pa.Table:
    grouped = pa.concat_tables(partial_counts).group_by("string", use_threads=False)
    totals = grouped.aggregate([("n", "sum")])
    counts = totals["n_sum"].to_numpy()
    if len(counts) > capacity:
        counts = counts - np.partition(counts, -capacity - 1)[-capacity - 1]
    return pa.table({"string": totals["string"], "n": counts}).filter(counts > 0)
