"""Stream sorted groups of rows through Python when they are too small or too large for Arrow.

``applyInArrow`` has a fixed per-group overhead and loads each group fully into memory.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from gridload.llm.tasks import arrow_schema

_ROWS_PER_BATCH = 128


def map_sorted_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    func: Callable[[Iterator[dict]], Iterable[dict]],
    ddl: str,
) -> DataFrame:
    """Flat-map ``func`` over each group of consecutive rows with the same key in a partition."""
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
        groups = itertools.groupby(rows, itemgetter(*key_cols))
        results = itertools.chain.from_iterable(func(group) for _, group in groups)
        while batch_rows := list(itertools.islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    return df.mapInArrow(process_partition, ddl)
