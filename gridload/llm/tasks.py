"""Helpers for running NumPy and tokenizers over size-bounded text chunks in Spark tasks."""

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridload.llm.rows import select_id_and_text

# Pickle this package by value so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

Columns = Mapping[str, object]

# Intermediate arrays are about 20x the size of the input text and should fit in the CPU cache.
_CHUNK_BYTES = 2**19
_MAX_BROADCAST_BYTES = 64 * 2**20
# The JVM and Python hold several off-heap copies of each batch, and neither releases the memory
# afterwards. With Spark's default of 64 MiB, that adds up to hundreds of MB per core.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 2**20


class PerWorker:
    """An object built lazily from a broadcast once per Python worker and reused across tasks.

    A replacement for a lost worker rebuilds it, so it may hold caches but never results.
    """

    def __init__(self, spark: SparkSession, factory: Callable, *args: object):
        payload = cloudpickle.dumps((factory, args))
        if len(payload) > _MAX_BROADCAST_BYTES:
            raise ValueError(
                f"{len(payload)} bytes are too many to send to every worker"
            )
        self._shared = spark.sparkContext.broadcast({"recipe": payload})

    def get(self):
        """Return the current worker's instance, building it on first use."""
        state = self._shared.value
        if "built" not in state:
            factory, args = pickle.loads(state["recipe"])
            state["built"] = factory(*args)
        return state["built"]


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Convert named lists or arrays to a record batch with the schema's column order and types."""

    def to_array(values: object, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_array(columns[f.name], f.type) for f in schema], schema=schema
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches and return the yielded columns as a DataFrame."""
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (to_record_batch(columns, schema) for columns in func(batches))

    return _limit_arrow_batch_bytes(df).mapInArrow(run, ddl)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], ddl: str
) -> DataFrame:
    """Apply ``func`` to each record batch and return the yielded columns as a DataFrame."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from func(batch)

    return map_partitions(df, run, ddl)


def map_documents(
    docs: DataFrame, func: Callable[[pa.Array, pa.Array], Columns], ddl: str
) -> DataFrame:
    """Apply ``func(doc_ids, texts)`` to small chunks of documents and return the output rows."""

    def run(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in split_text_batches(batch["text"]):
            yield func(batch["doc_id"][chunk], batch["text"][chunk])

    return map_batches(select_id_and_text(docs), run, ddl)


def map_text(
    docs: DataFrame, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func(texts)`` to ``text`` as an Arrow UDF. No other column is sent to Python."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in split_text_batches(texts)]
        )

    return arrow_udf(run, return_type)(
        _limit_arrow_batch_bytes(docs)["text"].cast("string")
    )


def split_text_batches(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts that are small enough to process at once."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), _CHUNK_BYTES)


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices, each with a total weight of at most ``limit`` or one element."""
    cum_weights = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(cum_weights):
        cutoff = cum_weights[start] - weights[start] + limit
        stop = max(int(np.searchsorted(cum_weights, cutoff, "right")), start + 1)
        yield slice(start, stop)
        start = stop


def _limit_arrow_batch_bytes(df: DataFrame) -> DataFrame:
    """Set the session's Arrow batch size limit in bytes, unless it is already configured."""
    conf = df.sparkSession.conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, str(_BATCH_BYTES)))
    return df
