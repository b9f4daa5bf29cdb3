"""Shared streaming utilities: output directories and exactly-once micro-batch writes."""

import re
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridload.functions.tasks import make_task_function
from gridload.scratch import checkpoint, resolve_output_dir
from gridload.sources.folders import Folder
from gridload.sources.store import Table

BatchHandler = Callable[[DataFrame, int], None]

_ID_PREFIX = "id-"
# Use RocksDB because state is retained for the life of a stream and outgrows the executor heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob:
    """A streaming job's output tables and checkpoint, which must be kept or deleted together.

    On restart, Spark replays the last micro-batch with the same batch ID, and the tables skip IDs
    they have already committed. These idempotent writes provide exactly-once semantics.
    """

    def __init__(
        self, spark: SparkSession, name: str, out_dir: str | None, every: str | None
    ):
        self._spark = spark
        self._folder = resolve_output_dir(spark, out_dir)
        self._progress = Folder(spark, f"{self._folder}/progress/{name}")
        self._id = _get_or_create_stream_id(self._progress)
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    def table(
        self,
        name: str,
        schema: StructType | str | None = None,
        dated_by: str | None = None,
    ) -> Table:
        """Return a table in the job's output directory."""
        return Table(self._spark, f"{self._folder}/{name}", schema, dated_by, self._id)

    def follow(self, stream: DataFrame, handler: BatchHandler) -> None:
        """Call ``handler`` with each micro-batch and its ID, blocking until the query terminates.

        Uses the RocksDB state store unless the session configures another provider.
        """
        writer = stream.writeStream.outputMode("update").foreachBatch(handler)
        writer = writer.trigger(**self._trigger).option(
            "checkpointLocation", self._progress.path
        )
        unset_keys = [
            key
            for key in _ROCKSDB_STATE_CONFIG
            if self._spark.conf.get(key, None) is None
        ]
        # The query copies the session config on start, so the overrides can then be reverted.
        try:
            for key in unset_keys:
                self._spark.conf.set(key, _ROCKSDB_STATE_CONFIG[key])
            query = writer.start()
        finally:
            for key in unset_keys:
                self._spark.conf.unset(key)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def follow_state(self, stream: DataFrame, handler: BatchHandler) -> None:
        """Run ``follow`` on the new or updated rows of a stateful aggregation or deduplication.

        Evaluating such a micro-batch commits its state. Checkpointing it ensures that happens once
        and in full, even if the tables skip it, read it twice or lose an executor while reading it.
        """
        self.follow(
            stream, lambda batch_df, batch_id: handler(checkpoint(batch_df), batch_id)
        )


def _get_or_create_stream_id(checkpoint_dir: Folder) -> str:
    """Return the stream ID stored in the checkpoint directory, creating it on the first run."""
    name = next(
        filter(re.compile(rf"{_ID_PREFIX}\w+").fullmatch, checkpoint_dir.names()), None
    )
    if name is None:
        name = _ID_PREFIX + uuid.uuid4().hex[:8]
        checkpoint_dir.create(name)
    return name.removeprefix(_ID_PREFIX)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by ``message_id``, however often or late they are redelivered.

    Streaming ``dropDuplicates`` shuffles all copies of a message to one task. Each Arrow batch is
    deduplicated before the shuffle so that a burst of redeliveries cannot overload that task.
    """
    locally_deduped = messages.mapInArrow(
        make_task_function(_deduplicate_arrow_batches), messages.schema
    )
    return locally_deduped.dropDuplicates(["message_id"])


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch["message_id"], return_index=True)[1])
