"""Output tables stored as plain Parquet, partitioned by write batch and month.

Each write goes to a new batch directory and is committed by creating an empty marker file there, so
a job that fails midway leaves the previous result intact. Storage is append-only: a correction is
written as a new row version, and ``operators.revisions`` selects the latest.
"""

import hashlib
import uuid
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from gridload.days import DayRange
from gridload.operators.joins import Lookup, attach
from gridload.schema import BATCH_COLUMN, REJECT_REASON_COLUMN
from gridload.scratch import resolve_output_dir
from gridload.sources.folders import Folder

RejectedRowsHandler = Callable[[DataFrame], object]

# Batch kinds: full snapshot, single-month overwrite, appended rows, or corrections.
FULL = "full"
ONE_MONTH = "month"
APPEND = "append"
CHANGES = "changes"

_COMMIT_MARKER = "_COMPLETE"
_MONTH, _NO_MONTH = "in_month", "none"


class Batch(NamedTuple):
    """Batch metadata, encoded in the batch's directory name.

    For streaming writes, ``writer`` is the stream ID and ``label`` is the micro-batch ID. Other jobs
    have no writer ID and label a batch with its month or with a hash of its source fingerprint.
    """

    number: int
    kind: str
    writer: str
    label: str
    dated_by: str
    attempt: str

    @classmethod
    def parse(cls, dir_name: str) -> "Batch":
        """Parse batch metadata from a directory name."""
        number, *rest = dir_name.removeprefix(f"{BATCH_COLUMN}=").split("-")
        return cls(int(number), *rest)

    @property
    def name(self) -> str:
        """The batch's directory name."""
        return "-".join([f"{BATCH_COLUMN}={self.number:010d}", *self[1:]])


class BatchStore(Folder):
    """A directory of batches that supports one writer at a time."""

    def batches(self) -> list[Batch]:
        """Return the committed batches, oldest first."""
        return [Batch.parse(name) for name in self.marked(_COMMIT_MARKER)]

    def begin(
        self, kind: str, writer: str = "", label: str = "", dated_by: str = ""
    ) -> Batch:
        """Return the next batch to write, with a directory name unique to this attempt."""
        next_number = max((batch.number + 1 for batch in self.batches()), default=0)
        return Batch(next_number, kind, writer, label, dated_by, uuid.uuid4().hex[:12])

    def complete(self, batch: Batch) -> None:
        """Commit a written batch, failing if another batch was committed since it began."""
        if any(other.number >= batch.number for other in self.batches()):
            raise FileExistsError(f"another job has written to {self.path}")
        self.create(f"{batch.name}/{_COMMIT_MARKER}")


class Table:
    """A table made up of the latest full snapshot under a path and all subsequent batches.

    With ``dated_by``, data is partitioned by month and clustered by day on that column. With a
    ``schema``, an unwritten table reads as empty; without one, the schema is inferred from the files.

    A stream passes its ID as ``writer`` and a micro-batch ID with each write. Micro-batches that are
    already committed are skipped, so replay after a restart is idempotent. Other jobs may append to
    a stream's table, but a stream cannot append to a table populated by another job.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        dated_by: str | None = None,
        writer: str = "",
    ):
        self._spark = spark
        self._folder = BatchStore(spark, path)
        self._dated_by, self._writer = dated_by, writer
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def batches(self, kind: str | None = None) -> list[Batch]:
        """Return the table's active batches, optionally filtered by ``kind``."""
        committed = self._folder.batches()
        snapshot_index = max(
            (i for i, batch in enumerate(committed) if batch.kind == FULL), default=0
        )
        return [
            batch for batch in committed[snapshot_index:] if kind in (None, batch.kind)
        ]

    @property
    def dated_by(self) -> str:
        """The date column used for partitioning, as configured or as stored; empty if none."""
        return self._dated_by or next((batch.dated_by for batch in self.batches()), "")

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self.batches())

    def is_made_from(self, source_fingerprint: str) -> bool:
        """Return whether the latest ``replace`` recorded this source fingerprint."""
        return any(
            batch.label == _hash_origin(source_fingerprint)
            for batch in self.batches(FULL)
        )

    def is_streamed(self) -> bool:
        """Return whether the table is maintained by a stream."""
        return any(batch.writer for batch in self.batches())

    def replace(
        self,
        df: DataFrame,
        source_fingerprint: str = "",
        on_aside: RejectedRowsHandler | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows.

        With ``on_aside``, a date-partitioned table writes rejected rows to a separate partition in
        the same pass. The callback receives their ``REJECT_REASON_COLUMN`` fields before the commit.
        """
        batch = self._begin(FULL, self._writer, _hash_origin(source_fingerprint))
        self._write(batch, df, on_aside)
        return self._scan([batch]).drop(BATCH_COLUMN, _MONTH)

    def replace_month(self, df: DataFrame, month: date) -> None:
        """Overwrite one month of a date-partitioned table. An empty ``df`` clears the month."""
        self._write(
            self._begin(ONE_MONTH, "", _format_month(month).replace("-", "_")), df
        )

    def rewrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with rows derived from it, keeping its owner's writer ID and label."""
        batches = self.batches()
        writer_labels = [
            (b.writer, b.label) for b in batches if b.writer or b.kind == FULL
        ] or [("", "")]
        self._write(self._begin(FULL, *writer_labels[-1]), df)
        return self.read()

    def append(
        self,
        df: DataFrame,
        batch: int | None = None,
        on_aside: RejectedRowsHandler | None = None,
    ) -> None:
        """Append rows, skipping the write if the micro-batch ID ``batch`` is already committed."""
        self._add(APPEND, df, batch, on_aside)

    def revise(self, df: DataFrame, batch: int | None = None) -> None:
        """Append new row versions. Superseded versions remain, so readers must filter them out."""
        self._add(CHANGES, df, batch)

    def append_new(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append only the rows whose key is not yet in the table, so reruns are idempotent."""
        self._adopt_columns(df)
        if self.exists():
            existing_keys_df = (
                self.read(matching=df.select(*key_columns))
                .select(*key_columns)
                .distinct()
            )
            df = attach(df, existing_keys_df, key_columns, "left_anti")
        self.append(df)

    def read(
        self, matching: DataFrame | None = None, days: DayRange | None = None
    ) -> DataFrame:
        """Read the table, optionally pruned to ``days``. Later filters are also pushed down.

        ``matching`` holds a subset of the table's columns and filters the rows with a semi join. If
        it includes the ``dated_by`` column, only the matching days are scanned.
        """
        return self.history(matching, days).drop(BATCH_COLUMN)

    def history(
        self,
        matching: DataFrame | None = None,
        days: DayRange | None = None,
        kind: str | None = None,
    ) -> DataFrame:
        """Like ``read``, but include ``BATCH_COLUMN`` and optionally filter batches by ``kind``."""
        df = self._scan(self.batches(kind))
        dated_by = self.dated_by
        if days and dated_by:
            month_filter = col(_MONTH).between(
                _format_month(days.first), _format_month(days.last)
            )
            df = df.filter(month_filter & _day(dated_by).between(days.first, days.last))
        if matching is None:
            return df.drop(_MONTH)
        key_lookup = Lookup(matching.distinct(), matching.columns)
        if dated_by in matching.columns:
            month_days = (
                key_lookup.table.select(_month_partition_expr(dated_by), _day(dated_by))
                .distinct()
                .collect()
            )
            day_filter = _day(dated_by).isin(
                {day for _, day in month_days if day}
            ) | isnull(dated_by)
            df = df.filter(
                col(_MONTH).isin({month for month, _ in month_days}) & day_filter
            )
        return key_lookup.join(df.drop(_MONTH), "left_semi", salted=False)

    def obsolete_folders(self) -> list[str]:
        """List the paths of superseded and abandoned batches, which a retention job may delete."""
        active_batches = self.batches()
        all_batches = (
            Batch.parse(name)
            for name in self._folder.names()
            if name.startswith(BATCH_COLUMN)
        )
        candidates = (
            batch
            for batch in all_batches
            if active_batches and batch.number <= active_batches[-1].number
        )
        return [
            f"{self._folder.path}/{batch.name}"
            for batch in candidates
            if batch not in active_batches
        ]

    def _begin(self, kind: str, writer: str, label: str) -> Batch:
        return self._folder.begin(kind, writer, label, self.dated_by)

    def _add(
        self,
        kind: str,
        df: DataFrame,
        batch_id: int | None,
        on_aside: RejectedRowsHandler | None = None,
    ) -> None:
        active_batches = self.batches()
        label = "" if batch_id is None else str(batch_id)
        if self._writer and active_batches and active_batches[0].writer != self._writer:
            raise ValueError(f"{self._folder.path} was filled by another job")
        self._adopt_columns(df)
        if not (
            label
            and (self._writer, label) in {(b.writer, b.label) for b in active_batches}
        ):
            self._write(
                self._begin(kind if active_batches else FULL, self._writer, label),
                df,
                on_aside,
            )

    def _adopt_columns(self, df: DataFrame) -> None:
        self._schema = self._schema or df.drop(REJECT_REASON_COLUMN).schema

    def _write(
        self, batch: Batch, df: DataFrame, on_aside: RejectedRowsHandler | None = None
    ) -> None:
        path = f"{self._folder.path}/{batch.name}"
        self._adopt_columns(df)
        if batch.dated_by:
            is_rejected = (
                col(REJECT_REASON_COLUMN).isNotNull() if on_aside else lit(False)
            )
            partition_value = when(is_rejected, REJECT_REASON_COLUMN).otherwise(
                _month_partition_expr(batch.dated_by)
            )
            tagged_df = df.withColumns(
                {_MONTH: partition_value, "_day": _day(batch.dated_by)}
            )
            clustered_df = tagged_df.hint("rebalance", "_day").sortWithinPartitions(
                _MONTH, "_day"
            )
            clustered_df.drop("_day").write.partitionBy(_MONTH).parquet(path)
            # An empty partitioned write creates no data files, so add one to preserve the schema.
            if not any(
                name.startswith(_MONTH) for name in self._folder.names(batch.name)
            ):
                df.limit(0).write.parquet(f"{path}/{_MONTH}={_NO_MONTH}")
        else:
            df.write.parquet(path)
        if on_aside:
            written_df = self._spark.read.schema(tagged_df.drop("_day").schema).parquet(
                path
            )
            on_aside(
                written_df.filter(col(_MONTH) == REJECT_REASON_COLUMN).select(
                    f"{REJECT_REASON_COLUMN}.*"
                )
            )
        self._folder.complete(batch)

    def _scan(self, batches: Sequence[Batch]) -> DataFrame:
        if not (batches or self._schema):
            raise FileNotFoundError(
                f"no table has been published in {self._folder.path}"
            )
        paths = [f"{self._folder.path}/{batch.name}" for batch in batches]
        df = _read(self._spark, self._folder.path, paths, self._schema)
        df = df.withColumn(
            BATCH_COLUMN, substring_index(BATCH_COLUMN, "-", 1).cast("long")
        ).drop(REJECT_REASON_COLUMN)
        month_overwrites = {
            b.label.replace("_", "-"): b.number for b in batches if b.kind == ONE_MONTH
        }
        for month, batch_number in month_overwrites.items():
            df = df.filter((col(_MONTH) != month) | (col(BATCH_COLUMN) >= batch_number))
        return (
            df.filter(~col(_MONTH).eqNullSafe(REJECT_REASON_COLUMN))
            if _MONTH in df.columns
            else df
        )


def publish_table(
    df: DataFrame, out_dir: str | None, table_name: str, dated_by: str | None = None
) -> DataFrame:
    """Overwrite a table in the job's output directory with ``df`` and return the stored rows."""
    spark = df.sparkSession
    return Table(
        spark, f"{resolve_output_dir(spark, out_dir)}/{table_name}", dated_by=dated_by
    ).replace(df)


def _read(
    spark: SparkSession, base_path: str, paths: list[str], schema: StructType | None
) -> DataFrame:
    schema = schema and StructType([*schema]).add(BATCH_COLUMN, "string").add(
        _MONTH, "string"
    )
    if not paths:
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return spark.range(1).select(null_columns).limit(0)
    reader = spark.read.options(basePath=base_path, mergeSchema=True)
    return (reader.schema(schema) if schema else reader).parquet(*paths)


def _day(column: str) -> Column:
    return col(column).cast("date")


def _month_partition_expr(column: str) -> Column:
    return coalesce(substring(_day(column).cast("string"), 1, 7), lit(_NO_MONTH))


def _format_month(day: date) -> str:
    return day.isoformat()[:7]


def _hash_origin(source_fingerprint: str) -> str:
    return (
        source_fingerprint
        and hashlib.sha256(source_fingerprint.encode()).hexdigest()[:16]
    )
