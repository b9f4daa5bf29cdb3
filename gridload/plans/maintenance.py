"""Compaction job that keeps table reads fast as batches accumulate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridload.operators.revisions import keep_latest_revisions
from gridload.scratch import resolve_output_dir
from gridload.sources.store import CHANGES, Table
from gridload.sources.tables import current_readings, load_readings


def compact_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str = "readings",
    key: Sequence[str] = (),
) -> DataFrame:
    """Rewrite a table's current rows as a single batch, dropping superseded rows.

    To compact in place, pass ``data_dir`` as ``out_dir`` while no other job is writing to the
    table. ``key`` is required for any table with revised rows other than ``readings``.
    """
    source = Table(
        spark, f"{data_dir}/{table}", dated_by="day" if table == "readings" else None
    )
    if table == "readings":
        current_df = (
            current_readings(source)
            if source.exists()
            else load_readings(spark, data_dir)
        )
    elif not source.batches(CHANGES):
        current_df = source.read()
    elif key:
        current_df = keep_latest_revisions(source.history(), key)
    else:
        raise ValueError(f"{table} has revised rows; name the key that they share")
    path = f"{resolve_output_dir(spark, out_dir)}/{table}"
    return Table(spark, path, dated_by=source.dated_by).rewrite(current_df)
