"""Select the latest version of rows that were revised in later batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, zeroifnull

from gridload.operators.joins import Lookup
from gridload.schema import BATCH_COLUMN


def keep_latest_revisions(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``BATCH_COLUMN``.

    Assumes keys are unique within each batch. Null is treated as a regular key value.
    """
    columns = [name for name in history.columns if name != BATCH_COLUMN]
    latest = max_by(
        struct(*(name for name in columns if name not in key)), BATCH_COLUMN
    )
    return (
        history.groupBy(*key)
        .agg(latest.alias("_row"))
        .select(*key, "_row.*")
        .select(columns)
    )


def drop_superseded(
    history: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop rows whose key has a later ``BATCH_COLUMN`` in ``changes``. Keys need not be unique.

    Only ``changes`` is aggregated, so filters on the result still push down to the history scan.
    """
    latest_batches = changes.groupBy(*key).agg(F.max(BATCH_COLUMN).alias("_changed_in"))
    joined = Lookup(latest_batches, key).join(history, "left", salted=False)
    return joined.filter(col(BATCH_COLUMN) >= zeroifnull("_changed_in")).drop(
        BATCH_COLUMN, "_changed_in"
    )
