"""Schema-agnostic helpers for numbering rows, adding columns and filtering."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from gridload.operators.arrays import repeat_rows
from gridload.operators.joins import Lookup, attach
from gridload.scratch import checkpoint
from gridload.settings import SMALL_GROUP_ROWS

_MAX_BUCKETS = 2**16
_MIN_BUCKET_ROWS = 64
_SAMPLING_STEPS = 2**40


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def hash_sample(docs: DataFrame, n_docs: int) -> DataFrame:
    """Deterministically sample about ``n_docs`` documents across the table by hashing their ids."""
    threshold = _SAMPLING_STEPS * min(n_docs / max(docs.count(), 1), 1)
    return docs.filter(pmod(xxhash64("doc_id"), lit(_SAMPLING_STEPS)) < threshold)


def wrap_rows(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Add working columns, nesting the input columns in a ``row`` struct to avoid name clashes."""
    aliased_cols = (column.alias(name) for name, column in working_cols.items())
    return df.select(struct("*").alias("row"), *aliased_cols)


def unwrap_rows(wrapped: DataFrame, **results: Column) -> DataFrame:
    """Restore the original columns and append ``results``, replacing columns of the same name."""
    cols = [
        name
        for name in wrapped.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return wrapped.select(
        *(col("row")[name].alias(name) for name in cols),
        *(column.alias(name) for name, column in results.items()),
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded``, using a null-safe anti join.

    The texts are not shuffled as long as the excluded ids are small enough to broadcast.
    """
    ids = excluded.select("doc_id").distinct()
    return unwrap_rows(
        attach(wrap_rows(docs, doc_id=col("doc_id")), ids, ["doc_id"], "left_anti")
    )


def deduplicate_rows(df: DataFrame, *key_cols: str) -> DataFrame:
    """Keep the last row per ``doc_id`` and ``key_cols``, ordered by ``text``, then the row's JSON.

    Only rows with a duplicate id are shuffled. All rows with a null id are kept.
    """
    counts = df.filter(col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = counts.filter(col("count") > 1).select("doc_id")
    if duplicate_ids.count() == 0:
        return df
    duplicates = Lookup(duplicate_ids, ["doc_id"])
    row_struct = struct(*df.columns)
    last_row = max_by(row_struct, struct("text", to_json(row_struct))).alias("last")
    deduplicated = (
        duplicates.join(df, "left_semi").groupBy("doc_id", *key_cols).agg(last_row)
    )
    return duplicates.join(df, "left_anti").unionByName(deduplicated.select("last.*"))


def number_rows_in_small_groups(df: DataFrame, group_col: str) -> DataFrame:
    """Like ``number_rows_in_order``, but for mostly small groups, which need only one shuffle."""
    is_large = col("count") > SMALL_GROUP_ROWS.get(df.sparkSession)
    large = Lookup(
        df.groupBy(group_col).count().filter(is_large).select(group_col), [group_col]
    )
    window = Window.partitionBy(group_col).orderBy(
        *(c for c in df.columns if c != group_col)
    )
    position = row_number().over(window).cast("long") - 1
    if large.table.isEmpty():
        return df.withColumn("place", position)
    small = large.join(df, "left_anti").withColumn("place", position)
    return small.unionByName(
        number_rows_in_order(large.join(df, "left_semi"), group_col)
    )


def number_rows_in_order(
    df: DataFrame, group_col: str, weight: Column | int = 1
) -> DataFrame:
    """Add ``place``, each row's zero-based position in its group, ordered by the other columns.

    Each row occupies ``weight`` positions. No task sorts an entire group, even with many ties:
    duplicate rows are aggregated to counts, the distinct rows are range-partitioned, and each
    partition is offset by the total size of the preceding ones.
    """

    def exclusive_sum(keys: Sequence[str], order_cols: Sequence[str]) -> Column:
        return F.sum("taken").over(
            Window.partitionBy(*keys).orderBy(*order_cols)
        ) - col("taken")

    sort_cols = [c for c in df.columns if c != group_col]
    range_key = [group_col, "range"]
    distinct = df.groupBy(df.columns).agg(count("*").alias("copies"))
    partitioned = distinct.repartitionByRange(group_col, *sort_cols)
    with_range = checkpoint(
        partitioned.withColumns(
            {"range": spark_partition_id(), "taken": col("copies") * weight}
        )
    )
    sizes = with_range.groupBy(range_key).agg(F.sum("taken").alias("taken"))
    offsets = sizes.select(
        *range_key, exclusive_sum([group_col], ["range"]).alias("start")
    )
    joined = attach(
        with_range.withColumn("within", exclusive_sum(range_key, sort_cols)),
        offsets,
        range_key,
    )
    position = (col("start") + col("within") + col("copy") * weight).alias("place")
    return repeat_rows(joined, col("copies"), "copy", spread=True).select(
        *df.columns, position
    )


def group_sizes(df: DataFrame, group_col: str) -> dict[int, int]:
    """Collect the row count for each value of an integer column with bounded cardinality."""
    return dict(df.groupBy(group_col).count().collect())


def rank_in_groups(
    df: DataFrame, group_col: str, sizes: Mapping[int, int], id_cols: Sequence[str]
) -> DataFrame:
    """Add ``rank``, a contiguous zero-based row number within each of a small number of groups.

    A window over a group would sort all its rows in one task. Instead, rows are bucketed by a hash
    of ``id_cols``, numbered within each bucket, and offset by the sizes of the preceding buckets.
    The order is pseudo-random and depends only on the data. Both broadcast tables have at most
    one row per group plus 65,536.
    """
    rows_per_bucket = max(_MIN_BUCKET_ROWS, -(-sum(sizes.values()) // _MAX_BUCKETS))
    n_buckets = [-(-size // rows_per_bucket) for size in sizes.values()]
    layout = pa.table(
        {
            group_col: pa.array(sizes, pa.int64()),
            "buckets": pa.array(n_buckets, pa.int64()),
        }
    )
    bucketed = df.join(
        broadcast(df.sparkSession.createDataFrame(layout)), group_col
    ).withColumn("bucket", pmod(xxhash64(*id_cols), "buckets"))
    running_total = F.sum("count").over(Window.partitionBy(group_col).orderBy("bucket"))
    offsets = (
        bucketed.groupBy(group_col, "bucket")
        .count()
        .withColumn("before", running_total - col("count"))
    )
    position = row_number().over(
        Window.partitionBy(group_col, "bucket").orderBy(*id_cols)
    )
    return (
        bucketed.withColumn("place", position)
        .join(broadcast(offsets), [group_col, "bucket"])
        .select(*df.columns, (col("before") + col("place") - 1).alias("rank"))
    )
