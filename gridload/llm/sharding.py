"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer, 2005).

Each shard gets a weighted score from a hash of its index and the record's key, and the record goes
to the highest-scoring shard. Scores are independent of the other shards, so adding a shard only
moves records into it, retiring one only moves records out of it, and no other records move.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    floor,
    lit,
    ln,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from gridload.llm.rows import group_sizes, rank_in_groups, unwrap_rows, wrap_rows

_FRACTION_BITS = 52


def shard_for_key(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard for a key. Shard ``i`` gets a share of keys proportional to ``weights[i]``.

    A weight of 0 retires a shard without renumbering the others. Keys are hashed as strings, so 7
    and "7" map to the same shard. All null keys also share one shard.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )

    def score(weight: Column, shard: Column) -> Column:
        hash_bits = shiftrightunsigned(
            xxhash64(key.cast("string"), shard), 64 - _FRACTION_BITS
        )
        exponential_sample = -ln((hash_bits + 0.5) / float(2**_FRACTION_BITS))
        return struct(
            (weight / exponential_sample).alias("speed"), shard.alias("shard")
        )

    return array_max(transform(lit([float(weight) for weight in weights]), score))[
        "shard"
    ]


def assign_shards(
    records: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    id_col: str = "doc_id",
) -> DataFrame:
    """Add ``shard``, derived from ``key``, and ``slot``, as computed by ``assign_slots``."""
    return assign_slots(
        records.withColumn("shard", shard_for_key(col(key), weights)), id_col
    )


def assign_slots(sharded: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add ``slot``, each record's contiguous zero-based position within its ``shard``.

    Slots follow a pseudo-random order of ``id_col``, which should be unique per record to avoid
    skew when many records share a key. Duplicate rows get adjacent slots in the same shard. The
    shard and id columns are scanned three times, so it is best to checkpoint narrow records first.
    """
    wrapped = wrap_rows(sharded, shard=col("shard"), identity=col(id_col))
    ranked = rank_in_groups(
        wrapped, "shard", group_sizes(wrapped, "shard"), ["identity"]
    )
    return unwrap_rows(ranked, shard=col("shard"), slot=col("rank"))


def find_moved_records(
    records: DataFrame, old: Sequence[float], new: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Return the records reassigned by a change of weights, with ``from_shard`` and ``to_shard``."""
    shards = {
        "from_shard": shard_for_key(col(key), old),
        "to_shard": shard_for_key(col(key), new),
    }
    return records.withColumns(shards).filter(col("from_shard") != col("to_shard"))


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write a new Parquet dataset partitioned by shard, with consecutive slots in each file."""
    repartitioned = sharded.repartition("shard", floor(col("slot") / rows_per_file))
    writer = repartitioned.sortWithinPartitions("shard", "slot").write
    writer.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(path)
