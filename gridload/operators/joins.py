"""Many-to-one joins that handle skewed join keys.

The number of zones grows with the data, so even a table with one row per zone may be large. Each
lookup table is broadcast only if its estimated size fits the threshold; otherwise the skewed keys
are salted.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from gridload.scratch import checkpoint
from gridload.settings import BROADCAST_BYTES, SHUFFLE_PARTITIONS, SMALL_GROUP_ROWS

SALT_COUNT = "_pieces"
_SALT = "_salt"
_DETERMINISTIC_TYPES = (StringType, IntegralType, DateType, TimestampNTZType)
_WORD_BYTES = 8
# Salt buckets are hash-partitioned, so each task needs several for an even distribution.
_SALTS_PER_TASK = 8
# Enough samples to estimate the size of any potentially skewed group to within about 10%.
_SAMPLES_PER_SMALL_GROUP = 200


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def get_deterministic_columns(df: DataFrame) -> list[str]:
    """Return the columns that are stable across task retries, unlike floating-point sums."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, _DETERMINISTIC_TYPES)
    ]


class SkewedGroups(NamedTuple):
    """Groups too large for one task: their keys with ``SALT_COUNT``, and rows per salt bucket."""

    table: DataFrame
    piece_rows: float


def find_skewed_groups(df: DataFrame, keys: Sequence[str]) -> SkewedGroups | None:
    """Sample ``df`` to find the groups that need salting, or return None if there are none.

    There are at most a few per shuffle partition, so their table can always be broadcast. Salt
    buckets are sized so that no unsalted group is much larger than one bucket.
    """
    spark = df.sparkSession
    threshold = SMALL_GROUP_ROWS.get(spark)
    n_buckets = SHUFFLE_PARTITIONS.get(spark) * _SALTS_PER_TASK
    fraction = min(_SAMPLES_PER_SMALL_GROUP / threshold, 1.0)
    sizes = (
        df.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((F.count("*") / fraction).alias("_rows"))
    )
    largest = (
        sizes.filter(col("_rows") > threshold)
        .orderBy(desc("_rows"))
        .limit(n_buckets)
        .toArrow()
    )
    counts = largest["_rows"].to_pylist()
    rows_per_bucket = max(threshold / _SALTS_PER_TASK, sum(counts) / n_buckets, 1)
    n_skewed = sum(count > rows_per_bucket for count in counts)
    if not n_skewed:
        return None
    groups = spark.createDataFrame(largest.slice(0, n_skewed), sizes.schema)
    salt_count = ceil(col("_rows") / rows_per_bucket).alias(SALT_COUNT)
    return SkewedGroups(broadcast(groups.select(*keys, salt_count)), rows_per_bucket)


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle-join ``rows`` to ``table``, replicating the table's rows only for skewed keys."""
    skewed = find_skewed_groups(rows, keys)
    if skewed is None:
        return join_on(rows, table, keys, how)
    salt_count = coalesce(col(SALT_COUNT), lit(1))
    # A retried task must send each row to the same partition, so the salt is neither random nor
    # derived from doubles, which may be sums. The partition id spreads out exact duplicates.
    salt = pmod(
        xxhash64(spark_partition_id(), *get_deterministic_columns(rows)), salt_count
    )
    all_salts = explode(sequence(lit(0), salt_count - 1))
    salted = (
        join_on(rows, skewed.table, keys, "left")
        .withColumn(_SALT, salt)
        .drop(SALT_COUNT)
    )
    replicated = (
        join_on(table, skewed.table, keys, "left")
        .withColumn(_SALT, all_salts)
        .drop(SALT_COUNT)
    )
    return join_on(salted, replicated, [*keys, _SALT], how).drop(_SALT)


class Lookup:
    """A lookup table with one row per key, checkpointed and sized once for reuse in joins.

    If it ``fits`` within the broadcast threshold, the other side of the join is not shuffled.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = checkpoint(table)
        self._keys = keys
        size_bytes = (
            self.table.agg(F.sum(_estimate_row_bytes(table.schema))).first()[0] or 0
        )
        self.fits = size_bytes <= BROADCAST_BYTES.get(table.sparkSession)

    def join(
        self, rows: DataFrame, how: str = "inner", salted: bool = True
    ) -> DataFrame:
        """Join ``rows`` (the left side) to the lookup table using null-safe equality.

        Salting blocks predicate pushdown for downstream filters. Set ``salted=False`` to allow
        pushdown and leave skewed keys to Spark's adaptive skew join.
        """
        if self.fits:
            return join_on(rows, broadcast(self.table), self._keys, how)
        return (salted_join if salted else join_on)(rows, self.table, self._keys, how)


def attach(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` on ``keys``; see ``Lookup``."""
    return Lookup(table, keys).join(rows, how)


def attach_scalars(rows: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row using a scalar subquery."""
    subquery = scalars.select(struct(*scalars.columns)).scalar()
    return rows.withColumn("_shared", subquery).select(*rows.columns, "_shared.*")


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the size of a row in a hash table, in bytes."""
    sizes = (_estimate_value_bytes(col(field.name), field.dataType) for field in schema)
    return sum(sizes, lit(4 * _WORD_BYTES).cast("long"))


def _estimate_value_bytes(value: Column, kind: DataType) -> Column | int:
    if isinstance(kind, StructType):
        return sum(
            (_estimate_value_bytes(value[f.name], f.dataType) for f in kind),
            2 * _WORD_BYTES,
        )
    if isinstance(kind, StringType | BinaryType):
        n_bytes = octet_length(value)
    elif isinstance(kind, ArrayType):
        initial = lit(_WORD_BYTES).cast("long")
        element_type = kind.elementType
        n_bytes = aggregate(
            value, initial, lambda acc, x: acc + _estimate_value_bytes(x, element_type)
        )
    else:
        return _WORD_BYTES
    return coalesce(n_bytes, lit(0)) + _WORD_BYTES
