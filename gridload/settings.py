"""Size thresholds read from the Spark config. They affect work distribution, never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark configuration setting."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)

# Lookup tables up to this size are broadcast; larger ones use a salted join.
BROADCAST_BYTES = IntSetting("spark.gridload.broadcastBytes", 64 * 2**20)

# Groups with at most this many rows are not worth splitting and run in a single task.
SMALL_GROUP_ROWS = IntSetting("spark.gridload.smallGroupRows", 100_000)

# Maximum input size per streaming micro-batch.
BATCH_BYTES = IntSetting("spark.gridload.batchBytes", 16 * 2**30)
