"""Scratch space on shared storage that all executors can access and that survives executor loss."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="gridload-")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _get_local_temp_dir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared directory."""
    return out_dir or f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"


def resolve_separate_output_dir(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> str:
    """Resolve the output directory, rejecting ``data_dir`` so output cannot shadow the input."""
    if out_dir and out_dir.rstrip("/") == data_dir.rstrip("/"):
        raise ValueError(
            "the new readings would hide their input; choose another folder"
        )
    return resolve_output_dir(spark, out_dir)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()
