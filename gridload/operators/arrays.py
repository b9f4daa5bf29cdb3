"""Generating rows from counts and searching sorted arrays, both inside generated code."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, least, lit, sequence, when

from gridload.operators.joins import get_deterministic_columns
from gridload.settings import SHUFFLE_PARTITIONS

_ROWS_PER_CHUNK = 65_536


def repeat_rows(
    df: DataFrame, count: Column, index: str, spread: bool = False
) -> DataFrame:
    """Repeat each row ``count`` times, numbered from 0 in the column ``index``.

    Rows are generated in chunks, so that no count needs one huge array. With ``spread`` the chunks
    are shuffled first, which pays when a few rows stand for most of the output.
    """
    last, start = col("_last"), col("_start")
    chunks = (
        df.withColumn("_last", count.cast("long") - 1)
        .filter(last >= 0)
        .withColumn("_start", explode(sequence(lit(0), last, lit(_ROWS_PER_CHUNK))))
    )
    if spread:
        chunks = chunks.repartition(
            SHUFFLE_PARTITIONS.get(df.sparkSession), *get_deterministic_columns(chunks)
        )
    numbers = sequence(start, least(start + (_ROWS_PER_CHUNK - 1), last))
    return chunks.withColumn(index, explode(numbers)).drop("_last", "_start")


def count_leading(
    df: DataFrame,
    array: str,
    holds: Callable[[Column], Column],
    max_length: int,
    result: str,
) -> DataFrame:
    """Count by binary search the elements at the front of ``array`` for which ``holds`` is true.

    It must be false for all later elements. A null array counts as empty.
    """
    found = col("_found")
    df = df.withColumn("_found", lit(0))
    for power in reversed(range(max_length.bit_length())):
        further = found + 2**power
        step = when(holds(get(array, further - 1)), further).otherwise(found)
        df = df.withColumn("_found", step)
    # Filters are not pushed below a generator. Without this one, a filter on the result would be
    # rewritten in terms of every step, and triple in size with each.
    return df.withColumn(result, explode(F.array(found))).drop("_found")
