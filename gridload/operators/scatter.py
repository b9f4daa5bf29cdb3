"""Binning and sampling for demand-temperature scatter plots with too many points to render."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from gridload.functions.numbers import int_div
from gridload.operators.arrays import repeat_rows
from gridload.operators.joins import Lookup, attach
from gridload.operators.regression import X, Y
from gridload.operators.selection import drop_missing
from gridload.schema import ZONE_KEY

_LONG_BITS, _LONG_LIMIT = 64, 2.0**63
_POINT_COLUMNS = ("location", "datetime_hourly", X, Y)


def demand_temperature_density(readings: DataFrame, load_bins: int = 50) -> DataFrame:
    """Count each zone's points in bins of one degree by ``1 / load_bins`` of normalised load."""

    def fits_in_long(value: Column) -> Column:
        return (value >= -_LONG_LIMIT) & (value < _LONG_LIMIT)

    t_f, scaled_load = col(X), col(Y) * load_bins
    points = readings.filter(fits_in_long(t_f) & fits_in_long(scaled_load))
    cells = points.groupBy(
        "location", floor(t_f).alias("t_bin"), floor(scaled_load).alias("load_bin")
    ).agg(count("*").alias("n_points"))
    zone_counts = points.groupBy("location").agg(count("*").alias("n_zone"))
    share = col("n_points") / col("n_zone")
    return attach(cells, zone_counts, ZONE_KEY).select(
        *cells.columns, share.alias("share")
    )


def scatter_sample(readings: DataFrame, size: int = 500, seed: int = 0) -> DataFrame:
    """Sample ``size`` pairs per zone uniformly without replacement, adding a sampling ``weight``.

    A zone's n pairs are hashed into ``sqrt(n * size)`` buckets. The first stage uses only the
    bucket counts to assign each bucket a quota, and the second samples pairs within those buckets.
    At most ``size`` buckets per zone are therefore shuffled (a quarter of a year of hourly data),
    and no task sorts many more rows than there are buckets. The sample is deterministic regardless
    of input order or partitioning.
    """
    group_key = ["location", "n_pairs", "bucket"]
    sampled = _sample_per_group(
        select_candidate_pairs(readings, size, seed),
        group_key,
        _POINT_COLUMNS[1:],
        seed,
    )
    return sampled.select(
        *_POINT_COLUMNS, greatest(col("n_pairs") / size, lit(1.0)).alias("weight")
    )


def select_candidate_pairs(readings: DataFrame, size: int, seed: int) -> DataFrame:
    """Return the pairs in each sampled ``bucket`` with its ``quota`` and the zone's ``n_pairs``."""
    pairs = drop_missing(readings, [X, Y]).select(*_POINT_COLUMNS)
    zone_counts = pairs.groupBy("location").agg(count("*").alias("n_pairs"))
    bucket = pmod(xxhash64(*_POINT_COLUMNS), ceil(sqrt(col("n_pairs") * size)))
    bucketed = attach(pairs, zone_counts, ZONE_KEY).withColumn("bucket", bucket)
    sampled = _sample_per_group(
        bucketed.withColumn("quota", lit(size)), ZONE_KEY, ["bucket"], seed
    )
    key = ["location", "bucket"]
    quotas = Lookup(sampled.groupBy(key).agg(count("*").alias("quota")), key)
    return quotas.join(
        bucketed if quotas.fits else filter_sampled_buckets(bucketed, quotas.table)
    )


def filter_sampled_buckets(bucketed: DataFrame, sampled: DataFrame) -> DataFrame:
    """Drop rows whose ``location`` and ``bucket`` are not in ``sampled``, without shuffling them.

    A bitmap with one bit per bucket is a hundredth the size of an hourly zone's quotas, so it can
    be broadcast for a hundred times as many zones. If the bitmaps are also too large to broadcast,
    all rows are returned and the downstream join filters them.
    """
    word_index = int_div(col("bucket"), _LONG_BITS).cast("int")
    bit_index = (col("bucket") % _LONG_BITS).cast("int")
    bit = call_function("shiftleft", lit(1).cast("long"), bit_index)
    words = sampled.groupBy("location", word_index.alias("word")).agg(
        bit_or(bit).alias("bits")
    )
    zone_words = words.groupBy("location").agg(
        map_from_entries(collect_list(struct("word", "bits"))).alias("words"),
        sequence(lit(0), F.max("word")).alias("numbers"),
    )
    mask = transform(
        "numbers", lambda index: zeroifnull(try_element_at("words", index))
    )
    masks = Lookup(zone_words.select("location", mask.alias("mask")), ZONE_KEY)
    if not masks.fits:
        return bucketed
    return (
        masks.join(bucketed)
        .filter(bit_get(get("mask", word_index), bit_index) == 1)
        .drop("mask")
    )


def _sample_per_group(
    df: DataFrame, group_key: Sequence[str], item_key: Sequence[str], seed: int
) -> DataFrame:
    """Sample ``quota`` rows per group, uniformly without replacement.

    Each row gets an exponentially distributed arrival time derived from a hash of its item, and the
    earliest arrivals are selected. For duplicates of an item, each interarrival time is a new
    exponential variate divided by the number of copies remaining. Only the first ``quota`` copies
    therefore need an arrival time, regardless of how many duplicates there are.
    """

    def interarrival_time(copy_index: Column) -> Column:
        bits = shiftrightunsigned(
            xxhash64(*group_key, *item_key, copy_index.cast("long"), lit(seed)), 11
        )
        return -log((bits + 1) / 2**53) / (col("copies") - copy_index)

    def keep_earliest(candidates: DataFrame, arrival_time: Column) -> DataFrame:
        rank = row_number().over(group_window.orderBy("finish", *item_key))
        ranked = candidates.withColumn("finish", arrival_time).withColumn("place", rank)
        return ranked.filter(col("place") <= col("quota"))

    group_window = Window.partitionBy(*group_key)
    item_window = Window.partitionBy(*group_key, *item_key).orderBy("copy")
    item_counts = df.groupBy(*group_key, *item_key, "quota").agg(
        count("*").alias("copies")
    )
    copies = repeat_rows(
        keep_earliest(item_counts, interarrival_time(lit(0))),
        least("copies", "quota"),
        "copy",
    )
    return keep_earliest(
        copies, F.sum(interarrival_time(col("copy"))).over(item_window)
    )
