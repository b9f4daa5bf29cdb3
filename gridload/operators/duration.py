"""Load duration curves: a zone's loads in descending order, as fractions of its peak."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    percentile_approx,
    posexplode,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

from gridload.functions.clock import month_of
from gridload.functions.numbers import ceil_div, int_div
from gridload.operators.arrays import repeat_rows
from gridload.operators.joins import Lookup, attach, salted_join
from gridload.operators.ranking import select_percentile_rows, rank_values
from gridload.operators.selection import drop_missing, select_locations
from gridload.schema import ZONE_KEY
from gridload.scratch import checkpoint

_POSITIONS_PER_SEGMENT = 2048


def _peak_fraction() -> Column:
    return try_divide("energy", "peak").alias("peak_fraction")


def _ldc_index(length_col: str) -> Column:
    return zeroifnull(try_divide("position", col(length_col) - 1))


def _ranked(df: DataFrame, value: str, by: str) -> DataFrame:
    return rank_values(
        df.select(by, value).toDF("location", "energy"), "energy", ZONE_KEY
    )


def peak_load(df: DataFrame, value: str = "energy", by: str = "location") -> DataFrame:
    """Return each zone's maximum load, or null if it has no load values."""
    return df.groupBy(by).agg(F.max(value).alias("peak"))


def peak_normalize(
    df: DataFrame, value: str = "energy", by: str = "location"
) -> DataFrame:
    """Add ``peak_fraction``: the row's load divided by its zone's peak, null if that peak is 0."""
    peaks = peak_load(df, value, by).toDF(by, "_peak")
    fraction = try_divide(value, "_peak")
    return attach(df, peaks, [by]).withColumn("peak_fraction", fraction).drop("_peak")


def rank_load(df: DataFrame, value: str = "energy", by: str = "location") -> DataFrame:
    """Rank each zone's non-null loads in descending order, with ``position`` 0 at the peak."""
    ranked = _ranked(df, value, by).select("location", "position", "energy")
    return ranked.toDF(by, "position", value)


def duration_index(ranked: DataFrame, by: str = "location") -> DataFrame:
    """Add ``ldc_index`` to ranked rows: their position scaled linearly to the range 0 to 1."""
    lengths = ranked.groupBy(by).agg(count("*").alias("_length"))
    indexed = attach(ranked, lengths, [by]).withColumn(
        "ldc_index", _ldc_index("_length")
    )
    return indexed.drop("_length")


def load_duration_curve(
    df: DataFrame, value: str = "energy", by: str = "location"
) -> DataFrame:
    """Compute each zone's full load duration curve.

    Equivalent to combining ``rank_load``, ``duration_index`` and ``peak_normalize``.
    """
    return _ranked(df, value, by).select(
        col("location").alias(by),
        "position",
        col("energy").alias(value),
        _ldc_index("n_values").alias("ldc_index"),
        _peak_fraction(),
    )


def align_curves(curves: DataFrame, left: str, right: str) -> DataFrame:
    """Align two zones' curves by position, as ``left_fraction`` and ``right_fraction``.

    The result uses the left zone's ``ldc_index`` and drops the lowest loads of the longer curve.
    Grouping by position reads ``curves`` once, whereas a self-join would compute them twice.
    """

    def get_zone_value(zone: str, column: str) -> Column:
        return F.max(when(col("location") == zone, col(column)))

    return (
        select_locations(curves, [left, right])
        .groupBy("position")
        .agg(
            get_zone_value(left, "ldc_index").alias("ldc_index"),
            get_zone_value(left, "peak_fraction").alias("left_fraction"),
            get_zone_value(right, "ldc_index").alias("right_index"),
            get_zone_value(right, "peak_fraction").alias("right_fraction"),
        )
        .transform(drop_missing, ["ldc_index", "right_index"])
        .drop("right_index")
    )


def monthly_duration_curves(readings: DataFrame) -> DataFrame:
    """Compute a curve per zone and month at 101 exact percentiles, so any two are comparable."""
    with_month = drop_missing(readings, ["day"]).withColumn("month", month_of("day"))
    points = select_percentile_rows(
        rank_values(with_month, "energy", ["location", "month"])
    )
    return points.select("location", "month", "percent", "energy", _peak_fraction())


def curve_vectors(readings: DataFrame) -> DataFrame:
    """Return a ``curve`` array of 101 peak fractions per non-null zone with a positive peak."""
    ranked = rank_values(drop_missing(readings, ZONE_KEY), "energy", ZONE_KEY).filter(
        col("peak") > 0
    )
    curve = sort_array(collect_list(col("energy") / col("peak")), asc=False)
    return select_percentile_rows(ranked).groupBy("location").agg(curve.alias("curve"))


def load_exceedance(readings: DataFrame, step: int = 5) -> DataFrame:
    """Count loads at or above every ``step`` percent of peak, per zone with a positive peak."""
    loads = drop_missing(readings, ["energy"]).select("location", "energy")
    peaks = peak_load(loads).filter(col("peak") > 0)
    counts = [count_if(col("peak_fraction") >= p / 100) for p in range(0, 101, step)]
    return (
        attach(loads, peaks, ZONE_KEY)
        .select("location", _peak_fraction())
        .groupBy("location")
        .agg(count("*").alias("n_loads"), array(*counts).alias("counts"))
        .select(
            "location", "n_loads", posexplode("counts").alias("level", "n_at_or_above")
        )
        .select(
            "location",
            (col("level") * step).alias("percent"),
            "n_at_or_above",
            (col("n_at_or_above") / col("n_loads")).alias("time_share"),
        )
    )


def inner_quantiles(step: int) -> list[float]:
    """Return the quantiles at every ``step`` percent along a curve, excluding the endpoints."""
    if not 0 < step < 100 or 100 % step:
        raise ValueError(f"the step must be a proper divisor of 100, not {step}")
    return [1 - percent / 100 for percent in range(step, 100, step)]


def sketch_curves(readings: DataFrame, step: int, rank_error: float) -> DataFrame:
    """Return each zone's ``n_loads`` and approximate load ``curve`` at every ``step`` percent.

    The endpoints are exact, and every other point is an observed load within
    ``rank_error * n_loads`` positions of the target rank. This is a single aggregation, so it also
    supports streaming.
    """
    # Reserve half of the error budget for any error introduced by merging sketches.
    interior = percentile_approx(
        "energy", inner_quantiles(step), accuracy=int(2 / rank_error)
    )
    curve = concat(array(F.max("energy")), interior, array(F.min("energy")))
    loads = drop_missing(readings, ["energy"])
    return loads.groupBy("location").agg(
        count("*").alias("n_loads"), curve.alias("curve")
    )


def explode_curves(curves: DataFrame, step: int) -> DataFrame:
    """Explode the ``curve`` array into one row per point, adding ``percent`` and ``energy``."""
    points = curves.select("*", posexplode("curve").alias("point", "energy"))
    return points.withColumn("percent", col("point") * step).drop("point")


def approx_duration_curve(readings: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Approximate each zone's curve at 101 points in one pass, shuffling only quantile sketches."""
    curves = sketch_curves(readings, 1, rank_error).withColumn("peak", col("curve")[0])
    points = explode_curves(curves, 1)
    return points.select("location", "percent", "n_loads", "energy", _peak_fraction())


def pair_curve_gaps(readings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute the mean and max curve gap for each ``left_location``, ``right_location`` pair.

    Curves are aligned by position and truncated to the shorter one. They are shuffled in
    fixed-length segments, and each pair joins only the segments it needs, so comparing the largest
    zone with many small ones moves only the start of its curve. Symmetric pairs are computed once.
    """
    pair_cols = ["left_location", "right_location"]
    pairs = checkpoint(drop_missing(pairs, pair_cols).select(*pair_cols).distinct())
    pairs = pairs.withColumns({"a": least(*pair_cols), "b": greatest(*pair_cols)})
    zones = pairs.select(explode(array(*pair_cols)).alias("location")).distinct()
    loads = attach(readings.select("location", "energy"), zones, ZONE_KEY)
    segments = checkpoint(_curve_segments(loads))
    lengths = Lookup(
        segments.filter(col("segment") == 0).select("location", "n_values"), ZONE_KEY
    )
    for side in ("left", "right"):
        pairs = lengths.join(pairs.withColumn("location", col(f"{side}_location")))
        pairs = pairs.withColumnRenamed("n_values", f"n_{side}")

    n_matched = least("n_left", "n_right").alias("n_matched")
    n_segments = ceil_div(col("n_matched"), _POSITIONS_PER_SEGMENT)
    pair_segments = repeat_rows(
        pairs.select("a", "b", n_matched).distinct(), n_segments, "segment"
    )
    for side in "ab":
        side_segments = segments.select(
            col("location").alias(side), "segment", col("fractions").alias(f"of_{side}")
        )
        pair_segments = salted_join(pair_segments, side_segments, [side, "segment"])
    gap = F.abs(col("fraction") - get("of_b", col("place")))
    gaps = (
        pair_segments.select(
            "a", "b", "of_b", posexplode("of_a").alias("place", "fraction")
        )
        .groupBy("a", "b")
        .agg(avg(gap).alias("mean_gap"), F.max(gap).alias("max_gap"))
    )
    return pairs.join(gaps, ["a", "b"]).select(
        *pair_cols, "n_left", "n_right", "mean_gap", "max_gap"
    )


def _curve_segments(loads: DataFrame) -> DataFrame:
    segment = int_div(col("position"), _POSITIONS_PER_SEGMENT).alias("segment")
    fractions = sort_array(collect_list(col("energy") / col("peak")), asc=False)
    return (
        rank_values(loads, "energy", ZONE_KEY)
        .filter(col("peak") > 0)
        .groupBy("location", "n_values", segment)
        .agg(fractions.alias("fractions"))
    )
