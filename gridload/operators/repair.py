"""Detection and repair of inconsistent zone names and load glitches (spikes and dropouts)."""

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode_outer,
    get,
    lit,
    lower,
    min_by,
    regexp_replace,
    size,
    sort_array,
    stack,
    struct,
    when,
)

from gridload.functions.clock import epoch_hour, hour_start
from gridload.functions.numbers import int_div
from gridload.operators.joins import attach
from gridload.operators.selection import drop_missing
from gridload.operators.series import aggregate_by_clock_hour
from gridload.schema import READING_COLUMNS, REJECT_REASON_COLUMN, ZONE_KEY
from gridload.scratch import checkpoint

# Measures that are invalidated by an incorrect load.
_LOAD_MEASURES = ("energy", "energy_normalized", "total_lmp")
_NEARBY_HOURS = 3
# Minimum number of hours needed for the median to identify an outlier.
_MIN_HOURS = 3


def zone_name_variants(readings: DataFrame) -> DataFrame:
    """Find names that differ from a more frequent one only in case, whitespace or Unicode form.

    This includes full-width letters and combining accents. Zones are matched exactly, so the
    ``n_rows`` under a variant are missing from every report on its canonical name,
    ``usual_location``. Among equally frequent variants, the first in code point order is canonical.
    """
    # Spark has no built-in Unicode normalisation. This UDF processes each distinct name once.
    normalize_udf = arrow_udf(lambda names: pc.utf8_normalize(names, "NFKD"), "string")
    name_counts = checkpoint(
        drop_missing(readings, ZONE_KEY)
        .groupBy("location")
        .agg(count("*").alias("n_rows"))
        .withColumn(
            "folded", lower(regexp_replace(normalize_udf("location"), r"[\s\pZ]", ""))
        )
    )
    canonical_names = name_counts.groupBy("folded").agg(
        min_by("location", struct(-col("n_rows"), "location")).alias("usual_location"),
        F.sum("n_rows").alias("n_family"),
    )
    row_share = (col("n_rows") / col("n_family")).alias("row_share")
    is_variant = col("location") != col("usual_location")
    variants = attach(name_counts, canonical_names, ["folded"]).filter(is_variant)
    return variants.select("location", "usual_location", "n_rows", row_share)


def load_glitches(readings: DataFrame, factor: float = 1.5) -> DataFrame:
    """Find hours with a reading more than ``factor`` times above or below ``usual_load``.

    ``usual_load`` is the rolling median of hourly loads from three hours before to three after.
    It must be positive and based on at least three hours. With an even count, the middle value
    closer to the reading is used. A single ``spike`` can set the peak that normalises a whole
    duration curve, as flagged by ``sets_peak``; a ``dropout`` lowers the tail of the curve.
    """
    stack_args = (
        lit("spike"),
        "high",
        "upper_median",
        lit("dropout"),
        "low",
        "lower_median",
    )
    return (
        _find_glitch_hours(readings, factor)
        .select("*", stack(lit(2), *stack_args).alias("kind", "energy", "usual_load"))
        .filter(col("kind") == _classify_glitch("energy", factor))
        .withColumn("hour_start", hour_start(col("clock_hour")))
        .withColumn("sets_peak", col("energy") == col("peak"))
        .select("location", "hour_start", "kind", "energy", "usual_load", "sets_peak")
    )


def mark_repairs(readings: DataFrame, factor: float = 1.5) -> DataFrame:
    """Replace zone names with their canonical form and flag the readings that need repair.

    ``former_location`` holds the original name, and ``renamed`` is true if it changed. ``glitch``
    is the glitch type according to the ``load_glitches`` rule, applied once after renaming.
    """
    name_mapping = zone_name_variants(readings).select("location", "usual_location")
    renamed = attach(readings, name_mapping, ZONE_KEY, "left").withColumns(
        {
            "former_location": col("location"),
            "renamed": col("usual_location").isNotNull(),
            "location": coalesce("usual_location", "location"),
            "clock_hour": epoch_hour(col("datetime_hourly")),
        }
    )
    join_keys = ["location", "clock_hour"]
    medians = _find_glitch_hours(renamed, factor).select(
        *join_keys, "lower_median", "upper_median"
    )
    return attach(renamed, medians, join_keys, "left").select(
        *READING_COLUMNS,
        "former_location",
        "renamed",
        _classify_glitch("energy", factor).alias("glitch")
    )


def apply_repairs(flagged: DataFrame) -> DataFrame:
    """Null out the load measures of glitches and emit an audit record for each changed reading.

    The audit record holds the reading's original values, its ``new_location`` and the ``reason``.
    """
    reason = concat_ws("+", when(col("renamed"), "renamed"), "glitch")
    original_cols = col("former_location").alias("location"), *READING_COLUMNS[1:]
    audit_record = struct(
        *original_cols, col("location").alias("new_location"), reason.alias("reason")
    )
    audit_entries = when(reason != "", array(lit(None), audit_record))
    cleaned_cols = {
        name: when(col("glitch").isNull(), col(name)) for name in _LOAD_MEASURES
    }
    exploded = flagged.withColumn(REJECT_REASON_COLUMN, explode_outer(audit_entries))
    return exploded.withColumns(cleaned_cols).drop("former_location")


def _classify_glitch(energy_col: str, factor: float) -> Column:
    spike = when(col(energy_col) > col("upper_median") * factor, "spike")
    glitch_type = spike.when(col(energy_col) * factor < col("lower_median"), "dropout")
    return when(col("lower_median") > 0, glitch_type)


def _find_glitch_hours(readings: DataFrame, factor: float) -> DataFrame:
    """Return hours containing a glitch, with their min/max load, rolling medians and zone peak."""
    hourly_stats = aggregate_by_clock_hour(
        drop_missing(readings, ["energy"]),
        avg("energy").alias("load"),
        F.min("energy").alias("low"),
        F.max("energy").alias("high"),
    )
    zone_window = Window.partitionBy("location")
    n_nearby = size("nearby")
    rolling_window = zone_window.orderBy("clock_hour").rangeBetween(
        -_NEARBY_HOURS, _NEARBY_HOURS
    )
    median_indices = {
        "lower_median": int_div(n_nearby - 1, 2),
        "upper_median": int_div(n_nearby, 2),
    }
    return (
        hourly_stats.withColumn(
            "nearby", sort_array(collect_list("load").over(rolling_window))
        )
        .withColumn("peak", F.max("high").over(zone_window))
        .filter(n_nearby >= _MIN_HOURS)
        .withColumns(
            {
                name: get("nearby", index.cast("int"))
                for name, index in median_indices.items()
            }
        )
        .filter(
            coalesce(
                _classify_glitch("high", factor), _classify_glitch("low", factor)
            ).isNotNull()
        )
    )
