"""Batch evaluation of date range requests.

Readings are pre-aggregated by zone and day. Many requests are duplicates, so each distinct zone and
range is computed once from the daily aggregates and the results are joined back to the requests.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    get,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from gridload.days import DayRange
from gridload.functions.clock import start_of_day
from gridload.functions.moments import Moments, aggregate_moments
from gridload.functions.sums import total
from gridload.operators.arrays import count_leading
from gridload.operators.cost import summary_aggregates
from gridload.operators.duration import explode_curves, inner_quantiles
from gridload.operators.heatmaps import HEATMAP_MEASURES, heatmap_cells
from gridload.operators.joins import Lookup, attach
from gridload.operators.ranges import BLOCK, OFFSETS, RangeSummary
from gridload.operators.ranking import running_totals_by_value
from gridload.operators.regression import X, Y
from gridload.operators.selection import drop_missing, filter_day_range
from gridload.schema import ZONE_KEY
from gridload.scratch import checkpoint
from gridload.settings import SHUFFLE_PARTITIONS

_SIDES = ("left_location", "right_location")
_ZONE_RANGE = ("location", *OFFSETS)
_PEAK_PERCENTS = (50, 75, 90)
# A KLL sketch of this size has a rank error below 0.7% with 99% confidence, and the probability
# of a larger error decays like a Gaussian tail.
_SKETCH_SIZE = 400
# Every hour label maps to a band of this width; the usual labels 0 to 24 fit in two bands.
_HOURS_PER_BAND = 13


def request_validation_error(calendar: DayRange) -> Column:
    """Return the reason a request is invalid, or null if it is valid."""
    lo, hi = map(col, OFFSETS)
    return (
        when(lo.isNull() | hi.isNull(), "missing_offset")
        .when(lo > hi, "reversed_offsets")
        .when((lo < 0) | (hi >= len(calendar)), "outside_calendar")
    )


def invalid_requests(requests: DataFrame, calendar: DayRange) -> DataFrame:
    """Return the requests that fail validation, with a ``reason`` column."""
    return drop_missing(
        requests.withColumn("reason", request_validation_error(calendar)), ["reason"]
    )


def _explode_request_zones(
    requests: DataFrame, calendar: DayRange, zone_columns: Sequence[str] = _SIDES
) -> DataFrame:
    """Explode each valid request into one row per distinct zone."""
    zone = explode(array_distinct(array(*zone_columns))).alias("location")
    valid_requests = requests.filter(request_validation_error(calendar).isNull())
    return drop_missing(valid_requests.select("request_id", zone, *OFFSETS), ZONE_KEY)


def _with_offsets(df: DataFrame, calendar: DayRange) -> DataFrame:
    filtered = filter_day_range(df, calendar.first, calendar.last)
    return filtered.withColumn("offset", datediff("day", lit(calendar.first)))


def request_totals(
    requests: DataFrame, readings: DataFrame, calendar: DayRange
) -> DataFrame:
    """Compute row count, cost, peak and temperature range per request and zone.

    Zones with no data are included.
    """
    request_zones = _explode_request_zones(requests, calendar)
    merge_aggs = [
        F.sum("n_rows").alias("n_rows"),
        total("total_cost").alias("total_cost"),
        F.max("peak").alias("peak"),
        F.min("t_min").alias("t_min"),
        F.max("t_max").alias("t_max"),
    ]
    daily = (
        _with_offsets(readings, calendar)
        .groupBy("location", "offset")
        .agg(*summary_aggregates())
    )
    results = RangeSummary(len(calendar), ZONE_KEY, merge_aggs).over(
        request_zones.select(*_ZONE_RANGE), daily
    )
    joined = attach(request_zones, results, _ZONE_RANGE, "left")
    return joined.drop(*OFFSETS).fillna(0, ["n_rows", "total_cost"])


def request_fits(
    requests: DataFrame, readings: DataFrame, calendar: DayRange
) -> DataFrame:
    """Fit a regression line per request and zone.

    Each row also has the temperature bounds across all zones in the request's date range.
    """
    request_zones = _explode_request_zones(requests, calendar)
    by_zone_day = _with_offsets(drop_missing(readings, [X]), calendar).groupBy(
        "location", "offset"
    )
    bounds = F.min(X).alias("grid_lo"), F.max(X).alias("grid_hi")
    daily = checkpoint(
        by_zone_day.agg(aggregate_moments(X, Y).alias("moments"), *bounds)
    )
    moments = RangeSummary(
        len(calendar), ZONE_KEY, [Moments().pooled().alias("moments")]
    ).over(request_zones.select(*_ZONE_RANGE), daily.filter(Moments().n > 0))
    extent = [F.min("grid_lo").alias("grid_lo"), F.max("grid_hi").alias("grid_hi")]
    grids = RangeSummary(len(calendar), [], extent).over(
        request_zones.select(*OFFSETS), daily
    )
    results = attach(moments.select(*_ZONE_RANGE, *Moments().line()), grids, OFFSETS)
    return attach(request_zones, results, _ZONE_RANGE).drop(*OFFSETS)


def request_hour_profiles(
    requests: DataFrame, readings: DataFrame, calendar: DayRange
) -> DataFrame:
    """Average the temperature and price cells of ``right_location`` per request and hour label.

    Each band of hours is pivoted into a single wide row, with ``hour`` set to its first hour.
    """
    request_zones = _explode_request_zones(requests, calendar, ["right_location"])
    pivot_columns, hour_structs = {}, []
    for position in range(_HOURS_PER_BAND):
        means = []
        for measure in HEATMAP_MEASURES:
            name = f"{measure}_{position}"
            pivot_columns[name] = when(col("place") == position, col(measure))
            means.append(
                try_divide(f"sum_{name}", f"days_{name}").alias(f"mean_{measure}")
            )
        hour_structs.append(
            struct((col("hour") + position).try_cast("int").alias("hour"), *means)
        )
    banded = (
        readings.filter(coalesce(*HEATMAP_MEASURES).isNotNull())
        .withColumn("place", pmod(col("hour").cast("long"), lit(_HOURS_PER_BAND)))
        .withColumns({"hour": col("hour") - col("place"), **pivot_columns})
    )
    cells = _with_offsets(heatmap_cells(banded, list(pivot_columns)), calendar)
    # Each zone and band has at most one row per day. Co-locate them so blocks aggregate locally.
    cells = cells.repartition(
        SHUFFLE_PARTITIONS.get(cells.sparkSession), *ZONE_KEY, "hour"
    )
    partials = {}
    for name in pivot_columns:
        partials[f"sum_{name}"] = col(f"mean_{name}")
        partials[f"days_{name}"] = col(f"mean_{name}").isNotNull().cast("long")
    merge_aggs = [F.sum(name).alias(name) for name in partials]
    bands = RangeSummary(len(calendar), ZONE_KEY, merge_aggs, detail=["hour"]).over(
        request_zones.select(*_ZONE_RANGE), cells.withColumns(partials)
    )
    means = [f"mean_{measure}" for measure in HEATMAP_MEASURES]
    results = (
        bands.select(*_ZONE_RANGE, inline(array(*hour_structs)))
        .filter(coalesce(*means).isNotNull())
        .groupBy(*_ZONE_RANGE)
        .agg(collect_list(struct("hour", *means)).alias("hours"))
    )
    return attach(request_zones, results, _ZONE_RANGE).select(
        "request_id", inline("hours")
    )


def approx_request_curves(
    requests: DataFrame, readings: DataFrame, calendar: DayRange, step: int = 10
) -> DataFrame:
    """Estimate the load duration curve per request and zone from merged KLL sketches.

    The endpoints of each curve are exact.
    """
    request_zones = _explode_request_zones(requests, calendar)
    daily = _daily_loads(
        readings,
        calendar,
        F.min("energy").alias("low"),
        kll_sketch_agg_double("energy", _SKETCH_SIZE).alias("sketch"),
    )
    summary = _load_summary(
        calendar,
        F.min("low").alias("low"),
        kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"),
    )
    quantiles = kll_sketch_get_quantile_double("sketch", lit(inner_quantiles(step)))
    curve = concat(array("peak"), quantiles, array("low")).alias("curve")
    sketches = summary.over(request_zones.select(*_ZONE_RANGE), daily)
    results = sketches.select(*_ZONE_RANGE, "n_loads", curve)
    points = explode_curves(attach(request_zones, results, _ZONE_RANGE), step)
    return points.select("request_id", "location", "percent", "n_loads", "energy")


def _daily_loads(
    readings: DataFrame, calendar: DayRange, *extra_aggs: Column
) -> DataFrame:
    loads = _with_offsets(drop_missing(readings, ["location", "energy"]), calendar)
    aggs = [count("*").alias("n_loads"), F.max("energy").alias("peak"), *extra_aggs]
    return loads.groupBy("location", "offset").agg(*aggs)


def _load_summary(calendar: DayRange, *extra_aggs: Column) -> RangeSummary:
    merge_aggs = [
        F.sum("n_loads").alias("n_loads"),
        F.max("peak").alias("peak"),
        *extra_aggs,
    ]
    return RangeSummary(len(calendar), ZONE_KEY, merge_aggs)


def load_blocks(readings: DataFrame, calendar: DayRange) -> DataFrame:
    """Pre-aggregate readings for ``request_headlines``. The result is small enough to persist."""
    return _load_summary(calendar).blocks(_daily_loads(readings, calendar))


def request_headlines(
    requests: DataFrame, blocks: DataFrame, calendar: DayRange
) -> DataFrame:
    """Return each request's status, both zones' peaks and the length of their aligned curves."""
    ranges = _explode_request_zones(requests, calendar).select(*_ZONE_RANGE)
    lookup = Lookup(_load_summary(calendar).answer(ranges, blocks), _ZONE_RANGE)
    for side in ("left", "right"):
        requests = lookup.join(
            requests.withColumn("location", col(f"{side}_location")), "left"
        )
        requests = requests.withColumnsRenamed(
            {"peak": f"{side}_peak", "n_loads": f"n_{side}"}
        )
    is_valid = request_validation_error(calendar).isNull()
    n_points = least("n_left", "n_right")
    return requests.fillna(0, ["n_left", "n_right"]).select(
        "request_id",
        when(~is_valid, "invalid")
        .when(n_points == 0, "no_data")
        .otherwise("ok")
        .alias("status"),
        "left_peak",
        "right_peak",
        when(is_valid, n_points).alias("n_curve_points"),
    )


def request_peak_shares(
    requests: DataFrame, readings: DataFrame, calendar: DayRange
) -> DataFrame:
    """Compute the share of loads at or above 50, 75 and 90% of the peak, per request and zone.

    The thresholds depend on the range, but a range's peak is always one of the zone's daily peaks.
    Each load is therefore counted once per percentage, under the highest requested peak whose
    threshold it meets. A range then sums its daily counts for its own peak and all higher peaks.
    """
    request_zones = _explode_request_zones(requests, calendar)
    zone_ranges = request_zones.select(*_ZONE_RANGE)
    ranges = checkpoint(
        _load_summary(calendar).answer(zone_ranges, load_blocks(readings, calendar))
    )
    positive_ranges = ranges.filter(col("peak") > 0)
    merge_aggs = [
        F.sum(f"n_{percent}").alias(f"n_{percent}") for percent in _PEAK_PERCENTS
    ]
    summary = RangeSummary(len(calendar), ZONE_KEY, merge_aggs, detail=["reached"])
    counts = (
        summary.parts(
            positive_ranges,
            summary.blocks(
                _daily_threshold_counts(positive_ranges, readings, calendar)
            ),
        )
        .filter(col("reached") >= col("peak"))
        .groupBy(*positive_ranges.columns)
        .agg(*merge_aggs)
    )
    shares = [
        (col(f"n_{p}") / col("n_loads")).alias(f"share_{p}") for p in _PEAK_PERCENTS
    ]
    results = counts.unionByName(
        ranges.filter(col("peak") <= 0), allowMissingColumns=True
    )
    joined = attach(request_zones, results, _ZONE_RANGE)
    return joined.select("request_id", "location", "n_loads", "peak", *shares)


def _daily_threshold_counts(
    ranges: DataFrame, readings: DataFrame, calendar: DayRange
) -> DataFrame:
    """Count the loads that meet each percentage threshold, per zone, day and peak.

    A load is counted only under the highest peak for which it meets that threshold.
    """
    peaks = ranges.groupBy("location").agg(
        sort_array(collect_set("peak")).alias("peaks")
    )
    loads = _with_offsets(drop_missing(readings, ["energy"]), calendar)
    exploded = attach(
        loads.select("location", "offset", "energy"), peaks, ZONE_KEY
    ).withColumn("percent", explode(lit(list(_PEAK_PERCENTS))))

    def meets_threshold(peak: Column) -> Column:
        return col("energy") / peak >= col("percent") / 100

    return (
        count_leading(exploded, "peaks", meets_threshold, len(calendar), "n_reached")
        .filter(col("n_reached") > 0)
        .groupBy(
            "location", "offset", get("peaks", col("n_reached") - 1).alias("reached")
        )
        .agg(*(count_if(col("percent") == p).alias(f"n_{p}") for p in _PEAK_PERCENTS))
    )


def outdated_requests(
    requests: DataFrame, feed: DataFrame, calendar: DayRange
) -> DataFrame:
    """Summarise the messages published after each valid request that affect its zones and days.

    Returns the message count, the number of affected days, the first and last affected day, and the
    earliest publication time. Requests are never joined directly to messages: most requests refer
    to a zone with many messages, so that join would fan out.
    """
    valid_requests = requests.filter(request_validation_error(calendar).isNull())
    messages = checkpoint(
        _with_offsets(drop_missing(feed, ZONE_KEY), calendar)
        .filter(
            col("published_at") > valid_requests.agg(F.min("requested_at")).scalar()
        )
        .select("message_id", "location", "offset", "published_at")
        .distinct()
    )
    latest = messages.groupBy("location", "offset").agg(
        F.max("published_at").alias("latest")
    )
    latest_by_day = collect_list(struct("offset", "latest")).alias("days")
    zone_lookup = Lookup(latest.groupBy("location").agg(latest_by_day), ZONE_KEY)

    def is_affected(day: Column) -> Column:
        return day["offset"].between(*map(col, OFFSETS)) & (
            day["latest"] > col("requested_at")
        )

    enriched = valid_requests.withColumn("offsets", array().cast("array<int>"))
    for side in _SIDES:
        side_offsets = coalesce(F.filter("days", is_affected)["offset"], array())
        enriched = zone_lookup.join(enriched.withColumn("location", col(side)), "left")
        enriched = enriched.withColumn(
            "offsets", array_union("offsets", side_offsets)
        ).drop("days")
    affected_days = enriched.select(
        "request_id",
        size("offsets").cast("long").alias("n_days"),
        date_add(lit(calendar.first), array_min("offsets")).alias("first_day"),
        date_add(lit(calendar.first), array_max("offsets")).alias("last_day"),
    )
    joined = affected_days.join(
        _summarise_later_messages(valid_requests, messages, calendar),
        "request_id",
        "left",
    )
    n_messages = zeroifnull("n_messages").alias("n_messages")
    return joined.select(
        "request_id", n_messages, *affected_days.columns[1:], "outdated_at"
    )


def _summarise_later_messages(
    valid_requests: DataFrame, messages: DataFrame, calendar: DayRange
) -> DataFrame:
    """Return the count and earliest time of the messages published after each request.

    Running totals are computed per zone and block of days in reverse time order. Each request looks
    up the totals at its own timestamp in every block that covers its range.
    """
    summary = RangeSummary(len(calendar), ZONE_KEY, [])
    origin = start_of_day(calendar.first)
    zone = explode(array_compact(array_distinct(array(*_SIDES)))).alias("location")
    request_zones = valid_requests.select(
        "request_id", zone, *OFFSETS, col("requested_at").alias("moment")
    )
    probes = summary.cover(request_zones)
    block_key = [*ZONE_KEY, *BLOCK]
    events = summary.in_blocks(messages).select(
        *block_key,
        col("published_at").alias("moment"),
        lit(1).alias("messages"),
        (origin - col("published_at")).alias("earliness"),
    )
    timeline = events.unionByName(
        probes.select(*block_key, "moment"), allowMissingColumns=True
    )
    totals = running_totals_by_value(
        timeline, "moment", block_key, ["messages"], ["earliness"]
    )
    # Force a sort-merge join. Spark estimates the size of the probes from the much smaller requests
    # table and would otherwise broadcast them.
    return (
        probes.join(totals.hint("merge"), [*block_key, "moment"])
        .groupBy("request_id")
        .agg(
            F.sum("messages_before").alias("n_messages"),
            (origin - F.max("earliness_before")).alias("outdated_at"),
        )
    )
