"""Detect whether each zone observes daylight saving time (DST) and normalize its loads to UTC.

A meter that observes DST reports no readings in the skipped hour and twice as many in the repeated
hour. A meter with normal counts in those hours is assumed to stay on standard time. Interpreting
its timestamps as local time would shift all of its summer readings one hour early.

Detection shuffles only the readings within an hour of a DST transition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, least, lit, when

from gridload.functions.clock import epoch_hour, hour_start
from gridload.operators.joins import attach
from gridload.operators.selection import drop_missing
from gridload.operators.utc import LOCAL_TIME_ZONE, to_utc
from gridload.schema import READING_COLUMNS, READING_KEY, ZONE_KEY

DAYLIGHT_SAVING = "daylight_saving"
STANDARD = "standard"
UNKNOWN = "unknown"

_HOUR_OFFSETS = {"n_before": -1, "n_during": 0, "n_after": 1}


def clock_changes(readings: DataFrame, time_zone: str = LOCAL_TIME_ZONE) -> DataFrame:
    """Return each skipped or repeated ``changed_hour`` that follows an hour with readings.

    ``clock_case`` holds the transition type. In practice there are at most two per year.
    """
    next_hour = (epoch_hour(col("datetime_hourly")) + 1).alias("changed_hour")
    hours = readings.select(next_hour).distinct()
    utc_hours = to_utc(
        hours.withColumn("local", hour_start(hours.changed_hour)), time_zone, "local"
    )
    is_transition = col("clock_case").isin("skipped", "repeated")
    return (
        utc_hours.filter(is_transition).select("changed_hour", "clock_case").distinct()
    )


def clock_evidence(readings: DataFrame, time_zone: str = LOCAL_TIME_ZONE) -> DataFrame:
    """Flag whether each non-null zone ``followed`` each DST transition with readings on both sides.

    A zone followed a transition if a skipped hour has under 0.5 times the baseline reading count,
    or a repeated hour has over 1.5 times. The baseline is the mean of the two adjacent hours. Exact
    duplicates are counted once, since they come from redelivery rather than the transition.
    """
    offset = explode(array(*map(lit, _HOUR_OFFSETS.values()))).alias("step")
    nearby_hours = clock_changes(readings, time_zone).select("*", offset)
    nearby_hours = nearby_hours.withColumn(
        "clock_hour", col("changed_hour") + col("step")
    )
    valid_readings = drop_missing(readings.select(*READING_COLUMNS), READING_KEY)
    valid_readings = valid_readings.withColumn(
        "clock_hour", epoch_hour(col("datetime_hourly"))
    )
    counts = (
        attach(valid_readings, nearby_hours, ["clock_hour"])
        .distinct()
        .groupBy("location", "changed_hour", "clock_case")
        .agg(
            *(
                count_if(col("step") == offset).alias(name)
                for name, offset in _HOUR_OFFSETS.items()
            )
        )
        .filter(least("n_before", "n_after") > 0)
    )
    ratio = 2 * col("n_during") / (col("n_before") + col("n_after"))
    followed = when(col("clock_case") == "skipped", ratio < 0.5).otherwise(ratio > 1.5)
    return counts.withColumn("followed", followed)


def zone_clocks(readings: DataFrame, time_zone: str = LOCAL_TIME_ZONE) -> DataFrame:
    """Classify each non-null zone's ``clock`` by majority vote over DST transitions.

    The votes are ``n_followed`` and ``n_ignored``. A tie or a lack of evidence gives ``UNKNOWN``.
    """
    zones = drop_missing(readings, ZONE_KEY).select("location").distinct()
    evidence = clock_evidence(readings, time_zone).select("location", "followed")
    return _classify_by_majority_vote(
        evidence.unionByName(zones, allowMissingColumns=True)
    )


def to_utc_by_own_clock(
    readings: DataFrame, time_zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Apply ``to_utc``, using the standard offset for zones detected as staying on standard time.

    All other rows, including those with a null zone, are interpreted as local time.
    """
    clocks = _classify_by_majority_vote(clock_evidence(readings, time_zone))
    std_zones = clocks.filter(col("clock") == STANDARD).select(
        "location", lit(True).alias("_std")
    )
    flagged = attach(readings, std_zones, ZONE_KEY, "left")
    return to_utc(flagged, time_zone, in_standard_time=col("_std")).drop("_std")


def utc_hourly_loads(
    readings: DataFrame, time_zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Average non-null ``energy`` per non-null zone and ``utc_hour``, using the detected clocks.

    ``n_loads`` sums to the zone's load count: a load in a repeated hour has a weight of 0.5 in each
    of the two UTC hours.
    """
    loads = drop_missing(
        to_utc_by_own_clock(readings, time_zone), [*READING_KEY, "energy"]
    )
    hour = hour_start(epoch_hour(col("utc_time"))).alias("utc_hour")
    return loads.groupBy("location", hour).agg(
        (F.sum(col("energy") * col("weight")) / F.sum("weight")).alias("energy"),
        F.sum("weight").alias("n_loads"),
    )


def _classify_by_majority_vote(evidence: DataFrame) -> DataFrame:
    def has_more_votes(left: str, right: str) -> Column:
        return col(f"n_{left}") > col(f"n_{right}")

    votes = evidence.groupBy("location").agg(
        count_if("followed").alias("n_followed"),
        count_if(~col("followed")).alias("n_ignored"),
    )
    clock = (
        when(has_more_votes("followed", "ignored"), DAYLIGHT_SAVING)
        .when(has_more_votes("ignored", "followed"), STANDARD)
        .otherwise(UNKNOWN)
    )
    return votes.withColumn("clock", clock)
