"""Apply new and corrected readings from the feed to stored readings and their daily summary.

Messages are keyed by zone and timestamp. The latest published message for each key takes
precedence, with ties broken by the highest id, so results do not depend on arrival order.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct

from gridload.days import DayRange
from gridload.functions.sums import total
from gridload.operators.joins import Lookup
from gridload.operators.quality import has_key
from gridload.operators.selection import drop_missing
from gridload.schema import READING_COLUMNS, READING_KEY

MESSAGE_ORDER = ("published_at", "message_id")
ZONE_DAY = ("location", "day")


def get_latest_per_key(messages: DataFrame, *key: str) -> DataFrame:
    """Return the latest full message per key, using one aggregation so it supports streaming."""
    sort_cols = dict.fromkeys(
        name for name in (*MESSAGE_ORDER, *messages.columns) if name not in key
    )
    latest = messages.groupBy(*key).agg(F.max(struct(*sort_cols)).alias("winner"))
    return latest.select(*key, "winner.*").select(messages.columns)


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest message for each reading key."""
    return get_latest_per_key(feed.filter(has_key()), *READING_KEY)


def not_yet_applied(winners: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the messages in ``winners`` that are newer than any already applied to their key."""
    max_version = F.max(struct(*MESSAGE_ORDER)).alias("held")
    last_applied = (
        drop_missing(applied, ["message_id"]).groupBy(*READING_KEY).agg(max_version)
    )
    is_newer = col("held").isNull() | (struct(*MESSAGE_ORDER) > col("held"))
    return (
        winners.join(last_applied, list(READING_KEY), "left")
        .filter(is_newer)
        .select(winners.columns)
    )


def daily_summary(readings: DataFrame) -> DataFrame:
    """Aggregate row count, peak, cost and mean temperature and price per non-null zone and day."""
    return (
        drop_missing(readings, ZONE_DAY)
        .groupBy(*ZONE_DAY)
        .agg(
            count("*").alias("n_rows"),
            F.max("energy").alias("peak"),
            total("total_lmp").alias("total_cost"),
            avg("t_f").alias("mean_t_f"),
            avg("lmp").alias("mean_lmp"),
        )
    )


def restate_days(
    get_readings: Callable[[DayRange | None], DataFrame],
    applied: DataFrame,
    updates: DataFrame,
) -> DataFrame:
    """Recompute ``daily_summary`` for zone-days affected by ``updates``, including any left empty.

    ``get_readings`` returns the readings for a day range, and ``applied`` holds their earlier
    corrections. A correction affects its own day and the days of the rows it replaces, whose day
    labels may differ. This takes two scans: one, pruned to the corrected timestamps, looks up the
    labels, and the other reads the affected days.
    """
    update_keys = Lookup(updates.select(*READING_KEY), READING_KEY)
    applied_keys = Lookup(applied.select(*READING_KEY), READING_KEY)

    def read_current(days: DayRange | None, predicate: Column) -> DataFrame:
        uncorrected = applied_keys.join(
            get_readings(days).filter(predicate), "left_anti"
        )
        return uncorrected.unionByName(
            applied.filter(predicate).select(*READING_COLUMNS)
        )

    event_date = col("datetime_hourly").cast("date")
    dates = _collect_distinct_dates(updates, event_date)
    replaced = update_keys.join(
        read_current(None, event_date.between(dates[0], dates[-1])), "left_semi"
    )
    zone_days = replaced.select(*ZONE_DAY).unionByName(updates.select(*ZONE_DAY))
    affected = Lookup(drop_missing(zone_days, ZONE_DAY).distinct(), ZONE_DAY)
    days = _collect_distinct_dates(affected.table, col("day"))
    current = read_current(
        DayRange(days[0], days[-1]) if days else None, col("day").isin(days)
    )
    unchanged = update_keys.join(affected.join(current, "left_semi"), "left_anti")
    summary = daily_summary(unchanged.unionByName(updates.select(*READING_COLUMNS)))
    return affected.table.join(summary, list(ZONE_DAY), "left").fillna(
        0, ["n_rows", "total_cost"]
    )


def _collect_distinct_dates(df: DataFrame, day: Column) -> list[date]:
    return sorted(value for (value,) in df.select(day).distinct().collect())
