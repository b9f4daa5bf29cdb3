"""Streaming jobs that update their results when a correction supersedes an earlier message.

The state store holds the latest message per key. Changed messages are persisted, and only the
results that depend on them are recomputed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col

from gridload.functions.clock import epoch_hour, hour_start, month_of
from gridload.functions.moments import Moments, aggregate_moments
from gridload.operators.corrections import MESSAGE_ORDER, get_latest_messages
from gridload.operators.joins import attach
from gridload.operators.regression import X, Y
from gridload.operators.revisions import keep_latest_revisions
from gridload.operators.selection import drop_missing
from gridload.schema import MAIN_ZONE, READING_KEY, ZONE_KEY, make_zone_column_names
from gridload.scratch import checkpoint
from gridload.sources.store import Table
from gridload.sources.tables import stream_feed
from gridload.streaming.runner import StreamJob

_MODEL_SCHEMA = "location string, n_pairs long, intercept double, slope double"
_SPREAD_SCHEMA = "location string, datetime_hourly timestamp_ntz, lmp double, `{main_lmp}` double, spread double"
_ZONE_MONTH_KEY = ("location", "month")
_ZONE_DATE_KEY = (*_ZONE_MONTH_KEY, "date")


def _load_current_values(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    feed = stream_feed(spark, data_dir).select(*READING_KEY, *MESSAGE_ORDER, *columns)
    return get_latest_messages(feed).drop(*MESSAGE_ORDER)


def _get_latest_versions_by_date(versions: DataFrame) -> DataFrame:
    """Return the latest version per key, co-locating each zone's hourly rows for a ``date``.

    One task can then partially aggregate them into a single set of moments. The partition key
    includes the offset within the hour, capping each group at 24 timestamps at any reporting rate.
    """
    timestamp = col("datetime_hourly")
    partition_keys = ("location", "date", "past_hour")
    with_offset = versions.withColumn(
        "past_hour", timestamp - hour_start(epoch_hour(timestamp))
    )
    latest = keep_latest_revisions(
        with_offset.repartition(*partition_keys), [*partition_keys, "datetime_hourly"]
    )
    return latest.drop("past_hour")


def stream_fit_ols(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``live_models``: an OLS demand model per zone, fitted to the latest feed messages.

    Moments for each affected date are recomputed from its current pairs, then rolled up by month
    and by zone, so a micro-batch reads only the dates and months it affects. Nothing is
    subtracted, so even an extreme outlier leaves no numerical error once corrected. Groups with no
    remaining pairs are stored with a count of 0.
    """
    job = StreamJob(spark, "fit_ols", out_dir, every)
    pairs = job.table("current_pairs", dated_by="date")
    daily = job.table("daily_moments", dated_by="month")
    monthly = job.table("monthly_moments")
    models = job.table("live_models", _MODEL_SCHEMA)

    def refit_models(updates: DataFrame, batch_id: int) -> None:
        def get_affected_groups(
            table: Table, row_key: Sequence[str], group_key: Sequence[str]
        ) -> GroupedData:
            return keep_latest_revisions(
                table.history(updates.select(*group_key)), row_key
            ).groupBy(*group_key)

        moments_agg = aggregate_moments(X, Y).alias("moments")
        rollup_agg = Moments().pooled().alias("moments")
        pairs.revise(updates, batch_id)
        current_pairs = _get_latest_versions_by_date(
            pairs.history(updates.select(*_ZONE_DATE_KEY))
        )
        daily.revise(current_pairs.groupBy(*_ZONE_DATE_KEY).agg(moments_agg), batch_id)
        monthly.revise(
            get_affected_groups(daily, _ZONE_DATE_KEY, _ZONE_MONTH_KEY).agg(rollup_agg),
            batch_id,
        )
        zone_moments = get_affected_groups(monthly, _ZONE_MONTH_KEY, ZONE_KEY).agg(
            rollup_agg
        )
        models.revise(zone_moments.select(*ZONE_KEY, *Moments().line()), batch_id)

    date = col("datetime_hourly").cast("date")
    latest = _load_current_values(spark, data_dir, [X, Y])
    job.follow_state(
        latest.withColumns({"date": date, "month": month_of(date)}), refit_models
    )
    return keep_latest_revisions(models.history(), ZONE_KEY).filter(col("n_pairs") > 0)


def stream_price_spread(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
    main_zone: str = MAIN_ZONE,
) -> DataFrame:
    """Maintain ``price_spreads``: each zone's latest price joined to the main zone's by timestamp.

    Either side of the join may arrive first. A main zone update recomputes that timestamp for all
    zones. Unmatched prices are stored with a null spread.
    """
    main_lmp = f"{make_zone_column_names([main_zone])[0]}_lmp"
    is_main = col("location") == main_zone
    job = StreamJob(spark, "price_spread", out_dir, every)
    schema = _SPREAD_SCHEMA.format(main_lmp=main_lmp)
    prices = job.table("current_prices", dated_by="datetime_hourly")
    spreads = job.table("price_spreads", schema, dated_by="datetime_hourly")

    def get_prices_at(times: DataFrame) -> DataFrame:
        return keep_latest_revisions(
            prices.history(times.select("datetime_hourly")), READING_KEY
        )

    def update_spreads(updates: DataFrame, batch_id: int) -> None:
        prices.revise(updates, batch_id)
        affected_by_main = get_prices_at(updates.filter(is_main))
        affected = checkpoint(
            affected_by_main.unionByName(updates).filter(~is_main).distinct()
        )
        main_prices = (
            get_prices_at(affected).filter(is_main).withColumnRenamed("lmp", main_lmp)
        )
        joined = attach(
            affected, main_prices.drop("location"), ["datetime_hourly"], "left"
        )
        spreads.revise(
            joined.withColumn("spread", col("lmp") - col(main_lmp)), batch_id
        )

    job.follow_state(_load_current_values(spark, data_dir, ["lmp"]), update_spreads)
    return drop_missing(
        keep_latest_revisions(spreads.history(), READING_KEY), ["spread"]
    )
