"""Jobs for time series analysis: change points, cycles, principal components, lags and extremes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridload.days import CALENDAR, DayRange
from gridload.models import change_points, cycles, extremes, patterns, warping
from gridload.operators.heatmaps import HEATMAP_MEASURES
from gridload.schema import MAIN_ZONE
from gridload.scratch import checkpoint
from gridload.sources.tables import load_readings


def demand_change_points(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DayRange = CALENDAR,
    min_days: int = 14,
    penalty: float = 0.02,
) -> DataFrame:
    """Detect change points in each zone's demand model and fit a regression line per segment.

    A change must last at least ``min_days`` and reduce the squared error by a ``penalty`` fraction
    of the error of a single-line fit.
    """
    config = change_points.SegmentationConfig(min_days, penalty)
    return change_points.demand_change_points(
        load_readings(spark, data_dir, days), config
    )


def demand_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DayRange = CALENDAR,
    min_days: int = 14,
    penalty: float = 0.02,
) -> DataFrame:
    """Estimate how much of a zone's load shift at each change point is explained by weather.

    Change points are detected as in ``demand_change_points``.
    """
    config = change_points.SegmentationConfig(min_days, penalty)
    return change_points.demand_changes(load_readings(spark, data_dir, days), config)


def load_cycles(
    spark: SparkSession, data_dir: str, *, max_period: int = cycles.TWO_WEEKS_HOURS
) -> DataFrame:
    """Measure the periodicity of each zone's load at every period and rank its cycles."""
    return cycles.load_cycles(load_readings(spark, data_dir), max_period)


def load_waves(
    spark: SparkSession,
    data_dir: str,
    *,
    max_period: int = cycles.TWO_WEEKS_HOURS,
    min_share: float = 0.01,
) -> DataFrame:
    """Estimate amplitude and phase of each zone's load cycles, excluding aliases from data gaps."""
    return cycles.load_waves(load_readings(spark, data_dir), max_period, min_share)


def peak_return_levels(
    spark: SparkSession,
    data_dir: str,
    *,
    years: Sequence[int] = extremes.RETURN_YEARS,
    top_percent: int = 5,
    gap_hours: int = 24,
) -> DataFrame:
    """Estimate each zone's N-year peak load return levels, for capacity planning."""
    events = extremes.peak_events(
        load_readings(spark, data_dir), top_percent, gap_hours
    )
    return extremes.return_levels(extremes.fit_tails(events), years)


def return_level_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    years: Sequence[int] = extremes.RETURN_YEARS,
    top_percent: int = 5,
    gap_hours: int = 24,
) -> DataFrame:
    """Estimate the standard errors of ``peak_return_levels``, for sizing reserve margins."""
    events = extremes.peak_events(
        load_readings(spark, data_dir), top_percent, gap_hours
    )
    return extremes.return_level_errors(events, years)


def peak_event_rarity(
    spark: SparkSession, data_dir: str, *, top_percent: int = 5, gap_hours: int = 24
) -> DataFrame:
    """List each zone's peak load events with the expected number of higher events per year."""
    events = extremes.peak_events_with_timing(
        load_readings(spark, data_dir), top_percent, gap_hours
    )
    return extremes.event_rarity(events)


def heatmap_patterns(
    spark: SparkSession,
    data_dir: str,
    *,
    measures: Sequence[str] = HEATMAP_MEASURES,
    components: int = 3,
) -> DataFrame:
    """Compute the leading principal components of the daily profiles in all zones' heatmaps."""
    profiles = patterns.daily_profiles(load_readings(spark, data_dir), measures)
    return patterns.principal_patterns(profiles, components)


def heatmap_pattern_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    measures: Sequence[str] = HEATMAP_MEASURES,
    components: int = 3,
) -> DataFrame:
    """Project each zone-day onto the ``heatmap_patterns`` and return its scores and residual."""
    profiles = checkpoint(
        patterns.daily_profiles(load_readings(spark, data_dir), measures)
    )
    return patterns.pattern_scores(
        profiles, patterns.principal_patterns(profiles, components)
    )


def daily_time_shift(
    spark: SparkSession, data_dir: str, *, main_zone: str = MAIN_ZONE, band: int = 3
) -> DataFrame:
    """Measure the daily lead or lag of each zone's load relative to the main zone."""
    return warping.daily_time_shift(load_readings(spark, data_dir), main_zone, band)


def analogue_days(
    spark: SparkSession, data_dir: str, *, lookback_days: int = 365, band: int = 3
) -> DataFrame:
    """Match each zone-day to the earlier day with the most similar load, using time warping.

    Planners use the match as a reference day. A large ``distance`` means there is no close match.
    """
    return warping.analogue_days(load_readings(spark, data_dir), lookback_days, band)
