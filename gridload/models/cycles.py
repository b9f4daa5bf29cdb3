"""Load cycle detection with a generalised Lomb-Scargle periodogram, which handles missing hours.

For each period, a sinusoid and a constant are fitted to the hourly loads by least squares
(Zechmeister and Kürster, 2009). Spark first aggregates each zone by clock hour, so a task's input
is bounded by the number of hours, and the sums for all periods reduce to a few matrix products.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from gridload.functions.tasks import make_task_function
from gridload.operators.series import hourly_loads

TWO_WEEKS_HOURS = 336

# With hourly sampling, the sine term of any shorter integer period is always zero.
_MIN_PERIOD_HOURS = 3
_HOURS_PER_CHUNK = 96
# Absolute tolerances for treating loads and powers as equal.
_LOAD_TOLERANCE, _POWER_TOLERANCE = 1e-6, 1e-9
# A sinusoid with less variance than this over the observed hours is treated as constant.
_MIN_VARIANCE = 1e-12
_SPECTRUM_SCHEMA = "location string, period_hours int, power double, cycle_rank int"
_WAVE_SCHEMA = """location string, wave_rank int, period_hours int,
    base_load double, amplitude double, crest_hour double, added_share double"""
# Clock hours are counted from the Unix epoch, which is a Thursday.
_FIRST_MONDAY_EPOCH_HOUR = 96
# Prevents rounding error from wrapping a peak at hour 0 to the end of its period.
_CREST_DIGITS = 9


def load_cycles(readings: DataFrame, longest: int = TWO_WEEKS_HOURS) -> DataFrame:
    """Return the explained variance ratio per zone and integer period up to ``longest`` hours.

    A period with more ``power`` than both its neighbours is a cycle, and ``cycle_rank`` ranks those
    by descending power. Zones with a constant load or under ``longest`` hourly loads are excluded.
    """
    return _group_loads_by_zone(readings, longest).applyInArrow(
        make_task_function(_compute_spectrum, longest), _SPECTRUM_SCHEMA
    )


def load_waves(
    readings: DataFrame, longest: int = TWO_WEEKS_HOURS, least_share: float = 0.01
) -> DataFrame:
    """Decompose the load into sinusoids for each zone eligible for ``load_cycles``.

    Regular gaps cause aliasing at other periods, which a periodogram cannot distinguish from real
    cycles. Sinusoids are therefore selected greedily: each is the strongest in the residuals of a
    joint fit of the previous ones. Selection stops when the additional explained variance ratio,
    ``added_share``, falls below ``least_share``.

    The load t hours after the start of Monday, 5 January 1970 is ``base_load`` plus the sum of
    ``amplitude * cos(2 * pi * (t - crest_hour) / period_hours)``. ``crest_hour`` is thus the hour
    of day for a daily period and the hour of week for a weekly one.
    """
    if not 0 < least_share <= 1:
        raise ValueError("a wave's least share must be above 0 and at most 1")
    return _group_loads_by_zone(readings, longest).applyInArrow(
        make_task_function(_fit_zone_waves, longest, least_share), _WAVE_SCHEMA
    )


def _group_loads_by_zone(readings: DataFrame, longest: int) -> GroupedData:
    if longest < _MIN_PERIOD_HOURS:
        raise ValueError(
            f"the longest period must be at least {_MIN_PERIOD_HOURS} hours"
        )
    return hourly_loads(readings).groupBy("location")


def periodogram(
    hours: np.ndarray, loads: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Compute the fraction of load variance explained by each period's sinusoid.

    ``hours`` must be distinct integers. They are split into fixed-size chunks that differ only by
    a phase shift. Empty chunks are not allocated.
    """

    def compute_phasors(times: np.ndarray) -> np.ndarray:
        return np.exp(2j * np.pi * (times[:, None] % periods) / periods)

    chunk_ids, row_indices = np.unique(hours // _HOURS_PER_CHUNK, return_inverse=True)
    offset_phasors = compute_phasors(np.arange(_HOURS_PER_CHUNK))
    chunk_phasors = compute_phasors(chunk_ids * _HOURS_PER_CHUNK)

    def mean_product(values: np.ndarray | float, harmonic: int = 1) -> np.ndarray:
        grid = np.zeros((len(chunk_ids), _HOURS_PER_CHUNK))
        grid[row_indices, hours % _HOURS_PER_CHUNK] = values
        return (grid @ offset_phasors**harmonic * chunk_phasors**harmonic).sum(
            axis=0
        ) / len(hours)

    mean_phasor = mean_product(1.0)
    load_covariance = mean_product((loads - loads.mean()) / loads.std())
    variance = 1 - np.abs(mean_phasor) ** 2
    pseudo_variance = mean_product(1.0, 2) - mean_phasor**2
    # Rotate to the phase where cosine and sine are uncorrelated, so their explained variances add.
    rotated_covariance = load_covariance * np.exp(-0.5j * np.angle(pseudo_variance))
    squared_covariances = (
        np.stack([rotated_covariance.real, rotated_covariance.imag]) ** 2
    )
    variances = (
        np.stack(
            [variance + np.abs(pseudo_variance), variance - np.abs(pseudo_variance)]
        )
        / 2
    )
    explained = squared_covariances / np.where(
        variances > _MIN_VARIANCE, variances, np.inf
    )
    return explained.sum(axis=0).clip(0, 1)


def _is_eligible_series(loads: np.ndarray, longest: int) -> bool:
    return len(loads) >= longest and np.ptp(loads) > _LOAD_TOLERANCE


def _compute_spectrum(longest: int, zone: pa.Table) -> pa.Table:
    hours = zone["clock_hour"].to_numpy()
    loads = zone["energy"].to_numpy()
    periods, power = np.arange(0), np.zeros(0)
    if _is_eligible_series(loads, longest):
        periods = np.arange(_MIN_PERIOD_HOURS, longest + 1)
        power = periodogram(hours, loads, periods)
    peak_indices = 1 + np.flatnonzero(
        power[1:-1] - np.maximum(power[:-2], power[2:]) > _POWER_TOLERANCE
    )
    ranks = np.zeros(len(periods), np.int32)
    ranks[peak_indices[np.argsort(-power[peak_indices], kind="stable")]] = (
        1 + np.arange(len(peak_indices))
    )
    return pa.table(
        {
            "location": pa.repeat(zone["location"][0], len(periods)),
            "period_hours": periods.astype(np.int32),
            "power": power,
            "cycle_rank": pa.array(ranks, mask=ranks == 0),
        }
    )


def _fit_zone_waves(longest: int, least_share: float, zone: pa.Table) -> pa.Table:
    zone = zone.sort_by("clock_hour")
    hours = zone["clock_hour"].to_numpy() - _FIRST_MONDAY_EPOCH_HOUR
    loads = zone["energy"].to_numpy()
    periods = np.arange(_MIN_PERIOD_HOURS, longest + 1)
    selected_periods = []
    shares = []
    weights = np.array([loads.mean()])
    residuals = loads - loads.mean()
    while _is_eligible_series(residuals, longest):
        power = periodogram(hours, residuals, periods)
        # Aliased periods tie on the observed hours; prefer the longest as the simplest fit.
        period = periods[::-1][np.argmax(power[::-1] >= power.max() - _POWER_TOLERANCE)]
        new_weights, new_residuals = _fit_sinusoids(
            hours, loads, np.array([*selected_periods, period])
        )
        share = (residuals.var() - new_residuals.var()) / loads.var()
        if np.isnan(share) or share < least_share:
            break
        selected_periods = [*selected_periods, period]
        shares = [*shares, share]
        weights = new_weights
        residuals = new_residuals
    cos_weights, sin_weights = weights[1:].reshape(2, len(selected_periods))
    crest_hours = np.arctan2(sin_weights, cos_weights) / (2 * np.pi) * selected_periods
    return pa.table(
        {
            "location": pa.repeat(zone["location"][0], len(selected_periods)),
            "wave_rank": np.arange(1, len(selected_periods) + 1, dtype=np.int32),
            "period_hours": np.array(selected_periods, np.int32),
            "base_load": np.full(len(selected_periods), weights[0]),
            "amplitude": np.hypot(cos_weights, sin_weights),
            "crest_hour": crest_hours.round(_CREST_DIGITS) % selected_periods,
            "added_share": np.array(shares, np.float64),
        }
    )


def _fit_sinusoids(
    hours: np.ndarray, loads: np.ndarray, periods: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the least-squares weights (intercept, cosines, sines) and the residuals."""
    angles = 2 * np.pi * (hours[:, None] % periods) / periods
    design_matrix = np.column_stack([np.cos(angles), np.sin(angles)])
    centred = design_matrix - design_matrix.mean(axis=0)
    weights = np.linalg.lstsq(
        centred, loads - loads.mean(), rcond=_MIN_VARIANCE**0.5
    )[0]
    residuals = loads - design_matrix @ weights
    return np.append(residuals.mean(), weights), residuals - residuals.mean()
