"""Vectorized enhanced suffix array construction and maximal repetition (run) detection.

Implements Stoye and Gusfield (2002), using the LCP intervals of Abouelhoda, Kurtz and Ohlebusch
(2004) instead of suffix tree nodes. A square is *branching* if the next symbol breaks its period.
The suffixes starting at its two halves then diverge exactly at the depth of one interval. Every run
ends in a branching square, and its other squares are left rotations of that square.

Symbols must be integers, and the first and last symbols must each be unique (sentinels).
Memory usage is linear in the input length, regardless of how repetitive the input is.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from gridload.llm.ragged import parent_indices, concat_ranges
from gridload.llm.tasks import bounded_slices

_SPLITS_AT_ONCE, _CHECKS_AT_ONCE = 2**16, 2**18


class EnhancedSuffixArray(NamedTuple):
    """A suffix array (``suffixes``) with its inverse (``ranks``) and LCP array (``lcp``).

    ``lcp[k]`` is the length of the longest common prefix of the suffixes ranked ``k - 1`` and
    ``k``. The first and last entries are 0.
    """

    suffixes: np.ndarray
    ranks: np.ndarray
    lcp: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray) -> "EnhancedSuffixArray":
        """Build the suffix, rank and LCP arrays for a sequence."""
        suffixes, ranks = _build_suffix_array(symbols)
        return cls(suffixes, ranks, _build_lcp_array(symbols, suffixes, ranks))


class Runs(NamedTuple):
    """Maximal periodic substrings that are at least twice as long as their smallest period."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def maximal_runs(symbols: np.ndarray) -> Runs:
    """Return each run in the sequence exactly once, sorted by start and then by period."""
    squares = [
        np.empty((2, 0), np.int64),
        *branching_squares(EnhancedSuffixArray.of(symbols)),
    ]
    starts, periods = _filter_primitive_squares(*np.concatenate(squares, axis=1))
    rotations = _match_lengths(symbols, starts - 1, starts + periods - 1, direction=-1)
    runs = Runs(starts - rotations, 2 * periods + rotations, periods)
    order = np.lexsort((runs.period, runs.start))
    return Runs(*(column[order] for column in runs))


def branching_squares(index: EnhancedSuffixArray) -> Iterator[np.ndarray]:
    """Yield all branching squares in bounded batches, as two-row arrays of starts and periods.

    A positive ``lcp[k]`` splits an interval of that depth into the child before ``k`` and the
    children from ``k`` onward. Only suffixes on the smaller side are checked for a partner at that
    distance, forward or backward, on the other side, so each is checked at most log n times.
    """
    splits = np.flatnonzero(index.lcp)
    last = len(index.lcp) - 1
    forward_tree = _build_min_tree(index.lcp)
    reverse_tree = _build_min_tree(index.lcp[::-1])
    for start in range(0, len(splits), _SPLITS_AT_ONCE):
        batch = splits[start : start + _SPLITS_AT_ONCE]
        lows = last - _find_next_below(
            reverse_tree, last - batch + 1, index.lcp[batch] + 1
        )
        highs = _find_next_below(forward_tree, batch + 1, index.lcp[batch])
        yield from _squares_across_splits(index, lows, batch, highs)


def _squares_across_splits(
    index: EnhancedSuffixArray, lows: np.ndarray, splits: np.ndarray, highs: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield squares whose halves start suffixes on opposite sides of a split in a rank range."""
    suffixes = index.suffixes
    ranks = index.ranks
    depths = index.lcp[splits]
    probe_left = splits - lows <= highs - splits
    probe_starts, n_probes = np.where(
        probe_left, [lows, splits - lows], [splits, highs - splits]
    )
    other_low, other_high = np.where(probe_left, [splits, highs], [lows, splits])
    for chunk in bounded_slices(n_probes, _CHECKS_AT_ONCE):
        split_idx = parent_indices(n_probes[chunk]) + chunk.start
        probes = suffixes[concat_ranges(probe_starts[chunk], n_probes[chunk])]
        depth = depths[split_idx]
        low = other_low[split_idx]
        high = other_high[split_idx]
        for partner in (probes + depth, probes - depth):
            # Out-of-range positions clip to a unique sentinel, which belongs to no interval.
            rank = ranks.take(partner, mode="clip")
            is_square = (low <= rank) & (rank < high)
            yield np.stack([np.minimum(probes, partner)[is_square], depth[is_square]])


def _filter_primitive_squares(
    starts: np.ndarray, periods: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the branching squares with primitive (non-repeating) halves, one per run.

    A run of period q ends in squares of periods q, 2q, 3q and so on, with no others in between.
    By the Fine and Wilf theorem, a period is such a multiple if and only if it is divisible by its
    difference from the next shorter period with the same end position.
    """
    ends = starts + 2 * periods
    order = np.lexsort((periods, ends))
    starts, periods = starts[order], periods[order]
    same_end = np.flatnonzero(np.diff(ends[order]) == 0) + 1
    multiples = same_end[
        periods[same_end] % (periods[same_end] - periods[same_end - 1]) == 0
    ]
    return np.delete(starts, multiples), np.delete(periods, multiples)


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix and rank arrays by prefix doubling, re-sorting only tied suffixes."""
    suffixes = np.argsort(symbols)
    ranks = np.empty(len(symbols), np.int64)
    slots = np.arange(len(symbols))
    keys = symbols[suffixes]
    prefix_len = 1
    while len(slots):
        is_first = np.append(True, keys[1:] != keys[:-1])
        ranks[suffixes[slots]] = np.maximum.accumulate(slots * is_first)
        slots = slots[~(is_first & np.append(is_first[1:], True))]
        tied = suffixes[slots]
        keys = ranks[tied] * len(symbols) + ranks[tied + prefix_len]
        order = np.argsort(keys)
        suffixes[slots], keys, prefix_len = tied[order], keys[order], 2 * prefix_len
    return suffixes, ranks


def _build_lcp_array(
    symbols: np.ndarray, suffixes: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Build the LCP array from its irreducible values (Kärkkäinen, Manzini and Puglisi, 2009).

    If a suffix and its predecessor in rank are preceded by the same symbol, their match ends where
    that of the two longer suffixes does. Only the other matches are computed, in O(n log n) total.
    """
    previous = suffixes[ranks - 1]
    irreducible = np.flatnonzero(
        (np.roll(symbols, 1) != symbols[previous - 1]) & (ranks > 0)
    )
    match_ends = np.arange(len(symbols))
    match_ends[irreducible] += _match_lengths(
        symbols, irreducible, previous[irreducible], direction=1
    )
    return np.append(np.maximum.accumulate(match_ends)[suffixes] - suffixes, 0)


def _match_lengths(
    symbols: np.ndarray, starts_a: np.ndarray, starts_b: np.ndarray, direction: int
) -> np.ndarray:
    """Return the match length for each pair of distinct positions, scanning in growing strides."""
    lengths = np.zeros(len(starts_a), np.int64)
    matching = np.flatnonzero(symbols[starts_a] == symbols[starts_b])
    n_compared = 1
    while len(matching):
        stride = max(min(n_compared, _CHECKS_AT_ONCE // len(matching)), 1)
        offsets = direction * np.arange(n_compared, n_compared + stride)
        idx_a = starts_a[matching, None] + offsets
        idx_b = starts_b[matching, None] + offsets
        mismatches = symbols.take(idx_a, mode="clip") != symbols.take(
            idx_b, mode="clip"
        )
        lengths[matching] = n_compared + mismatches.argmax(axis=1)
        matching = matching[~mismatches.any(axis=1)]
        n_compared = n_compared + stride
    return lengths


def _build_min_tree(values: np.ndarray) -> list[np.ndarray]:
    """Build a min tree, leaves first, where each level holds the pairwise minima of the last."""
    levels = [values]
    while len(levels[-1]) > 1:
        levels.append(np.minimum.reduceat(levels[-1], np.arange(0, len(levels[-1]), 2)))
    return levels


def _find_next_below(
    levels: list[np.ndarray], starts: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the first index at or after each start whose value is below the corresponding limit.

    The last value must be below every limit. Searches that do not match immediately continue one
    level up the tree from ``_build_min_tree``.
    """
    values, *upper_levels = levels
    indices = starts.copy()
    pending = np.flatnonzero(values[starts] >= limits)
    if len(pending):
        left_child = 2 * _find_next_below(
            upper_levels, (starts[pending] + 1) // 2, limits[pending]
        )
        indices[pending] = left_child + (values[left_child] >= limits[pending])
    return indices
