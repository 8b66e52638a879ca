"""A per-shard suffix array, with vectorized binary search over all suffixes of a pattern.

Suffixes with a common prefix are contiguous in the array, so a set of occurrences is an
*interval* [low, high). A phrase's interval is derived from those of its two halves with two binary
searches (Fischer, Köppl and Kurpicz, 2016). The number of searches is therefore logarithmic
in the match length.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from nodeprop.llm.arrays import lengths_to_offsets, find_run_bounds

# Sentinel pattern symbol that never matches.
NO_SYMBOL = -1


@dataclass(frozen=True)
class SuffixArray:
    """Sorted suffix positions in `order`. Suffixes starting with symbol s begin at index `firsts[s]`."""

    order: np.ndarray
    firsts: np.ndarray

    @classmethod
    def build(cls, symbols: np.ndarray) -> "SuffixArray":
        """Build the array by prefix doubling, re-sorting only ties. The last symbol must be unique."""
        n = len(symbols)
        bits = max(int(symbols.max()).bit_length(), 1)
        width = min(63 // bits, n)
        keys = np.zeros(n, np.int64)
        for shift in range(width):
            keys <<= bits
            keys[: n - shift] |= symbols[shift:]

        order = np.empty(n, np.int32)
        rank = np.empty(n, np.int64)
        slots = starts = np.arange(n)
        while len(slots):
            sort_idx = np.argsort(keys)
            order[slots] = starts = starts[sort_idx]
            first, last = find_run_bounds(keys[sort_idx])
            rank[starts] = np.repeat(slots[first], last - first + 1)
            is_tied = np.repeat(last > first, last - first + 1)
            slots, starts = slots[is_tied], starts[is_tied]
            keys = rank[starts] * n + rank[starts + width]
            width *= 2
        return cls(order, lengths_to_offsets(np.bincount(symbols)).astype(np.int32))

    @cached_property
    def _rank(self) -> np.ndarray:
        rank = np.empty_like(self.order)
        rank[self.order] = np.arange(len(rank), dtype=rank.dtype)
        return rank

    def narrow(
        self, intervals: np.ndarray, lengths: np.ndarray, next_intervals: np.ndarray
    ) -> np.ndarray:
        """Return the interval of each phrase concatenated with a second phrase.

        Intervals are (low, high) rows. `intervals` and `lengths` describe the first phrases, and
        `next_intervals` the second.
        """
        low, high = np.repeat(intervals, 2, axis=0).T
        offset = np.repeat(lengths, 2)
        target_rank = next_intervals.ravel()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = low[active] + (high[active] - low[active]) // 2
            is_before = (
                self._rank[self.order[middle] + offset[active]] < target_rank[active]
            )
            low[active[is_before]] = middle[is_before] + 1
            high[active[~is_before]] = middle[~is_before]
            active = active[low[active] < high[active]]
        return low.reshape(-1, 2)


class SuffixSearch:
    """Searches a suffix array for the suffixes of `pattern`, which must end in NO_SYMBOL."""

    def __init__(self, suffix_array: SuffixArray, pattern: np.ndarray):
        self._suffixes = suffix_array
        # Level k stores the interval of the 2 ** k symbols starting at each pattern position.
        self._levels = []
        intervals = suffix_array.firsts[np.maximum(pattern[:, None] + [0, 1], 0)]
        while (has_match := _is_non_empty(intervals)).any():
            step, halves = 2 ** len(self._levels), intervals
            self._levels.append(halves)
            starts = np.flatnonzero(has_match[:-step] & has_match[step:])
            intervals = np.zeros_like(halves)
            lengths = np.full(len(starts), step)
            intervals[starts] = suffix_array.narrow(
                halves[starts], lengths, halves[starts + step]
            )

    def longest(
        self, starts: np.ndarray, limits=np.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and interval of the longest match at each start, capped at `limits`."""
        lengths = np.zeros(len(starts), np.int64)
        intervals = np.tile([0, len(self._suffixes.order)], (len(starts), 1))
        for level in reversed(range(len(self._levels))):
            next_intervals = self._levels[level][starts + lengths]
            candidates = np.flatnonzero(
                _is_non_empty(next_intervals) & (lengths + 2**level <= limits)
            )
            narrowed = self._suffixes.narrow(
                intervals[candidates], lengths[candidates], next_intervals[candidates]
            )
            can_extend = _is_non_empty(narrowed)
            intervals[candidates[can_extend]] = narrowed[can_extend]
            lengths[candidates[can_extend]] += 2**level
        return lengths, intervals


def _is_non_empty(intervals: np.ndarray) -> np.ndarray:
    return intervals[:, 0] < intervals[:, 1]


def range_minimum(values: np.ndarray, intervals: np.ndarray) -> np.ndarray:
    """Return the minimum of each non-empty interval. Runtime does not grow with interval overlap."""
    low, high = intervals.T
    minima, width = values[low], 1
    while len(active := np.flatnonzero(high - low >= 2 * width)):
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
        minima[active] = np.minimum(values[low[active]], values[high[active] - width])
    return minima
