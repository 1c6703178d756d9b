"""NumPy helpers for ragged arrays, stored as many short runs in one flat array.

Run `i` of a flat array is `values[bounds[i]:bounds[i + 1]]`.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash for each sliding window of `width` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


class SubstringHashes:
    """Polynomial prefix hashes for hashing any substring of a hash sequence in constant time."""

    def __init__(self, hashes: np.ndarray) -> None:
        inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
        weighted = hashes * np.cumprod(np.full(len(hashes), GOLDEN_GAMMA))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weighted)])
        self._unshift = np.cumprod(np.full(len(hashes) + 1, inverse))

    def of(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (self._sums[starts + lengths] - self._sums[starts]) * self._unshift[
            starts
        ]


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1`."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each run, or 0 for an empty run."""
    sums = np.zeros(len(bounds) - 1, values.dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty])
    return sums


def sort_runs(values: np.ndarray, bounds: np.ndarray) -> None:
    for start, stop in pairwise(bounds.tolist()):
        values[start:stop].sort()


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always True."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by any interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
