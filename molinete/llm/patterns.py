"""Sequence packing from a length histogram using non-negative least squares (NNLS).

A pattern is a combination of lengths that fills a sequence exactly. Repeat counts are fitted so
that the total usage of each length matches the histogram (Krell et al., "Efficient Sequence
Packing without Cross-contamination", 2021). The counts are rounded and the residual pieces are
packed greedily. Runtime depends on the sequence capacity, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

# Maps each combination of lengths to the number of sequences that use it.
Plan = Counter[tuple[int, ...]]

# Above this many patterns, those with three lengths are sampled uniformly before fitting.
MAX_PATTERNS = 2**16
_ITERATIONS = 300


def plan_packing(histogram: np.ndarray) -> Plan:
    """Plan how to pack `histogram[n]` pieces of each length `n`. The last index is the capacity."""
    patterns = enumerate_patterns(histogram)
    plan, remaining = round_repeats(
        patterns, fit_repeats(patterns, histogram), histogram
    )
    return plan + pack_residuals(remaining)


def enumerate_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return zero-padded rows of up to three observed lengths that sum to the capacity."""
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    lengths = np.flatnonzero(is_present)

    def build_patterns(longest: int) -> np.ndarray:
        remainder = capacity - longest
        second = lengths[
            (lengths <= min(longest, remainder)) & (2 * lengths >= remainder)
        ]
        second = second[is_present[remainder - second]]
        return np.column_stack(
            [np.full(len(second), longest), second, remainder - second]
        )

    sample_rate = MAX_PATTERNS / max(
        sum(len(build_patterns(longest)) for longest in lengths), 1
    )
    rng = np.random.default_rng(0)
    return np.concatenate(
        [
            rows[(rows[:, 2] == 0) | (rng.random(len(rows)) < sample_rate)]
            for rows in map(build_patterns, lengths[::-1])
        ]
    )


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit repeat counts `x >= 0` minimizing the weighted sum of squares of `usage(x) - histogram`.

    Multiplicative updates keep `x` non-negative and converge to the least squares solution
    (Daube-Witherspoon and Muehllehner, 1986). Each length is weighted by `length**2 / count`,
    because waste is measured in tokens and a count's standard deviation is about its square root.
    """
    lengths = np.arange(len(histogram))
    weights = lengths**2 / np.maximum(histogram, 1)
    columns = patterns.T.copy()
    target = (weights * histogram)[columns].sum(axis=0)
    repeats = (
        np.where(lengths > 0, histogram, histogram.sum())
        .astype(float)[columns]
        .prod(axis=0)
    )
    for _ in range(_ITERATIONS):
        usage = sum(np.bincount(column, repeats, len(histogram)) for column in columns)
        repeats *= target / (weights * usage)[columns].sum(axis=0)
    return repeats


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[Plan, np.ndarray]:
    """Round repeat counts without exceeding the histogram; return the plan and residual counts.

    Rounding error carries over to the next pattern so that small fractional counts accumulate.
    """
    rounded = np.diff(np.floor(np.cumsum(repeats) + 0.5), prepend=0).astype(np.int64)
    plan, remaining = Plan(), histogram.copy()
    for row in np.flatnonzero(rounded):
        _apply_pattern(
            plan,
            remaining,
            [length for length in patterns[row].tolist() if length],
            rounded[row],
        )
    return plan, remaining


def pack_residuals(histogram: np.ndarray) -> Plan:
    """Pack greedily: best-fill around the longest remaining piece, then repeat that pattern."""
    capacity = len(histogram) - 1
    plan = Plan()
    remaining = histogram.copy()
    while len(lengths := np.flatnonzero(remaining)):
        longest = int(lengths[-1])
        available = remaining.copy()
        available[longest] -= 1
        _apply_pattern(
            plan,
            remaining,
            [longest, *_find_best_fill(available, capacity - longest)],
            remaining[longest],
        )
    return plan


def _find_best_fill(histogram: np.ndarray, capacity: int) -> list[int]:
    """Solve subset sum up to `capacity`, preferring long pieces. Bit `s` marks sum `s` reachable."""
    steps = []
    reachable = 1
    mask = (2 << capacity) - 1
    lengths = np.flatnonzero(histogram[: capacity + 1])[::-1]
    for length in np.repeat(
        lengths, np.minimum(histogram[lengths], capacity // lengths)
    ).tolist():
        steps.append((length, reachable))
        reachable |= (reachable << length) & mask
        if reachable >> capacity:
            break
    selected, total = [], reachable.bit_length() - 1
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected.append(length)
            total -= length
    return selected[::-1]


def _apply_pattern(
    plan: Plan, remaining: np.ndarray, pattern: list[int], max_repeats: int
) -> None:
    repeats = int(
        min(
            max_repeats,
            *(remaining[length] // n for length, n in Counter(pattern).items()),
        )
    )
    if repeats:
        plan[tuple(pattern)] += repeats
        for length in pattern:
            remaining[length] -= repeats
