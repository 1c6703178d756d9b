"""A suffix array over a stream of 64-bit tokens, with vectorized multi-pattern search."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from molinete.llm import arrays
from molinete.llm.arrays import SubstringHashes

SEPARATOR = np.uint64(0)


class TokenStream:
    """Runs of tokens concatenated into one sequence, with a separator after each run."""

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray) -> None:
        self.tokens = np.insert(tokens, bounds[1:], SEPARATOR)
        self.bounds = bounds + np.arange(len(bounds))

    def __len__(self) -> int:
        return len(self.tokens)

    def run_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    @cached_property
    def substrings(self) -> SubstringHashes:
        return SubstringHashes(self.tokens)

    def common_lengths(
        self,
        starts: np.ndarray,
        other: TokenStream,
        other_starts: np.ndarray,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each suffix pair.

        Lengths are capped at `limits` and computed in O(log(limit)) steps.
        """
        lengths = np.zeros(len(starts), np.int64)
        matching = np.flatnonzero(self.tokens[starts] == other.tokens[other_starts])
        pos = starts[matching]
        other_pos = other_starts[matching]
        remaining = np.minimum(limits[matching], len(self) - pos)
        for bit in reversed(range(int(remaining.max(initial=0)).bit_length())):
            step = np.minimum(remaining, 1 << bit)
            step *= self.substrings.of(pos, step) == other.substrings.of(
                other_pos, step
            )
            pos = pos + step
            other_pos = other_pos + step
            remaining = remaining - step
        lengths[matching] = pos - starts[matching]
        return lengths


class SuffixArray:
    """A suffix array whose `order` holds the start offsets of all suffixes in sorted order."""

    def __init__(self, stream: TokenStream) -> None:
        self.stream = stream
        self.order = _sort_suffixes(stream.tokens)

    def search(
        self,
        patterns: TokenStream,
        starts: np.ndarray,
        lengths: np.ndarray,
        after: bool = False,
    ) -> np.ndarray:
        """Return the lower bound (upper if `after`) of the suffixes starting with each pattern."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            suffix = self.order[mid]
            start = starts[active]
            length = lengths[active]
            lcp = self.stream.common_lengths(suffix, patterns, start, length)
            is_smaller = self.stream.tokens[suffix + lcp] < patterns.tokens[start + lcp]
            search_right = np.where(lcp == length, after, is_smaller)
            low[active[search_right]] = mid[search_right] + 1
            high[active[~search_right]] = mid[~search_right]
        return low

    def repeats(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and group IDs of all repeated substrings of `length` tokens.

        Equal substrings share a group ID and are adjacent in the suffix array, so the IDs are
        sorted. Substrings containing a separator are excluded.
        """
        tokens = self.stream.tokens
        indices = np.arange(1, len(self.order))
        for step in range(length):
            token = tokens[self.order[indices] + step]
            indices = indices[
                (token == tokens[self.order[indices - 1] + step]) & (token != SEPARATOR)
            ]
        matches_prev = np.zeros(len(self.order) + 1, bool)
        matches_prev[indices] = True
        members = np.flatnonzero(matches_prev[:-1] | matches_prev[1:])
        return self.order[members], np.cumsum(~matches_prev[members]) - 1


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only tied groups (Larsson and Sadakane, 2007).

    A suffix's rank is the 1-based index of the first suffix in its tied group.
    """
    size = len(tokens)
    order = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    indices, keys, depth = np.arange(size), tokens, 1
    while len(indices):
        sort_idx = np.argsort(keys)
        suffixes = order[indices][sort_idx]
        is_group_start = arrays.change_mask(keys[sort_idx])
        new_ranks = np.maximum.accumulate(np.where(is_group_start, indices + 1, 0))
        order[indices], ranks[suffixes] = suffixes, new_ranks
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        shifted_ranks = ranks[np.minimum(suffixes[tied] + depth, size)]
        indices = indices[tied]
        keys = new_ranks[tied] * (size + 1) + shifted_ranks
        depth = 2 * depth
    return order
