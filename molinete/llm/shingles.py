"""Word shingle sets and global orderings for prefix filtering."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from molinete.llm import arrays
from molinete.llm.words import split_words

# A token is a shingle's sort key in an ordering: its frequency class, then 59 bits of its hash.
_CLASS_SHIFT = np.uint64(59)
_TOP_CLASS = 15
FIRST_FREQUENT_TOKEN = 1 << int(_CLASS_SHIFT)

_SLOT_BITS = 23
_SLOT_SHIFT = np.uint64(64 - _SLOT_BITS)


@dataclass(frozen=True)
class ShingleSets:
    """The sorted distinct shingles of text `i` are `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Shingle each text. Texts under `width` words yield one shingle, or none if wordless."""
        words = split_words(texts)
        padded = np.insert(words.hashes, np.repeat(words.bounds[1:], width - 1), 0)
        starts = words.bounds[:-1] + (width - 1) * np.arange(len(texts))
        counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        hashes = arrays.window_hashes(padded, width)[
            arrays.concat_ranges(starts, counts)
        ]
        bounds = arrays.lengths_to_bounds(counts)
        arrays.sort_runs(hashes, bounds)
        distinct = arrays.change_mask(hashes)
        distinct[bounds[:-1][counts > 0]] = True
        return cls(
            hashes[distinct],
            bounds - np.searchsorted(np.flatnonzero(~distinct), bounds),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two independent 64-bit digests of each set."""
        hash_arrays = (self.hashes, arrays.mix64(self.hashes))
        first, second = (
            arrays.run_sums(h, self.bounds).view(np.int64) for h in hash_arrays
        )
        return first, second


def prefix_lengths(
    sizes: np.ndarray, threshold_pct: int, extra: np.ndarray | int = 0
) -> np.ndarray:
    """Return prefix lengths needed to share `1 + extra` tokens with any sufficiently similar set."""
    min_overlap = -(-sizes * threshold_pct // 100)
    return np.minimum(sizes, sizes - min_overlap + 1 + extra)


class ShingleOrderings:
    """Global shingle orderings: rarest frequency class first, then by a per-ordering hash.

    Frequency classes are stored in a fixed-size hash table (8 MB), so shingles may collide. Results
    are exact under any ordering, so a wrong class only adds a few candidates.
    """

    def __init__(self, frequent_hashes: np.ndarray, counts: np.ndarray) -> None:
        self._classes = np.zeros(2**_SLOT_BITS, np.uint8)
        classes = np.clip(np.ceil(np.log2(counts) / 2), 1, _TOP_CLASS).astype(np.uint8)
        np.maximum.at(
            self._classes, frequent_hashes.view(np.uint64) >> _SLOT_SHIFT, classes
        )

    def prefixes(self, sets: ShingleSets, lengths: np.ndarray, seed: int) -> np.ndarray:
        """Concatenate the first `lengths[i]` tokens of each set under the ordering for `seed`."""
        classes = self._classes[(sets.hashes >> _SLOT_SHIFT).view(np.int64)].astype(
            np.uint64
        )
        rehashed = arrays.mix64(sets.hashes + np.uint64(seed)) >> (
            np.uint64(64) - _CLASS_SHIFT
        )
        tokens = (classes << _CLASS_SHIFT | rehashed).view(np.int64)
        arrays.sort_runs(tokens, sets.bounds)
        return tokens[arrays.concat_ranges(sets.bounds[:-1], lengths)]
