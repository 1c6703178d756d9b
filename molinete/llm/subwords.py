"""Feature hashing of word and character n-grams over full texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from molinete.llm import arrays
from molinete.llm.words import concat_with_spaces, split_words

_SPACE = ord(" ")
_MULTIPLIER = np.uint32(0x9E3779B1)
# All bigrams of identical words share this hash, so the repetition feature generalizes across words.
_REHASH_CONSTANT = arrays.GOLDEN_GAMMA

FeatureFamily = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SubwordHasher:
    """Hashes word unigrams, bigrams and within-word character n-grams into `2 ** bits` buckets.

    Case and punctuation are preserved, and the space at either end of a word counts as a character.
    """

    bits: int = 18
    shortest: int = 3
    longest: int = 5

    @property
    def n_buckets(self) -> int:
        return 2**self.bits

    def families(self, texts: pa.Array) -> Iterator[FeatureFamily]:
        """Yield the bucket of every occurrence and the per-text bounds for each n-gram type."""
        yield from self._word_grams(texts)
        yield from self._character_grams(texts)

    def bags(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's bag of n-grams in CSR form: distinct buckets, counts and bounds."""
        keys = [
            arrays.owners(np.diff(bounds)) << self.bits | buckets
            for buckets, bounds in self.families(texts)
        ]
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        bounds = np.searchsorted(unique_keys >> self.bits, np.arange(len(texts) + 1))
        return unique_keys % self.n_buckets, counts, bounds

    def _word_grams(self, texts: pa.Array) -> Iterator[FeatureFamily]:
        words = split_words(texts, lower=False)
        prev_hashes = np.roll(words.hashes, 1)
        prev_hashes[words.bounds[:-1][words.counts > 0]] = 0
        bigrams = arrays.mix64(prev_hashes * arrays.GOLDEN_GAMMA + words.hashes)
        bigrams[prev_hashes == words.hashes] = _REHASH_CONSTANT
        for hashes in (words.hashes, bigrams):
            yield (hashes >> np.uint64(64 - self.bits)).view(np.int64), words.bounds

    def _character_grams(self, texts: pa.Array) -> Iterator[FeatureFamily]:
        joined = concat_with_spaces(texts)[0].decode() + " " * self.longest
        code_points = np.maximum(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32), _SPACE
        )
        offsets = arrays.lengths_to_bounds(pc.utf8_length(texts).to_numpy() + 1)
        size = offsets[-1]
        hashes = code_points[:size] * _MULTIPLIER
        within_word = np.ones(size, bool)
        for length in range(2, self.longest + 1):
            last_char = code_points[length - 1 : length - 1 + size]
            hashes ^= last_char
            hashes *= _MULTIPLIER
            if length >= self.shortest:
                starts = np.flatnonzero(within_word)
                yield hashes[starts] >> np.uint32(32 - self.bits), np.searchsorted(
                    starts, offsets
                )
            within_word &= last_char != _SPACE
