"""Tokenization, candidate PII segment generation and segment-level feature extraction."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

from molinete.llm import arrays, lexicon
from molinete.llm.arrays import SubstringHashes

MAX_TOKENS = 16
FEATURE_BITS = 17

_SPACE, _MARK, _DIGIT, _UPPER, _LOWER, _CASELESS = range(6)
_SENTENCE_ENDS = [ord(mark) for mark in "\n.!?"]
_WORD_LISTS = [*lexicon.CUE_LISTS, *lexicon.PART_LISTS]
_DOT, _IMPERSONAL = (
    _WORD_LISTS.index(words) + 1 for words in (["dot"], lexicon.IMPERSONAL_CUES)
)
_CONTEXT = 3
_STARTS_PER_BATCH = 4096


class Tokens:
    """Tokenized lines. A token is an alphanumeric run, a single symbol or a newline.

    A segment is a candidate if it starts with an uppercase letter or contains an anchor token.
    Anchors are digits, at signs, the word "dot", words shortly after a cue or an honorific, words
    in caseless scripts, and words with an uppercase letter other than a sentence-initial one.
    """

    def __init__(self, lines: Sequence[str]) -> None:
        padding = "\n" * _CONTEXT
        text = padding.join(["", *lines, ""])
        self.line_starts = (
            arrays.lengths_to_bounds([len(line) + _CONTEXT for line in lines])
            + _CONTEXT
        )
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        classes = _character_classes().take(code_points, mode="clip")
        continues_token = np.append(
            False, (classes[1:] >= _DIGIT) & (classes[:-1] >= _DIGIT)
        )
        self.starts = np.flatnonzero((classes != _SPACE) & ~continues_token)
        self.ends = (
            np.flatnonzero((classes != _SPACE) & ~np.append(continues_token[1:], False))
            + 1
        )
        self._describe(code_points, classes)

    def __len__(self) -> int:
        return len(self.starts)

    def candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of single-line candidate segments as (start tokens, token counts)."""
        window_starts = np.maximum(self._anchors - MAX_TOKENS + 1, 0)
        anchored = (
            arrays.coverage_mask(window_starts, self._anchors + 1, len(self))
            & self._opens
        )
        all_starts = np.flatnonzero(anchored | self._is_capital)
        anchors = np.append(self._anchors, 0)
        for offset in range(0, len(all_starts), _STARTS_PER_BATCH):
            starts = all_starts[offset : offset + _STARTS_PER_BATCH]
            next_anchor = anchors[np.searchsorted(self._anchors, starts)]
            anchor = np.where(self._is_capital[starts], starts, next_anchor)
            line_end = self._line_ends[np.searchsorted(self._line_ends, starts)]
            counts = np.maximum(np.minimum(starts + MAX_TOKENS, line_end) - anchor, 0)
            starts = np.repeat(starts, counts)
            last_idx = arrays.concat_ranges(anchor, counts)
            ends_with_word = self._is_word[last_idx]
            yield starts[ends_with_word], (last_idx - starts + 1)[ends_with_word]

    def features(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return hashed feature indices with shape (n_templates, n_segments)."""
        stops = starts + lengths
        last_idx = starts + lengths - 1
        word = self._words
        shape = self._shapes
        spaced = self._spaced
        counts = {
            name: total[stops] - total[starts] for name, total in self._totals.items()
        }
        n_digits = np.minimum(counts["digits"], 24)
        end_parity = self._totals["digits"][stops] % 2
        passes_luhn = (
            np.where(end_parity, counts["luhn_odd"], counts["luhn_even"]) % 10 == 0
        )
        pattern, fine_pattern = (
            hashes.of(starts + 1, lengths - 1) for hashes in self._patterns
        )
        templates = [
            [np.zeros_like(starts)],
            [shape[starts], pattern],
            [self._fine_shapes[starts], fine_pattern],
            [shape[starts], pattern, counts["large_numbers"] > 0],
            [shape[starts], pattern, self._cues[starts]],
            [self._cues[starts], shape[starts], shape[last_idx]],
            [self._cues[starts], shape[starts], lengths, shape[stops] // 64],
            [word[starts]],
            [word[last_idx]],
            [word[starts - 1], self._cues[starts]],
            [shape[starts - 1], spaced[starts], shape[starts], self._cues[starts]],
            [shape[last_idx], spaced[stops], shape[stops], spaced[stops + 1]],
            [shape[starts], shape[np.minimum(starts + 1, last_idx)]],
            [
                shape[np.maximum(last_idx - 1, starts)],
                spaced[last_idx],
                shape[last_idx],
            ],
            [n_digits, passes_luhn & (n_digits >= 12)],
            [counts["at_signs"], np.minimum(counts["spaces"] - spaced[starts], 3)],
            [
                np.minimum(counts["plain_words"], 4),
                np.minimum(counts["capitalized"], 4),
            ],
        ]
        keys = np.empty((len(templates), len(starts)), np.uint64)
        for i, values in enumerate(templates):
            keys[i] = i + 1
            for value in values:
                keys[i] = keys[i] * arrays.GOLDEN_GAMMA + value.astype(np.uint64)
        return (arrays.mix64(keys) >> np.uint64(64 - FEATURE_BITS)).view(np.int64)

    def _describe(self, code_points: np.ndarray, classes: np.ndarray) -> None:
        """Compute per-token word hashes and shapes, and prefix sums for per-segment counts."""
        lengths = self.ends - self.starts
        bounds = arrays.lengths_to_bounds(lengths)
        char_idx = arrays.concat_ranges(self.starts, lengths)
        first_char = code_points[self.starts]
        first_class = classes[self.starts]
        code_points = code_points[char_idx]
        classes = classes[char_idx]

        def sum_per_token(values: np.ndarray) -> np.ndarray:
            return arrays.run_sums(values.astype(np.int64), bounds)

        n_digits = sum_per_token(classes == _DIGIT)
        n_upper = sum_per_token(classes == _UPPER)
        self._is_word = first_class >= _DIGIT
        self._opens = (
            self._is_word | (first_char == ord("+")) | (first_char == ord("("))
        )
        self._line_ends = np.flatnonzero(first_char == ord("\n"))
        self._words = _word_hashes(code_points, lengths)
        has_gap = np.append(True, self.starts[1:] > self.ends[:-1])
        self._spaced = (
            has_gap | (first_char == ord("\n")) | np.roll(first_char == ord("\n"), 1)
        )

        is_number = n_digits == lengths
        is_capitalized = (first_class == _UPPER) & (n_digits == 0)
        shape_masks = [
            ~self._is_word,
            is_number,
            n_digits > 0,
            n_upper == lengths,
            is_capitalized,
        ]
        shape_masks.append(first_class == _CASELESS)
        list_ids = _lookup_word_list_ids(self._words)
        self._shapes = (
            np.select(shape_masks, [first_char.astype(np.int64) + 8, 1, 2, 3, 4, 5])
            * 64
            + list_ids
        )
        self._fine_shapes = self._shapes * 64 + np.where(
            n_digits, np.minimum(lengths, 40), 0
        )
        self._patterns = [
            SubstringHashes(
                arrays.mix64((2 * shapes + self._spaced + 1).view(np.uint64))
            )
            for shapes in (self._shapes, self._fine_shapes)
        ]
        cues = np.where(list_ids <= len(lexicon.CUE_LISTS), list_ids, 0)
        prev_cues = [np.roll(cues, distance) for distance in range(1, _CONTEXT + 1)]
        self._cues = np.select([cue > 0 for cue in prev_cues], prev_cues)

        self._is_capital = first_class == _UPPER
        is_sentence_start = self._is_capital & np.roll(
            np.isin(first_char, _SENTENCE_ENDS), 1
        )
        has_cue = (
            np.any([(cue > 0) & (cue != _IMPERSONAL) for cue in prev_cues], axis=0)
            & self._is_word
        )
        has_pii_marker = (n_digits > 0) | (first_char == ord("@")) | (list_ids == _DOT)
        is_name_like = (n_upper > is_sentence_start) | (first_class == _CASELESS)
        self._anchors = np.flatnonzero(has_pii_marker | has_cue | is_name_like)

        digit_idx = np.flatnonzero(classes == _DIGIT)
        digits = code_points[digit_idx].astype(np.int64) - ord("0")
        token_idx = arrays.owners(n_digits)
        doubled = 2 * digits - 9 * (digits > 4)
        is_odd = np.arange(1, len(digit_idx) + 1) % 2
        powers = np.minimum(bounds[token_idx + 1] - digit_idx - 1, 3)
        digit_bounds = arrays.lengths_to_bounds(n_digits)
        counts = {
            "digits": n_digits,
            "luhn_odd": arrays.run_sums(
                np.where(is_odd, digits, doubled), digit_bounds
            ),
            "luhn_even": arrays.run_sums(
                np.where(is_odd, doubled, digits), digit_bounds
            ),
            "large_numbers": is_number
            & (arrays.run_sums(digits * 10**powers, digit_bounds) > 255),
            "at_signs": first_char == ord("@"),
            "spaces": self._spaced,
            "plain_words": self._shapes == 0,
            "capitalized": is_capitalized,
        }
        self._totals = {
            name: arrays.lengths_to_bounds(values) for name, values in counts.items()
        }


@cache
def _character_classes() -> np.ndarray:
    def classify(character: str) -> int:
        if character.isalpha():
            return (
                _UPPER
                if character.istitle()
                else _LOWER if character.islower() else _CASELESS
            )
        if character.isspace() and character != "\n":
            return _SPACE
        return _DIGIT if "0" <= character <= "9" else _MARK

    return np.array(
        [classify(chr(code_point)) for code_point in range(2**16)], np.uint8
    )


def _word_hashes(code_points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each word. Setting bit 0x20 on every character case-folds Latin letters."""
    char_keys = (arrays.concat_ranges(0, lengths) << 21 | code_points | 0x20).view(
        np.uint64
    )
    return arrays.run_sums(arrays.mix64(char_keys), arrays.lengths_to_bounds(lengths))


def _lookup_word_list_ids(word_hashes: np.ndarray) -> np.ndarray:
    """Return the 1-based ID of the first word list containing each word, or 0 if none does."""
    hashes, list_ids = _build_lexicon_index()
    positions = np.minimum(np.searchsorted(hashes, word_hashes), len(hashes) - 1)
    return np.where(hashes[positions] == word_hashes, list_ids[positions], 0)


@cache
def _build_lexicon_index() -> tuple[np.ndarray, np.ndarray]:
    words = [word for word_list in _WORD_LISTS for word in word_list]
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    hashes, first_idx = np.unique(
        _word_hashes(code_points, np.array(list(map(len, words)))), True
    )
    return hashes, arrays.owners(list(map(len, _WORD_LISTS)))[first_idx] + 1
