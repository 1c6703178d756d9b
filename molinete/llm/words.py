"""Vectorized word splitting and hashing that avoids creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from molinete.llm.arrays import mix64

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# This byte never occurs in valid UTF-8, so it can replace every separator and pad short words.
_SEPARATOR_BYTE = 0xFF
_PADDING = np.array([2**64 - 256**n_bytes for n_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class Words:
    """Word hashes for a batch of texts. Text `i` spans `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True
) -> Words:
    """Split texts on ASCII `separators` and hash each word.

    `separators` must include the space character. `lower` lowercases A-Z only.
    """
    table = bytearray(bytes(range(256)).lower() if lower else range(256))
    for code in separators:
        table[code] = _SEPARATOR_BYTE
    joined, offsets = concat_with_spaces(texts)
    data = (joined + b" " * 8).translate(table)
    in_word = np.frombuffer(data, np.uint8) != _SEPARATOR_BYTE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[0::2].copy()
    stops = boundaries[1::2]
    return Words(
        _hash_words(data, starts, stops - starts), np.searchsorted(starts, offsets)
    )


def concat_with_spaces(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts with a space before each. Return the buffer and those spaces' offsets."""
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    prefixed = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
    _, offsets, data = prefixed.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1).astype(np.int64)
    return data[: offsets[-1]].to_pybytes(), offsets


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash words in vectorized 8-byte steps. Long words are rare and are hashed individually."""
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(windows[starts] | _PADDING[np.minimum(lengths, 8)])
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        chunks = (
            windows[starts[pending] + offset] | _PADDING[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        pending = pending[remaining_bytes > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes
