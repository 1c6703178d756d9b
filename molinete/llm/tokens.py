"""Tokenize documents and split them into chunks that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from molinete.llm import arrays, tasks
from molinete.llm.tasks import DOC_ID, TEXT, Batches, Columns
from molinete.llm.words import split_words

ID_TYPE = np.dtype("<u4")
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# A worker clears its word cache once it exceeds this size.
_CACHE_BYTES = 40 * 2**20
_TEXTS_PER_CALL = 256
_PROBE_TEXT = " It's  a\ttest,\r\n of 12 3 É\u0301 \u0301e <b> words .\n"


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0
) -> DataFrame:
    """Return one row per token chunk: `doc_id`, `piece` (zero-based), `start`, `length` and `ids`.

    `end_id` is appended to each document's token ids, so a null or empty text yields one chunk
    with one id. Only documents longer than `capacity` are split. `ids` holds little-endian unsigned
    32-bit integers. Rows are chunked independently, even if they share an id. A relative
    `tokenizer_file` is resolved against `$TOKENIZER_DIR`; it is read on the driver and broadcast.
    """
    with open(
        os.path.join(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), tokenizer_file), "rb"
    ) as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def tokenize_batches(batches: Batches) -> Iterator[Columns]:
        for batch in tasks.iter_chunks(batches, TEXT):
            ids, bounds = _get_encoder(definition.value).encode(batch[TEXT])
            ids = np.insert(ids, bounds[1:], end_id)
            doc_lengths = np.diff(bounds) + 1
            n_chunks = -(-doc_lengths // capacity)
            row_indices = arrays.owners(n_chunks)
            chunk_indices = arrays.concat_ranges(0, n_chunks)
            lengths = np.minimum(
                doc_lengths[row_indices] - chunk_indices * capacity, capacity
            )
            offsets = (arrays.lengths_to_bounds(lengths) * ID_TYPE.itemsize).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
            packed_ids = pa.Array.from_buffers(pa.binary(), len(row_indices), buffers)
            yield [
                batch[DOC_ID].take(row_indices),
                chunk_indices,
                chunk_indices * capacity,
                lengths,
                packed_ids,
            ]

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return tasks.map_batches(tasks.select_id_and_text(docs), tokenize_batches, schema)


class Encoder:
    """Tokenizer wrapper that encodes text without special tokens, padding or truncation.

    If a probe text shows that the tokenizer discards whitespace, a text's ids are the concatenated
    ids of its words. Each distinct word is then tokenized once and cached, which is much faster.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._tokenizer = tokenizer
        self._forget()
        word_ids, text_ids = (
            self._whole(pa.array(texts))
            for texts in (_PROBE_TEXT.split(), [_PROBE_TEXT])
        )
        self._by_word = b"".join(word_ids.to_pylist()) == text_ids[0].as_py()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and the bounds of each text."""
        if not self._by_word:
            return _flatten_token_ids(self._whole(texts))
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids, word_bounds = _flatten_token_ids(
            self._remembered(words.dictionary).take(words.indices)
        )
        return ids, word_bounds[word_lists.offsets.to_numpy()]

    def _remembered(self, words: pa.Array) -> pa.Array:
        """Encode distinct words through the cache, which uses flat arrays sorted by 64-bit hash."""
        if self._encoded.nbytes + self._keys.nbytes + self._rows.nbytes > _CACHE_BYTES:
            self._forget()
        hashed = split_words(words, lower=False)
        keys = arrays.run_sums(hashed.hashes, hashed.bounds)
        positions = np.searchsorted(self._keys, keys)
        misses = np.flatnonzero(self._keys.take(positions, mode="clip") != keys)
        misses = misses[np.argsort(keys[misses])]
        cache_rows = self._rows.take(positions, mode="clip")
        cache_rows[misses] = len(self._encoded) + np.arange(len(misses))
        self._keys, self._rows, self._encoded = (
            np.insert(self._keys, positions[misses], keys[misses]),
            np.insert(self._rows, positions[misses], cache_rows[misses]),
            pa.concat_arrays([self._encoded, self._whole(words.take(misses))]),
        )
        return self._encoded.take(cache_rows)

    def _forget(self) -> None:
        """Reset the cache so that it contains only the empty word."""
        self._keys, self._rows = np.zeros(1, np.uint64), np.zeros(1, np.int32)
        self._encoded = pa.array([b""], pa.large_binary())

    def _whole(self, texts: pa.Array) -> pa.Array:
        encoded = [
            np.array(encoding.ids, ID_TYPE).tobytes()
            for start in range(0, len(texts), _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _TEXTS_PER_CALL].to_pylist(),
                add_special_tokens=False,
            )
        ]
        return pa.array(encoded, pa.large_binary())


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes) -> Encoder:
    """Return the worker's cached encoder, single-threaded since Spark runs one worker per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(Tokenizer.from_buffer(definition))


def _flatten_token_ids(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = encoded.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(encoded) + 1) // ID_TYPE.itemsize
    return np.frombuffer(data, ID_TYPE, bounds[-1]), bounds
