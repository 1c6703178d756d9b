"""Tests that tokenization, chunking and sequence packing are lossless and space-efficient."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from molinete.errors import InvalidInputError
from molinete.llm import patterns
from molinete.llm.packing import assemble_sequences, pack
from molinete.llm.stages import TOKENIZER_FILE
from molinete.llm.tokens import (
    TOKENIZER_DIR_ENV_VAR,
    ID_TYPE,
    Encoder,
    tokenize_and_chunk,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.support.rows import frame

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"
FRAGMENTS = [*" \n\t\x0b\x1c\xa0'sS1Σİ😀.", "́", "J̌", "<|endoftext|>", "'ll", "word"]


def load_tokenizer(name=TOKENIZER_FILE):
    return Tokenizer.from_file(os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name))


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoders(request):
    return load_tokenizer(request.param), Encoder(load_tokenizer(request.param))


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_caching_encoder_matches_reference_tokenizer(encoders, texts):
    tokenizer, caching_encoder = encoders
    ids, offsets = caching_encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**10]), min_size=1, max_size=30))
def test_plan_packs_each_piece_once_within_capacity(counts):
    packed_counts = Counter()
    for pattern, repeats in patterns.plan_packing(np.array([0, *counts])).items():
        assert sum(pattern) <= len(counts) and repeats > 0
        for length in pattern:
            packed_counts[length] += repeats
    assert packed_counts == Counter(dict(enumerate(counts, start=1)))


def test_fit_repeats_recovers_pattern_counts_from_histogram():
    histogram = np.bincount([10] * 5 + [7, 3] * 40 + [6, 2, 2] * 30, minlength=11)
    candidates = patterns.enumerate_patterns(histogram)
    assert candidates.tolist() == [[10, 0, 0], [7, 3, 0], [6, 2, 2]]
    assert patterns.fit_repeats(candidates, histogram) == pytest.approx([5, 40, 30])


def test_patterns_cover_most_sequences_with_minimal_padding():
    lengths = (
        np.random.default_rng(1).lognormal(6.4, 0.9, 200_000).astype(int) % 2048 + 1
    )
    histogram = np.bincount(lengths, minlength=2049)
    candidates = patterns.enumerate_patterns(histogram)
    plan, residuals = patterns.round_repeats(
        candidates, patterns.fit_repeats(candidates, histogram), histogram
    )
    n_sequences = plan.total() + patterns.pack_residuals(residuals).total()
    assert (
        plan.total() > 0.9 * n_sequences and n_sequences < 1.001 * lengths.sum() / 2048
    )


def test_document_tokens_round_trip_through_packed_sequences(spark):
    rng = random.Random(2)
    tokenizer = load_tokenizer()
    capacity = 128
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "a " * 127,
        "a " * 128,
        *(generate_text(rng, n) for n in range(1, 150, 2)),
    ]
    pieces_df = tokenize_and_chunk(
        documents(spark, enumerate(texts)), TOKENIZER_FILE, capacity
    )
    packed_df = pack(
        with_extra_columns(pieces_df, "ranking", "row", "offset"), capacity
    )
    rows = sorted(packed_df.collect())
    assembled = assemble_sequences(packed_df).collect()
    sequences = {row.sequence_id: np.frombuffer(row.ids, ID_TYPE) for row in assembled}
    restored = [[] for _ in texts]
    for row in rows:
        assert row.start == row.piece * capacity == len(restored[row.doc_id])
        restored[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    assert restored == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert max(map(len, sequences.values())) == capacity
    assert len(sequences) <= sum(map(len, restored)) // capacity + 2
    assert {(row.ranking, row.row) for row in rows} == {("own ranking", "own row")}


def test_duplicate_pieces_get_distinct_slots():
    packed_rows = pack(frame(PIECES_SCHEMA, [(None, 0, 5)] * 7), 10).collect()
    assert sorted(row[-2:] for row in packed_rows) == [
        (n // 2, n % 2 * 5) for n in range(7)
    ]


def test_pack_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack(tokenize_and_chunk(documents(spark, []), TOKENIZER_FILE, 10), 10).collect()
        == []
    )
    with pytest.raises(InvalidInputError, match="2 pieces"):
        pack(frame(PIECES_SCHEMA, [(1, 0, 11), (2, 0, None), (3, 0, 10)]), 10)
