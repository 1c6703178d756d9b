"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from molinete.llm import jaccard, tiles
from molinete.llm.jaccard import JaccardJoin
from molinete.llm.shingles import ShingleSets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_extra_columns,
)


def build_shingle_set(text, width=5):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def compute_expected_pairs(sets, threshold_percent):
    return {
        (left_id, right_id, len(a & b), len(a | b))
        for (left_id, a), (right_id, b) in combinations(enumerate(sets), 2)
        if a and b and 100 * len(a & b) >= threshold_percent * len(a | b)
    }


def compute_expected_components(texts, join):
    sets = [build_shingle_set(text, join.width) for text in texts]
    roots = list(range(len(texts)))
    for left_id, right_id, *_ in compute_expected_pairs(sets, join.percent):
        low, high = sorted((roots[left_id], roots[right_id]))
        roots = [low if root == high else root for root in roots]
    return [(doc_id, len(sets[doc_id]), root) for doc_id, root in enumerate(roots)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    base = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 120)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    unique_words = [f"w{i}" for i in range(12)]
    corpus = [
        *EDGE_CASE_TEXTS,
        *[base] * 5,
        *(apply_random_edits(rng, base, rng.randint(1, 7)) for _ in range(120)),
        *(f"{passage} {generate_text(rng, rng.randint(1, 40))}" for _ in range(60)),
        *edit_chain,
        *(generate_text(rng, rng.randint(1, 200)) for _ in range(60)),
        *(" ".join(unique_words[:length]) for length in (4, 5, 7, 8, 12)),
    ]
    rng.shuffle(corpus)
    return corpus


@settings(deadline=None)
@given(st.lists(st.text("aAbé \n\x00 ", max_size=90), min_size=1), st.integers(1, 5))
def test_shingle_hashing_preserves_set_sizes_and_overlaps(batch, width):
    sets = ShingleSets.of(pa.array(batch), width)
    hashed = [
        set(sets.hashes[start:stop])
        for start, stop in zip(sets.bounds, sets.bounds[1:])
    ]
    expected = [build_shingle_set(text, width) for text in batch]
    assert sets.sizes.tolist() == [len(shingles) for shingles in expected]
    assert [len(a & hashed[0]) for a in hashed] == [
        len(a & expected[0]) for a in expected
    ]


@pytest.mark.parametrize(
    "join", [JaccardJoin(), JaccardJoin(width=2, percent=90, n_orders=2)]
)
def test_connected_components_match_brute_force(spark, texts, join, monkeypatch):
    monkeypatch.setattr(tiles, "_BLOCK_SHINGLES", 2**16)
    if join != JaccardJoin():
        monkeypatch.setattr(jaccard, "_PAIRS_PER_POSTING", 0)
    actual = join.components(documents(spark, enumerate(texts)))
    assert sorted(map(tuple, actual.collect())) == compute_expected_components(
        texts, join
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, texts, monkeypatch):
    monkeypatch.setattr(tiles, "_BLOCK_SHINGLES", 2**16)
    sets = [build_shingle_set(text) for text in texts]
    expected = {
        (left_id, right_id, *counts)
        for left_id, right_id, *counts in compute_expected_pairs(sets, 75)
        if sets.index(sets[left_id]) == left_id
        and sets.index(sets[right_id]) in (left_id, right_id)
    }
    actual = JaccardJoin().links(documents(spark, enumerate(texts))).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
    assert any(4 * link.n_common == 3 * link.n_union for link in actual)


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    rng = random.Random(2)
    base = generate_text(rng, 200)
    pair_counts = []
    original_open_postings = tiles.open_postings

    def spy_open_postings(postings):
        unresolved = original_open_postings(postings)
        pair_counts.append(unresolved.n_pairs)
        return unresolved

    monkeypatch.setattr(tiles, "open_postings", spy_open_postings)
    docs = documents(
        spark, ((doc_id, apply_random_edits(rng, base, 2)) for doc_id in range(1500))
    )
    assert {row.component_id for row in JaccardJoin().components(docs).collect()} == {0}
    assert pair_counts == [0]


def test_deduplicate_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rng = random.Random(3)
    text_a = generate_text(rng, 100)
    text_b = generate_text(rng, 100)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, apply_random_edits(rng, text_a, 1)),
        (None, text_a),
        (3, None),
        (4, None),
    ]
    rows += [(5, text_b), (2, None)]
    docs = with_extra_columns(documents(spark, rows), "node", "root", "row", "n")
    deduplicated = JaccardJoin().deduplicate(docs)
    assert deduplicated.columns == docs.columns
    actual = deduplicated.collect()
    assert sorted(row.doc_id or 0 for row in actual) == [0, 1, 3, 4, 5]
    assert {(row.node, row.row) for row in actual} == {("own node", "own row")}


def test_empty_table_has_no_components(spark):
    assert JaccardJoin().components(documents(spark, [])).collect() == []


def test_rejects_invalid_parameters():
    with pytest.raises(ValueError):
        JaccardJoin(percent=0)
