"""Tests for suffix arrays and benchmark decontamination against brute-force references."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from molinete.llm import queries
from molinete.llm.decontamination import Decontaminator
from molinete.llm.suffix_array import TokenStream, SuffixArray
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_sql,
    with_extra_columns,
)
from tests.support.rows import assert_same_rows, frame, get_physical_plan

ITEMS_SCHEMA = "item_id bigint, text string"


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").encode().lower()
    )


def compute_expected_overlap(text, items, window):
    """Return the word count, contaminated word count and longest match length per matched item."""
    words = words_of(text)
    hit_positions = set()
    longest = {}
    for item_id, item in enumerate(map(words_of, items)):
        run_lengths = {}
        for pos, word in enumerate(words if set(words) & set(item) else []):
            run_lengths = {
                end: run_lengths.get(end - 1, 0) + 1
                for end, token in enumerate(item)
                if token == word
            }
            length = max(run_lengths.values(), default=0)
            if length >= min(window, len(item)):
                hit_positions.update(range(pos - length + 1, pos + 1))
                longest[item_id] = max(longest.get(item_id, 0), length)
    return len(words), len(hit_positions), longest


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(1, 3)), min_size=1), st.integers(1, 4))
def test_suffix_array_is_sorted_and_finds_all_repeats(sequences, length):
    tokens = np.array(sum(sequences, []), np.uint64)
    index = SuffixArray(TokenStream(tokens, np.cumsum([0, *map(len, sequences)])))
    stream = index.stream.tokens.tolist()
    assert index.order.tolist() == sorted(
        range(len(stream)), key=lambda start: stream[start:]
    )
    ngrams = [tuple(stream[start : start + length]) for start in range(len(stream))]
    repeated = [
        i
        for i, ngram in enumerate(ngrams)
        if 0 not in ngram and ngrams.count(ngram) > 1
    ]
    starts, group_ids = index.repeats(length)
    assert sorted(starts) == repeated
    groups = {(group_id, ngrams[start]) for start, group_id in zip(starts, group_ids)}
    assert (
        len(groups) == len(set(group_ids)) == len({ngrams[start] for start in starts})
    )


@pytest.mark.parametrize(
    "search",
    [Decontaminator(), Decontaminator(window=4, shard_bytes=900, block_bytes=900)],
    ids=["at_once", "in_shards_and_blocks"],
)
def test_hits_and_longest_matches_agree_with_brute_force(spark, search):
    rng = random.Random(5)

    def generate_repetitive_text(n_words):
        return " ".join(rng.choices(["ab", "É"], k=n_words))

    items = [
        *(generate_text(rng, 30) for _ in range(4)),
        *(generate_repetitive_text(25) for _ in range(3)),
    ]
    items += [items[0], "One", "word " * 12, "ab É ab", None, "?!"]
    fragments = [" ".join(items[1].split()[part]) for part in (slice(5), slice(5, 10))]
    texts = [
        *EDGE_CASE_TEXTS,
        *fragments,
        *(generate_repetitive_text(rng.randrange(120)) for _ in range(25)),
    ]
    for _ in range(40):
        excerpt = rng.choice(items[:4]).split()[rng.randrange(15) :][
            : rng.randrange(8, 30)
        ]
        texts.append(
            f"{generate_text(rng, 20)} {', '.join(excerpt).title()}.{generate_text(rng, rng.randrange(3))}"
        )
    docs = documents(spark, enumerate(texts))
    actual = search.scan(docs, frame(ITEMS_SCHEMA, enumerate(items))).collect()
    assert len(actual) == len(texts)
    for row in actual:
        longest = {match.item_id: match.length for match in row.matches}
        assert (row.n_words, row.n_hit, longest) == compute_expected_overlap(
            texts[row.doc_id], items, search.window
        )
        for item_id, length, doc_start, item_start in row.matches:
            doc_words = words_of(texts[row.doc_id])
            item_words = words_of(items[item_id])
            assert doc_words[doc_start:][:length] == item_words[item_start:][:length]


def test_benchmark_overlap_matches_reference_sql(spark, medium_lake):
    actual = queries.benchmark_overlap(spark, medium_lake)
    assert_same_rows(actual, run_sql(medium_lake, queries.BENCHMARK_OVERLAP_SQL))


def test_removes_contaminated_documents_without_shuffle(spark):
    rows = [
        (1, "the answer is 42"),
        (1, "the answer is 42"),
        (None, "the answer"),
        (3, None),
    ]
    docs = with_extra_columns(documents(spark, rows), "hits", "row")
    items = frame("item_id string, text string", [("q", "Answer is: 42!")] * 2)
    cleaned = Decontaminator().clean(docs, items)
    assert cleaned.collect() == docs.collect()[
        2:
    ] and "Exchange" not in get_physical_plan(cleaned)
    assert Decontaminator().longest_matches(docs, items).collect() == [
        ("q", 2, 3, 1, 1, 0)
    ]


def test_empty_tables_have_no_hits(spark):
    scan = Decontaminator().scan
    assert scan(documents(spark, [(1, "a b")]), frame(ITEMS_SCHEMA, [])).collect() == [
        (1, 2, 0, [])
    ]
    assert scan(documents(spark, []), frame(ITEMS_SCHEMA, [(1, "a b")])).collect() == []
