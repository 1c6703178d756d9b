"""Tests for the quality classifier, including accuracy on held-out labels."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from molinete.llm import queries
from molinete.llm.quality import QualityTrainer
from molinete.llm.subwords import SubwordHasher
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_case_and_punctuation_noise,
    with_extra_columns,
)
from tests.support.lakes import read_rows
from tests.support.rows import frame, get_physical_plan

FAST_TRAINER = QualityTrainer(min_steps=500)
LABELS_SCHEMA = "doc_id bigint, label int"


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    texts = [
        (
            generate_text(rng, 80)
            if doc_id % 4
            else add_case_and_punctuation_noise(generate_text(rng, 80))
        )
        for doc_id in range(80)
    ]
    edge_case_labels = [(None, 1), (0, 0), (0, 1), (1, None), (2, 7), (999, 0)]
    labels_df = frame(
        LABELS_SCHEMA,
        [*((doc_id, int(doc_id % 4 > 0)) for doc_id in range(80)), *edge_case_labels],
    )
    return documents(spark, [*enumerate(texts), (3, None), (5, texts[5])]), labels_df


@pytest.fixture(scope="module")
def model(labelled):
    return FAST_TRAINER.fit(*labelled)


def test_predicts_held_out_labels(spark, medium_lake):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_scores(spark, medium_lake).collect()
    }
    assert len(rows_by_id) == len(read_rows(medium_lake, "documents"))
    for doc_id, row in rows_by_id.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labelled_rows = [
        (rows_by_id[label["doc_id"]], label["quality"])
        for label in read_rows(medium_lake, "labels")
    ]
    is_correct = [
        row.predicted == quality for row, quality in labelled_rows if row.held_out
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.97


def test_hasher_extracts_unigrams_bigrams_and_character_ngrams():
    texts = ["añb cd", "", "😀", "x" * 50]
    counts = [
        np.diff(offsets).tolist()
        for _, offsets in SubwordHasher().families(pa.array(texts))
    ]
    word_counts = [2, 0, 1, 1]
    assert counts == [
        word_counts,
        word_counts,
        [5, 0, 1, 50],
        [3, 0, 0, 49],
        [1, 0, 0, 48],
    ]


def test_score_is_softmax_of_mean_embedding_logits(spark, model):
    text = generate_text(random.Random(2), 30) + " OH!! NO!!"
    _, (buckets,), (weights,) = FAST_TRAINER._bags(pa.array([text]))
    logits = (
        weights.as_py() @ model.embeddings[buckets.as_py()] @ model.output + model.bias
    )
    scores_df = model.scores(
        documents(spark, [(1, text), (2, "another text"), (1, text)])
    )
    first_score, _, duplicate_score = (row.score for row in scores_df.collect())
    assert (
        first_score
        == duplicate_score
        == pytest.approx(math.exp(logits[1]) / np.exp(logits).sum(), rel=1e-4)
    )
    assert "Exchange" not in get_physical_plan(scores_df)


def test_scoring_does_not_truncate_long_texts(spark, model):
    rng = random.Random(3)
    prefix = generate_text(rng, 20_000)
    rows = [
        (1, prefix),
        (2, f"{prefix} {add_case_and_punctuation_noise(generate_text(rng, 80_000))}"),
    ]
    assert [
        row.score > 0.3 for row in model.scores(documents(spark, rows)).collect()
    ] == [1, 0]


def test_scores_edge_case_rows_and_preserves_input_columns(spark, model):
    scored_rows = model.scores(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS])
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_TEXTS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert scored_rows[0].score == scored_rows[1].score == pytest.approx(0.75, abs=0.02)
    rows = [
        (1, None),
        (2, add_case_and_punctuation_noise(generate_text(random.Random(4), 90))),
    ]
    docs_df = with_extra_columns(documents(spark, rows), "score", "row")
    assert model.accepted(docs_df, 0.3).collect() == [(1, None, "own score", "own row")]


def test_training_is_partition_independent_and_respects_size_limits(labelled, model):
    docs_df, labels_df = labelled
    retrained_model = FAST_TRAINER.fit(docs_df.repartition(5), labels_df.repartition(2))
    assert np.array_equal(retrained_model.embeddings, model.embeddings)
    assert (
        len(QualityTrainer(max_examples=10)._examples(docs_df, labels_df, "label"))
        <= 11
    )
    capped_examples = QualityTrainer(max_entries=3000)._examples(
        docs_df, labels_df, "label"
    )
    assert 0 < sum(len(example.buckets) for example in capped_examples) <= 3000


def test_score_defaults_to_one_half_without_labels(spark):
    model = FAST_TRAINER.fit(documents(spark, []), frame(LABELS_SCHEMA, []))
    assert model.scores(documents(spark, [(1, "any text")])).collect() == [(1, 0.5)]
    assert model.scores(documents(spark, [])).collect() == []
