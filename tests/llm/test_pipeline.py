"""End-to-end tests for the corpus pipeline. All texts and the embedded secret are synthetic."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from molinete.scratch import stage
from tests.llm.corpus import (
    apply_random_edits,
    generate_text,
    add_case_and_punctuation_noise,
)
from tests.llm.test_packing import load_tokenizer
from tests.support.rows import to_arrow_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, n_chars bigint, score string, row string, node int",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
}


def write_corpus(corpus_dir, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(schema, tables.get(name, [])), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


@pytest.fixture
def stored(monkeypatch):
    """Capture the DataFrame written by each pipeline stage."""
    results = []

    def stage_and_record(df):
        results.append(stage(df))
        return results[-1]

    monkeypatch.setattr(corpus_pipeline, "stage", stage_and_record)
    return results


def test_each_stage_removes_only_targeted_content(spark, tmp_path, stored):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 120) for _ in range(60)]
    benchmark_text = generate_text(rng, 20)
    low_quality = {
        doc_id: add_case_and_punctuation_noise(generate_text(rng, 120))
        for doc_id in range(100, 120)
    }
    duplicates = {200: clean_texts[0], 201: apply_random_edits(rng, clean_texts[1], 1)}
    contaminated_text = f"{generate_text(rng, 80)} {benchmark_text}"
    text_with_secret = generate_text(rng, 100) + " password=madeUp4Test"
    edge_cases = {
        400: text_with_secret,
        500: None,
        501: "",
        502: generate_text(rng, 5000),
        None: generate_text(rng, 50),
    }
    texts = {
        **dict(enumerate(clean_texts)),
        **low_quality,
        **duplicates,
        300: contaminated_text,
        **edge_cases,
    }
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (*row, None, "own", "own", 7)
            for row in [*texts.items(), (2, clean_texts[2])]
        ],
        labels=[
            (doc_id, int(doc_id < 100)) for doc_id in [*range(45), *range(100, 115)]
        ],
        benchmark=[(1, benchmark_text)],
    )
    pieces = corpus_pipeline.run(spark, corpus_dir).collect()

    remaining_ids = set(texts)
    for stage_df, removed_ids in zip(stored, [low_quality, duplicates, [300], []]):
        assert (
            stage_df.dtypes
            == spark.read.parquet(f"{corpus_dir}/documents.parquet").dtypes
        )
        rows, remaining_ids = stage_df.collect(), remaining_ids.difference(removed_ids)
        assert {row.doc_id for row in rows} == remaining_ids
    texts[400] = text_with_secret.replace("password=madeUp4Test", "[REDACTED]")
    assert len(rows) == len(remaining_ids)
    assert all(
        row[1:2] + row[3:] == (texts[row.doc_id], "own", "own", 7) for row in rows
    )
    tokenizer = load_tokenizer()
    token_ids = {
        doc_id: [
            *tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            0,
        ]
        for doc_id in remaining_ids
    }
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        expected = np.array(token_ids[piece.doc_id][piece.start :][:2048], "<u4")
        assert (piece.length, piece.ids_crc32) == (len(expected), zlib.crc32(expected))


def test_empty_tables_pass_through_all_stages(spark, tmp_path, stored):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
    assert len(stored) == len(corpus_pipeline.STAGES) == 5
