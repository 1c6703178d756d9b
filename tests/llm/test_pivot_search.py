"""Tests that compare the pivot index with brute-force top-k search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from molinete.llm import annuli, queries
from molinete.llm.pivot_search import PivotIndex, quantize
from tests.llm.corpus import run_sql, with_extra_columns
from tests.support.rows import assert_same_rows, frame

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def compute_expected_top_k(vectors, query_ids, k):
    expected = []
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], start=1)
        expected += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k
        ]
    return expected


def test_search_is_exact_with_clusters_duplicates_and_edge_cases():
    rng = np.random.default_rng(1)
    centres = rng.integers(-200, 200, (6, 4))
    points = (centres[rng.integers(0, 6, 900)] + rng.integers(-9, 9, (900, 4))).tolist()
    edge_cases = [
        [0, 0, 0, 0],
        [],
        [5],
        [1, 2, 3, 4, 500],
        [2**30 + 1] * 2,
        [2**30 + 3, 2**30],
    ]
    vectors = dict(enumerate([*edge_cases, *points, *[points[0]] * 400]))
    invalid_rows = [(None, [1, 2]), (-1, None), (-2, [1, None]), (-3, [2**40])]
    vectors_df = frame(
        VECTORS_SCHEMA, [*vectors.items(), (7, vectors[7]), *invalid_rows]
    )
    vectors_df = with_extra_columns(vectors_df, "pivot", "score")
    index = PivotIndex.build(vectors_df, n_pivots=5, sample_rows=200, cell_rows=200)
    query_ids = [vec_id for vec_id in vectors if vec_id < 10 or vec_id % 40 == 0]
    actual_df = index.search(vectors_df.filter("vec_id < 10 OR vec_id % 40 = 0"), 4)
    assert_same_rows(actual_df, compute_expected_top_k(vectors, query_ids, 4))


@pytest.mark.parametrize("n_vectors", [0, 3])
def test_search_returns_all_candidates_when_fewer_than_k(n_vectors):
    vectors = {vec_id: [vec_id - 1, 1] for vec_id in range(n_vectors)}
    vectors_df = frame(VECTORS_SCHEMA, vectors.items())
    assert_same_rows(
        PivotIndex.build(vectors_df).search(vectors_df, 5),
        compute_expected_top_k(vectors, vectors, 5),
    )


def test_score_bounds_prune_most_annuli(monkeypatch):
    angles = np.linspace(0, 3, 100 * annuli.ANNULUS_ROWS)
    points = np.floor(10**6 * np.column_stack([np.cos(angles), np.sin(angles)]))
    ids = np.arange(len(points))
    radii = annuli.pairwise_distances(points, points[:1])[:, 0]
    cell = annuli.Cell(points[0], ids, points, radii)
    calls = []
    original_products = annuli.products
    monkeypatch.setattr(
        annuli, "products", lambda *args: calls.append(1) or original_products(*args)
    )
    _, top_ids, _ = cell.top_k(
        ids[[5000]], points[[5000]], np.array([annuli.NO_SCORE]), 3, False
    )
    assert (
        top_ids.tolist()
        == np.argsort(-points @ points[5000], kind="stable")[:3].tolist()
    )
    assert len(calls) < 6


def test_quantize_floors_components_and_maps_non_finite_to_null():
    df = frame(
        "embedding array<float>", [([0.5, -0.001, float("nan"), float("inf"), None],)]
    )
    assert df.select(quantize(F.col("embedding"), 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
    ]


def test_nearest_vectors_matches_reference_sql(spark, medium_lake):
    actual_df = queries.nearest_vectors(spark, medium_lake)
    assert_same_rows(actual_df, run_sql(medium_lake, queries.NEAREST_VECTORS_SQL))
