"""Pivot index geometry: distances, score upper bounds and top-k search within a cell."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

NO_SCORE = -(2**63)

ANNULUS_ROWS = 128
_K_MEANS_PASSES = 8
# Bounds are relaxed by this fraction of the squared magnitudes to absorb floating-point error.
_TOLERANCE = 1e-6


def to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert integer lists to a float matrix, zero-padding each row to the longest list."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    n_dims = min(left.shape[1], right.shape[1])
    return left[:, :n_dims] @ right[:, :n_dims].T


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None]
        + (right**2).sum(axis=1)
        - 2 * products(left, right)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def k_means(sample: np.ndarray, k: int) -> np.ndarray:
    """Return up to `k` centroids seeded from the first rows, or the origin for an empty sample."""
    if not len(sample):
        return np.zeros((1, 0))
    centroids = sample[:k]
    for _ in range(_K_MEANS_PASSES):
        labels = pairwise_distances(sample, centroids).argmin(axis=1)
        centroids = np.array(
            [sample[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids


def score_upper_bounds(
    norms: np.ndarray,
    pivot_distances: np.ndarray,
    inner: np.ndarray,
    outer: np.ndarray,
    max_norm: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on each query's dot product with any vector in a pivot's annulus.

    By the triangle inequality, a query is at least `min_distance` from every vector between the
    radii `inner` and `outer`. The bound then follows from `2 q.x = |q|^2 + |x|^2 - |q - x|^2`.
    """
    min_distance = np.maximum(
        np.maximum(inner - pivot_distances, pivot_distances - outer), 0
    )
    squared_norms = norms**2 + max_norm**2
    return (squared_norms - min_distance**2) / 2 + _TOLERANCE * (
        squared_norms + pivot_distances**2 + outer**2
    )


class Cell:
    """The vectors assigned to one pivot, sorted by distance from it."""

    def __init__(
        self, pivot: np.ndarray, ids: np.ndarray, vectors: np.ndarray, radii: np.ndarray
    ) -> None:
        self._pivot = pivot[None, :]
        self._ids = ids
        self._vectors = vectors
        self._longest = np.linalg.norm(vectors, axis=1).max()
        self._firsts = np.arange(0, len(ids), ANNULUS_ROWS)
        self._inner = radii[self._firsts]
        self._outer = radii.take(self._firsts + ANNULUS_ROWS - 1, mode="clip")

    def top_k(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        thresholds: np.ndarray,
        k: int,
        exclude_own: bool,
    ) -> list[np.ndarray]:
        """Return query id, vector id and score for each query's top `k` at or above its threshold.

        Each query sweeps outward from its own annulus and then inward. Along a sweep, bounds only
        decrease and thresholds only increase, so a pruned query stays pruned for that sweep.
        """
        norms = np.linalg.norm(queries, axis=1)
        pivot_distances = pairwise_distances(queries, self._pivot)[:, 0]
        query_annuli = np.minimum(
            np.searchsorted(self._outer, pivot_distances), len(self._outer) - 1
        )
        exact_dtype = np.float64 if norms.max() * self._longest < 2**53 else np.int64
        best = np.zeros((3, 0), np.int64)
        thresholds = thresholds.copy()
        annuli = range(len(self._firsts))
        sweeps = [(i, query_annuli <= i) for i in annuli] + [
            (i, query_annuli > i) for i in reversed(annuli)
        ]
        for i, in_sweep in sweeps:
            bounds = score_upper_bounds(
                norms, pivot_distances, self._inner[i], self._outer[i], self._longest
            )
            active = np.flatnonzero(in_sweep & (bounds >= thresholds))
            if not len(active):
                continue
            rows = slice(self._firsts[i], self._firsts[i] + ANNULUS_ROWS)
            operands = (
                matrix.astype(exact_dtype)
                for matrix in (queries[active], self._vectors[rows])
            )
            scores = products(*operands).astype(np.int64)
            is_candidate = scores >= thresholds[active, None]
            if exclude_own:
                is_candidate &= ids[active, None] != self._ids[rows]
            query_idx, vector_idx = np.nonzero(is_candidate)
            candidates = np.stack(
                [
                    active[query_idx],
                    self._ids[rows][vector_idx],
                    scores[query_idx, vector_idx],
                ]
            )
            best = _keep_top_k(np.hstack([best, candidates]), thresholds, k)
        return [ids[best[0]], best[1], best[2]]


def _keep_top_k(candidates: np.ndarray, thresholds: np.ndarray, k: int) -> np.ndarray:
    """Return the top `k` (query, id, score) columns per query.

    Updates `thresholds` in place to the k-th score of each query that has one.
    """
    candidates = candidates[
        :, np.lexsort([candidates[1], -candidates[2], candidates[0]])
    ]
    ranks = np.arange(candidates.shape[1]) - np.searchsorted(
        candidates[0], candidates[0]
    )
    kth_queries, _, kth_scores = candidates[:, ranks == k - 1]
    thresholds[kth_queries] = kth_scores
    return candidates[:, ranks < k]
