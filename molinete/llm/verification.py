"""Verify candidate pairs in a tile: prefix-filter by each ordering, then compare sets exactly."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from molinete.llm import arrays, tasks
from molinete.llm.shingles import ShingleOrderings, ShingleSets, prefix_lengths
from molinete.llm.tasks import DOC_ID, Batches, Columns
from molinete.llm.tiles import SIDE, TILE
from molinete.operators.graph import ROOT

_LINKS_PER_BATCH = 2**14


@dataclass(frozen=True)
class Verifier:
    """Finds pairs that meet the Jaccard threshold in sorted tiles.

    If `spanning` is set, emits only the links needed to connect the components.
    """

    orders: ShingleOrderings
    n_orders: int
    percent: int
    spanning: bool

    def links(self, batches: Batches) -> Iterator[Columns]:
        """Yield batches of links: smaller id, larger id, intersection size and union size."""
        buffer: list[tuple[int, ...]] = []
        for _, slices in tasks.groups(batches, [TILE]):
            buffer += self._links_within(pa.concat_batches(list(slices)))
            if len(buffer) >= _LINKS_PER_BATCH:
                yield list(zip(*buffer))
                buffer = []
        if buffer:
            yield list(zip(*buffer))

    def _links_within(self, tile: pa.RecordBatch) -> Iterator[tuple[int, ...]]:
        ids = tile[DOC_ID].to_numpy()
        sides = tile[SIDE].to_numpy()
        roots = tile[ROOT].to_numpy().copy()
        shingle_lists = tile["shingles"]
        sizes = shingle_lists.value_lengths().to_numpy().astype(np.int64)
        sets = ShingleSets(
            shingle_lists.flatten().to_numpy().view(np.uint64),
            arrays.lengths_to_bounds(sizes),
        )
        prefix_sizes = prefix_lengths(sizes, self.percent)
        prefixes = [
            self.orders.prefixes(sets, prefix_sizes, order)
            for order in range(self.n_orders)
        ]
        prefix_bounds = arrays.lengths_to_bounds(prefix_sizes)
        suffix_sizes = sizes - prefix_sizes
        for probe in range(len(ids) - 1):
            is_candidate = (sides != sides[probe]) & (roots != roots[probe])
            candidates = probe + np.flatnonzero(is_candidate[probe:])
            min_overlap = -(
                -self.percent * (sizes + sizes[probe]) // (100 + self.percent)
            )
            # Shared tokens that are not in both prefixes are all in the suffix of one of the sets.
            min_prefix_overlap = np.maximum(
                min_overlap - np.maximum(suffix_sizes, suffix_sizes[probe]), 1
            )
            for tokens in prefixes:
                prefix_overlap = _count_intersections(
                    tokens, prefix_bounds, probe, candidates
                )
                candidates = candidates[
                    prefix_overlap >= min_prefix_overlap[candidates]
                ]
            overlap = _count_intersections(sets.hashes, sets.bounds, probe, candidates)
            matches = np.flatnonzero(overlap >= min_overlap[candidates])
            if self.spanning:
                matched_roots, first_indices = np.unique(
                    roots[candidates[matches]], return_index=True
                )
                roots[np.isin(roots, matched_roots)], matches = (
                    roots[probe],
                    matches[first_indices],
                )
            for candidate, n_common in zip(
                candidates[matches].tolist(), overlap[matches].tolist()
            ):
                n_union = int(sizes[probe] + sizes[candidate]) - n_common
                yield *sorted(ids[[probe, candidate]].tolist()), n_common, n_union


def _count_intersections(
    values: np.ndarray, bounds: np.ndarray, probe: int, candidates: np.ndarray
) -> np.ndarray:
    """Count the values each candidate set shares with the probe set. Each set must be sorted."""
    if not len(candidates):
        return candidates
    lengths = bounds[candidates + 1] - bounds[candidates]
    probe_values = values[bounds[probe] : bounds[probe + 1]]
    candidate_values = values[arrays.concat_ranges(bounds[candidates], lengths)]
    is_shared = (
        probe_values.take(np.searchsorted(probe_values, candidate_values), mode="clip")
        == candidate_values
    )
    return arrays.run_sums(
        is_shared.astype(np.int64), arrays.lengths_to_bounds(lengths)
    )
