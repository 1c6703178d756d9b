"""Connected components of a graph with integer node ids."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molinete.llm.tasks import Batches, Columns, map_batches
from molinete.operators.graph import NODE, ROOT, find_connected_components
from molinete.scratch import checkpoint_with_metrics

_EDGES_PER_TASK = 2**20


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest id in its connected component.

    Each task first contracts its local edges to stars, which saves passes over the full graph.
    """
    checkpointed, metrics = checkpoint_with_metrics(edges, n=F.count("*"))
    coalesced = checkpointed.coalesce(math.ceil((metrics["n"] + 1) / _EDGES_PER_TASK))
    return find_connected_components(
        map_batches(coalesced, _contract_edges, f"{NODE} bigint, {ROOT} bigint")
    )


def _contract_edges(batches: Batches) -> Iterator[Columns]:
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(np.column_stack([batch[NODE].to_numpy(), batch[ROOT].to_numpy()]))
        if sum(map(len, buffer)) >= _EDGES_PER_TASK:
            yield _contract_to_stars(np.concatenate(buffer))
            buffer = []
    if buffer:
        yield _contract_to_stars(np.concatenate(buffer))


def _contract_to_stars(edges: np.ndarray) -> Columns:
    """Merge trees into their smallest neighbour and compress paths until no edge spans trees."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return [nodes, nodes[parent]]
