"""Exact top-k maximum inner product search over a pivot distance index.

Each vector is keyed by its nearest pivot and its distance to it (Jagadish et al., "iDistance",
2005). Sorted by that distance, a pivot's vectors form annuli. The triangle inequality gives a lower
bound on a query's distance to an annulus, and so an upper bound on the score. The search expands
outward and inward from the query's pivot distance until that bound is below the k-th best score.

Each pivot's vectors are hash-partitioned into bounded cells to spread dense clusters across tasks.
A query first probes one cell of its nearest pivot, then only the cells that could still reach its
k-th best score. Queries are streamed through each cell in blocks. For uniformly distributed
high-dimensional vectors, the bounds prune little and the search degrades to a blocked scan.

Vectors are integer arrays and scores are exact. Shorter vectors are zero-padded. Rows are dropped
if the ID, the vector or any element is null, or if the squared norm does not fit in 63 bits.
Identical rows are deduplicated. Ties are broken by ascending `vec_id`. A query with fewer than k
candidates returns them all, and an empty index returns none. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from molinete.llm import arrays, tasks
from molinete.llm.annuli import (
    NO_SCORE,
    Cell,
    pairwise_distances,
    k_means,
    to_padded_matrix,
    score_upper_bounds,
)
from molinete.llm.tasks import Batches, Columns
from molinete.scratch import stage

VEC_ID = "vec_id"
VECTOR = "vector"

_QUERIES_PER_BLOCK = 1024
_MIN_CELL_ROWS = 2048
_MAX_CELL_VALUES = 2**22
_CELL_KEY = ["pivot", "cell"]


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize components to `floor(scale * x)`. Non-finite or overflowing values become null."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(embedding, quantize_component)


@dataclass(frozen=True)
class PivotIndex:
    """Vectors keyed by pivot, with each pivot's cell count, distance range and maximum norm."""

    entries: DataFrame
    pivots: Broadcast[np.ndarray]
    directory: dict[str, np.ndarray]

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_pivots: int = 32,
        sample_rows: int = 4096,
        cell_rows: int = 0,
    ) -> PivotIndex:
        """Index `vec_id` and `vector`. Pivots are k-means centroids of up to `sample_rows` rows.

        A cell holds about `cell_rows` vectors. The default is one task's share, capped at 32 MB,
        since a query is shuffled once per cell. The three tuning parameters never affect results.
        """
        valid_vectors = _filter_valid_vectors(vectors)
        sample = (
            valid_vectors.orderBy(F.xxhash64(VEC_ID, VECTOR))
            .limit(sample_rows)
            .toArrow()
        )
        centroids = k_means(to_padded_matrix(sample[VECTOR].combine_chunks()), n_pivots)
        pivots = vectors.sparkSession.sparkContext.broadcast(centroids)
        entries = stage(_assign_pivots(valid_vectors, pivots))
        pivot_stats = entries.groupBy("pivot").agg(
            F.count("*").alias("n_rows"),
            F.min("distance").alias("inner"),
            F.max("distance").alias("outer"),
            F.max("norm").alias("longest"),
        )
        table = pivot_stats.toArrow()
        directory = {name: table[name].to_numpy() for name in table.column_names}
        n_tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows_per_task = max(directory["n_rows"].sum() / n_tasks, _MIN_CELL_ROWS)
        rows_per_cell = cell_rows or min(
            rows_per_task, _MAX_CELL_VALUES / max(centroids.shape[1], 1)
        )
        directory["n_cells"] = np.ceil(directory["n_rows"] / rows_per_cell).astype(
            np.int64
        )
        return cls(entries, pivots, directory)

    def search(self, queries: DataFrame, k: int, exclude_own: bool = True) -> DataFrame:
        """Return the top `k` entries per query: `query_id`, `rank` (1-based), `vec_id`, `score`.

        `queries` needs `vec_id` and `vector` columns. Queries sharing an ID are ranked together.
        """
        if k < 1:
            raise ValueError("k must be 1 or more")
        probe_cells = partial(self._visit, k=k, exclude_own=exclude_own)
        keyed_queries = stage(
            _assign_pivots(_filter_valid_vectors(queries), self.pivots).withColumn(
                "cell", self._cell()
            )
        )
        initial_hits = stage(
            probe_cells(keyed_queries.withColumn("floor", F.lit(NO_SCORE)))
        )
        thresholds = initial_hits.groupBy(F.col("query_id").alias(VEC_ID)).agg(
            F.when(F.count("*") >= k, F.min("score")).alias("floor")
        )
        with_thresholds = keyed_queries.join(thresholds, VEC_ID, "left").fillna(
            {"floor": NO_SCORE}
        )
        candidates = initial_hits.unionByName(
            probe_cells(self._further_visits(with_thresholds))
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), VEC_ID)
        )
        ranked = candidates.select("query_id", rank.alias("rank"), VEC_ID, "score")
        return ranked.filter(F.col("rank") <= k)

    def _n_cells(self) -> Column:
        counts = np.ones(len(self.pivots.value), np.int64)
        counts[self.directory["pivot"]] = self.directory["n_cells"]
        return F.lit(counts)[F.col("pivot")]

    def _cell(self) -> Column:
        return F.pmod(F.xxhash64(VEC_ID, VECTOR), self._n_cells())

    def _further_visits(self, queries: DataFrame) -> DataFrame:
        """Pair each query with every unprobed cell whose pivot's score bound is at least `floor`."""
        pivots, directory = self.pivots, self.directory
        pivot_stats = [directory[name] for name in ("inner", "outer", "longest")]

        def route_queries(batches: Batches) -> Iterator[Columns]:
            for block in _iter_query_blocks(batches):
                distances = pairwise_distances(
                    to_padded_matrix(block[VECTOR]), pivots.value[directory["pivot"]]
                )
                bounds = score_upper_bounds(
                    block["norm"].to_numpy()[:, None], distances, *pivot_stats
                )
                is_candidate = bounds >= block["floor"].to_numpy()[:, None]
                targets = directory["pivot"][np.nonzero(is_candidate)[1]]
                yield [
                    *block.columns,
                    tasks.build_list_array(
                        arrays.lengths_to_bounds(is_candidate.sum(1)), targets
                    ),
                ]

        schema = ", ".join(f"{name} {dtype}" for name, dtype in queries.dtypes)
        return (
            tasks.map_batches(queries, route_queries, f"{schema}, targets array<int>")
            .withColumn("home", F.struct(*_CELL_KEY))
            .withColumn("pivot", F.explode("targets"))
            .withColumn("cell", F.explode(F.sequence(F.lit(0), self._n_cells() - 1)))
            .filter(F.col("home") != F.struct(*_CELL_KEY))
        )

    def _visit(self, probes: DataFrame, k: int, exclude_own: bool) -> DataFrame:
        """Co-partition entries and probes by cell, sort by distance and find each probe's top `k`."""
        pivots = self.pivots

        def search_partition(batches: Batches) -> Iterator[Columns]:
            current_key, cell = None, None
            for (pivot, cell_id, is_query), rows in tasks.groups(
                batches, [*_CELL_KEY, "visiting"]
            ):
                if not is_query:
                    entries = pa.concat_batches(list(rows))
                    ids = entries[VEC_ID].to_numpy()
                    radii = entries["distance"].to_numpy()
                    cell = Cell(
                        pivots.value[pivot],
                        ids,
                        to_padded_matrix(entries[VECTOR]),
                        radii,
                    )
                    current_key = (pivot, cell_id)
                elif current_key == (pivot, cell_id):
                    for block in _iter_query_blocks(rows):
                        ids = block[VEC_ID].to_numpy()
                        thresholds = block["floor"].to_numpy()
                        yield cell.top_k(
                            ids,
                            to_padded_matrix(block[VECTOR]),
                            thresholds,
                            k,
                            exclude_own,
                        )

        columns = [*_CELL_KEY, "distance", VEC_ID, VECTOR, "floor"]
        entries = self.entries.withColumns(
            {"cell": self._cell(), "floor": F.lit(NO_SCORE)}
        )
        combined = entries.select(*columns, F.lit(0).alias("visiting")).union(
            probes.select(*columns, F.lit(1))
        )
        ordered = combined.repartition(*_CELL_KEY).sortWithinPartitions(
            *_CELL_KEY, "visiting", "distance"
        )
        return tasks.map_batches(
            ordered, search_partition, "query_id bigint, vec_id bigint, score bigint"
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col(VEC_ID).cast("bigint"), F.col(VECTOR).cast("array<bigint>")
    )
    return typed.dropna().filter(~F.exists(VECTOR, F.isnull))


def _assign_pivots(vectors: DataFrame, pivots: Broadcast[np.ndarray]) -> DataFrame:
    """Add each vector's nearest `pivot`, its `distance` to that pivot and its `norm`."""

    def assign_partition(batches: Batches) -> Iterator[Columns]:
        for block in _iter_query_blocks(batches):
            points = to_padded_matrix(block[VECTOR])
            distances = pairwise_distances(points, pivots.value)
            norms = np.linalg.norm(points, axis=1)
            in_range = norms < math.sqrt(2**63) - 1
            index_columns = [distances.argmin(axis=1), distances.min(axis=1), norms]
            yield [
                *block.filter(in_range).columns,
                *(column[in_range] for column in index_columns),
            ]

    schema = (
        "vec_id bigint, vector array<bigint>, pivot int, distance double, norm double"
    )
    return tasks.map_batches(vectors.distinct(), assign_partition, schema)


def _iter_query_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _QUERIES_PER_BLOCK):
            yield batch.slice(start, _QUERIES_PER_BLOCK)
