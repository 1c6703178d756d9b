"""Connected components for grouping transitively linked records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molinete.lookups import Lookup
from molinete.scratch import checkpoint, checkpoint_with_metrics

NODE = "node"
ROOT = "root"


def build_group_edges(
    members: DataFrame, group_cols: Sequence[str], node_col: str
) -> DataFrame:
    """Build an edge from each group member to the group's smallest member.

    This gives the same connectivity as all pairs, with only one edge per member.
    """
    group_roots = members.groupBy(*group_cols).agg(
        F.min(node_col).alias(ROOT), F.count("*").alias("n_members")
    )
    multi_member_groups = group_roots.filter(F.col("n_members") > 1)
    return members.join(multi_member_groups, list(group_cols)).select(
        F.col(node_col).alias(NODE), ROOT
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    Takes undirected edges (`node`, `root`). Roots have no output row of their own. Follows
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): large-star and small-star
    steps alternate until every component is a star. The edge count never grows, and each iteration
    roughly halves path lengths.
    """
    edges = edges.select(
        F.greatest(NODE, ROOT).alias(NODE), F.least(NODE, ROOT).alias(ROOT)
    )
    while True:
        edges = checkpoint(edges.filter(F.col(NODE) != F.col(ROOT)).distinct())
        updated_edges, metrics = checkpoint_with_metrics(
            _large_star(edges), n_moved=F.count_if(F.col("moved"))
        )
        if not metrics["n_moved"] and _has_single_root_per_node(edges):
            return edges
        edges = _small_star(updated_edges.drop("moved"))


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy(NODE).agg(F.min(ROOT).alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one.

    Edges may be skewed toward one root. Materializing the lookup side allows either a broadcast
    join or Spark's skew join handling.
    """
    root_lookup = Lookup.of(
        _get_min_roots(edges).withColumnRenamed(NODE, ROOT)
    ).for_join()
    return edges.join(root_lookup, ROOT, "left").select(
        NODE,
        F.coalesce("lowest", ROOT).alias(ROOT),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its other roots to its minimum root."""
    source_node = F.when(F.col(ROOT) == F.col("lowest"), F.col(NODE)).otherwise(
        F.col(ROOT)
    )
    return edges.join(_get_min_roots(edges), NODE).select(
        source_node.alias(NODE), F.col("lowest").alias(ROOT)
    )


def _has_single_root_per_node(edges: DataFrame) -> bool:
    return edges.groupBy(NODE).count().filter(F.col("count") > 1).isEmpty()


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the component `root` of each row's node. An isolated node is its own root."""
    roots = find_connected_components(edges).withColumnRenamed(NODE, node_col)
    return df.join(roots, node_col, "left").withColumn(ROOT, F.coalesce(ROOT, node_col))
