"""Assign candidate shingle sets to tasks using an inverted index, without enumerating pairs.

A posting is a `token` from a document's prefix, with the `doc_id` and `size` of its set. A match
requires `needed` shared postings, each with a `reach` of at least the other set's size. A posting's
`root` identifies its document's connected component so far, and `circle` identifies its hub group,
the documents it has already been compared with.

A tile is a bounded group of sets compared in one task, so each set is shuffled once per tile rather
than once per pair. An assignment maps a `doc_id` to a `tile`, where it is compared with every
document that has a different `side`.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molinete.llm.tasks import DOC_ID
from molinete.lookups import Lookup
from molinete.operators.graph import ROOT
from molinete.scratch import checkpoint, checkpoint_with_metrics

SIZE = "size"
TILE = "tile"
SIDE = "side"
HUB_GROUP = "circle"

# Target number of shingles per block, including a fixed overhead per document. A tile covers one
# block or parts of two.
_BLOCK_SHINGLES = 2**20
_SHINGLES_PER_DOCUMENT = 2**12


class UnresolvedPostings(NamedTuple):
    rows: DataFrame
    n_pairs: float


def assign_hub_tiles(
    postings: DataFrame, hub_rank: Column
) -> tuple[DataFrame, DataFrame]:
    """Return tile assignments that pair each document with one hub, and each document's hub group.

    A token's hub is the document with the lowest `hub_rank` in its posting list. Each document is
    assigned to the most frequent hub among its tokens.
    """
    hubs = postings.groupBy("token").agg(F.min_by(DOC_ID, hub_rank), F.count("*") > 1)
    shared_tokens = Lookup.of(
        hubs.toDF("token", "hub", "shared").filter("shared").drop("shared").dropna()
    )
    blocks = _assign_blocks(
        postings.join(shared_tokens.for_join(), "token"), F.mode("hub")
    )
    members = blocks.select(
        "block", F.explode(F.array(DOC_ID, "leader")).alias(DOC_ID)
    ).distinct()
    assignments = members.select("block", DOC_ID, DOC_ID).toDF(TILE, SIDE, DOC_ID)
    return assignments, blocks.select(DOC_ID, F.col("block").alias(HUB_GROUP))


def open_postings(postings: DataFrame) -> UnresolvedPostings:
    """Return postings whose token could still link two components, and a bound on their pair count.

    The `outside` column flags postings that are not in their token's largest component.
    """
    spans_groups = (F.min(ROOT) < F.max(ROOT)) & (F.min(HUB_GROUP) < F.max(HUB_GROUP))
    unresolved_tokens = (
        postings.groupBy("token").agg(spans_groups.alias("varies")).filter("varies")
    )
    token_lookup = Lookup.of(unresolved_tokens.select("token")).for_join()
    candidates = checkpoint(postings.join(token_lookup, "token"))
    component_stats = candidates.groupBy("token", ROOT).agg(
        F.count("*").alias("n"), F.min(SIZE).alias(SIZE)
    )
    token_stats = component_stats.groupBy("token").agg(
        F.sum("n").alias("n"),
        F.max(F.struct("n", ROOT))[ROOT].alias("largest_class"),
        F.min(SIZE).alias("smallest"),
    )
    unresolved, metrics = checkpoint_with_metrics(
        candidates.join(Lookup.of(token_stats).for_join(), "token")
        .filter(F.col("reach") >= F.col("smallest"))
        .withColumn("outside", F.col(ROOT) != F.col("largest_class")),
        n_pairs=F.sum(F.when(F.col("outside"), F.col("n").cast("double"))),
    )
    return UnresolvedPostings(unresolved.drop("n", "smallest"), metrics["n_pairs"] or 0)


def assign_cross_class_tiles(postings: DataFrame) -> DataFrame:
    """Assign tiles so that a token's unresolved postings from different components are compared.

    At least one posting in each pair is outside the largest component, so that component is never
    compared with itself. Related documents are grouped into blocks, and each document is paired
    with the blocks where it has enough compatible postings.
    """
    leader = F.when(F.count("*") >= F.min("needed"), F.min("largest_class"))
    blocks = Lookup.of(_assign_blocks(postings, leader).drop("leader")).for_join()
    block_postings = checkpoint(postings.join(blocks, DOC_ID))
    outside_largest = block_postings.filter("outside")
    inside_largest = block_postings.filter("NOT outside")

    def join_candidate_blocks(left: DataFrame, right: DataFrame) -> DataFrame:
        block_stats = right.groupBy("token", F.col("block").alias("other")).agg(
            F.min(SIZE).alias("smallest"),
            F.max("reach").alias("furthest"),
            F.when(F.min(ROOT) == F.max(ROOT), F.min(ROOT)).alias("only_root"),
            F.when(F.min(HUB_GROUP) == F.max(HUB_GROUP), F.min(HUB_GROUP)).alias(
                "only_circle"
            ),
        )
        return (
            left.join(Lookup.of(block_stats).for_join(), "token")
            .filter("size <= furthest AND smallest <= reach")
            .filter("NOT (root <=> only_root OR circle <=> only_circle)")
        )

    tile = F.xxhash64(F.least("block", "other"), F.greatest("block", "other"))
    side = F.when(F.col("block") == F.col("other"), F.col(DOC_ID)).otherwise(
        F.col("block")
    )
    candidates = join_candidate_blocks(outside_largest, block_postings).union(
        join_candidate_blocks(inside_largest, outside_largest)
    )
    posting_counts = candidates.groupBy(
        tile.alias(TILE), side.alias(SIDE), DOC_ID, "needed"
    ).count()
    return posting_counts.filter("count >= needed").select(TILE, SIDE, DOC_ID)


def _assign_blocks(postings: DataFrame, leader: Column) -> DataFrame:
    """Assign a `block` to each document with a `leader`, salting large groups to bound its size."""
    weight = (F.max(SIZE) + _SHINGLES_PER_DOCUMENT).alias("weight")
    doc_leaders = checkpoint(
        postings.groupBy(DOC_ID).agg(leader.alias("leader"), weight).dropna()
    )
    block_counts = doc_leaders.groupBy("leader").agg(
        F.ceil(F.sum("weight") / _BLOCK_SHINGLES).alias("n")
    )
    large_groups = Lookup.of(block_counts.filter(F.col("n") > 1)).for_join()
    block = F.xxhash64("leader", F.pmod(F.xxhash64(DOC_ID), F.col("n"))).alias("block")
    return doc_leaders.join(large_groups, "leader", "left").select(
        DOC_ID, "leader", block
    )
