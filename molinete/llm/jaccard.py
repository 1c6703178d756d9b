"""Exact Jaccard self-join of documents, using prefix filtering under multiple global token orderings.

Under any token ordering, two similar sets share tokens within the first quarter of each. An
inverted index on the first ordering groups sets into tiles. Within a tile, a pair must share enough
prefix tokens under every ordering, and only pairs that pass all filters are compared in full
(Rong et al., "Efficient and Scalable Processing of String Similarity Join", 2013).

The corpus is scanned three times:

1. Profile the corpus: compute each set's size and fingerprint, and find the frequent shingles.
2. Use the prefixes under the first ordering to find candidate documents that may have a match.
3. Materialize the sets of only those candidates, one per group of exact duplicates.

Rows with a null text or `doc_id` never match. Long texts are not truncated, and the similarity
threshold is inclusive. Rows that share a `doc_id` are treated as versions of one document, which
gets the matches of all its versions. Empty input produces no components. Other columns are
ignored, regardless of their names. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from molinete.llm import arrays, tasks, tiles
from molinete.llm.census import FINGERPRINT, profile_corpus
from molinete.llm.components import find_component_roots
from molinete.llm.shingles import (
    FIRST_FREQUENT_TOKEN,
    ShingleOrderings,
    ShingleSets,
    prefix_lengths,
)
from molinete.llm.tasks import DOC_ID, ROW, TEXT, Batches, Columns
from molinete.llm.tiles import HUB_GROUP, SIZE, TILE
from molinete.llm.verification import Verifier
from molinete.lookups import Lookup
from molinete.operators.graph import NODE, ROOT
from molinete.scratch import stage
from molinete.session import overridden

# Extending prefixes by k tokens requires k more shared tokens, which rarely happens by chance or
# through one common passage. Prefixes grow by a constant plus one token per N shingles: more for
# candidate generation over the whole corpus, and less for the index over the candidates.
_EXTRA_TOKENS = 7
_CANDIDATE_EXTRA_EVERY = 24
_INDEX_EXTRA_EVERY = 96
# Hub selection uses the prefix tokens in a sample of about this many shingles per set.
_HUB_SAMPLE_SIZE = 48
# Repeat hub selection while there are more than this many unresolved pairs per prefix token.
_PAIRS_PER_POSTING = 16

# The prefixes of all documents are by far the largest shuffle, and are needed only once.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

LEFT, RIGHT = "left_id", "right_id"


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose `width`-word shingle sets have Jaccard similarity of `percent` or more."""

    width: int = 5
    percent: int = 75
    n_orders: int = 3

    def __post_init__(self) -> None:
        if self.width < 1 or self.n_orders < 2 or not 0 < self.percent <= 100:
            raise ValueError(
                "need a width from 1, two orders or more, and a percent of 1 to 100"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` for each input row.

        `component_id` is the smallest `doc_id` in the document's connected component.
        """
        index = _JoinIndex(self, tasks.select_id_and_text(docs))
        sizes = index.census.select(DOC_ID, F.col(SIZE).alias("n_shingles"))
        return _attach_labels(sizes, index.roots(), "component_id")

    def links(self, docs: DataFrame) -> DataFrame:
        """Return all matching pairs of distinct sets: `left_id` < `right_id`, `n_common`, `n_union`.

        Each set is represented by its smallest id, and each exact duplicate is paired only with that
        id. Unlike `components`, the output is quadratic in the size of a near-duplicate cluster.
        """
        index = _JoinIndex(self, tasks.select_id_and_text(docs))
        singletons = index.apart()
        tile_assignments = tiles.assign_cross_class_tiles(
            tiles.open_postings(index.postings(singletons)).rows
        )
        return (
            index.verified(tile_assignments, singletons, spanning=False)
            .union(index.copies)
            .distinct()
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each component, with all its columns.

        If several rows share that id, keep the one whose text sorts first. Rows with a null id are kept.
        """
        roots = _JoinIndex(self, tasks.select_id_and_text(docs)).roots()
        rows = tasks.wrap_rows(docs).select(
            ROW, F.col(ROW)[DOC_ID].cast("bigint").alias(NODE)
        )
        canonical_rows = rows.join(
            Lookup.of(roots.select(NODE)).for_join(), NODE, "left_anti"
        )
        return tasks.unwrap_rows(_deduplicate_by_node(canonical_rows))


class _JoinIndex:
    """Materialized state of one join: corpus profile, exact-duplicate pairs and candidate sets."""

    def __init__(self, join: JaccardJoin, texts: DataFrame) -> None:
        self.join = join
        self.census, self.orders = profile_corpus(texts, join.width)
        valid_docs = self.census.filter(F.col(DOC_ID).isNotNull() & (F.col(SIZE) > 0))
        canonical_docs = stage(
            valid_docs.groupBy(*FINGERPRINT).agg(
                F.min(DOC_ID).alias(LEFT), F.count("*").alias("n")
            )
        )
        duplicate_groups = Lookup.of(canonical_docs.filter(F.col("n") > 1)).for_join()
        self.copies = (
            valid_docs.join(duplicate_groups, FINGERPRINT)
            .filter(F.col(DOC_ID) != F.col(LEFT))
            .select(LEFT, DOC_ID, SIZE, SIZE)
            .toDF(LEFT, RIGHT, "n_common", "n_union")
        )
        with overridden(texts.sparkSession, _SHUFFLE_CLEANUP_CONF):
            candidate_ids = Lookup.of(
                _find_candidate_ids(texts, canonical_docs, self.orders, join)
            ).for_join()
        self.sets = stage(
            _build_shingle_sets(
                texts.join(candidate_ids, DOC_ID, "left_semi"), self.orders, join
            )
        )

    def roots(self) -> DataFrame:
        """Map each non-root `node` to its `root`, the smallest id in its connected component.

        Each document is first compared with one hub, selected from a sample of its tokens, and with
        a bounded group of documents assigned to that hub. This resolves small clusters and connects
        large near-duplicate clusters in a linear number of comparisons. After that, only pairs that
        differ in both component and hub group can merge components, and all of them are compared.
        """
        n_postings = (
            self.sets.agg(F.sum(SIZE) * (100 - self.join.percent) / 100).first()[0] or 0
        )
        roots = self.copies.select(RIGHT, LEFT).toDF(NODE, ROOT)
        sets = self.apart()
        is_sampled = F.col("token") % 2**20 * F.col(SIZE) < 2**20 * _HUB_SAMPLE_SIZE
        tile_assignments, hub_groups = tiles.assign_hub_tiles(
            self.postings(sets).filter(is_sampled), F.col("ticket")
        )
        sets_with_hub_group = _attach_labels(self.sets, hub_groups, HUB_GROUP)
        prev_n_pairs = math.inf
        for attempt in itertools.count():
            roots = self._joined(roots, tile_assignments, sets)
            sets = _attach_labels(sets_with_hub_group, roots, ROOT)
            unresolved = tiles.open_postings(self.postings(sets))
            if (
                not _PAIRS_PER_POSTING * n_postings
                < unresolved.n_pairs
                <= prev_n_pairs / 2
            ):
                break
            prev_n_pairs = unresolved.n_pairs
            hub_priority = F.when(F.col("outside"), F.xxhash64(DOC_ID, F.lit(attempt)))
            tile_assignments, _ = tiles.assign_hub_tiles(unresolved.rows, hub_priority)
        if not unresolved.n_pairs:
            return roots
        return self._joined(
            roots, tiles.assign_cross_class_tiles(unresolved.rows), sets
        )

    def apart(self) -> DataFrame:
        """Return the sets in their initial state, each in its own component and hub group."""
        return self.sets.withColumns({ROOT: F.col(DOC_ID), HUB_GROUP: F.col(DOC_ID)})

    def postings(self, sets: DataFrame) -> DataFrame:
        """Return one row per prefix token, with size bound `reach` and minimum overlap `needed`.

        If this is among the first few tokens that two sets share, their overlap is at most those
        tokens plus the rest of this set, so a matching set can have at most `reach` shingles.
        """
        size, percent = F.col(SIZE), self.join.percent
        tokens = sets.select("*", F.posexplode("prefix").alias("position", "token"))
        min_unmatched = (
            F.col("position") - _EXTRA_TOKENS - F.floor(size / _INDEX_EXTRA_EVERY)
        )
        max_overlap = size - F.greatest(min_unmatched, F.lit(0))
        bounds = {
            "reach": F.floor(max_overlap * (100 + percent) / percent) - size,
            "needed": _min_prefix_overlap(percent, _INDEX_EXTRA_EVERY),
        }
        return tokens.withColumns(bounds).drop("shingles", "prefix", "position")

    def verified(
        self, tile_assignments: DataFrame, sets: DataFrame, spanning: bool
    ) -> DataFrame:
        """Verify candidate pairs between the sides of each tile and return the matches."""
        orderings, join = self.orders, self.join
        projected_sets = sets.select(DOC_ID, ROOT, "ticket", "shingles")
        tiled_sets = projected_sets.join(Lookup.of(tile_assignments).for_join(), DOC_ID)
        return tasks.map_batches(
            tiled_sets.repartition(TILE).sortWithinPartitions(TILE, "ticket"),
            lambda rows: Verifier(
                orderings.value, join.n_orders, join.percent, spanning
            ).links(rows),
            f"{LEFT} bigint, {RIGHT} bigint, n_common bigint, n_union bigint",
        )

    def _joined(
        self, roots: DataFrame, tile_assignments: DataFrame, sets: DataFrame
    ) -> DataFrame:
        return find_component_roots(
            roots.union(
                self.verified(tile_assignments, sets, spanning=True).select(RIGHT, LEFT)
            )
        )


def _attach_labels(rows: DataFrame, labels: DataFrame, name: str) -> DataFrame:
    """Left join (id, label) pairs as column `name`, defaulting to the document's own id."""
    label_lookup = Lookup.of(labels.toDF(DOC_ID, name)).for_join()
    return rows.join(label_lookup, DOC_ID, "left").withColumn(
        name, F.coalesce(name, DOC_ID)
    )


def _extended_prefix_lengths(sets: ShingleSets, percent: int, every: int) -> np.ndarray:
    return prefix_lengths(sets.sizes, percent, _EXTRA_TOKENS + sets.sizes // every)


def _min_prefix_overlap(percent: int, every: int) -> Column:
    """Return the minimum overlap between a set's extended prefix and that of any matching set."""
    min_match_size = F.ceil(F.col(SIZE) * percent / 100)
    return F.least(min_match_size, 1 + _EXTRA_TOKENS + F.floor(min_match_size / every))


def _find_candidate_ids(
    texts: DataFrame,
    canonical_docs: DataFrame,
    orderings: Broadcast[ShingleOrderings],
    join: JaccardJoin,
) -> DataFrame:
    """Return ids of canonical documents that share enough prefix tokens with others to match."""

    def compute_prefixes(chunk: pa.Array) -> Columns:
        sets = ShingleSets.of(chunk, join.width)
        lengths = _extended_prefix_lengths(sets, join.percent, _CANDIDATE_EXTRA_EVERY)
        return [
            tasks.build_list_array(
                arrays.lengths_to_bounds(lengths),
                orderings.value.prefixes(sets, lengths, 0),
            )
        ]

    prefixes = tasks.compute_text_features(
        texts.dropna(), compute_prefixes, "prefix array<bigint>"
    )
    tokens = prefixes.select(DOC_ID, F.explode("prefix").alias("token"))
    # Assume frequent tokens are shared, which avoids the skew of sending all their rows to one task.
    is_frequent = F.col("token") >= FIRST_FREQUENT_TOKEN
    doc_frequency = F.count("*").over(
        Window.partitionBy("token", F.when(is_frequent, F.col(DOC_ID)))
    )
    shared_tokens = tokens.withColumn(
        "shared", is_frequent | (doc_frequency > 1)
    ).filter("shared")
    shared_counts = (
        shared_tokens.groupBy(F.col(DOC_ID).alias(LEFT))
        .count()
        .join(canonical_docs, LEFT)
    )
    min_overlap = _min_prefix_overlap(join.percent, _CANDIDATE_EXTRA_EVERY)
    return shared_counts.filter(F.col("count") >= min_overlap).select(
        F.col(LEFT).alias(DOC_ID)
    )


def _build_shingle_sets(
    texts: DataFrame, orderings: Broadcast[ShingleOrderings], join: JaccardJoin
) -> DataFrame:
    """Compute each text's `shingles`, `prefix` under the first ordering, and hub priority `ticket`.

    The least edited text in a near-duplicate cluster has the fewest rare tokens and lowest `ticket`.
    """

    def shingle_batches(batches: Batches) -> Iterator[Columns]:
        deduplicated = (
            pa.table(batch).group_by([DOC_ID, TEXT]).aggregate([]) for batch in batches
        )
        for chunk in tasks.iter_chunks(
            (rows for table in deduplicated for rows in table.to_batches()), TEXT
        ):
            sets = ShingleSets.of(chunk[TEXT], join.width)
            lengths = _extended_prefix_lengths(sets, join.percent, _INDEX_EXTRA_EVERY)
            tokens = orderings.value.prefixes(sets, lengths, 0)
            bounds = arrays.lengths_to_bounds(lengths)
            n_rare = arrays.run_sums(
                (tokens < FIRST_FREQUENT_TOKEN).astype(np.int64), bounds
            )
            rarity = 1024 * n_rare // np.maximum(lengths, 1)
            hub_priorities = rarity * 2**32 + sets.fingerprints()[0] % 2**32
            shingles = tasks.build_list_array(sets.bounds, sets.hashes.view(np.int64))
            yield [
                chunk[DOC_ID],
                sets.sizes,
                hub_priorities,
                shingles,
                tasks.build_list_array(bounds, tokens),
            ]

    schema = "doc_id bigint, size bigint, ticket bigint, shingles array<bigint>, prefix array<bigint>"
    return tasks.map_batches(texts, shingle_batches, schema).filter(F.col(SIZE) > 0)


def _deduplicate_by_node(rows: DataFrame) -> DataFrame:
    """Keep the first row per `node`, ordered by text. Only rows with duplicate keys are shuffled."""
    counts = rows.groupBy(NODE).agg(F.count(NODE).alias("n"))
    duplicate_keys = Lookup.of(counts.filter(F.col("n") > 1).select(NODE))
    if not duplicate_keys.n_rows:
        return rows
    row_number = F.row_number().over(
        Window.partitionBy(NODE).orderBy(
            F.col(ROW)[TEXT].asc_nulls_last(), F.to_json(ROW)
        )
    )
    ranked_duplicates = rows.join(
        duplicate_keys.for_join(), NODE, "left_semi"
    ).withColumn("place", row_number)
    unique_rows = rows.join(duplicate_keys.for_join(), NODE, "left_anti")
    return unique_rows.unionByName(
        ranked_duplicates.filter(F.col("place") == 1).drop("place")
    )
