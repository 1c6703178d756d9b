"""Benchmark contamination detection using suffix arrays over the training documents.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every
suffix of every benchmark item is binary-searched in every shard, giving the length and position of
each item's longest verbatim match in each document. Documents are never shuffled.

Text is split into words on ASCII punctuation, control characters and spaces, with A-Z lowercased,
and words are compared by 64-bit hash. Null text has no words, and an item without words matches
nothing. Long text is searched in full, in a larger shard. Rows are searched independently, so
duplicate rows and null ids need no special handling. Benchmark items are deduplicated, and an empty
benchmark produces no hits. Ties on match length are broken by the earliest start in the item. Other
columns do not affect the search, regardless of their names.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molinete.llm import arrays, tasks
from molinete.llm.suffix_array import TokenStream, SuffixArray
from molinete.llm.tasks import DOC_ID, TEXT, Columns
from molinete.llm.words import NOT_ALPHANUMERIC, split_words
from molinete.scratch import stage

ITEM_ID = "item_id"
HITS = "hits"
MATCHES = "matches"

_BYTES_PER_ITEM = 64
_PAIRS_PER_BATCH = 2**19


@dataclass(frozen=True)
class Decontaminator:
    """Flags documents containing `window` consecutive words of an item, or all of a shorter item.

    A shard holds about `shard_bytes` of text. The benchmark is measured and broadcast in blocks of
    about `block_bytes`, each taking one pass over the documents. Neither setting affects the hits.
    """

    window: int = 10
    shard_bytes: int = 2**21
    block_bytes: int = 2**23

    def scan(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_words`, `n_hit` (words in a matched window) and `matches` per row.

        `matches` has one entry per item with a window in the document: its `item_id`, the `length`
        in words of its longest verbatim match, and that match's `doc_start` and `item_start`.
        """
        results = self._search(tasks.select_id_and_text(docs), benchmark)
        matches = F.sort_array(F.array_distinct(MATCHES)).alias(MATCHES)
        return results.select(
            DOC_ID, "n_words", _count_covered_words(F.col(HITS)).alias("n_hit"), matches
        )

    def clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows with no benchmark hits, preserving all columns."""
        return tasks.unwrap_rows(
            self._search(tasks.wrap_rows(docs), benchmark).filter(F.size(HITS) == 0)
        )

    def longest_matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each leaked item's `n_matches` and longest match, breaking ties by `doc_id`."""
        matches = self.scan(docs, benchmark).select(DOC_ID, F.inline(MATCHES))
        match_columns = ["length", DOC_ID, "doc_start", "item_start"]
        best = F.min(F.struct((-F.col("length")).alias("rank"), *match_columns)).alias(
            "best"
        )
        item_stats = matches.groupBy(ITEM_ID).agg(F.count("*").alias("n_matches"), best)
        return item_stats.select(
            ITEM_ID, "n_matches", *(f"best.{name}" for name in match_columns)
        )

    def _search(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Replace `text` with `n_words`, `hits` (matched word spans) and `matches`."""
        items = benchmark.select(ITEM_ID, tasks.sanitize_text())
        n_bytes = (
            items.agg(F.sum(F.octet_length(TEXT) + _BYTES_PER_ITEM)).first()[0] or 1
        )
        n_blocks = math.ceil(n_bytes / self.block_bytes)
        item_block = F.pmod(F.xxhash64(ITEM_ID, TEXT), F.lit(n_blocks))
        previous_columns = {name: f"earlier_{name}" for name in (HITS, MATCHES)}
        for block in range(n_blocks):
            if block:
                docs = stage(
                    docs.drop("n_words").withColumnsRenamed(
                        {**previous_columns, "again": TEXT}
                    )
                )
            if block + 1 < n_blocks:
                docs = docs.withColumn("again", F.col(TEXT))
            docs = self._search_block(
                docs, items.filter(item_block == block).distinct()
            )
            if block:
                merged = {
                    name: F.concat(previous, name)
                    for name, previous in previous_columns.items()
                }
                docs = docs.withColumns(merged).drop(*previous_columns.values())
        return docs

    def _search_block(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        broadcast_suffixes = docs.sparkSession.sparkContext.broadcast(
            _BenchmarkSuffixes(items.toArrow(), self.window)
        )
        id_type = items.schema[ITEM_ID].dataType.simpleString()
        schema = (
            f"n_words bigint, {HITS} array<struct<start bigint, end bigint>>, {MATCHES} "
            f"array<struct<item_id {id_type}, length bigint, doc_start bigint, item_start bigint>>"
        )
        return tasks.compute_text_features(
            docs,
            lambda texts: _Shard(texts, broadcast_suffixes.value).findings(),
            schema,
            self.shard_bytes,
        )


class _BenchmarkSuffixes:
    """Benchmark item suffixes that start with a search window, and those windows' `widths`."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = split_words(items[TEXT].combine_chunks(), NOT_ALPHANUMERIC)
        n_windows = np.maximum(words.counts - window + 1, np.minimum(words.counts, 1))
        self.ids = items[ITEM_ID].combine_chunks()
        self.stream = TokenStream(words.hashes, words.bounds)
        self.items = arrays.owners(n_windows)
        self.starts = arrays.concat_ranges(self.stream.bounds[:-1], n_windows)
        self.lengths = self.stream.bounds[self.items + 1] - 1 - self.starts
        self.widths = np.minimum(self.lengths, window)


class _Shard:
    """A suffix array over a document shard, and the benchmark suffixes whose window it contains."""

    def __init__(self, texts: pa.Array, benchmark: _BenchmarkSuffixes) -> None:
        words = split_words(texts, NOT_ALPHANUMERIC)
        self.tests, self.n_words = benchmark, words.counts
        self.stream = TokenStream(words.hashes, words.bounds)
        self.index = SuffixArray(self.stream)
        lower_bounds = self.index.search(
            benchmark.stream, benchmark.starts, benchmark.widths
        )
        positions = self.index.order.take(lower_bounds, mode="clip")
        prefix_lengths = self.stream.common_lengths(
            positions, benchmark.stream, benchmark.starts, benchmark.widths
        )
        self.found = np.flatnonzero(prefix_lengths == benchmark.widths)
        starts = benchmark.starts[self.found]
        widths = benchmark.widths[self.found]
        upper_bounds = self.index.search(benchmark.stream, starts, widths, after=True)
        # Equal windows share a suffix array range. Deduplicate so each range is expanded only once.
        ranges = np.column_stack(
            [lower_bounds[self.found], upper_bounds - lower_bounds[self.found], widths]
        )
        ranges, self.window_of_found = np.unique(ranges, axis=0, return_inverse=True)
        self.places = arrays.concat_ranges(ranges[:, 0], ranges[:, 1])
        self.windows = arrays.owners(ranges[:, 1])
        self.widths = ranges[self.windows, 2]

    def findings(self) -> Columns:
        return [self.n_words, self._hits(), self._matches()]

    def _hits(self) -> pa.Array:
        positions = self.index.order[self.places]
        hit_mask = arrays.coverage_mask(
            positions, positions + self.widths, len(self.stream)
        )
        starts, ends = np.flatnonzero(np.diff(hit_mask, prepend=False)).reshape(-1, 2).T
        docs = self.stream.run_at(starts)
        doc_offsets = self.stream.bounds[docs]
        return self._per_document(
            docs, start=starts - doc_offsets, end=ends - doc_offsets
        )

    def _matches(self) -> pa.Array:
        best = np.zeros((5, 0), np.int64)
        for candidates in self._nearest_matches():
            docs, items, lengths, suffixes, positions = best = np.hstack(
                [best, candidates]
            )
            best = best[:, np.lexsort([positions, suffixes, -lengths, items, docs])]
            best = best[:, arrays.change_mask(*best[:2])]
        docs, items, lengths, suffixes, positions = best
        return self._per_document(
            docs,
            item_id=self.tests.ids.take(items),
            length=lengths,
            doc_start=positions - self.stream.bounds[docs],
            item_start=self.tests.starts[suffixes] - self.tests.stream.bounds[items],
        )

    def _nearest_matches(self) -> Iterator[np.ndarray]:
        """Yield two candidate matches per matched suffix and document containing its window.

        The document suffix with the longest common prefix is one of the two that sort nearest to
        the benchmark suffix.
        """
        benchmark, n_tokens = self.tests, len(self.stream)
        docs = self.stream.run_at(self.index.order[self.places])
        sort_order = np.lexsort([docs, self.windows])
        windows, docs, hit_ranks = (
            values[sort_order] for values in (self.windows, docs, self.places)
        )
        is_group_start = arrays.change_mask(windows, docs)
        sort_keys = (np.cumsum(is_group_start) - 1) * (n_tokens + 1) + hit_ranks
        group_bounds = np.append(np.flatnonzero(is_group_start), len(is_group_start))
        first_groups = np.searchsorted(windows[is_group_start], self.window_of_found)
        n_groups = (
            np.searchsorted(windows[is_group_start], self.window_of_found, "right")
            - first_groups
        )
        insertion_ranks = self.index.search(
            benchmark.stream,
            benchmark.starts[self.found],
            benchmark.lengths[self.found],
        )
        batch_bounds = (
            np.flatnonzero(np.diff(np.cumsum(n_groups) // _PAIRS_PER_BATCH)) + 1
        )
        for start, stop in pairwise([0, *batch_bounds, len(n_groups)]):
            groups = arrays.concat_ranges(
                first_groups[start:stop], n_groups[start:stop]
            )
            matched_idx = start + arrays.owners(n_groups[start:stop])
            suffixes = self.found[matched_idx]
            successors = np.searchsorted(
                sort_keys, groups * (n_tokens + 1) + insertion_ranks[matched_idx]
            )
            for neighbours in (successors - 1, successors):
                neighbours = np.clip(
                    neighbours, group_bounds[groups], group_bounds[groups + 1] - 1
                )
                positions = self.index.order[hit_ranks[neighbours]]
                lengths = self.stream.common_lengths(
                    positions,
                    benchmark.stream,
                    benchmark.starts[suffixes],
                    benchmark.lengths[suffixes],
                )
                items = benchmark.items[suffixes]
                yield np.stack([docs[neighbours], items, lengths, suffixes, positions])

    def _per_document(
        self, docs: np.ndarray, **fields: np.ndarray | pa.Array
    ) -> pa.Array:
        structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return tasks.build_list_array(
            np.searchsorted(docs, np.arange(len(self.n_words) + 1)), structs
        )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span. Spans may overlap."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc.end, span.end)
        n_words = acc.n + end - F.greatest(acc.end, span.start)
        return F.struct(n_words.alias("n"), end.alias("end"))

    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        F.sort_array(spans), F.struct(zero.alias("n"), zero.alias("end")), merge_span
    ).n
