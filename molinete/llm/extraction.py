"""Extract the main text of web pages by removing boilerplate repeated across each host.

A host's pages are concatenated into one token stream, where each token encodes a word and its
enclosing element. A suffix array over the stream finds long substrings that recur on distinct
pages. These form the host's template: matching text is removed and unique runs are kept. Markup
heuristics cover the cases that repetition cannot: ads and comments that differ on every page, and
single-page hosts.

Pages are shuffled once. Large hosts are salted into partitions of bounded size. Duplicates,
repeated substrings and rotating slots are all detected from host-level aggregates, so the
partition size does not affect the output.

Null and boilerplate-only pages produce empty text. A page whose URL has no host shares no template
with other pages. Duplicate pages count once per host, and every input row produces an output row,
regardless of its id or length. Empty input produces empty output. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molinete.llm import arrays, tasks
from molinete.llm.layout import extract_blocks
from molinete.llm.suffix_array import TokenStream, SuffixArray
from molinete.llm.tasks import TEXT, Batches, Columns
from molinete.llm.words import split_words
from molinete.llm.zones import Zone
from molinete.lookups import Lookup

_HOST_PARTITION_KEY = ["host", "part"]
_HOST_IN_URL = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
_HIGH_SHARE_THRESHOLD = 0.8
_COMMON_SHARE_THRESHOLD = 0.2


@dataclass(frozen=True)
class MainTextExtractor:
    """Removes substrings of `min_tokens` tokens found on at least `min_pages` of a host's pages and

    - on `article_share` of its pages, in any position, or
    - on `unmarked_share` of its pages, outside a marked article, or
    - on `rotating_share` of its pages, outside a marked article, in a layout slot whose text is
      nearly all repeated, such as a rotating ad slot.

    Each suffix array holds about `part_pages` pages, or fewer if their HTML exceeds `part_bytes`.
    """

    min_tokens: int = 6
    min_pages: int = 3
    article_share: float = 0.8
    unmarked_share: float = 0.4
    rotating_share: float = 0.005
    part_pages: int = 128
    part_bytes: int = 2**23

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return `page_id`, `url` and `text` (retained blocks joined by spaces) per input row."""
        partitioned = self._dealt(pages)
        cogrouped = partitioned.groupBy(*_HOST_PARTITION_KEY).cogroup(
            self._templates(partitioned).groupBy(*_HOST_PARTITION_KEY)
        )
        schema = "page_id bigint, url string, text string"
        return cogrouped.applyInArrow(
            lambda rows, template: self._main_texts(rows, template), schema
        )

    def _dealt(self, pages: DataFrame) -> DataFrame:
        """Parse pages into `blocks`, hash those as `page`, and repartition by `host` and `part`."""
        html = tasks.sanitize_text("html").alias(TEXT)
        rows = pages.select(
            F.col("page_id").cast("bigint"), F.col("url").cast("string"), html
        )
        hostname = F.regexp_extract(F.lower("url"), _HOST_IN_URL, 1)
        host = F.when(hostname != "", F.xxhash64(hostname))
        page_weight = F.greatest(
            F.octet_length(TEXT) / self.part_bytes, F.lit(1 / self.part_pages)
        )
        partition_counts = rows.groupBy(host.alias("host")).agg(
            F.ceil(F.sum(page_weight)).alias("n")
        )
        large_hosts = Lookup.of(partition_counts.filter(F.col("n") > 1)).for_join()
        fields = (
            "blocks array<struct<text string, tag bigint, slot bigint, zone tinyint>>"
        )
        parsed = tasks.compute_text_features(
            rows.withColumn("host", host), _parse_pages, fields
        )
        row_hash = F.xxhash64(
            "page_id", "url", F.when(F.isnull("page_id"), F.col("blocks"))
        )
        key_columns = {
            "host": F.coalesce("host", row_hash),
            "part": F.pmod(row_hash, F.coalesce("n", F.lit(1))),
            "page": F.xxhash64("blocks"),
        }
        return (
            parsed.join(large_hosts, "host", "left")
            .withColumns(key_columns)
            .drop("n")
            .repartition(*_HOST_PARTITION_KEY)
        )

    def _templates(self, partitioned: DataFrame) -> DataFrame:
        """Return each partition's host template: substrings to remove `anywhere` or `outside` articles.

        Each must occur on a fixed share of the host's pages, so the count does not grow with host size.
        """
        hosts, distinct_pages = self._distinct_pages(partitioned)
        candidates = self._candidates(partitioned, hosts, distinct_pages)
        slots = self._rotating_slots(partitioned, hosts, [distinct_pages, candidates])
        partial_counts = self._per_part(
            partitioned,
            [distinct_pages, candidates, slots],
            lambda pages, side_rows: pages.counts(
                _non_null_values(side_rows, "substring"),
                _non_null_values(side_rows, "slot"),
            ),
            ["substring", "n_pages", "n_rotating"],
        )
        host_totals = partial_counts.groupBy("host", "substring").agg(
            *_sums("n_pages", "n_rotating")
        )

        def meets_threshold(count_column: str, share: float) -> Column:
            return F.col(count_column) >= F.greatest(
                F.lit(self.min_pages), share * F.col("n_host")
            )

        remove_anywhere = meets_threshold("n_pages", self.article_share)
        remove_if_unmarked = meets_threshold("n_pages", self.unmarked_share)
        return (
            host_totals.join(hosts, "host")
            .filter(
                remove_anywhere
                | remove_if_unmarked
                | meets_threshold("n_rotating", self.rotating_share)
            )
            .groupBy("host", "last_part")
            .agg(
                F.collect_list(F.when(remove_anywhere, F.col("substring"))).alias(
                    "anywhere"
                ),
                F.collect_list("substring").alias("outside"),
            )
            .withColumn("part", F.explode(_all_part_ids()))
        )

    def _distinct_pages(self, partitioned: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return hosts with enough distinct pages for a template, and their deduplicated pages."""
        page_digests = tasks.map_batches(
            partitioned.sortWithinPartitions(*_HOST_PARTITION_KEY),
            self._list_pages,
            "host bigint, part bigint, page bigint, digest bigint, has_unmarked boolean",
        )
        has_unmarked = F.max("has_unmarked").alias("has_unmarked")
        distinct_pages = page_digests.groupBy("host", "digest").agg(
            F.min(F.struct("page", "part")).alias("copy"),
            F.max("part").alias("part"),
            has_unmarked,
        )
        hosts = (
            distinct_pages.groupBy("host")
            .agg(
                F.count("*").alias("n_host"),
                F.max("part").alias("last_part"),
                has_unmarked,
            )
            .filter(F.col("n_host") >= max(self.min_pages, 2))
        )
        return hosts, distinct_pages.select("host", "copy.*").join(hosts, "host")

    def _list_pages(self, batches: Batches) -> Iterator[Columns]:
        for _, slices in tasks.groups(batches, _HOST_PARTITION_KEY):
            for rows in slices:
                pages = _TokenizedPages(rows["blocks"], self.min_tokens)
                key_columns = rows.select([*_HOST_PARTITION_KEY, "page"]).columns
                yield [*key_columns, pages.digests(), pages.has_unmarked()]

    def _candidates(
        self, partitioned: DataFrame, hosts: DataFrame, distinct_pages: DataFrame
    ) -> DataFrame:
        """Return, per partition, every candidate `substring` for the host's template.

        Outside articles, all substrings are counted, even those seen only once in a partition.
        This is skipped for hosts whose markup classifies every block. Inside articles, partitions
        report only substrings found on at least `article_share / 2` of their pages. Unreported
        occurrences total less than that share of the host's pages, so a substring that reaches
        `article_share` must reach the other half in the reported counts.
        """
        half_share = self.article_share / 2
        local_candidates = self._per_part(
            partitioned,
            [distinct_pages],
            lambda pages, side_rows: pages.candidates(
                half_share, _non_null_values(side_rows, "has_unmarked").any()
            ),
            ["substring", "n_pages", "in_article"],
        )
        host_totals = local_candidates.groupBy("host", "substring", "in_article").agg(
            *_sums("n_pages"), F.collect_list("part").alias("parts")
        )
        in_article = F.col("in_article") == 1
        part_ids = F.when(in_article, _all_part_ids()).otherwise(F.col("parts"))
        candidates = host_totals.filter(in_article | (F.col("n_pages") > 1)).join(
            hosts, "host"
        )
        candidates = candidates.filter(
            ~in_article | (F.col("n_pages") >= half_share * F.col("n_host"))
        )
        return candidates.select("host", F.explode(part_ids).alias("part"), "substring")

    def _rotating_slots(
        self, partitioned: DataFrame, hosts: DataFrame, side_inputs: list[DataFrame]
    ) -> DataFrame:
        """Return, per partition, each common `slot` of the host whose words are nearly all repeated."""
        count_columns = ["n_blocks", "n_words", "n_repeated"]
        partial_counts = self._per_part(
            partitioned,
            side_inputs,
            lambda pages, side_rows: pages.slot_counts(
                _non_null_values(side_rows, "substring")
            ),
            ["slot", *count_columns],
        )
        return (
            partial_counts.groupBy("host", "slot")
            .agg(*_sums(*count_columns), F.collect_list("part").alias("parts"))
            .join(hosts, "host")
            .filter(F.col("n_repeated") >= _HIGH_SHARE_THRESHOLD * F.col("n_words"))
            .filter(F.col("n_blocks") >= _COMMON_SHARE_THRESHOLD * F.col("n_host"))
            .select("host", F.explode("parts").alias("part"), "slot")
        )

    def _per_part(
        self,
        partitioned: DataFrame,
        side_inputs: list[DataFrame],
        count_fn: Callable[[_TokenizedPages, pa.Table], Columns],
        output_columns: list[str],
    ) -> DataFrame:
        """Compute integer columns from each partition's side inputs and the pages they reference."""
        schema = pa.schema(
            [(name, pa.int64()) for name in [*_HOST_PARTITION_KEY, *output_columns]]
        )

        def aggregate_partition(
            key: tuple, rows: pa.Table, side_rows: pa.Table
        ) -> pa.Table:
            hashes, first_indices = np.unique(
                _non_null_values(rows, "page"), return_index=True
            )
            selected_indices = first_indices[
                _is_in(hashes, _non_null_values(side_rows, "page"))
            ]
            if not len(selected_indices):
                return schema.empty_table()
            pages = _TokenizedPages(
                rows["blocks"].take(selected_indices).combine_chunks(), self.min_tokens
            )
            columns = [column.astype(np.int64) for column in count_fn(pages, side_rows)]
            key_columns = [np.full(len(columns[0]), value.as_py()) for value in key]
            return pa.table([*key_columns, *columns], schema=schema)

        side_rows = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), side_inputs
        )
        cogrouped = partitioned.groupBy(*_HOST_PARTITION_KEY).cogroup(
            side_rows.groupBy(*_HOST_PARTITION_KEY)
        )
        return cogrouped.applyInArrow(
            aggregate_partition, ", ".join(f"{name} bigint" for name in schema.names)
        )

    def _main_texts(self, rows: pa.Table, template: pa.Table) -> pa.Table:
        pages = _TokenizedPages(rows["blocks"].combine_chunks(), self.min_tokens)
        anywhere_hashes, outside_hashes = (
            template[name].combine_chunks().flatten().to_numpy()
            for name in ("anywhere", "outside")
        )
        texts = pa.array(
            pages.texts_without(anywhere_hashes, outside_hashes), pa.string()
        )
        return rows.select(["page_id", "url"]).append_column(TEXT, texts)


class _TokenizedPages:
    """Pages encoded as one token stream: each block's words, followed by one or more tag markers.

    Markers pad each block to at least `width` tokens, so a short block can still match as a whole.
    Tokens inside a marked article differ from those outside, so an article may quote a footer.
    """

    def __init__(self, pages: pa.Array, width: int) -> None:
        blocks = pages.flatten()
        self.width = width
        self.n_pages = len(pages)
        self.texts = blocks.field(TEXT)
        self.page_of_block = arrays.owners(pages.value_lengths().to_numpy())
        tags, self.slots, self.zones = (
            column.to_numpy() for column in blocks.flatten()[1:]
        )
        self.words = split_words(self.texts, b" ", lower=False)
        lengths = np.maximum(self.words.counts + 1, width)
        starts = arrays.lengths_to_bounds(lengths)
        tag_markers = arrays.mix64(
            (2 * tags + (self.zones == Zone.ARTICLE) + 1).view(np.uint64)
        )
        tokens = np.repeat(tag_markers, lengths)
        tokens[
            arrays.concat_ranges(starts[:-1], self.words.counts)
        ] ^= self.words.hashes
        page_starts = starts[
            np.searchsorted(self.page_of_block, np.arange(len(pages) + 1))
        ]
        self.stream = TokenStream(tokens, page_starts)
        self.block_starts = starts[:-1] + self.page_of_block
        self.block_stops = self.block_starts + lengths

    def digests(self) -> np.ndarray:
        """Return an order-independent hash of each page's words, excluding `Zone.FURNITURE` blocks."""
        digests = np.zeros(self.n_pages, np.uint64)
        block_hashes = arrays.run_sums(self.words.hashes, self.words.bounds)
        np.add.at(
            digests, self.page_of_block, block_hashes * (self.zones != Zone.FURNITURE)
        )
        return digests.view(np.int64)

    def has_unmarked(self) -> np.ndarray:
        return np.isin(
            np.arange(self.n_pages), self.page_of_block[self.zones == Zone.UNMARKED]
        )

    def candidates(self, min_share: float, include_outside: bool) -> Columns:
        """Return the hash, page count and in-article flag of article substrings found on at least
        `min_share` of the pages, and of all non-article substrings if `include_outside` is set.
        """
        candidate_mask = self._in_article.copy()
        if min_share * self.n_pages > 1 and candidate_mask.any():
            repeated_positions, _ = SuffixArray(self.stream).repeats(self.width)
            candidate_mask &= (
                np.bincount(repeated_positions, minlength=len(candidate_mask)) > 0
            )
        positions = np.flatnonzero(candidate_mask | self._outside & include_outside)
        hashes, first_positions, n_pages = self._on_pages(positions)
        in_article = self._in_article[first_positions]
        keep_mask = ~in_article | (n_pages >= min_share * self.n_pages)
        return hashes[keep_mask], n_pages[keep_mask], in_article[keep_mask]

    def slot_counts(self, repeated_hashes: np.ndarray) -> Columns:
        """Return the slots outside articles with their block, word and repeated-word counts."""
        positions = self._positions(repeated_hashes)
        outside_article = self.zones != Zone.ARTICLE
        n_repeated = self._per_block(
            self._covered_words(positions[self._outside[positions]])
        )
        slots, slot_indices = np.unique(
            self.slots[outside_article], return_inverse=True
        )
        weights = (
            None,
            self.words.counts[outside_article],
            n_repeated[outside_article],
        )
        return slots, *(np.bincount(slot_indices, weight) for weight in weights)

    def counts(self, substrings: np.ndarray, slots: np.ndarray) -> Columns:
        """Return the `substrings` that occur, with their page counts overall and within `slots`."""
        positions = self._positions(substrings)
        hashes, _, n_pages = self._on_pages(positions)
        block_indices = np.searchsorted(self.block_starts, positions, "right") - 1
        in_slot_hashes, _, in_slot_counts = self._on_pages(
            positions[_is_in(self.slots, slots)[block_indices]]
        )
        n_in_slots = np.zeros_like(n_pages)
        n_in_slots[np.searchsorted(hashes, in_slot_hashes)] = in_slot_counts
        return hashes, n_pages, n_in_slots

    def texts_without(
        self, anywhere_hashes: np.ndarray, outside_hashes: np.ndarray
    ) -> list[str]:
        """Return each page's text with boilerplate removed.

        An article that would lose nearly all its words is treated as a duplicate and left intact.
        """
        anywhere_mask, outside_mask = (
            self._covered_words(self._positions(template))
            for template in (anywhere_hashes, outside_hashes)
        )
        in_article = self.zones == Zone.ARTICLE
        n_covered, n_words = (
            np.bincount(self.page_of_block, counts * in_article, self.n_pages)
            for counts in (self._per_block(anywhere_mask), self.words.counts)
        )
        should_trim = (
            in_article
            & (n_covered < _HIGH_SHARE_THRESHOLD * n_words)[self.page_of_block]
        )
        covered = anywhere_mask & np.repeat(should_trim, self.words.counts)
        covered |= outside_mask & np.repeat(~in_article, self.words.counts)
        has_boilerplate = self._per_block(covered) > 0
        texts = self.texts.to_numpy(zero_copy_only=False)
        runs: list[list[str]] = [[] for _ in range(self.n_pages)]
        for block in np.flatnonzero(self.zones != Zone.FURNITURE).tolist():
            word_mask = covered[self.words.bounds[block] : self.words.bounds[block + 1]]
            fragments = (
                self._unique_runs(texts[block], word_mask)
                if has_boilerplate[block]
                else [texts[block]]
            )
            runs[self.page_of_block[block]] += fragments
        return [" ".join(page) for page in runs]

    def _unique_runs(self, text: str, covered: np.ndarray) -> list[str]:
        """Return non-boilerplate words. Runs under `width` words take the block's majority label."""
        mostly_covered = 2 * covered.sum() > len(covered)
        retained_words = []
        for is_covered, run in groupby(
            zip(covered.tolist(), text.split(" ")), itemgetter(0)
        ):
            words = [word for _, word in run]
            if not (is_covered if len(words) >= self.width else mostly_covered):
                retained_words += words
        return retained_words

    @cached_property
    def _substrings(self) -> np.ndarray:
        return arrays.window_hashes(self.stream.tokens, self.width).view(np.int64)

    @cached_property
    def _in_article(self) -> np.ndarray:
        """Whether the substring at each position lies within one page and overlaps its article."""
        is_article_block = self.zones == Zone.ARTICLE
        return self._in_page & self._touches(
            self.block_starts[is_article_block], self.block_stops[is_article_block]
        )

    @cached_property
    def _outside(self) -> np.ndarray:
        return self._in_page & ~self._in_article

    @cached_property
    def _in_page(self) -> np.ndarray:
        return ~self._touches(self.stream.bounds[1:] - 1, self.stream.bounds[1:])

    def _touches(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return arrays.coverage_mask(
            np.maximum(starts - self.width + 1, 0), stops, len(self.stream)
        )

    def _positions(self, substrings: np.ndarray) -> np.ndarray:
        return np.flatnonzero(
            _is_in(self._substrings, substrings) if len(substrings) else []
        )

    def _on_pages(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted substring hashes, first positions and page counts for ascending `positions`."""
        positions = positions[np.argsort(self._substrings[positions], kind="stable")]
        hashes = self._substrings[positions]
        group_starts = np.flatnonzero(arrays.change_mask(hashes))
        on_new_page = arrays.change_mask(hashes, self.stream.run_at(positions)).astype(
            np.int64
        )
        n_pages = arrays.run_sums(on_new_page, np.append(group_starts, len(hashes)))
        return hashes[group_starts], positions[group_starts], n_pages

    def _covered_words(self, positions: np.ndarray) -> np.ndarray:
        covered = arrays.coverage_mask(
            positions, positions + self.width, len(self.stream)
        )
        return covered[arrays.concat_ranges(self.block_starts, self.words.counts)]

    def _per_block(self, word_mask: np.ndarray) -> np.ndarray:
        return arrays.run_sums(word_mask.astype(np.int64), self.words.bounds)


def _parse_pages(pages: pa.Array) -> Columns:
    return [[extract_blocks(html) for html in pages.to_pylist()]]


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _all_part_ids() -> Column:
    return F.sequence(F.lit(0).cast("bigint"), "last_part")


def _non_null_values(table: pa.Table, column_name: str) -> np.ndarray:
    return table[column_name].drop_null().to_numpy()


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set, pa.int64())).to_numpy(
        zero_copy_only=False
    )
