"""Single-pass corpus profiling: shingle set sizes, fingerprints and frequent shingles."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molinete.llm import arrays, tasks
from molinete.llm.shingles import ShingleOrderings, ShingleSets
from molinete.llm.tasks import DOC_ID, TEXT, Batches, Columns
from molinete.scratch import stage

FINGERPRINT = ["digest_1", "digest_2", "size"]

# Repeated shingles are counted within windows of this many shingles, then summed across windows.
_PROFILE_WINDOW = 2**22
# Maximum number of frequent shingles, which the orderings put last. This limits the data collected
# to the driver and does not affect results.
_N_FREQUENT = 2**19


def profile_corpus(
    texts: DataFrame, width: int
) -> tuple[DataFrame, Broadcast[ShingleOrderings]]:
    """Return each row's shingle set size and fingerprint, and the broadcast frequency orderings."""

    def summarize_window(
        documents: list[pa.Array], hashes: list[np.ndarray]
    ) -> Columns:
        window = np.concatenate(hashes).view(np.int64)
        window.sort()
        repeated, duplicate_counts = np.unique(
            window[~arrays.change_mask(window)], return_counts=True
        )
        shingle_counts = pa.StructArray.from_arrays(
            [repeated, duplicate_counts + 1], ["shingle", "n"]
        )
        return [
            tasks.build_list_array([0, len(values)], values)
            for values in (pa.concat_arrays(documents), shingle_counts)
        ]

    def summarize_partition(batches: Batches) -> Iterator[Columns]:
        documents, hashes, n_buffered = [], [], 0
        for chunk in tasks.iter_chunks(batches, TEXT):
            shingle_sets = ShingleSets.of(chunk[TEXT], width)
            fields = [chunk[DOC_ID], *shingle_sets.fingerprints(), shingle_sets.sizes]
            documents.append(pa.StructArray.from_arrays(fields, [DOC_ID, *FINGERPRINT]))
            hashes.append(shingle_sets.hashes)
            n_buffered += len(shingle_sets.hashes) + len(fields) * chunk.num_rows
            if n_buffered >= _PROFILE_WINDOW:
                yield summarize_window(documents, hashes)
                documents, hashes, n_buffered = [], [], 0
        if documents:
            yield summarize_window(documents, hashes)

    schema = (
        "documents array<struct<doc_id bigint, digest_1 bigint, digest_2 bigint, size bigint>>, "
        "repeats array<struct<shingle bigint, n bigint>>"
    )
    summaries = stage(tasks.map_batches(texts, summarize_partition, schema))
    shingle_counts = (
        summaries.select(F.inline("repeats"))
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
    )
    orderings = texts.sparkSession.sparkContext.broadcast(
        _build_shingle_orderings(stage(shingle_counts))
    )
    return summaries.select(F.inline("documents")), orderings


def _build_shingle_orderings(shingle_counts: DataFrame) -> ShingleOrderings:
    """Build orderings from the most frequent shingles, using a histogram cutoff to avoid a sort."""
    bucket = F.floor(4 * F.log2("n"))
    histogram = sorted(shingle_counts.groupBy(bucket).count().collect(), reverse=True)
    running_totals = itertools.accumulate(count for _, count in histogram)
    over_limit = [
        bucket_id
        for (bucket_id, _), total in zip(histogram, running_totals)
        if total > _N_FREQUENT
    ]
    frequent = shingle_counts.filter(bucket > max(over_limit, default=0)).toArrow()
    return ShingleOrderings(frequent["shingle"].to_numpy(), frequent["n"].to_numpy())
