"""Pack document pieces into fixed-capacity training sequences.

Only the length histogram is collected to the driver. The packing plan built from it has exactly one
slot per piece, so the n-th piece in length order is assigned the n-th slot in that order. Ranking
is distributed, so a length shared by most pieces does not cause skew.

Pieces of equal length are assigned slots in order of `doc_id` and `piece`, nulls first. Duplicate
rows each get their own slot, and empty input produces no sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from molinete.errors import InvalidInputError
from molinete.llm import arrays, tasks
from molinete.llm.patterns import Plan, plan_packing
from molinete.llm.tasks import DOC_ID, ROW, Batches, Columns
from molinete.operators.ranking import RANKING, rank_all
from molinete.scratch import stage

SEQUENCE_ID = "sequence_id"
OFFSET = "offset"
LENGTH = "length"


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with `doc_id`, `piece` and `length` columns.

    Sequences are numbered from 0 and filled contiguously from offset 0. Existing `sequence_id` and
    `offset` columns are overwritten, and all others are preserved. Raises `InvalidInputError` if a
    length is null or outside 1 to `capacity`.
    """
    staged = stage(pieces.drop(SEQUENCE_ID, OFFSET))
    length_or_zero = F.when(
        F.col(LENGTH).between(1, capacity), F.col(LENGTH)
    ).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in staged.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise InvalidInputError(
            f"{histogram[0]} pieces have no length from 1 to {capacity}"
        )
    slot_runs = pieces.sparkSession.sparkContext.broadcast(
        _build_slot_runs(plan_packing(histogram))
    )

    def assign_slots(batches: Batches) -> Iterator[Columns]:
        first_ranks, first_sequences, offsets = slot_runs.value
        for batch in batches:
            ranks = batch[RANKING].to_numpy() - 1
            run_indices = np.searchsorted(first_ranks, ranks, "right") - 1
            yield [
                batch[ROW],
                first_sequences[run_indices] + ranks - first_ranks[run_indices],
                offsets[run_indices],
            ]

    sort_columns = [F.col(name) for name in (LENGTH, DOC_ID, "piece")]
    ranked = rank_all(
        staged.select(F.struct("*").alias(ROW), *sort_columns), sort_columns
    )
    schema = (
        StructType([ranked.schema[ROW]]).add(SEQUENCE_ID, "long").add(OFFSET, "long")
    )
    packed_pieces = tasks.map_batches(ranked.select(ROW, RANKING), assign_slots, schema)
    return packed_pieces.select(f"{ROW}.*", SEQUENCE_ID, OFFSET)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated `ids`, and its pieces' `doc_ids` and `lengths` in order."""
    pieces = F.sort_array(
        F.collect_list(F.struct(OFFSET, DOC_ID, LENGTH, "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_pieces.groupBy(SEQUENCE_ID)
        .agg(pieces)
        .select(SEQUENCE_ID, concatenated_ids, "pieces.doc_id", "pieces.length")
        .toDF(SEQUENCE_ID, "ids", "doc_ids", "lengths")
    )


def _build_slot_runs(plan: Plan) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first rank, first sequence id and offset of each slot run, ordered by length.

    A run covers one position of one pattern, across all sequences that use the pattern.
    """
    runs, first_sequence = [], 0
    for pattern, repeats in plan.items():
        offset = 0
        for length in pattern:
            runs.append((length, first_sequence, offset, repeats))
            offset += length
        first_sequence += repeats
    _, first_sequences, offsets, repeats = (
        np.array(sorted(runs), np.int64).reshape(-1, 4).T
    )
    return arrays.lengths_to_bounds(repeats), first_sequences, offsets
