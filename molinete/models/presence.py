"""Executor-side linear algebra on the line-by-day presence matrix.

Let P be the binary matrix of lines by days, and K the diagonal matrix of day counts per line. Both
public functions compute one partition's contribution to P' K^-1 P. They take Arrow batches whose
`days` column lists each line's day numbers, and `calendar`, the sorted array of all day numbers.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

_LINES_PER_BLOCK = 1024


def overlap_matrix(
    batches: Iterator[pa.RecordBatch], calendar: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's contribution to P' K^-1 P, with one row per day."""
    total = np.zeros((len(calendar), len(calendar)))
    for line_indices, day_indices, n_days in _iter_presence_blocks(batches, calendar):
        presence_matrix = np.zeros((len(n_days), len(calendar)))
        presence_matrix[line_indices, day_indices] = 1.0
        total += (presence_matrix.T / n_days) @ presence_matrix
    yield _matrix_to_record_batch(total)


def overlap_times(
    batches: Iterator[pa.RecordBatch], calendar: np.ndarray, vector: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's contribution to (P' K^-1 P) @ `vector`, as a single row."""
    total = np.zeros(len(calendar))
    for line_indices, day_indices, n_days in _iter_presence_blocks(batches, calendar):
        line_means = np.bincount(line_indices, vector[day_indices]) / n_days
        total += np.bincount(day_indices, line_means[line_indices], len(calendar))
    yield _matrix_to_record_batch(total[np.newaxis])


def _iter_presence_blocks(
    batches: Iterator[pa.RecordBatch], calendar: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per block of lines, P's nonzero row and column indices and each line's day count."""
    for batch in batches:
        for start in range(0, batch.num_rows, _LINES_PER_BLOCK):
            days = batch.column("days").slice(start, _LINES_PER_BLOCK)
            n_days = days.value_lengths().to_numpy()
            line_indices = np.repeat(np.arange(len(days)), n_days)
            yield line_indices, np.searchsorted(
                calendar, days.flatten().to_numpy()
            ), n_days


def _matrix_to_record_batch(matrix: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"row_no": np.arange(len(matrix)), "values": list(matrix)})


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
