"""A daily demand index that is robust to lines opening, closing or failing to report.

Fits the two-way fixed effects model ln(total) = line effect + day effect by least squares.
Subtracting each line's mean removes the line effects and leaves one equation per day::

    (N - P' K^-1 P) effects = sums of the centred logarithms

N is the diagonal matrix of line counts per day; see `presence` for the other term.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molinete.columns import DAY, LINE_KEY, PASSENGERS
from molinete.errors import ConvergenceError
from molinete.models import presence
from molinete.operators.graph import NODE, ROOT, with_component
from molinete.scratch import checkpoint

MatVec = Callable[[np.ndarray], np.ndarray]

# A matrix of 2,000 by 2,000 days takes 32 MB.
MAX_MATRIX_DAYS = 2000
_RESIDUAL_TOLERANCE = 1e-12


def compute_demand_index(
    line_days: DataFrame, max_matrix_days: int = MAX_MATRIX_DAYS
) -> DataFrame:
    """Compute daily `n_lines` (lines with a positive total) and `demand_level` (average day = 100).

    For up to `max_matrix_days` days, the full linear system is built in one pass over the lines.
    Longer calendars require one pass per solver iteration instead.
    """
    lines = checkpoint(
        line_days.filter(F.col(PASSENGERS) > 0)
        .select(
            *LINE_KEY, F.unix_date(DAY).alias("day_no"), F.log(PASSENGERS).alias("log")
        )
        .groupBy(*LINE_KEY)
        .agg(
            F.collect_list(F.struct("day_no", "log")).alias("totals"),
            F.avg("log").alias("mean"),
        )
        .drop(*LINE_KEY)
    )
    daily_stats = _aggregate_by_day(lines).toArrow().sort_by("day_no")
    calendar, n_lines, centred_sums, roots = (
        column.to_numpy() for column in daily_stats.columns
    )
    presence_df = lines.select(F.col("totals.day_no").alias("days"))
    overlap_matvec = _build_overlap_matvec(presence_df, calendar, max_matrix_days)
    components = np.unique(roots, return_inverse=True)[1]
    effects = _solve_conjugate_gradient(
        lambda vector: n_lines * vector - overlap_matvec(vector),
        centred_sums,
        n_lines,
        components,
    )
    index = {
        DAY: daily_stats["day_no"].cast(pa.date32()),
        "n_lines": n_lines,
        "demand_level": 100 * np.exp(effects),
    }
    return line_days.sparkSession.createDataFrame(pa.table(index))


def _aggregate_by_day(lines: DataFrame) -> DataFrame:
    """Return each day's `n_lines`, sum of `centred` logarithms and connected component `root`.

    Each line contributes an edge from each of its days to its first day.
    """
    by_first_day = checkpoint(
        lines.withColumn(ROOT, F.array_min("totals.day_no"))
        .select("mean", ROOT, F.inline("totals"))
        .groupBy("day_no", ROOT)
        .agg(
            F.count("*").alias("n_lines"),
            F.sum(F.col("log") - F.col("mean")).alias("centred"),
        )
    )
    daily_stats = by_first_day.groupBy("day_no").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("centred").alias("centred")
    )
    return with_component(
        daily_stats, "day_no", by_first_day.withColumnRenamed("day_no", NODE)
    )


def _build_overlap_matvec(
    presence_df: DataFrame, calendar: np.ndarray, max_matrix_days: int
) -> MatVec:
    if len(calendar) <= max_matrix_days:
        return _sum_partition_matrices(
            presence_df, partial(presence.overlap_matrix, calendar=calendar)
        ).dot

    def multiply(vector: np.ndarray) -> np.ndarray:
        partition_fn = partial(presence.overlap_times, calendar=calendar, vector=vector)
        return _sum_partition_matrices(presence_df, partition_fn)[0]

    return multiply


def _sum_partition_matrices(
    presence_df: DataFrame, partition_fn: Callable
) -> np.ndarray:
    """Sum the per-partition matrices by shuffling on row number, then collect the result."""
    rows = (
        presence_df.mapInArrow(partition_fn, "row_no bigint, values array<double>")
        .groupBy("row_no")
        .agg(Summarizer.sum(array_to_vector(F.col("values"))))
        .collect()
    )
    return np.array([values.toArray() for _, values in sorted(rows)])


def _solve_conjugate_gradient(
    matvec: MatVec, rhs: np.ndarray, n_lines: np.ndarray, components: np.ndarray
) -> np.ndarray:
    """Solve for the day effects by conjugate gradient, preconditioned by each day's line count.

    The solution is unique only up to a constant per connected component of days, so each
    component's residuals must sum to zero. Rounding error in that sum is projected out at every
    iteration, since no solution could remove it. The constant is chosen at the end so that each
    component's effects have zero mean.
    """

    def subtract_component_totals(
        values: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        return (
            values
            - weights
            * (np.bincount(components, values) / np.bincount(components, weights))[
                components
            ]
        )

    solution = np.zeros(len(rhs))
    residual = subtract_component_totals(rhs, n_lines)
    direction = residual / n_lines
    for _ in range(10 * len(rhs) + 1):
        if np.all(np.abs(residual) <= _RESIDUAL_TOLERANCE * n_lines):
            return subtract_component_totals(solution, np.ones(len(rhs)))
        product = matvec(direction)
        residual_norm_sq = residual @ (residual / n_lines)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = subtract_component_totals(residual - step_size * product, n_lines)
        direction = (
            residual / n_lines
            + residual @ (residual / n_lines) / residual_norm_sq * direction
        )
    raise ConvergenceError("the day effects did not settle")
