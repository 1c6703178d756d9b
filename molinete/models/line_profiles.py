"""Cluster lines by weekly ridership profile, such as commuter, school and leisure lines.

Uses k-means, initialized with equal-sized groups ordered by weekend share. Spark ML's KMeans does
not accept initial centroids, and its random initialization depends on the partitioning. This
implementation is deterministic and can only improve on the initial groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molinete.columns import LINE_KEY
from molinete.errors import ConvergenceError
from molinete.functions.days import SATURDAY, WEEKDAY_COLUMNS
from molinete.operators.charts import pivot_weekday_means
from molinete.operators.ranking import GROUP_TOTAL, RANKING, rank_all
from molinete.scratch import checkpoint

Centroids = dict[int, list[float]]

MAX_ITERATIONS = 300
# Round centroids so that floating-point summation order cannot change a cluster assignment.
_CENTROID_DECIMALS = 12


def compute_weekly_profiles(line_days: DataFrame, min_days: int = 28) -> DataFrame:
    """Compute each weekday's share of a line's average week, and the line's `weekend_share`."""
    weekly_total = sum(F.col(name) for name in WEEKDAY_COLUMNS)
    return (
        pivot_weekday_means(line_days, LINE_KEY)
        .filter((F.col("n_days") >= min_days) & (weekly_total > 0))
        .select(
            *LINE_KEY,
            *[(F.col(name) / weekly_total).alias(name) for name in WEEKDAY_COLUMNS],
        )
        .withColumn(
            "weekend_share", sum(F.col(name) for name in WEEKDAY_COLUMNS[SATURDAY:])
        )
    )


def cluster_profiles(
    profiles: DataFrame, k: int = 4, tolerance: float = 0.005
) -> DataFrame:
    """Assign each line a `cluster_no` using k-means.

    Stops once the fraction of lines closer to another cluster's centroid is at most `tolerance`.
    """
    ranked = rank_all(profiles, [F.col(name) for name in ("weekend_share", *LINE_KEY)])
    lines = checkpoint(ranked)
    assignment = F.floor((F.col(RANKING) - 1) * k / F.col(GROUP_TOTAL)).cast("int")
    centroids, n_lines, _ = _update_centroids(lines, assignment, assignment)
    for _ in range(MAX_ITERATIONS):
        new_assignment = _nearest_centroid(centroids) if centroids else assignment
        new_centroids, _, n_reassigned = _update_centroids(
            lines, new_assignment, assignment
        )
        if n_reassigned <= tolerance * n_lines:
            return lines.select(
                *LINE_KEY, "weekend_share", assignment.alias("cluster_no")
            )
        assignment = new_assignment
        centroids = {**centroids, **new_centroids}
    raise ConvergenceError("the clusters did not settle")


def _update_centroids(
    lines: DataFrame, assignment: Column, previous_assignment: Column
) -> tuple[Centroids, int, int]:
    """Compute the centroids, the line count and the number of reassigned lines in one pass."""
    centroid = F.array(
        *[F.round(F.avg(name), _CENTROID_DECIMALS) for name in WEEKDAY_COLUMNS]
    )
    clusters = (
        lines.withColumns({"cluster_no": assignment, "previous": previous_assignment})
        .groupBy("cluster_no")
        .agg(
            centroid.alias("mean"),
            F.count("*").alias("n_lines"),
            F.count_if(F.col("cluster_no") != F.col("previous")).alias("n_changed"),
        )
        .collect()
    )
    return (
        {cluster.cluster_no: cluster.mean for cluster in clusters},
        sum(cluster.n_lines for cluster in clusters),
        sum(cluster.n_changed for cluster in clusters),
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the cluster number of the nearest centroid, breaking ties by lowest number."""

    def build_candidate(cluster_no: int, centroid: list[float]) -> Column:
        squared_diffs = [
            f"pow({name} - {coordinate:.17e}, 2)"
            for name, coordinate in zip(WEEKDAY_COLUMNS, centroid)
        ]
        distance = F.expr(" + ".join(squared_diffs))
        return F.struct(distance.alias("distance"), F.lit(cluster_no).alias("number"))

    return F.array_min(
        F.array(*[build_candidate(*entry) for entry in centroids.items()])
    )["number"]
