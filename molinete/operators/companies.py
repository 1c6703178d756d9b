"""Entity resolution for operators: cluster name variants and identify business groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from molinete.columns import LINE, MUNICIPALITY, N_ROWS, OPERATOR, PASSENGERS, PLACE_KEY
from molinete.frames import repartition_across_cores
from molinete.functions.names import UNKNOWN_MUNICIPALITY, UNNAMED
from molinete.operators import activity
from molinete.operators.demand import sums, aggregate_totals
from molinete.operators.graph import NODE, ROOT, build_group_edges, with_component
from molinete.operators.ranking import most_frequent
from molinete.scratch import checkpoint

ROUTE_KEY = (*PLACE_KEY, LINE)


def normalize_name(name: Column) -> Column:
    """Lowercase a name and strip accents, spaces and punctuation."""
    return F.regexp_replace(
        F.translate(F.lower(name), "áéíóúüñ", "aeiouun"), "[^a-z0-9]+", ""
    )


def cluster_operator_names(demand: DataFrame) -> DataFrame:
    """Map each operator to its cluster's `main_name`, the member with the most records.

    Clusters are connected components of normalized names within edit distance 1 of each other.
    """
    normalized = normalize_name(F.col(OPERATOR))
    operators = checkpoint(
        _filter_named_operators(aggregate_totals(demand, OPERATOR)).withColumns(
            {"skeleton": normalized, "shape": _digest(normalized)}
        )
    )
    edges = _build_one_edit_edges(operators.select("shape", "skeleton").distinct())
    members = with_component(operators, "shape", edges)
    clusters = members.groupBy(ROOT).agg(
        most_frequent(OPERATOR).alias("main_name"), F.count("*").alias("cluster_size")
    )
    return members.join(clusters, ROOT).select(
        OPERATOR, N_ROWS, "main_name", "cluster_size"
    )


def _build_one_edit_edges(normalized_names: DataFrame) -> DataFrame:
    """Build edges between normalized names one edit apart, without pairwise comparisons.

    Each name is expanded by substituting or inserting a wildcard at every position: 'sur', 'sor'
    and 'sr' all give 's*r'. Two names share a pattern if and only if they are one edit apart, and
    at most 37 can share one, which bounds the window partition size. Patterns and names are
    shuffled as hashes, so the shuffle size is linear in the length of the names.
    """
    name, pos = F.col("skeleton"), F.col("cut")
    replace_lengths = F.when(pos < F.length(name), F.lit([0, 1])).otherwise(F.lit([0]))
    pattern = F.concat(
        F.left(name, pos), F.lit("*"), F.substr(name, pos + F.col("replaced") + 1)
    )
    min_digest = F.min("shape").over(Window.partitionBy(_digest(pattern)))
    return (
        repartition_across_cores(normalized_names, "shape")
        .withColumn("cut", F.explode(F.sequence(F.lit(0), F.length(name))))
        .withColumn("replaced", F.explode(replace_lengths))
        .select(F.col("shape").alias(NODE), min_digest.alias(ROOT))
    )


def _digest(text: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash."""
    return F.unhex(F.left(F.sha2(text, 256), F.lit(32)))


def find_business_groups(demand: DataFrame, min_days: int = 20) -> DataFrame:
    """Assign operators that share routes, directly or transitively, to the same business group.

    A route is a named line in a known municipality. An operator must run it on at least
    `min_days` days, so that a few mislabelled records do not merge two companies.
    """
    route_totals = checkpoint(
        activity.aggregate_by_month(
            _filter_named_operators(demand), *ROUTE_KEY, OPERATOR
        )
        .groupBy(*ROUTE_KEY, OPERATOR)
        .agg(activity.n_days(), *sums())
    )
    has_route = (F.col(LINE) != UNNAMED) & ~F.col(MUNICIPALITY).isin(
        UNKNOWN_MUNICIPALITY, ""
    )
    edges = build_group_edges(
        route_totals.filter(has_route & (F.col("n_days") >= min_days)),
        ROUTE_KEY,
        OPERATOR,
    )
    members = with_component(aggregate_totals(route_totals, OPERATOR), OPERATOR, edges)
    groups = members.groupBy(ROOT).agg(
        F.count("*").alias("group_size"), F.sum(PASSENGERS).alias("group_passengers")
    )
    return members.join(groups, ROOT).select(
        OPERATOR, F.col(ROOT).alias("group_name"), "group_size", "group_passengers"
    )


def _filter_named_operators(demand: DataFrame) -> DataFrame:
    return demand.filter(F.col(OPERATOR) != UNNAMED)
