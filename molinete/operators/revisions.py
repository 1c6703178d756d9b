"""Published revisions, each of which replaces the passenger total for one line and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molinete.columns import (
    DAY,
    LINE_DAY_KEY,
    MONTH,
    N_ROWS,
    OPERATOR,
    PASSENGERS,
    PROVISIONAL,
)
from molinete.functions.days import month_start
from molinete.functions.measures import percent_change
from molinete.lookups import split_by_keys
from molinete.operators import demand
from molinete.scratch import checkpoint_with_metrics

REVISION_ORDER = ("published_at", "revision_id")

_REVISION_TYPE = (
    "struct<published_at: timestamp_ntz, revision_id: bigint, pasajeros: bigint>"
)


def normalize_revisions(raw: DataFrame) -> DataFrame:
    """Apply the same filtering, normalization and passenger count rules as for trips."""
    return demand.fine(raw, *LINE_DAY_KEY, *REVISION_ORDER, PROVISIONAL).drop(N_ROWS)


def demand_to_entries(line_demand: DataFrame) -> DataFrame:
    """Convert demand rows to the input schema of `reconcile`."""
    return line_demand.select(
        *LINE_DAY_KEY,
        F.col(PASSENGERS).alias("reported"),
        F.lit(None).cast(_REVISION_TYPE).alias("revision"),
    )


def revisions_to_entries(revisions: DataFrame) -> DataFrame:
    """Convert normalized revisions to the input schema of `reconcile`."""
    return revisions.select(
        *LINE_DAY_KEY,
        F.lit(None).cast("bigint").alias("reported"),
        F.struct(*REVISION_ORDER, PASSENGERS).cast(_REVISION_TYPE).alias("revision"),
    )


def reconcile(entries: DataFrame) -> DataFrame:
    """Aggregate to one row per line and day with the `reported` trip total and latest `revision`.

    Keeping both makes merging revisions idempotent and order-independent.
    """
    return entries.groupBy(*LINE_DAY_KEY).agg(
        F.sum("reported").alias("reported"), F.max("revision").alias("revision")
    )


def resolve_current_counts(reconciled: DataFrame) -> DataFrame:
    """Return the current `pasajeros` per line and day, labelled as kept, updated or inserted."""
    revision = F.col("revision")
    reported = F.col("reported")
    outcome = F.when(revision.isNull(), "kept").when(reported.isNull(), "inserted")
    return reconciled.select(
        *LINE_DAY_KEY,
        F.coalesce(revision[PASSENGERS], reported).alias(PASSENGERS),
        revision["revision_id"].alias("revision_id"),
        outcome.otherwise("updated").alias("outcome"),
    )


def compute_monthly_impact(line_demand: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compare monthly passenger totals per operator before and after normalized revisions.

    Records whose line and day have no revision skip reconciliation and are summed directly.
    """
    revision_entries, metrics = checkpoint_with_metrics(
        revisions_to_entries(revisions), n=F.count("*")
    )
    demand_entries = demand_to_entries(line_demand)
    matched, unmatched = split_by_keys(
        demand_entries, revision_entries, metrics["n"], LINE_DAY_KEY
    )
    revised = F.col("revision")[PASSENGERS]
    reported = F.col("reported")
    return (
        reconcile(matched.unionByName(revision_entries))
        .unionByName(unmatched)
        .groupBy(month_start(F.col(DAY)).alias(MONTH), OPERATOR)
        .agg(
            F.sum(F.coalesce(reported, F.lit(0))).alias("total_before"),
            F.sum(F.coalesce(revised, reported)).alias("total_after"),
            F.count_if(revised != reported).alias("n_changed"),
            F.count_if(reported.isNull()).alias("n_inserted"),
        )
        .withColumn(
            "change_pct", percent_change(F.col("total_after"), F.col("total_before"))
        )
    )
