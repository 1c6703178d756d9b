"""Build the table of passengers per line and day, and merge published corrections into it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from molinete.columns import LINE_DAY_KEY
from molinete.operators import demand, revisions
from molinete.warehouse import Fold, Table


def build_line_days(trips: DataFrame, target: Table) -> int:
    """Overwrite the table with uncorrected totals aggregated from raw trips."""
    entries = revisions.demand_to_entries(demand.fine(trips, *LINE_DAY_KEY))
    return target.load(revisions.reconcile(entries))


def merge_revisions(raw_revisions: DataFrame, target: Table) -> None:
    """Upsert corrections, keeping the originally reported totals. The merge is idempotent."""
    entries = revisions.revisions_to_entries(
        revisions.normalize_revisions(raw_revisions)
    )
    target.merge(entries, Fold(LINE_DAY_KEY, sums=["reported"]))
