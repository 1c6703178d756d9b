"""Log and quarantine the records that a job rejects."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molinete.sources.status import STATUS, is_ok
from molinete.warehouse import Table

log = logging.getLogger(__name__)


def log_rejections(label: str, validated: DataFrame) -> dict[str, int]:
    """Log and return the row count for each `status` other than 'ok'.

    Each log entry includes one example row, identified by its first column.
    """
    key = validated.columns[0]
    rejected = validated.filter(~is_ok())
    status_counts = sorted(
        rejected.groupBy(STATUS).agg(F.count("*"), F.min(key)).collect()
    )
    for status, n_rows, example in status_counts:
        log.warning(
            "%s rejected as %s: %d, such as %s %s", label, status, n_rows, key, example
        )
    return {status: n_rows for status, n_rows, _ in status_counts}


def quarantine_rejects(label: str, rejected: DataFrame, target: Table) -> None:
    """Overwrite a quarantine table with the rejected rows and log their counts by status."""
    if target.replace(rejected):
        log_rejections(label, target.read())
