"""Validation status that every parser assigns to a source document: 'ok' or a rejection reason."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATUS = "status"
OK = "ok"


def is_ok() -> Column:
    return F.col(STATUS) == OK
