"""Inclusive date ranges."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """A date range from `first` to `last`, inclusive. Empty if `first` is after `last`."""

    first: date
    last: date

    def contains(self, day: Column) -> Column:
        """Return a predicate that is true when `day` is within the range.

        Bounds are passed as strings because PySpark cannot convert a mistyped year such as 25.
        """
        return day.between(
            *[F.lit(str(bound)).cast("date") for bound in (self.first, self.last)]
        )

    def days(self) -> Column:
        """Return all dates in the range as an array column, or null if the range is empty."""
        first, last = (
            F.lit(str(bound)).cast("date") for bound in (self.first, self.last)
        )
        return F.when(first <= last, F.sequence(first, last))
