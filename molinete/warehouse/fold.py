"""The rule for merging rows that share a key. It is stored with the table so any reader can apply it."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molinete.operators.ranking import get_latest_per_key


class Fold(NamedTuple):
    """Keep the latest row per key, ordered by `newest_by` if set. Otherwise, sum the `sums` columns
    and take the maximum of every other non-key column. Both modes are commutative and associative.
    """

    keys: Sequence[str]
    sums: Sequence[str] = ()
    newest_by: Sequence[str] = ()

    def apply(self, df: DataFrame) -> DataFrame:
        if self.newest_by:
            return get_latest_per_key(df, self.keys, self.newest_by)
        value_columns = [name for name in df.columns if name not in self.keys]
        aggregations = [
            (F.sum if name in self.sums else F.max)(name).alias(name)
            for name in value_columns
        ]
        return df.groupBy(*self.keys).agg(*aggregations).select(*df.columns)
