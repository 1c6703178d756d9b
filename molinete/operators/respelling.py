"""Apply normalization rules to string columns.

The date, operator and location rules evaluate about twenty regular expressions per record, but
these columns have low cardinality. The rules therefore run once per distinct value, and the results
are broadcast-joined back to avoid a shuffle. Columns with too many distinct values to broadcast are
normalized row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molinete.columns import DAY, JURISDICTION, MUNICIPALITY, N_ROWS, OPERATOR, PROVINCE
from molinete.frames import empty_dataframe, unique_column_name
from molinete.lookups import fits_broadcast, estimate_row_bytes
from molinete.scratch import checkpoint_with_metrics

Rule = Callable[[Column], Column]

COLUMN = "column_name"
SPELLING = "spelling"

# For all other columns, evaluating the rule is cheaper than a lookup join. Province comes first
# so that a filter on it runs before the other joins.
_LOOKUP_COLUMNS = (PROVINCE, DAY, OPERATOR, JURISDICTION, MUNICIPALITY)


def normalize_columns(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Replace each string column named in `rules` with its normalized value."""
    return ValueCounts.of(df, rules).apply(df, rules)


@dataclass(frozen=True)
class ValueCounts:
    """Row counts per distinct value of the lookup columns.

    `counts` holds `n_rows` per `column_name` and `spelling` (the raw value). `few` lists the
    columns whose lookup tables are small enough to broadcast.
    """

    counts: DataFrame
    few: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, columns: Iterable[str]) -> ValueCounts:
        """Compute the value counts in a single scan.

        A column is broadcastable if its raw and normalized values together fit in a broadcast.
        """
        names = [name for name in _LOOKUP_COLUMNS if name in columns]
        if not names:
            schema = f"{COLUMN} string, {SPELLING} string, {N_ROWS} bigint"
            return cls(empty_dataframe(df.sparkSession, schema), ())
        string_cols = [F.col(name).cast("string").alias(name) for name in names]
        grouped = df.unpivot([], string_cols, COLUMN, SPELLING).groupBy(
            COLUMN, SPELLING
        )
        aggregated = grouped.agg(F.count("*").alias(N_ROWS))
        size_metrics = {
            name: F.sum(F.when(F.col(COLUMN) == name, estimate_row_bytes(aggregated)))
            for name in names
        }
        counts, n_bytes = checkpoint_with_metrics(aggregated, **size_metrics)
        broadcastable = [
            name
            for name in names
            if fits_broadcast(df.sparkSession, 2 * (n_bytes[name] or 0))
        ]
        return cls(counts, tuple(broadcastable))

    def apply(self, df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
        """Normalize the DataFrame that these counts were computed from.

        If the source has gained a new value since the scan, the query fails rather than silently
        dropping the row.
        """
        string_cols = {name: F.col(name).cast("string") for name in rules}
        raw_col, normalized_col, matched_col = (
            unique_column_name(df, base) for base in (SPELLING, "respelt", "known")
        )
        for name in self.few:
            column_counts = self.counts.filter(F.col(COLUMN) == name)
            mapping = column_counts.select(
                SPELLING, rules[name](F.col(SPELLING)), F.lit(True)
            )
            lookup = F.broadcast(mapping.toDF(raw_col, normalized_col, matched_col))
            stale_error = F.raise_error(
                f"{name} has changed since its spellings were read; run again"
            )
            df = df.join(lookup, string_cols[name].eqNullSafe(F.col(raw_col)), "left")
            df = df.withColumn(
                name,
                F.when(F.col(matched_col), F.col(normalized_col)).otherwise(
                    stale_error
                ),
            )
            df = df.drop(raw_col, normalized_col, matched_col)
        return df.withColumns(
            {
                name: rule(string_cols[name])
                for name, rule in rules.items()
                if name not in self.few
            }
        )
