"""Demand rows, the common input of every analysis.

A demand row has normalized dimensions, `pasajeros`, and `n_rows`, the number of source records it
represents. Both measures are additive, so any grain works and keys may repeat: records, the daily
mart and a stream's running totals are all demand rows, and produce the same results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from molinete.columns import DAY, MODE, MONTH, N_ROWS, OPERATOR, PASSENGERS, QUANTITY
from molinete.functions.days import is_day, month_start, parse_day
from molinete.functions.measures import whole_passengers
from molinete.operators.respelling import normalize_columns
from molinete.operators.serving import exclude_boats, compose_rules, with_display_names


def from_records(records: DataFrame) -> DataFrame:
    """Convert each record to a demand row, leaving its other columns unchanged."""
    measures = {
        PASSENGERS: whole_passengers(F.col(QUANTITY)),
        N_ROWS: F.lit(1).cast("bigint"),
    }
    return records.withColumns(measures)


def from_raw_trips(trips: DataFrame) -> DataFrame:
    """Filter raw trips to those the dashboard uses and add both measures, without normalizing."""
    return from_records(exclude_boats(trips).filter(is_day(F.col(DAY))))


def coarse(trips: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate raw trips into demand rows, for low-cardinality dimensions.

    Records are aggregated by raw value first, so only the totals are shuffled and normalized. If
    the day is a dimension, invalid dates are also filtered out after aggregation.
    """
    if DAY not in dimensions:
        return with_display_names(aggregate_totals(from_raw_trips(trips), *dimensions))
    normalized = with_display_names(
        aggregate_totals(from_records(exclude_boats(trips)), *dimensions)
    )
    return normalized.filter(F.col(DAY).isNotNull())


def fine(trips: DataFrame, *dimensions: str) -> DataFrame:
    """Build one demand row per raw trip, for high-cardinality dimensions.

    Aggregating by raw value would be a wasted shuffle here, so values are normalized by lookup.
    """
    columns = dict.fromkeys([*dimensions, DAY, PASSENGERS, N_ROWS])
    df = from_records(exclude_boats(trips)).select(*columns)
    return normalize_columns(df, compose_rules(columns)).filter(F.col(DAY).isNotNull())


def with_travel_month(trips: DataFrame) -> DataFrame:
    """Add a `month_start` dimension to raw trips."""
    return trips.withColumn(MONTH, month_start(parse_day(F.col(DAY))))


def sums() -> list[Column]:
    return [F.sum(PASSENGERS).alias(PASSENGERS), F.sum(N_ROWS).alias(N_ROWS)]


def aggregate_totals(demand: DataFrame, *dimensions: str | Column) -> DataFrame:
    """Aggregate to one demand row per combination of the dimensions.

    Partial aggregation runs before the shuffle, so a hot key costs one row per task.
    """
    return demand.groupBy(*dimensions).agg(*sums())


def group_by_grouping_sets(
    df: DataFrame, keys: Sequence[str], *subsets: Sequence[str]
) -> GroupedData:
    """Group by the keys plus each subset in one pass. Columns outside a grouping set are null."""
    grouping_sets = [[*keys, *subset] for subset in subsets]
    columns = dict.fromkeys(name for names in grouping_sets for name in names)
    return df.groupingSets(grouping_sets, *columns)


def compute_marginal_totals(demand: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute totals by day and totals by operator for each key. Operator rows have a null day.

    This is all the headline KPIs need, and far smaller than totals per day-operator pair.
    """
    return group_by_grouping_sets(demand, keys, [DAY], [OPERATOR]).agg(*sums())


def compute_marginal_totals_from_raw(
    trips: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Apply `compute_marginal_totals` to raw trips, normalizing afterwards as in `coarse`."""
    return with_display_names(compute_marginal_totals(from_raw_trips(trips), keys))


def filter_known_mode(demand: DataFrame) -> DataFrame:
    """Drop records with a null mode, which all per-mode breakdowns exclude."""
    return demand.filter(F.col(MODE).isNotNull())
