"""Exact counts of distinct days, without shuffling a row per day.

A group's active days in each month are stored as a bitmask. Unlike distinct counts, bitmasks can
be merged when groups are rolled up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molinete.columns import DAY, MONTH
from molinete.functions.days import month_start
from molinete.operators.demand import group_by_grouping_sets, sums

_DAY_BITMASK = "day_bits"


def aggregate_by_month(demand: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate demand by dimensions and month, with an active-day bitmask and date range."""
    day = F.col(DAY)
    day_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.dayofmonth(day))
    with_bitmask = demand.withColumns(
        {
            MONTH: month_start(day),
            _DAY_BITMASK: day_bit,
            "first_day": day,
            "last_day": day,
        }
    )
    return with_bitmask.groupBy(*dimensions, MONTH).agg(*_activity_aggregates())


def aggregate_grouping_sets(
    monthly: DataFrame, keys: Sequence[str], *subsets: Sequence[str]
) -> DataFrame:
    """Roll up `aggregate_by_month` rows by key and month, and by key and each subset."""
    return group_by_grouping_sets(monthly, keys, [MONTH], *subsets).agg(
        *_activity_aggregates()
    )


def sum_monthly_rows(amount: Column) -> Column:
    """Sum `amount` over the monthly rows, excluding the other grouping sets."""
    return F.sum(F.when(F.col(MONTH).isNotNull(), amount))


def n_days() -> Column:
    """Count the distinct days in a group that has one row per month."""
    return sum_monthly_rows(F.bit_count(_DAY_BITMASK)).alias("n_days")


def _activity_aggregates() -> list[Column]:
    return [
        *sums(),
        F.bit_or(_DAY_BITMASK).alias(_DAY_BITMASK),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    ]
