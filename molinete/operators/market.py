"""Operator rankings and market shares from demand rows. Ties break by name, in code point order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from molinete.columns import MONTH, N_ROWS, OPERATOR, PASSENGERS, SHARE
from molinete.functions.measures import percent_of
from molinete.operators.demand import aggregate_totals
from molinete.operators.ranking import (
    GROUP_TOTAL,
    RANKING,
    RUNNING_TOTAL,
    rank_all,
    top_k,
)

DEFAULT_TOP_K = 10


def order_by_passengers_desc() -> list[Column]:
    return [-F.col(PASSENGERS), F.col(OPERATOR)]


def build_leaderboard(
    demand: DataFrame, group_cols: Sequence[str] = (), k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top `k` operators by passengers in each group."""
    top_operators = top_k(
        aggregate_totals(demand, *group_cols, OPERATOR).drop(N_ROWS),
        order_by_passengers_desc(),
        k,
        group_cols,
    )
    return top_operators.select(*group_cols, RANKING, OPERATOR, PASSENGERS)


def top_operators(demand: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top `k` operators with overall market shares, smallest first to match the chart."""
    grand_total = demand.agg(F.sum(PASSENGERS)).scalar()
    share = percent_of(F.col(PASSENGERS), grand_total)
    return (
        build_leaderboard(demand, k=k).withColumn(SHARE, share).orderBy(F.desc(RANKING))
    )


def get_top_operators_per_group(
    demand: DataFrame, group_cols: Sequence[str], k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top `k` operators in each group with their shares of the group total."""
    group_totals = demand.groupBy(*group_cols).agg(F.sum(PASSENGERS).alias(GROUP_TOTAL))
    top_operators = build_leaderboard(demand, group_cols, k).join(
        group_totals, list(group_cols)
    )
    return top_operators.withColumn(SHARE, _percent_of_group_total(PASSENGERS)).drop(
        GROUP_TOTAL
    )


def compute_market_shares(
    demand: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each operator's passengers, rank, share and cumulative share within its group."""
    ranked = rank_all(
        aggregate_totals(demand, *group_cols, OPERATOR),
        order_by_passengers_desc(),
        group_cols,
        PASSENGERS,
    )
    return ranked.select(
        *group_cols,
        OPERATOR,
        PASSENGERS,
        RANKING,
        _percent_of_group_total(PASSENGERS).alias(SHARE),
        _percent_of_group_total(RUNNING_TOTAL).alias("running_cuota"),
    )


def compute_monthly_market_shares(demand: DataFrame) -> DataFrame:
    """Compute market shares per `month_start`, along with the previous calendar month's share."""
    window = Window.partitionBy(OPERATOR).orderBy(MONTH)
    is_consecutive = F.lag(MONTH).over(window) == F.add_months(MONTH, -1)
    previous_share = F.when(is_consecutive, F.lag(SHARE).over(window))
    return compute_market_shares(demand, [MONTH]).select(
        MONTH,
        OPERATOR,
        PASSENGERS,
        SHARE,
        RANKING,
        previous_share.alias("previous_cuota"),
    )


def _percent_of_group_total(column: str) -> Column:
    return percent_of(F.col(column), F.col(GROUP_TOTAL))
