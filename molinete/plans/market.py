"""Plans for operator market share and demand by geography."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from molinete.columns import DAY, LINE_KEY, MODE, MONTH, OPERATOR, PLACE_KEY, PROVINCE
from molinete.operators import companies, geography, market
from molinete.operators.demand import coarse, with_travel_month
from molinete.plans.inputs import Inputs


def operator_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operator's passenger total, rank, market share and cumulative share."""
    return market.compute_market_shares(Inputs(spark, data_dir).coarse_demand(OPERATOR))


def monthly_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operator's monthly passengers, market share, rank and previous month's share."""
    trips = with_travel_month(Inputs(spark, data_dir).trips())
    return market.compute_monthly_market_shares(coarse(trips, MONTH, OPERATOR))


def top_operators_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten operators per province, with their market share in that province."""
    demand = Inputs(spark, data_dir).coarse_demand(PROVINCE, OPERATOR)
    return market.get_top_operators_per_group(demand, [PROVINCE])


def municipality_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each municipality's demand, transit network and share of its province."""
    return geography.summarize_municipalities(
        Inputs(spark, data_dir).fine_demand(DAY, *PLACE_KEY, *LINE_KEY)
    )


def demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate passengers by month, province and mode, with all subtotals and the grand total."""
    return geography.compute_subtotals(
        Inputs(spark, data_dir).coarse_demand(DAY, PROVINCE, MODE)
    )


def operator_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster operator names that differ only by typos or missing accents under a canonical name."""
    return companies.cluster_operator_names(
        Inputs(spark, data_dir).coarse_demand(OPERATOR)
    )


def operator_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group operators linked by shared or transferred lines, with passenger totals per group."""
    demand = Inputs(spark, data_dir).fine_demand(DAY, *PLACE_KEY, *LINE_KEY)
    return companies.find_business_groups(demand)
