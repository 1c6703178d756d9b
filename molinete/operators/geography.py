"""Geographic demand aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molinete.columns import (
    DAY,
    LINE,
    LINE_KEY,
    MODE,
    MONTH,
    N_ROWS,
    OPERATOR,
    PASSENGERS,
    PLACE_KEY,
    PROVINCE,
    SHARE,
)
from molinete.functions.days import month_start
from molinete.functions.measures import percent_of
from molinete.operators import activity
from molinete.operators.demand import aggregate_totals
from molinete.operators.ranking import GROUP_TOTAL, with_group_total


def summarize_municipalities(demand: DataFrame) -> DataFrame:
    """Return each municipality's demand, operator and line counts, and share of its province."""
    monthly = activity.aggregate_by_month(demand, *PLACE_KEY, *LINE_KEY)
    municipalities = (
        activity.aggregate_grouping_sets(monthly, PLACE_KEY, [OPERATOR], LINE_KEY)
        .groupBy(*PLACE_KEY)
        .agg(
            activity.sum_monthly_rows(F.col(PASSENGERS)).alias(PASSENGERS),
            activity.n_days(),
            F.count_if(F.col(OPERATOR).isNotNull() & F.col(LINE).isNull()).alias(
                "n_operators"
            ),
            F.count(LINE).alias("n_lines"),
        )
    )
    return with_group_total(municipalities, PASSENGERS, [PROVINCE]).select(
        *PLACE_KEY,
        PASSENGERS,
        "n_days",
        (F.col(PASSENGERS) / F.col("n_days")).alias("daily_mean"),
        "n_operators",
        "n_lines",
        percent_of(F.col(PASSENGERS), F.col(GROUP_TOTAL)).alias(SHARE),
    )


def compute_subtotals(demand: DataFrame) -> DataFrame:
    """Compute a cube of totals over month, province and mode. Rolled-up dimensions are null.

    A missing mode is also null, so `all_modes` distinguishes the two cases.
    """
    return (
        aggregate_totals(demand, DAY, PROVINCE, MODE)
        .withColumn(MONTH, month_start(F.col(DAY)))
        .cube(MONTH, PROVINCE, MODE)
        .agg(
            (F.grouping(MODE) == 1).alias("all_modes"),
            F.sum(PASSENGERS).alias(PASSENGERS),
            F.sum(N_ROWS).alias(N_ROWS),
            F.count_distinct(DAY).alias("n_days"),
        )
        .filter(F.col("n_days") > 0)
    )
