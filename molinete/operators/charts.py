"""Build the dashboard's per-mode chart data from demand rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molinete.columns import DAY, MODE, N_ROWS, PASSENGERS, QUANTITY, RAIN, RAIN_LABEL
from molinete.functions.days import WEEKDAY_COLUMNS, weekday_caption, weekday_label
from molinete.functions.measures import rain_label
from molinete.operators.demand import aggregate_totals, filter_known_mode
from molinete.operators.series import DAYS_PER_WEEK, rolling_mean_by_rows

TREND = "tendencia"


def demand_trend(
    demand: DataFrame, keys: Sequence[str] = (), window_size: int = DAYS_PER_WEEK
) -> DataFrame:
    """Compute daily passengers per key and mode, with a rolling mean to smooth out weekends."""
    series_keys = (*keys, MODE)
    return aggregate_totals(filter_known_mode(demand), *series_keys, DAY).select(
        DAY,
        *series_keys,
        F.col(PASSENGERS).alias(QUANTITY),
        rolling_mean_by_rows(PASSENGERS, series_keys, window_size).alias(TREND),
    )


def with_rain_label(demand: DataFrame, conditions: DataFrame) -> DataFrame:
    """Keep rows with a known mode and add `clima`: 'Lluvia' on rainy days, otherwise 'Seco'."""
    joined = (
        filter_known_mode(demand)
        .drop(RAIN)
        .join(conditions.select(DAY, RAIN), DAY, "left")
    )
    return joined.withColumn(RAIN_LABEL, rain_label(F.col(RAIN)))


def compute_rain_by_mode(
    demand: DataFrame, conditions: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute mean passengers per record (not per day) for each mode on wet and dry days."""
    totals = aggregate_totals(
        with_rain_label(demand, conditions), *keys, MODE, RAIN_LABEL
    )
    mean = F.col(PASSENGERS) / F.col(N_ROWS)
    return totals.select(*keys, MODE, RAIN_LABEL, N_ROWS, mean.alias(QUANTITY))


def compute_weekday_profile(demand: DataFrame) -> DataFrame:
    """Compute mean daily passengers per mode and weekday, omitting weekdays with no records."""
    return (
        aggregate_totals(filter_known_mode(demand), MODE, DAY)
        .groupBy(MODE, weekday_label(F.col(DAY)).alias("dia_semana_es"))
        .agg(F.count("*").alias("n_days"), F.avg(PASSENGERS).alias(QUANTITY))
        .withColumn("caption", weekday_caption(F.col("dia_semana_es")))
    )


def pivot_weekday_means(daily_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot one row per key and day into `n_days` and a mean passenger column per weekday.

    Weekdays with no rows default to 0.
    """
    weekday = F.weekday(DAY)
    means = [
        F.coalesce(
            F.avg(F.when(weekday == index, F.col(PASSENGERS))), F.lit(0.0)
        ).alias(name)
        for index, name in enumerate(WEEKDAY_COLUMNS)
    ]
    return daily_totals.groupBy(*keys).agg(F.count("*").alias("n_days"), *means)


def build_weekday_heatmap(demand: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build the mode-by-weekday heatmap. All seven weekday columns are always present."""
    daily_totals = aggregate_totals(filter_known_mode(demand), *keys, MODE, DAY)
    return (
        pivot_weekday_means(daily_totals, [*keys, MODE])
        .drop("n_days")
        .orderBy(*keys, MODE)
    )
