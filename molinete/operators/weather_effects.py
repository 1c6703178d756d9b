"""Analyses of weather effects on ridership that supplement the headline KPIs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from molinete.columns import (
    DAY,
    MODE,
    OPERATOR,
    PASSENGERS,
    PLACE_KEY,
    PRECIPITATION,
    PROVINCE,
    RAIN,
    SITE,
    TEMP_MAX,
    WEEKEND,
)
from molinete.functions.days import is_weekend, month_start
from molinete.functions.measures import percent_change
from molinete.operators import kpis
from molinete.operators.demand import aggregate_totals, filter_known_mode
from molinete.operators.kpis import HeatRule
from molinete.operators.series import DAYS_PER_WEEK

SERIES_KEY = (PROVINCE, MODE)
MIN_DAYS_FOR_CORRELATION = 3


def compute_operator_resilience(
    operator_days: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Compute each operator's rain, heat and weekend effects, and passengers lost to rain."""
    effects = kpis.compute_effects(
        operator_days.join(conditions, DAY, "left"), [OPERATOR]
    )
    lost_passengers = (F.col("d_seco") - F.col("d_lluvia")) * F.col("wet_days")
    return effects.withColumn("lost_passengers", lost_passengers)


def compute_correlations(demand: DataFrame, conditions: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of daily passengers with rainfall and max temperature.

    Results are grouped by province, mode and weekend flag.
    """
    return (
        kpis.compute_daily_totals(filter_known_mode(demand), conditions, SERIES_KEY)
        .dropna(subset=[RAIN, TEMP_MAX])
        .groupBy(*SERIES_KEY, is_weekend(F.col(DAY)).alias(WEEKEND))
        .agg(
            F.count("*").alias("n_days"),
            _safe_correlation(RAIN).alias("rain_corr"),
            _safe_correlation(TEMP_MAX).alias("temp_corr"),
        )
    )


def _safe_correlation(weather_col: str) -> Column:
    """Correlate passengers with `weather_col`, returning null for a short or constant series.

    On a constant series, `corr` would divide by zero or by floating-point noise.
    """
    both_vary = (F.min(PASSENGERS) < F.max(PASSENGERS)) & (
        F.min(weather_col) < F.max(weather_col)
    )
    stddev_product = F.stddev_pop(PASSENGERS) * F.stddev_pop(weather_col)
    is_defined = both_vary & (F.count("*") >= MIN_DAYS_FOR_CORRELATION)
    return F.when(is_defined, F.covar_pop(PASSENGERS, weather_col) / stddev_product)


def matched_rain_impact(demand: DataFrame, conditions: DataFrame) -> DataFrame:
    """Compare rainy days with dry days of the same weekday and month, per province and mode."""
    baseline_window = Window.partitionBy(
        *SERIES_KEY, month_start(F.col(DAY)), F.weekday(DAY)
    )
    dry_mean = F.avg(F.when(F.col(RAIN) == 0, F.col(PASSENGERS))).over(baseline_window)
    return (
        kpis.compute_daily_totals(filter_known_mode(demand), conditions, SERIES_KEY)
        .withColumn("dry_mean", dry_mean)
        .filter((F.col(RAIN) > 0) & F.col("dry_mean").isNotNull())
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("n_days"),
            F.sum(PASSENGERS).alias("observed"),
            F.sum("dry_mean").alias("expected"),
        )
        .withColumn("impact", percent_change(F.col("observed"), F.col("expected")))
    )


def heat_spells(
    conditions: DataFrame, temp_threshold: float = HeatRule.degrees
) -> DataFrame:
    """Find runs of consecutive days reaching `temp_threshold`, with their `peak` temperatures."""
    spell_window = F.session_window(F.col(DAY).cast("timestamp_ntz"), "25 hours").alias(
        "run"
    )
    return (
        conditions.filter(F.col(TEMP_MAX) >= temp_threshold)
        .groupBy(spell_window)
        .agg(
            F.min(DAY).alias("first_day"),
            F.max(DAY).alias("last_day"),
            F.max(TEMP_MAX).alias("peak"),
        )
        .drop("run")
    )


def compare_heat_spell_ridership(demand: DataFrame, spells: DataFrame) -> DataFrame:
    """Compare passengers per mode during each heat spell with the same period a week earlier."""
    comparison_days = (
        spells.withColumn("days_back", F.explode(F.lit([0, DAYS_PER_WEEK])))
        .withColumn("spell_day", F.explode(F.sequence("first_day", "last_day")))
        .withColumn(DAY, F.date_sub("spell_day", "days_back"))
    )
    in_spell = F.col("days_back") == 0
    passengers = F.col(PASSENGERS)
    return (
        aggregate_totals(filter_known_mode(demand), MODE, DAY)
        .join(comparison_days, DAY)
        .groupBy("first_day", MODE, "last_day", "peak")
        .agg(
            F.sum(F.when(in_spell, passengers)).alias(PASSENGERS),
            F.sum(F.when(~in_spell, passengers).otherwise(0)).alias("week_before"),
        )
        .filter(F.col(PASSENGERS).isNotNull())
    )


def local_rain_impact(
    place_days: DataFrame, place_sites: DataFrame, site_days: DataFrame
) -> DataFrame:
    """Compute rain impact per municipality, using only days with weather data for its site."""
    rain = site_days.select(SITE, DAY, F.col(PRECIPITATION).alias(RAIN))
    return (
        place_days.join(place_sites.join(rain, SITE), [*PLACE_KEY, DAY])
        .groupBy(*PLACE_KEY, SITE)
        .agg(*kpis.rain_aggregates())
    )
