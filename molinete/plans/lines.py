"""Plans for daily ridership analysis by operator and line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molinete.columns import (
    DAY,
    LINE_DAY_KEY,
    LINE_KEY,
    MODE,
    PROVINCE,
    QUANTITY,
    RECEIVED_AT,
)
from molinete.functions.days import parse_day
from molinete.functions.measures import finite_or_null
from molinete.lookups import Lookup
from molinete.models import day_effects, line_profiles, ridership, weather_regression
from molinete.operators import fortnights, lines
from molinete.plans.inputs import Inputs


def line_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's active period, passenger total, and most common mode and province."""
    return lines.directory(
        Inputs(spark, data_dir).fine_demand(*LINE_DAY_KEY, MODE, PROVINCE)
    )


def line_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily passengers per line, with moving averages over 7 reported and 7 calendar days."""
    return lines.compute_trends(Inputs(spark, data_dir).line_days())


def line_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in each line's daily ridership, such as strikes, outages and miscounts."""
    return lines.detect_anomalies(Inputs(spark, data_dir).line_days())


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of three or more consecutive days in each line's reports."""
    return lines.detect_outages(Inputs(spark, data_dir).line_days())


def demand_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily demand index that is robust to lines starting, stopping or not reporting."""
    return day_effects.compute_demand_index(Inputs(spark, data_dir).line_days())


def line_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group lines into four clusters by weekly ridership profile."""
    profiles = line_profiles.compute_weekly_profiles(
        Inputs(spark, data_dir).line_days()
    )
    return line_profiles.cluster_profiles(profiles)


def line_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of rain, temperature and weekends on each line's ridership."""
    inputs = Inputs(spark, data_dir)
    conditions = Lookup.of(inputs.conditions()).for_join()
    return weather_regression.fit_line_regressions(inputs.line_days(), conditions)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast on each line's last four weeks, returning predictions and actuals."""
    inputs = Inputs(spark, data_dir)
    history = fortnights.materialize_daily(inputs.trips_in_small_splits(), LINE_KEY)
    return ridership.backtest(history, inputs.conditions())


def demand_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast passengers for each active line for the four weeks after the last reported day."""
    inputs = Inputs(spark, data_dir)
    # A record received before its travel date has a mistyped date.
    has_plausible_date = parse_day(F.col(DAY)) <= F.to_date(RECEIVED_AT)
    history = fortnights.materialize_daily(
        inputs.trips_in_small_splits().filter(has_plausible_date), LINE_KEY
    )
    return ridership.forecast(history, inputs.conditions(), inputs.weather_forecasts())


def missing_passenger_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing passenger counts per line and day, plus a holdout set for validation."""
    inputs = Inputs(spark, data_dir)
    has_count = finite_or_null(F.col(QUANTITY)).isNotNull()
    trips = inputs.trips_in_small_splits().withColumn("counted", has_count)
    reports = fortnights.materialize_daily(trips, LINE_KEY, "counted")
    return ridership.impute_missing_counts(reports, inputs.conditions())
