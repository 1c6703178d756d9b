"""Predict daily passengers per line, for forecasting and for imputing missing counts.

    passengers = line's weekday level * day factor

The day factor measures network-wide demand. It is observed from the lines that reported, and
predicted from calendar and weather features where few or none did. Levels are medians and
factors are capped, because the totals contain outliers such as strikes and tenfold miscounts.

The input is read several times, so it should come from a stored table or a checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from molinete.columns import DAY, LINE_KEY, OPERATOR, PASSENGERS, RAIN, TEMP_MAX
from molinete.functions.days import is_weekend
from molinete.lookups import Lookup
from molinete.operators.kpis import HeatRule
from molinete.operators.weather import get_forecast_conditions
from molinete.scratch import checkpoint

# Argentina's public holidays that fall on the same date every year, as month-day.
FIXED_HOLIDAYS = (
    "01-01",
    "03-24",
    "04-02",
    "05-01",
    "05-25",
    "06-20",
    "07-09",
    "12-08",
    "12-25",
)

_MIN_REPORTING_SHARE = 0.4
_MIN_FACTOR = 0.05
_MAX_FACTOR = 2.0
# Weight of the predicted day factor, as an equivalent number of reporting lines.
_PREDICTION_WEIGHT = 1.0
_RIDGE_PENALTY = 0.1
_HUBER_DELTA = 0.05
_IRLS_ITERATIONS = 10


def forecast(
    line_days: DataFrame,
    conditions: DataFrame,
    weather_forecasts: DataFrame | None = None,
    horizon: int = 28,
    min_days: int = 56,
) -> DataFrame:
    """Forecast passengers on active lines for `horizon` days after the last well-reported day.

    Records after that day are ignored. A line is active if it reported within the last `horizon`
    days. Future days use only the weather forecasts issued by that day.
    """
    last_day = _last_well_reported_day(line_days)
    history = line_days.filter(F.col(DAY) <= last_day)
    if weather_forecasts is not None:
        forecast_conditions = get_forecast_conditions(weather_forecasts, last_day)
        conditions = conditions.filter(F.col(DAY) <= last_day).unionByName(
            forecast_conditions
        )
    forecast_days = F.sequence(F.date_add(last_day, 1), F.date_add(last_day, horizon))
    targets = (
        history.filter(F.col(DAY) > F.date_sub(last_day, horizon))
        .select(*LINE_KEY)
        .distinct()
        .withColumn(DAY, F.explode(forecast_days))
    )
    return predict(history, targets, conditions, min_days)


def _last_well_reported_day(line_days: DataFrame) -> Column:
    """Return the last day whose line count exceeds a minimum share of the record-weighted mean."""
    counts = line_days.groupBy(F.col(DAY).cast("string")).count().collect()
    mean_count = sum(n * n for _, n in counts) / max(sum(n for _, n in counts), 1)
    last_day = max(
        (day for day, n in counts if n > _MIN_REPORTING_SHARE * mean_count),
        default=None,
    )
    return F.lit(last_day).cast("date")


def backtest(
    line_days: DataFrame, conditions: DataFrame, horizon: int = 28, min_days: int = 56
) -> DataFrame:
    """Predict the last `horizon` days from earlier data, alongside the `actual` totals."""
    is_holdout = F.col(DAY) > F.date_sub(_get_last_day(line_days), horizon)
    targets = line_days.filter(is_holdout).withColumnRenamed(PASSENGERS, "actual")
    return predict(line_days.filter(~is_holdout), targets, conditions, min_days)


def _get_last_day(line_days: DataFrame) -> Column:
    return F.lit(line_days.agg(F.max(DAY).cast("string")).first()[0]).cast("date")


def impute_missing_counts(
    reports: DataFrame,
    conditions: DataFrame,
    holdout_interval: int = 20,
    min_days: int = 28,
) -> DataFrame:
    """Impute passengers for line-days where no record has a count (`kind` 'lost').

    `reports` has passengers by line, day and `counted`, which flags records that had a count. To
    measure accuracy, some known totals are held out from the model and predicted too. These have
    `kind` 'hidden' and include their `actual` total.
    """
    is_holdout = (F.dayofyear(DAY) + F.length(OPERATOR)) % holdout_interval == 0
    has_count = F.bool_or("counted")
    targets = (
        reports.groupBy(*LINE_KEY, DAY)
        .agg(
            F.when(~has_count, "lost").when(is_holdout, "hidden").alias("kind"),
            F.when(has_count, F.sum(PASSENGERS)).alias("actual"),
        )
        .filter(F.col("kind").isNotNull())
    )
    history = reports.filter(F.col("counted") & ~is_holdout)
    return predict(history, checkpoint(targets), conditions, min_days)


def predict(
    history: DataFrame,
    targets: DataFrame,
    conditions: DataFrame,
    min_days: int,
    holidays: Sequence[str] = FIXED_HOLIDAYS,
) -> DataFrame:
    """Add `predicted` to the target line-days, keeping lines with at least `min_days` of history."""
    factors = Lookup.of(
        _estimate_day_factors(history, targets, conditions, holidays)
    ).for_join()
    line_levels = (
        history.join(factors, DAY)
        .groupBy(*LINE_KEY, F.weekday(DAY).alias("weekday"))
        .agg(
            _median(F.col(PASSENGERS) / F.col("factor")).alias("level"),
            F.count("*").alias("n"),
        )
        .groupBy(*LINE_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("weekday", "level"))).alias(
                "levels"
            ),
            F.min("level").alias("lowest_level"),
            F.sum("n").alias("n_days"),
        )
        .filter(F.col("n_days") >= min_days)
    )
    # Fall back to the line's lowest level for weekdays with no history.
    level = F.coalesce(F.col("levels")[F.weekday(DAY)], "lowest_level")
    predicted = F.greatest(level * F.col("factor"), F.lit(0.0))
    return (
        targets.join(factors, DAY)
        .join(line_levels, list(LINE_KEY))
        .select(*targets.columns, predicted.alias("predicted"))
    )


def _median(value: Column) -> Column:
    """Compute the median of at most one row per day. Faster than Spark's for many small groups."""
    sorted_values = F.sort_array(F.collect_list(value))
    n_values = F.count(value).cast("int")
    lower, upper = (
        F.get(sorted_values, F.shiftright(n_values - offset, 1)) for offset in (1, 0)
    )
    return (lower + upper) / 2


def _estimate_day_factors(
    history: DataFrame,
    targets: DataFrame,
    conditions: DataFrame,
    holidays: Sequence[str],
) -> DataFrame:
    """Estimate `factor` for each day in `history` or `targets`, fitting on one row per day."""
    calendar = (
        _compute_observed_factors(history)
        .join(targets.select(DAY).distinct(), DAY, "full")
        .join(conditions, DAY, "left")
        .fillna({"n_lines": 0, "measured": 1.0})
        .select(DAY, "n_lines", "measured", _build_features(holidays).alias("features"))
        .toArrow()
        .sort_by(DAY)
    )
    n_lines = calendar["n_lines"].to_numpy()
    observed = calendar["measured"].to_numpy()
    features = np.column_stack(
        [column.to_numpy() for column in calendar["features"].flatten()]
    )
    weights = n_lines / (n_lines + _PREDICTION_WEIGHT)
    predicted = np.exp(features @ _fit_huber_ridge(features, np.log(observed), weights))
    factors = {
        DAY: calendar[DAY],
        "factor": weights * observed + (1 - weights) * predicted,
    }
    return history.sparkSession.createDataFrame(pa.table(factors))


def _compute_observed_factors(history: DataFrame) -> DataFrame:
    """Compute the daily ratio of the reporting lines' passengers to their weekday medians."""
    weekday_median = F.col("typical")
    capped = F.least(F.greatest(PASSENGERS, F.lit(0)), _MAX_FACTOR * weekday_median)
    weekday_window = Window.partitionBy(*LINE_KEY, F.weekday(DAY))
    return (
        history.withColumn("typical", F.median(PASSENGERS).over(weekday_window))
        .filter(weekday_median > 0)
        .groupBy(DAY)
        .agg(
            F.count("*").alias("n_lines"),
            F.greatest(F.sum(capped) / F.sum(weekday_median), F.lit(_MIN_FACTOR)).alias(
                "measured"
            ),
        )
    )


def _build_features(holidays: Sequence[str]) -> Column:
    """Build binary calendar and weather features. Missing weather is neither wet nor dry."""
    day = F.col(DAY)
    is_holiday = F.substring(day.cast("string"), -5, 5).isin(*holidays)
    flags = [
        F.lit(True),
        F.col(RAIN) > 0,
        F.col(RAIN) == 0,
        F.col(TEMP_MAX) >= HeatRule.degrees,
        is_holiday,
        is_holiday & is_weekend(day),
        *[F.month(day) == month for month in range(1, 13)],
    ]
    return F.struct(*[F.when(flag, 1.0).otherwise(0.0) for flag in flags])


def _fit_huber_ridge(
    features: np.ndarray, target: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a Huber-weighted ridge regression, so outliers like strikes do not bias seasonality."""
    penalty = _RIDGE_PENALTY * np.eye(features.shape[1])
    weights = sample_weights
    for _ in range(_IRLS_ITERATIONS):
        weighted = features.T * weights
        coefficients = np.linalg.solve(weighted @ features + penalty, weighted @ target)
        abs_residuals = np.abs(target - features @ coefficients)
        weights = (
            sample_weights * _HUBER_DELTA / np.maximum(abs_residuals, _HUBER_DELTA)
        )
    return coefficients
