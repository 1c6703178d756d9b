"""Per-line least-squares regression of daily passengers on rain, temperature and weekends.

A single aggregation computes each line's covariances, and the three normal equations are solved
from them in closed form. Daily rows are never collected, and all computation stays in the JVM.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molinete.columns import DAY, LINE_KEY, PASSENGERS, RAIN, TEMP_MAX
from molinete.functions.days import is_weekend

PREDICTORS = ("rain", "temp", "weekend")

_VARIABLES = (*PREDICTORS, "total")
# Predictors count as collinear if the determinant of their correlations is below this. Rounding
# noise stays under 1e-14, and a tenth of a degree on one day of a year already gives 1e-7.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_line_regressions(
    line_days: DataFrame, conditions: DataFrame, min_days: int = 60
) -> DataFrame:
    """Fit a regression for each line with at least `min_days` days of weather data.

    Returns `intercept`, `b_rain`, `b_temp`, `b_weekend` and `r2`. A constant predictor is excluded
    and gets a null coefficient. If the others are collinear, all five values are null.
    """
    observations = line_days.join(
        conditions.dropna(subset=[RAIN, TEMP_MAX]), DAY
    ).select(
        *LINE_KEY,
        (F.col(RAIN) > 0).cast("double").alias("rain"),
        F.col(TEMP_MAX).alias("temp"),
        is_weekend(F.col(DAY)).cast("double").alias("weekend"),
        F.col(PASSENGERS).cast("double").alias("total"),
    )
    fitted = _with_slopes(
        _compute_moments(observations).filter(F.col("n_days") >= min_days)
    )
    slopes = {name: F.col(f"slope_{name}") for name in PREDICTORS}
    mean_effect = sum(slope * F.col(f"mean_{name}") for name, slope in slopes.items())
    explained_variance = sum(
        slope * _covariance(name, "total") for name, slope in slopes.items()
    )
    return fitted.select(
        *LINE_KEY,
        "n_days",
        (F.col("mean_total") - mean_effect).alias("intercept"),
        *[
            F.when(_varies(name), slope).alias(f"b_{name}")
            for name, slope in slopes.items()
        ],
        F.when(
            _varies("total"), explained_variance / _covariance("total", "total")
        ).alias("r2"),
    )


def _compute_moments(observations: DataFrame) -> DataFrame:
    """Compute means and covariances per line.

    A constant variable gets variance 1 and covariances 0. Its equation reduces to "slope = 0"
    without affecting the others, so one formula handles every subset of the predictors.
    """
    varies = {name: F.min(name) < F.max(name) for name in _VARIABLES}
    covariances = [
        F.when(varies[x] & varies[y], F.covar_pop(x, y))
        .otherwise(float(x == y))
        .alias(f"cov_{x}_{y}")
        for x, y in combinations_with_replacement(_VARIABLES, 2)
    ]
    return observations.groupBy(*LINE_KEY).agg(
        F.count("*").alias("n_days"),
        *[F.avg(name).alias(f"mean_{name}") for name in _VARIABLES],
        *[
            has_variance.alias(f"varies_{name}")
            for name, has_variance in varies.items()
        ],
        *covariances,
    )


def _with_slopes(moments: DataFrame) -> DataFrame:
    """Add a slope column per predictor by solving the normal equations with Cramer's rule."""
    variances = [_covariance(name, name) for name in PREDICTORS]
    determinant = F.col("determinant")
    is_full_rank = (
        determinant
        > _COLLINEARITY_TOLERANCE * variances[0] * variances[1] * variances[2]
    )
    slopes = {}
    for name in PREDICTORS:
        numerator_columns = tuple(
            "total" if column == name else column for column in PREDICTORS
        )
        slopes[f"slope_{name}"] = F.when(
            is_full_rank, _determinant(numerator_columns) / determinant
        )
    return moments.withColumn("determinant", _determinant(PREDICTORS)).withColumns(
        slopes
    )


def _determinant(columns: tuple[str, ...]) -> Column:
    """Return the determinant of the 3x3 covariance matrix of predictors (rows) and `columns`."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance(row, column) for column in columns] for row in PREDICTORS
    )
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def _covariance(x: str, y: str) -> Column:
    return F.col("_".join(["cov", *sorted((x, y), key=_VARIABLES.index)]))


def _varies(name: str) -> Column:
    return F.col(f"varies_{name}")
