"""Column expressions for passenger counts, weather readings and derived percentages."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

WET = "Lluvia"
DRY = "Seco"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null so they do not corrupt sums and maxima."""
    return F.when(F.abs(number) < math.inf, number)


def whole_passengers(quantity: Column) -> Column:
    """Truncate a count toward zero, returning 0 if it is null or not finite."""
    return F.coalesce(
        finite_or_null(quantity.cast("double")).try_cast("bigint"), F.lit(0)
    )


def array_mean(numbers: Column) -> Column:
    """Return the mean of an array, or null if it is empty."""
    total = F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)
    return F.try_divide(total, F.size(numbers))


def percent_of(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or 0 if the total is not positive."""
    return F.when(total > 0, 100.0 * part / total).otherwise(0.0)


def percent_change(value: Column, base: Column) -> Column:
    """Return the percent change from `base` to `value`, or 0 if either is null or `base` <= 0."""
    return F.coalesce(percent_of(value - base, base), F.lit(0.0))


def rain_label(rain: Column) -> Column:
    """Return 'Lluvia' for any rainfall, otherwise 'Seco', including when weather is missing."""
    return F.when(rain > 0, WET).otherwise(DRY)
