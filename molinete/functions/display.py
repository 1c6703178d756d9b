"""Number formatting for the dashboard, using half-even rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_plain_number(number: Column, decimals: int) -> Column:
    """Format with a decimal point and no thousands separator, e.g. '1234.5'."""
    return F.translate(F.format_number(number, decimals), ",", "")


def grouped_number(number: Column) -> Column:
    """Format as an integer with dots as thousands separators, e.g. '1.234.567'."""
    return F.translate(F.format_number(number, 0), ",", ".")


def signed_number(number: Column, decimals: int) -> Column:
    """Format with the sign of the unrounded value, e.g. '+1.5' or '-0.0'."""
    sign = F.when(number < 0, "-").otherwise("+")
    return F.concat(sign, format_plain_number(F.abs(number), decimals))
