"""Window functions for daily time series. At most one row per day keeps partitions small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from molinete.columns import DAY

DAYS_PER_WEEK = 7


def window_by_day(partition_cols: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(F.unix_date(DAY))


def rolling_mean_by_rows(
    value_col: str, partition_cols: Sequence[str], window_size: int = DAYS_PER_WEEK
) -> Column:
    """Return the trailing mean over `window_size` rows, without zero-filling missing days."""
    return F.avg(value_col).over(
        window_by_day(partition_cols).rowsBetween(1 - window_size, 0)
    )


def rolling_mean_by_days(
    value_col: str, partition_cols: Sequence[str], window_size: int = DAYS_PER_WEEK
) -> Column:
    """Return the trailing mean over `window_size` calendar days, including the row's date."""
    return F.avg(value_col).over(
        window_by_day(partition_cols).rangeBetween(1 - window_size, 0)
    )


def find_gaps(
    df: DataFrame, partition_cols: Sequence[str], min_days: int = 1
) -> DataFrame:
    """Find gaps of at least `min_days` missing days between consecutive rows of each series."""
    previous_day = F.lag(DAY).over(window_by_day(partition_cols))
    return df.select(
        *partition_cols,
        F.date_add(previous_day, 1).alias("first_day"),
        F.date_sub(DAY, 1).alias("last_day"),
        (F.datediff(DAY, previous_day) - 1).alias("n_days"),
    ).filter(F.col("n_days") >= min_days)
