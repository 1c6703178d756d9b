"""Line-level summaries, trends, anomalies and outages.

Most functions take `line_days`: one `pasajeros` total per line and day, as returned by
`fortnights.aggregate_daily` and `revisions.resolve_current_counts`. This bounds each window
partition by the number of calendar days, regardless of how many records a line has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from molinete.columns import DAY, LINE_KEY, MODE, PASSENGERS, PROVINCE, QUANTITY
from molinete.frames import repartition_if_few_splits
from molinete.operators import activity, series
from molinete.operators.charts import TREND
from molinete.operators.ranking import most_frequent


def directory(demand: DataFrame) -> DataFrame:
    """Return each line's active period, total passengers, and most frequent mode and province."""
    monthly = activity.aggregate_by_month(demand, *LINE_KEY, MODE, PROVINCE)
    return (
        activity.aggregate_grouping_sets(monthly, LINE_KEY, [MODE], [PROVINCE])
        .groupBy(*LINE_KEY)
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            activity.n_days(),
            activity.sum_monthly_rows(F.col(PASSENGERS)).alias(PASSENGERS),
            *[most_frequent(name).alias(name) for name in (MODE, PROVINCE)],
        )
    )


def compute_trends(line_days: DataFrame) -> DataFrame:
    """Return daily passengers per line with rolling means over 7 reported and 7 calendar days."""
    return line_days.select(
        *LINE_KEY,
        DAY,
        F.col(PASSENGERS).alias(QUANTITY),
        series.rolling_mean_by_rows(PASSENGERS, LINE_KEY).alias(TREND),
        series.rolling_mean_by_days(PASSENGERS, LINE_KEY).alias("calendar_mean"),
    )


def detect_anomalies(
    line_days: DataFrame, mad_threshold: float = 5.0, min_days: int = 8
) -> DataFrame:
    """Find days more than `mad_threshold` MADs from the line's median for that weekday.

    Uses the median and median absolute deviation (MAD) because the outliers being detected, such
    as strikes and miscounts, would distort a mean.
    """
    window = Window.partitionBy(*LINE_KEY, "weekday")
    passengers = F.col(PASSENGERS)
    median = F.col("typical")
    mad = F.col("spread")
    abs_deviation = F.abs(passengers - median)
    return (
        line_days.withColumn("weekday", F.weekday(DAY))
        .withColumns(
            {
                "n_days": F.count("*").over(window),
                "typical": F.median(passengers).over(window),
            }
        )
        .filter(F.col("n_days") >= min_days)
        .withColumn("spread", F.median(abs_deviation).over(window))
        .filter((mad > 0) & (abs_deviation > mad_threshold * mad))
        .withColumn("direction", F.when(passengers > median, "high").otherwise("low"))
        .drop("weekday", "n_days")
    )


def detect_outages(line_days: DataFrame, min_days: int = 3) -> DataFrame:
    """Find gaps of at least `min_days` days between a line's reported days."""
    return series.find_gaps(line_days, LINE_KEY, min_days)
