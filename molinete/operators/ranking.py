"""Ranking, group total and top-k operations that scale to large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from molinete.columns import N_ROWS
from molinete.scratch import checkpoint

RANKING = "ranking"
RUNNING_TOTAL = "running_amount"
GROUP_TOTAL = "group_total"


def top_k(
    df: DataFrame, order_by: Sequence[Column], k: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the first `k` rows per group, sorted ascending by `order_by` and numbered in `ranking`.

    When `k` is within `spark.sql.optimizer.windowGroupLimitThreshold`, each task keeps only its top
    `k` rows per group before the shuffle. Above that threshold, all rows are ranked.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k > threshold:
        ranked = rank_all(df, order_by, group_cols).drop(RUNNING_TOTAL, GROUP_TOTAL)
        return ranked.filter(F.col(RANKING) <= k).withColumn(
            RANKING, F.col(RANKING).cast("int")
        )
    if group_cols:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        return df.withColumn(RANKING, row_number).filter(F.col(RANKING) <= k)
    sortable_row = F.struct(*order_by, F.struct("*").alias("row"))
    top_rows = (
        df.orderBy(*order_by)
        .limit(k)
        .agg(F.sort_array(F.collect_list(sortable_row)).alias("best"))
    )
    numbered = top_rows.select(F.posexplode("best.row").alias("position", "row"))
    return numbered.select("row.*", (F.col("position") + 1).alias(RANKING))


def rank_all(
    df: DataFrame,
    order_by: Sequence[Column],
    group_cols: Sequence[str] = (),
    amount: str | None = None,
) -> DataFrame:
    """Add `ranking`, plus the `running_amount` and `group_total` of `amount` (default: 1 per row).

    A plain window would process each group in a single task. Instead, rows are range partitioned,
    ranked within each partition, and adjusted using a table of per-partition offsets. Range
    boundaries are sampled, so a checkpoint keeps them stable. Group keys must not be null.
    """
    weight = F.col(amount) if amount else F.lit(1)
    partition_keys = [*group_cols, "_slice"]
    partitioned = checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_totals = partitioned.groupBy(*partition_keys).agg(
        F.count("*").alias("n"), F.sum(weight).alias("weight")
    )
    group_window = Window.partitionBy(*group_cols)
    offset_window = group_window.orderBy("_slice")
    offsets = partition_totals.select(
        *partition_keys,
        (F.sum("n").over(offset_window) - F.col("n")).alias(RANKING),
        (F.sum("weight").over(offset_window) - F.col("weight")).alias(RUNNING_TOTAL),
        F.sum("weight").over(group_window).alias(GROUP_TOTAL),
    )
    partition_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    adjusted_cols = {
        RANKING: F.col(RANKING) + F.row_number().over(partition_window),
        RUNNING_TOTAL: F.col(RUNNING_TOTAL) + F.sum(weight).over(running_window),
    }
    return (
        partitioned.join(offsets, partition_keys)
        .withColumns(adjusted_cols)
        .drop("_slice")
    )


def with_group_total(
    df: DataFrame, amount: str, group_cols: Sequence[str]
) -> DataFrame:
    """Add the sum of `amount` over each row's group. Group keys must not be null.

    Unlike a window, an aggregation and join keep a large group distributed across tasks.
    """
    df = checkpoint(df)
    return df.join(
        df.groupBy(*group_cols).agg(F.sum(amount).alias(GROUP_TOTAL)), list(group_cols)
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to `order_by`, treating nulls as oldest.

    Partial aggregation lets each task reduce a hot key to one row before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("winner")
    )
    return latest.select(*keys, "winner.*").select(*df.columns)


def max_by_weight(value: Column, weight: Column) -> Column:
    """Aggregate to the non-null `value` with the highest `weight`. Ties break in code point order."""
    candidate = F.struct((-weight).alias("lightness"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), candidate))["value"]


def most_frequent(column: str) -> Column:
    """Aggregate to the non-null value with the most records. Expects one demand row per value."""
    return max_by_weight(F.col(column), F.col(N_ROWS))
