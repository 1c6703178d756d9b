"""Daily passenger totals for series with about one record per day, such as lines.

Aggregating these records by day barely reduces the row count, so each shuffle would move every
record with its dimension strings. Instead, records are pivoted to one row per series and fortnight,
with one column per day. Name normalization and shuffles run on these packed rows, which are
unpivoted only when daily rows are needed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molinete.columns import DAY, PASSENGERS
from molinete.functions.days import parse_day
from molinete.operators.demand import from_records
from molinete.operators.serving import exclude_boats, with_display_names
from molinete.scratch import checkpoint

RECORDS_PER_TASK_SETTING = "spark.molinete.seriesRecordsPerTask"
DEFAULT_RECORDS_PER_TASK = 500_000

_START = "fortnight_start"
_DAY_COLUMNS = [f"day_{offset}" for offset in range(14)]


def pack(trips: DataFrame, dimensions: Sequence[str], num_partitions: int) -> DataFrame:
    """Pivot raw trips to one row per fortnight and dimension combination, using display names.

    Records without a valid date match no day column, which avoids a filter that would reparse dates.
    """
    bucketed = (
        from_records(exclude_boats(trips))
        .withColumn(DAY, parse_day(F.col(DAY)))
        .withColumn("offset", F.pmod(F.unix_date(DAY), F.lit(len(_DAY_COLUMNS))))
        .withColumn(_START, F.date_sub(DAY, "offset"))
    )
    pivot_exprs = [
        F.expr(f"sum({PASSENGERS}) FILTER (WHERE offset = {offset}) AS {name}")
        for offset, name in enumerate(_DAY_COLUMNS)
    ]
    normalized = with_display_names(
        bucketed.groupBy(*dimensions, _START).agg(*pivot_exprs)
    )
    repartitioned = normalized.repartition(num_partitions, *dimensions)
    return repartitioned.groupBy(*dimensions, _START).agg(
        *[F.sum(name).alias(name) for name in _DAY_COLUMNS]
    )


def unpack(
    packed: DataFrame, series_keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Unpivot packed rows to one `pasajeros` total per dimension combination and reported day.

    The output is partitioned by series and sorted, so downstream windows and aggregations by series
    need no further shuffle and their sorts receive presorted input.
    """
    dimensions = [
        name for name in packed.columns if name not in (_START, *_DAY_COLUMNS)
    ]
    return (
        packed.repartition(num_partitions, *series_keys)
        .sortWithinPartitions(*series_keys, _START)
        .select(
            *dimensions,
            _START,
            F.posexplode(F.array(*_DAY_COLUMNS)).alias("offset", PASSENGERS),
        )
        .filter(F.col(PASSENGERS).isNotNull())
        .select(*dimensions, F.date_add(_START, "offset").alias(DAY), PASSENGERS)
    )


def aggregate_daily(trips: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Aggregate raw trips to one `pasajeros` total per series and reported day."""
    num_partitions = _estimate_num_partitions(trips)
    return unpack(pack(trips, series_keys, num_partitions), series_keys, num_partitions)


def materialize_daily(
    trips: DataFrame, series_keys: Sequence[str], *extra_keys: str
) -> DataFrame:
    """Like `aggregate_daily`, but also group by `extra_keys` and checkpoint packed rows for reuse."""
    num_partitions = _estimate_num_partitions(trips)
    return unpack(
        checkpoint(pack(trips, [*series_keys, *extra_keys], num_partitions)),
        series_keys,
        num_partitions,
    )


def _estimate_num_partitions(trips: DataFrame) -> int:
    """Derive the partition count from the record count, which Parquet provides from metadata.

    Spark would size partitions by packed bytes, leaving each task millions of daily rows to sort.
    """
    spark = trips.sparkSession
    records_per_task = int(
        spark.conf.get(RECORDS_PER_TASK_SETTING, str(DEFAULT_RECORDS_PER_TASK))
    )
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(trips.count() / records_per_task),
    )
