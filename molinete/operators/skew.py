"""Skew-aware repartitioning for data whose keys are nearly all unique.

Map-side aggregation does not reduce the shuffle size for such data, and forces each task to buffer
its entire input. It is still worthwhile for hot keys, whose records would otherwise all be shuffled
to a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molinete.operators.fortnights import (
    DEFAULT_RECORDS_PER_TASK,
    RECORDS_PER_TASK_SETTING,
)

# A key is hot if its record count exceeds this fraction of the average records per task.
_HOT_KEY_SHARE = 0.1
_MAX_HOT_KEYS = 1000


def repartition_and_split_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into non-skewed records, repartitioned by key, and unshuffled hot-key records.

    A single scan counts the records to scale the partition count, and detects hot keys with a
    fixed-size sketch. Regardless of estimation error, all records for a key end up in the same
    DataFrame.
    """
    spark = df.sparkSession
    key_hash = F.xxhash64(*keys)
    top_keys = F.call_function("approx_top_k", key_hash, F.lit(_MAX_HOT_KEYS))
    n_records, key_counts = df.agg(F.count("*"), top_keys).first()
    records_per_task = int(
        spark.conf.get(RECORDS_PER_TASK_SETTING, str(DEFAULT_RECORDS_PER_TASK))
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_records / records_per_task)
    )
    is_hot = key_hash.isin(
        [
            value
            for value, count in key_counts
            if count > _HOT_KEY_SHARE * n_records / n_partitions
        ]
    )
    return df.filter(~is_hot).repartition(n_partitions, *keys), df.filter(is_hot)
