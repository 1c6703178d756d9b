"""Partitioned Parquet writes that avoid a sort or shuffle."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from molinete.session import overridden

_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "100"}
# Each open file buffers one compressed row group in memory.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": 8 * 2**20}

_lock = threading.Lock()
_active_write_counts: Counter[SparkSession] = Counter()
_overrides: dict[SparkSession, ExitStack] = {}


def write_folders(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Write `df` to a new path as Parquet, partitioned by `partition_cols`.

    By default each task first sorts its rows by partition, which takes many times their on-disk
    size in memory and spills. Here it keeps one file open per partition instead. A task falls back
    to sorting its remaining rows only once it reaches 100 partitions.
    """
    with _enable_concurrent_writers(df.sparkSession):
        df.write.options(**_PARQUET_OPTIONS).partitionBy(*partition_cols).parquet(path)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent file writers until the session's last active write finishes.

    A write fails if the setting is reverted while it is running.
    """
    with _lock:
        if not _active_write_counts[spark]:
            _overrides[spark] = ExitStack()
            _overrides[spark].enter_context(overridden(spark, _CONCURRENT_WRITERS_CONF))
        _active_write_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_write_counts[spark] -= 1
            if not _active_write_counts[spark]:
                del _active_write_counts[spark]
                _overrides.pop(spark).close()
