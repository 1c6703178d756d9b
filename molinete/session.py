"""SparkSession helpers and tuning defaults for these jobs. The settings do not affect results."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed partitions even when that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep sketches per province and month from falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Late-arriving records create small files in many months; avoid costing them like full files.
    "spark.sql.files.openCostInBytes": "256k",
    # A row can hold a whole file or a year of weather, and a batch of rows must fit in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Every batch and refresh runs the same plans, so cache and share their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName("molinete")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH in local mode. Clusters use `--py-files`."""
    sc = spark.sparkContext
    source_root = str(Path(__file__).parents[1])
    python_paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and source_root not in python_paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*python_paths, source_root])


def with_max_partition_bytes(spark: SparkSession, max_bytes: int) -> SparkSession:
    """Return a session with the same settings but file scan partitions capped at `max_bytes`.

    A scan reads this setting from its originating session at execution time, so `overridden`
    would restore the previous value too early.
    """
    if _parse_byte_size(spark.conf.get(_MAX_PARTITION_BYTES_SETTING)) <= max_bytes:
        return spark
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    session.conf.set(_MAX_PARTITION_BYTES_SETTING, max_bytes)
    return session


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
