"""Helpers that materialize intermediate results on shared storage to survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from molinete.errors import MissingSharedFolderError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting unset. It gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.rstrip("/") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise MissingSharedFolderError(
                f"set {SHARED_FOLDER_SETTING} to a folder on shared storage"
            )
        temp_dir = tempfile.mkdtemp(prefix="molinete-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage and return the checkpointed DataFrame."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and also return the aggregate metrics observed during the write."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(rows.observe(observation, *metric_columns)), observation.get


def stage(rows: DataFrame) -> DataFrame:
    """Like `checkpoint`, but write Parquet so that later reads of wide rows can prune columns."""
    staging_path = new_scratch_path(rows.sparkSession, "staged")
    rows.write.parquet(staging_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_path)
