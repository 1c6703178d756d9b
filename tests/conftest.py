"""Shared fixtures for the Spark session and the input tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from molinete.session import build_session
from molinete.warehouse import Warehouse
from tests.support.lakes import read_rows, write_lake
from tests.support.oddities import EDGE_CASE_ROWS


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Far from UTC, with DST transitions at midnight: results must not depend on the time zone.
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        # Test jobs are too short for full JIT optimization to pay off.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -Xmn256m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium_lake(data_dir: Path) -> str:
    """The sf0.01 dataset: about 200 lines, enough to measure model or estimation error."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_lake(
    spark: SparkSession, data_dir: Path, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """The sf0.001 dataset with edge-case rows added."""
    small_lake = data_dir / "sf0.001"
    tables = {
        name: [*read_rows(small_lake, name), *rows]
        for name, rows in EDGE_CASE_ROWS.items()
    }
    return write_lake(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
