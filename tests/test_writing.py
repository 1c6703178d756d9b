"""Tests that records are streamed to output files, so a task never buffers all of its rows."""

import time
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from molinete.plans import catalog
from molinete.warehouse.writing import _enable_concurrent_writers, write_folders
from tests.support.lakes import make_document, make_hourly, make_trip, write_lake
from tests.support.rows import assert_same_rows
from tests.support.writes import CONCURRENT_WRITERS_SETTING, written_without_sorting

DAYS = [date(2025, 2, 1), date(2025, 1, 31)]
REPORTS_WITH_WRITES = [
    "serving_table",
    "dashboard_refresh",
    "dashboard_session",
    "dashboard_slice",
    "fact_table_load",
    "fact_weather_backfill",
]


def test_all_month_partitions_start_writing_before_input_is_exhausted(
    spark, warehouse, tmp_path
):
    def generate_batches(_):
        for _ in range(3):
            yield pa.record_batch({"day": DAYS * 20_000, "n_files": [0] * 40_000})
        deadline = time.monotonic() + 20
        while (
            len(files := list(tmp_path.rglob("*.parquet"))) < 2
            and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        yield pa.record_batch({"day": DAYS[:1], "n_files": [len(files)]})

    table = warehouse.table("records", "day", regroup=False)
    records_df = spark.range(1, numPartitions=1).mapInArrow(
        generate_batches, "day date, n_files bigint"
    )
    assert table.load(records_df) == 120_001
    assert_same_rows(table.read().filter("n_files > 0"), [(DAYS[0], 2)])


def test_write_uses_zstd_and_restores_session_config(spark, tmp_path):
    write_folders(
        spark.range(4).selectExpr("id", "id % 2 AS odd"), str(tmp_path / "out"), "odd"
    )
    columns = [
        pq.read_metadata(path).row_group(0).column(0)
        for path in tmp_path.rglob("*.parquet")
    ]
    assert {column.compression for column in columns} == {"ZSTD"}
    assert spark.conf.get(CONCURRENT_WRITERS_SETTING) == "0"


@pytest.mark.parametrize("name", REPORTS_WITH_WRITES)
def test_report_writes_records_without_sorting(spark, tmp_path, name):
    weather_docs = [make_document(1, make_hourly("2025-01-06", [20.0]))]
    lake = write_lake(
        tmp_path, trips=[make_trip("6/7/2025"), make_trip()], weather_docs=weather_docs
    )
    with written_without_sorting():
        catalog.discover_reports()[name](spark, lake)


def test_concurrent_writers_stay_enabled_until_last_overlapping_write_ends(spark):
    first_context = _enable_concurrent_writers(spark)
    first_context.__enter__()
    with _enable_concurrent_writers(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(CONCURRENT_WRITERS_SETTING) == "100"
    assert spark.conf.get(CONCURRENT_WRITERS_SETTING) == "0"
