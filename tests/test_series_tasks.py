"""Test that daily series scale with record count by adding tasks, keeping task size bounded."""

import re

import pytest

from molinete.plans import lines
from molinete.session import overridden
from molinete.sources.lake import Lake
from tests.support.lakes import append_rows, make_trip, write_lake
from tests.support.rows import assert_same_rows, get_physical_plan

DAYS = [f"{day}/1/2025" for day in range(1, 32)]
ONE_LINE_PER_TASK_CONF = {"spark.molinete.seriesRecordsPerTask": str(len(DAYS))}
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
# Treat each file as 16 MB, and stop Spark from adding splits just to use idle cores.
LARGE_FILES_CONF = {
    "spark.sql.files.openCostInBytes": "16m",
    "spark.sql.files.minPartitionNum": "1",
}


@pytest.fixture
def n_lines(spark):
    return spark.sparkContext.defaultParallelism + 9


@pytest.fixture
def lake(tmp_path, n_lines):
    trips = [make_trip(day, linea=str(line)) for line in range(n_lines) for day in DAYS]
    return write_lake(tmp_path, trips=trips)


@pytest.fixture
def six_files(tmp_path):
    for _ in range(6):
        append_rows(tmp_path, "trips", [make_trip()])
    return str(tmp_path)


def test_estimate_partitions_scale_with_record_count(spark, lake, n_lines):
    with overridden(spark, ONE_LINE_PER_TASK_CONF):
        estimates_df = lines.missing_passenger_estimates(spark, lake)
    assert f", {n_lines}), REPARTITION_BY_NUM" in get_physical_plan(estimates_df)
    masked_days_df = estimates_df.selectExpr("day(dia_transporte)", "predicted")
    assert_same_rows(masked_days_df, [(9, 10.0), (29, 10.0)] * n_lines)


def test_trend_partitions_scale_with_record_count(spark, lake, n_lines):
    with overridden(spark, ONE_LINE_PER_TASK_CONF):
        trends_df = lines.line_trend(spark, lake)
    assert get_physical_plan(trends_df).count("Arguments: hashpartitioning") == 2
    assert trends_df.rdd.getNumPartitions() == n_lines
    assert [row.tendencia for row in trends_df.collect()] == [10.0] * n_lines * len(
        DAYS
    )


def test_trend_tasks_aggregate_bounded_input_splits(spark, six_files):
    with overridden(spark, LARGE_FILES_CONF):
        trends_df = lines.line_trend(spark, six_files)
        assert [row.cantidad for row in trends_df.collect()] == [60]
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=(\d+)", get_physical_plan(trends_df)
    )
    assert max(map(int, shuffle_row_counts)) == 3


@pytest.mark.parametrize("split, n_tasks", [("1g", 3), ("134217728b", 3), ("16MB", 6)])
def test_small_splits_preserve_caller_session_and_respect_smaller_split_size(
    spark, six_files, split, n_tasks
):
    with overridden(spark, {**LARGE_FILES_CONF, SPLIT_SETTING: split}):
        trips_df = Lake(spark, six_files).trips_in_small_splits()
        assert trips_df.rdd.getNumPartitions() == n_tasks
        assert trips_df.sparkSession is spark and spark.conf.get(SPLIT_SETTING) == split
    assert_same_rows(trips_df, Lake(spark, six_files).trips())
