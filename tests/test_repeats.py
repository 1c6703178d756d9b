"""Test that duplicates are detected without any task buffering its full input. Data is synthetic."""

import re
from datetime import date

import pytest

from molinete.operators.fortnights import RECORDS_PER_TASK_SETTING
from molinete.operators.skew import repartition_and_split_hot_keys
from molinete.plans.quality import repeated_records
from molinete.session import overridden
from tests.support.lakes import make_trip, write_lake
from tests.support.rows import assert_same_rows, frame, get_physical_plan

MONDAY, SOL = date(2025, 1, 6), "El Sol S.A."


@pytest.fixture
def singles(spark):
    """Return enough single-record lines that a key with a few records is not a hot key."""
    return [
        make_trip(linea=f"L{line}")
        for line in range(100 * spark.sparkContext.defaultParallelism)
    ]


def test_shuffles_once_and_scales_partitions_with_record_count(
    spark, tmp_path, singles
):
    lake = write_lake(tmp_path, trips=[*singles, *singles[:1]])
    with overridden(spark, {RECORDS_PER_TASK_SETTING: "50"}):
        duplicates_df = repeated_records(spark, lake)
    plan_nodes = re.findall(
        r"^\(\d+\) (Exchange|Window|HashAggregate)",
        get_physical_plan(duplicates_df),
        re.MULTILINE,
    )
    assert (
        plan_nodes[:2] == ["Exchange", "Window"] and plan_nodes.count("Exchange") == 1
    )
    assert duplicates_df.rdd.getNumPartitions() == len(singles) // 50 + 1
    assert_same_rows(duplicates_df, [(MONDAY, SOL, "L0", 2, 1, 20, 10)])


def test_only_hot_keys_bypass_shuffle(singles):
    unique_rows = [(trip["linea"],) for trip in singles]
    hot_rows = [("busy",), (None,)] * len(singles)
    regular_df, hot_df = repartition_and_split_hot_keys(
        frame("line string", [*unique_rows, *hot_rows]), ["line"]
    )
    assert_same_rows(regular_df, unique_rows)
    assert_same_rows(hot_df, hot_rows)


def test_counts_duplicates_with_hot_keys_and_dirty_values(spark, tmp_path, singles):
    hot_trips = [make_trip(passengers=float(i % 4)) for i in range(4000)]
    missing_key_trips = [
        make_trip(
            passengers=None, nombre_empresa=None, linea=None, tipo_transporte=None
        ),
        make_trip("6/1/2025", float("nan"), nombre_empresa="NONE", linea="None"),
        make_trip(passengers=-2.5, nombre_empresa=None, linea=None),
    ]
    excluded_trips = [
        make_trip(None),
        make_trip("ayer"),
        make_trip(linea="2", tipo_transporte="LANCHA"),
    ] * 2
    lake = write_lake(
        tmp_path, trips=[*singles, *hot_trips, *missing_key_trips, *excluded_trips]
    )
    assert_same_rows(
        repeated_records(spark, lake),
        [
            (MONDAY, SOL, "1", 4000, 4, 6000, 5994),
            (MONDAY, "None", "None", 3, 2, -2, 0),
        ],
    )


@pytest.mark.parametrize("trips", [[], [make_trip()], [make_trip(None)] * 2])
def test_returns_no_rows_without_duplicates(spark, tmp_path, trips):
    assert_same_rows(repeated_records(spark, write_lake(tmp_path, trips=trips)), [])
