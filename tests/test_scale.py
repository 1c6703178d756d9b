"""Test scalability: shuffle sizes, scan pruning, broadcast limits and shared storage."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from molinete import scratch
from molinete.errors import MissingSharedFolderError
from molinete.jobs.fact_load import append_new_months, build_fact_rows
from molinete.lookups import BROADCAST_LIMIT_SETTING, Lookup, split_by_keys
from molinete.operators.enrichment import with_local_weather
from molinete.operators.serving import serve_raw
from molinete.operators.weather import map_places_to_sites
from molinete.plans import catalog
from molinete.plans.inputs import Inputs
from molinete.session import overridden
from tests.support.lakes import (
    assert_agrees_with_sql,
    make_document,
    make_hourly,
    make_site,
    table,
    make_trip,
    write_lake,
)
from tests.support.rows import frame, get_physical_plan, plans_run, to_tuples

REPORTS = catalog.discover_reports()
NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_BROADCAST = {**NO_AUTOMATIC_BROADCAST, BROADCAST_LIMIT_SETTING: "0"}


@pytest.fixture(scope="module")
def hot_lake(tmp_path_factory):
    """Write a skewed lake in which nearly all records share one line and day."""
    trips = [make_trip(passengers=float(i % 5)) for i in range(50_000)]
    return write_lake(
        tmp_path_factory.mktemp("hot"),
        trips=[*trips, make_trip("7/1/2025", nombre_empresa="LA LUNA")],
        weather_docs=[make_document(1, make_hourly("2025-01-06", [20.0]))],
        saved_views=[{"view_id": 1}],
    )


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_kpis",
        "saved_view_kpis",
        "top_operators_by_province",
        "line_trend",
        "line_anomalies",
        "line_directory",
        "reporting_gaps",
        "repeated_records",
        "revision_impact",
        "arrival_delays",
        "approx_active_lines",
    ],
)
def test_hot_key_is_aggregated_before_shuffle(spark, hot_lake, name):
    keep_empty_stages_conf = {
        "spark.sql.adaptive.optimizer.excludedRules": (
            "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
        )
    }
    with overridden(spark, keep_empty_stages_conf):
        result_df = REPORTS[name](spark, hot_lake)
        result_df.collect()
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", get_physical_plan(result_df)
    )
    assert 0 < max(map(float, shuffle_row_counts)) < 20


@pytest.mark.parametrize(
    "name, columns",
    [
        ("demand_trend", "dia_transporte tipo_transporte cantidad"),
        ("dashboard_kpis", "dia_transporte nombre_empresa tipo_transporte cantidad"),
        ("line_trend", "dia_transporte nombre_empresa linea tipo_transporte cantidad"),
        ("province_names", "provincia"),
    ],
)
def test_trips_are_scanned_once_with_column_pruning(spark, hot_lake, name, columns):
    plan = get_physical_plan(REPORTS[name](spark, hot_lake))
    (schema,) = re.findall(
        r"trips\.parquet\]\n(?:PushedFilters.*\n)?ReadSchema: (.*)", plan
    )
    assert re.findall(r"(\w+):", schema) == columns.split()


@pytest.mark.parametrize(
    "name", ["top_operators", "top_operators_by_province", "approx_heavy_operators"]
)
def test_share_totals_reuse_exchange(spark, hot_lake, name):
    result_df = REPORTS[name](spark, hot_lake)
    result_df.collect()
    assert "ReusedExchange" in get_physical_plan(result_df)


def test_dashboard_filters_are_pushed_down_to_serving_table(spark, hot_lake):
    plan = get_physical_plan(REPORTS["dashboard_slice"](spark, hot_lake))
    assert re.search(r"PartitionFilters: .*>= 2025-06-01.*<= 2025-08-31", plan)
    assert "EqualTo(provincia,Buenos Aires), EqualTo(jurisdiccion,CABA)" in plan
    assert "trips.parquet" not in plan


def test_province_filter_is_pushed_down_with_raw_values(spark, hot_lake):
    plan = get_physical_plan(REPORTS["etl_province_load"](spark, hot_lake))
    assert re.search(r"PushedFilters: .*Not\(EqualTo\(provincia,SALTA\)\)", plan)


@pytest.mark.parametrize(
    "name", ["trips_clean", "etl_province_load", "sampled_rain_by_mode"]
)
def test_building_report_scans_trips_once(spark, hot_lake, name):
    with plans_run() as plans:
        REPORTS[name](spark, hot_lake)
    assert sum("trips.parquet" in plan for plan in plans) == 1


def test_monthly_append_skips_loaded_months(spark, odd_lake, warehouse):
    inputs = Inputs(spark, odd_lake)
    args = (inputs.trips(), inputs.central_days(), warehouse.fact)
    append_new_months(*args, before=date(2025, 3, 1))
    with plans_run() as plans:
        assert append_new_months(*args, before=date(2025, 4, 1)) == [date(2025, 3, 1)]
    scans = [plan for plan in plans if "trips.parquet" in plan]
    assert scans and all(
        "GreaterThanOrEqual(received_at,2025-03-01T00:00)" in plan for plan in scans
    )
    assert all("LessThan(received_at,2025-04-01T00:00)" in plan for plan in scans)


def test_fact_rows_are_built_without_shuffle(spark, hot_lake):
    inputs = Inputs(spark, hot_lake)
    with overridden(spark, NO_AUTOMATIC_BROADCAST):
        plan = get_physical_plan(build_fact_rows(inputs.trips(), inputs.central_days()))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_hot_location_uses_skew_join_when_weather_exceeds_broadcast_limit(
    spark, hot_lake
):
    inputs = Inputs(spark, hot_lake)
    central_weather = Lookup.of(inputs.central_days())
    site_lookup = Lookup.of(map_places_to_sites(table("weather_sites", make_site(1))))
    local_weather = Lookup.of(
        central_weather.rows.withColumn("site_id", F.lit(1).cast("bigint"))
    )
    trips_df = scratch.checkpoint(serve_raw(inputs.trips()).repartition(4))
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with overridden(spark, {**NO_BROADCAST, **skew_join_conf}):
        enriched_df = with_local_weather(
            trips_df, site_lookup, local_weather, central_weather
        )
        assert enriched_df.toArrow().num_rows == 50_001
    assert (
        len(
            re.findall(r"\) SortMergeJoin\(skew=true\)", get_physical_plan(enriched_df))
        )
        == 3
    )


def test_split_by_keys_isolates_changed_keys_when_broadcastable(spark):
    stored_df = frame("key string, n int", [("a", 1), ("a", 2), ("b", 3), (None, 4)])
    changes_df = frame("key string", [("a",), ("a",), (None,), ("c",)])
    affected_df, unaffected_df = split_by_keys(stored_df, changes_df, 4, ["key"])
    assert (affected_df.count(), to_tuples(unaffected_df)) == (3, [("b", 3)])
    with overridden(spark, NO_BROADCAST):
        affected_df, unaffected_df = split_by_keys(stored_df, changes_df, 4, ["key"])
    assert (affected_df.count(), to_tuples(unaffected_df)) == (4, [])


def test_lookup_is_broadcast_only_if_strings_fit_size_limit(spark):
    keys_df = frame("name string", [("a",)])
    small_lookup, large_lookup = (
        Lookup.of(frame("name string", [("a" * length,)])) for length in (1, 2000)
    )
    array_lookup = Lookup.of(
        frame("name string, notes array<string>", [("a", ["b"] * 2000)])
    )
    with overridden(spark, {**NO_AUTOMATIC_BROADCAST, BROADCAST_LIMIT_SETTING: "1000"}):
        assert "Broadcast" not in get_physical_plan(
            keys_df.join(array_lookup.for_join(), "name")
        )
        assert "Broadcast" in get_physical_plan(
            keys_df.join(small_lookup.for_join(), "name")
        )
        assert "Broadcast" not in get_physical_plan(
            keys_df.join(large_lookup.for_join(), "name")
        )


def test_results_match_sql_with_broadcast_disabled(spark, odd_lake):
    with overridden(spark, NO_BROADCAST):
        for name in ("dashboard_slice", "fact_local_weather", "line_days_upsert"):
            result_df = REPORTS[name](spark, odd_lake)
            assert "Broadcast" not in get_physical_plan(result_df)
            assert_agrees_with_sql(result_df, odd_lake, catalog.sql(name))


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_folder = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    existing_paths = set(shared_folder.glob("*/*"))
    materialized_dfs = [
        materialize(spark.range(3))
        for materialize in (scratch.checkpoint, scratch.stage)
    ]
    assert len(set(shared_folder.glob("*/*")) - existing_paths) == 2
    assert [df.count() for df in materialized_dfs] == [3, 3]


def test_missing_shared_folder_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingSharedFolderError):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
