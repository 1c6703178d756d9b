"""Tests for the batch jobs: table writes, load validation, and recovery after interruption."""

import gzip
from datetime import date, datetime

import pytest

from molinete.columns import DAY
from molinete.errors import LoadRejectedError, MissingTableError, EmptyLoadError
from molinete.jobs import fact_load, folder_load, serving
from molinete.jobs.fact_load import LoadOptions, LoadReport
from molinete.jobs.revisions import build_line_days, merge_revisions
from molinete.jobs.weather import fetch_archive_days, backfill
from molinete.operators.revisions import resolve_current_counts
from molinete.operators.weather import CENTRAL_POINT, Point
from molinete.period import Period
from molinete.plans import catalog, loads
from molinete.plans.dashboard import WINTER_IN_THE_CAPITAL
from molinete.plans.inputs import Inputs
from molinete.sources.trip_files import read_delivery
from molinete.warehouse import schemas
from tests.support import plain
from tests.support.archive import make_fake_archive
from tests.support.lakes import (
    assert_agrees_with_sql,
    make_hourly,
    read_rows,
    make_response,
    make_revision,
    run_sql,
    make_site,
    table,
    make_trip,
    make_trip_file,
)
from tests.support.oddities import (
    EDGE_CASE_FILE,
    PRESERVED_COLUMN_NAMES,
    CONFLICTING_COLUMN_NAMES,
)
from tests.support.rows import assert_same_rows, frame, to_tuples
from tests.support.stops import stopped

MONDAY = date(2025, 1, 6)
ONE_RECORD = "DIA_TRANSPORTE;CANTIDAD;Ramal\n6/1/2025;5;norte"


def make_weather_df(*days, degrees=20.0):
    rows = [(day, degrees, degrees, degrees, 0.0) for day in days]
    return frame(f"{DAY} date, {schemas.WEATHER}", rows)


def test_full_load_includes_all_records_from_readable_files(spark, odd_lake):
    weather_rows = to_tuples(run_sql(odd_lake, catalog.sql("central_site_weather")))
    weather_by_day = {day: values for day, *values in weather_rows if day.year == 2025}
    files = [
        plain.read_trip_file(file["content"])
        for file in read_rows(odd_lake, "trip_files")
    ]
    expected = plain.build_fact_rows(
        [record for file in files for record in file.records], weather_by_day
    )
    assert_same_rows(loads.etl_full_load(spark, odd_lake), expected)


def test_load_reports_stage_counts_and_is_idempotent(warehouse):
    trips_df = table("trips", make_trip(), make_trip("7/2/2025"), make_trip("ayer"))
    with stopped(after_changes=0):
        fact_load.load_fact(trips_df, make_weather_df(MONDAY), warehouse.fact)
    assert not warehouse.fact.exists()
    for _ in range(2):
        assert fact_load.load_fact(
            trips_df, make_weather_df(MONDAY), warehouse.fact
        ) == LoadReport(
            read=3, other_province=0, bad_day=1, clean=2, weather_days=1, written=2
        )
    fact_df = warehouse.fact.read()
    assert "received_at" in fact_df.columns and "dato_preliminar" not in fact_df.columns
    assert_same_rows(
        fact_df.select(DAY, "temp_max"), [(MONDAY, 20.0), (date(2025, 2, 7), None)]
    )


@pytest.mark.parametrize("day, weather_days", [("ayer", [MONDAY]), ("6/1/2025", [])])
def test_load_fails_without_valid_trips_or_weather(warehouse, day, weather_days):
    with pytest.raises(EmptyLoadError):
        fact_load.load_fact(
            table("trips", make_trip(day)),
            make_weather_df(*weather_days),
            warehouse.fact,
        )
    assert not warehouse.fact.exists()


def test_rejected_inputs_are_quarantined_even_if_load_fails(warehouse):
    delivery = read_delivery(
        table("trip_files", make_trip_file(1, ONE_RECORD), make_trip_file(2, None))
    )
    sites_df = table(
        "weather_sites", make_site(1, **CENTRAL_POINT._asdict()), make_site(2)
    )
    other_site_response = make_response(8, make_hourly("2025-01-06", [20.0]), site_id=2)
    responses_df = table(
        "weather_responses", make_response(7, http_status=500), other_site_response
    )
    with pytest.raises(EmptyLoadError, match="no weather"):
        fact_load.load_deliveries(delivery, responses_df, sites_df, warehouse)
    assert to_tuples(warehouse.rejected_files.read().select("file_id", "status")) == [
        (2, "missing")
    ]
    assert to_tuples(warehouse.rejected_responses.read().select("status")) == [
        ("http_error",)
    ]


def test_load_fetches_weather_only_once(warehouse):
    week = Period(date(2025, 1, 1), date(2025, 1, 7))
    for archive in (make_fake_archive({}), make_fake_archive({-31.4: (None, None)})):
        weather_df = fetch_archive_days(archive, Point(-31.4, -64.2), week, warehouse)
    assert warehouse.weather_responses.read().count() == 1
    records_df = read_delivery(
        table("trip_files", make_trip_file(1, ONE_RECORD))
    ).records
    fact_load.load_fact(records_df, weather_df, warehouse.fact, LoadOptions(week))
    assert to_tuples(warehouse.fact.read().select("ramal", "temp_max")) == [
        ("norte", 20.0)
    ]


def test_unknown_columns_propagate_to_serving_table_regardless_of_name(warehouse):
    delivery = read_delivery(table("trip_files", make_trip_file(1, EDGE_CASE_FILE)))
    fact_load.load_fact(
        delivery.records, make_weather_df(date(2025, 1, 1)), warehouse.fact
    )
    backfill(warehouse.fact, make_weather_df(MONDAY))
    warehouse.fact.compact()
    serving.prepare(warehouse)
    serving_row = warehouse.serving.read().first().asDict()
    assert [
        serving_row[name] for name in PRESERVED_COLUMN_NAMES
    ] == PRESERVED_COLUMN_NAMES
    assert [
        serving_row[f"{name}_input"] for name in CONFLICTING_COLUMN_NAMES
    ] == CONFLICTING_COLUMN_NAMES
    assert to_tuples(
        warehouse.mart.read().select("pasajeros", "lluvia", "temp_max")
    ) == [(5, 0, 20)]


def test_reconciliation_covers_every_file_in_folder(warehouse, tmp_path):
    folder = tmp_path / "deliveries"
    folder.mkdir()
    (folder / "a.csv").write_text(f"{ONE_RECORD}\n7/1/2025;2.9;NA\nayer;100;sur")
    (folder / "b.csv.gz").write_bytes(gzip.compress(EDGE_CASE_FILE.encode()))
    (folder / "c.csv").write_text("DIA_TRANSPORTE;CANTIDAD\n6/1/2025;muchos")
    (folder / "d.csv").touch()
    folder_load.load_folder(str(folder), make_weather_df(MONDAY), warehouse)
    assert to_tuples(
        folder_load.reconcile_files(warehouse).orderBy("file_name").drop("file_name")
    ) == [
        ("utf-8", "ok", 3, 2, 7, 1),
        (
            "utf-8",
            "ok",
            1,
            1,
            5,
            len(PRESERVED_COLUMN_NAMES) + len(CONFLICTING_COLUMN_NAMES),
        ),
        ("utf-8", "bad_quantity", 0, 0, 0, 0),
        ("utf-8", "empty", 0, 0, 0, 0),
    ]


def test_each_monthly_batch_is_appended_once(warehouse):
    arrivals = [
        (1, "6/1/2025"),
        (2, "ayer"),
        (3, "6/1/2025"),
        (3, "1/3/2025"),
        (4, "1/4/2025"),
    ]
    trips_df = table(
        "trips",
        *[
            make_trip(day, received_at=datetime(2025, month, 9))
            for month, day in arrivals
        ],
    )

    def append(before=date(2025, 5, 1)):
        months = fact_load.append_new_months(
            trips_df, make_weather_df(MONDAY), warehouse.fact, before
        )
        return [month.month for month in months]

    def read_batch_months():
        return sorted(row.batch_month.month for row in warehouse.fact.read().collect())

    with stopped(after_changes=1):
        append()
    assert read_batch_months() == [1]
    assert append(before=date(2025, 4, 30)) == [2, 3]
    assert append() == [4]
    assert append() == []
    assert read_batch_months() == [1, 3, 3, 4]


def test_monthly_append_is_rejected_after_full_load(warehouse):
    trips_df = table("trips", make_trip())
    fact_load.load_fact(trips_df, make_weather_df(MONDAY), warehouse.fact)
    with pytest.raises(LoadRejectedError, match="not loaded by month"):
        fact_load.append_new_months(
            trips_df, make_weather_df(MONDAY), warehouse.fact, date.max
        )


def test_backfill_updates_only_days_with_missing_weather(warehouse):
    backfill_day = date(2025, 2, 7)
    trips_df = table("trips", make_trip(), make_trip("7/2/2025"), make_trip("8/2/2025"))
    fact_load.load_fact(trips_df, make_weather_df(MONDAY), warehouse.fact)
    new_weather_df = make_weather_df(MONDAY, backfill_day, degrees=9.0)
    assert to_tuples(backfill(warehouse.fact, new_weather_df)) == [(backfill_day,)]
    assert to_tuples(backfill(warehouse.fact, new_weather_df)) == []
    assert warehouse.fact.version().number == 2
    assert_same_rows(
        warehouse.fact.read().select("temp_max"), [(20.0,), (9.0,), (None,)]
    )


def test_revision_merge_is_order_independent_and_idempotent(warehouse):
    target = warehouse.line_days
    build_line_days(
        table("trips", make_trip(), make_trip(), make_trip("7/1/2025")), target
    )
    newer_revisions = [
        make_revision(
            1, datetime(2025, 3, 2), passengers=1.0, nombre_empresa="el sol s.a."
        ),
        make_revision(2, datetime(2025, 3, 2), passengers=2.0, day="1/2/2025"),
    ]
    older_revisions = [make_revision(3, datetime(2025, 3, 1), passengers=3.0)]
    for batch in (newer_revisions, older_revisions, newer_revisions):
        merge_revisions(table("trip_revisions", *batch), target)
        assert_same_rows(
            resolve_current_counts(target.read()).select(
                "pasajeros", "revision_id", "outcome"
            ),
            [(1, 1, "updated"), (10, None, "kept"), (2, 2, "inserted")],
        )


def test_serving_table_syncs_incrementally(warehouse):
    fact_table = warehouse.fact
    serving_table = warehouse.serving
    february_day = date(2025, 2, 7)

    def load(*trips, mode="append"):
        options = LoadOptions(mode=mode)
        fact_load.load_fact(
            table("trips", *trips), make_weather_df(MONDAY), fact_table, options
        )

    load(
        make_trip(),
        make_trip(),
        make_trip("7/2/2025"),
        make_trip(tipo_transporte="LANCHA"),
    )
    assert serving.sync_serving(fact_table, serving_table) == 3
    load(make_trip())
    with stopped(after_changes=0):
        serving.sync_serving(fact_table, serving_table)
    assert serving_table.read().count() == 3
    assert [serving.sync_serving(fact_table, serving_table) for _ in range(2)] == [1, 0]
    backfill(fact_table, make_weather_df(february_day, degrees=9.0))
    assert serving.sync_serving(fact_table, serving_table) == 1
    expected = [(MONDAY, 20.0)] * 3 + [(february_day, 9.0)]
    assert_same_rows(serving_table.read().select(DAY, "temp_max"), expected)
    load(make_trip("1/3/2025"), mode="replace")
    serving.sync_serving(fact_table, serving_table)
    assert to_tuples(serving_table.read().select(DAY)) == [(date(2025, 3, 1),)]


def test_prepare_requires_fact_table(warehouse):
    with pytest.raises(MissingTableError):
        serving.prepare(warehouse)


def test_mart_is_not_published_when_reconciliation_fails(warehouse):
    serving_df = frame(
        schemas.MART, [(MONDAY, "Salta", "Municipal", None, "El Sol", 5, 1)]
    )
    with pytest.raises(LoadRejectedError, match="adds up"):
        serving.build_mart(serving_df.union(serving_df), serving_df, warehouse.mart)
    assert not warehouse.mart.exists()


def test_dashboard_from_serving_table_matches_sql_on_raw_trips(
    spark, odd_lake, warehouse
):
    inputs = Inputs(spark, odd_lake)
    fact_load.load_fact(inputs.trips(), inputs.central_days(), warehouse.fact)
    serving.prepare(warehouse)
    panels = serving.refresh_dashboard(warehouse.serving, WINTER_IN_THE_CAPITAL)
    assert_agrees_with_sql(
        panels.as_one_table(), odd_lake, catalog.sql("dashboard_refresh")
    )
    records_df = serving.read_selected_records(
        warehouse.serving, WINTER_IN_THE_CAPITAL
    ).drop("received_at")
    assert_agrees_with_sql(records_df, odd_lake, catalog.sql("dashboard_slice"))
