"""Test that streaming tables are correct regardless of arrival order, batching and restarts."""

import random
from pathlib import Path

import pytest

from molinete.columns import FACT_COLUMNS
from molinete.operators.weather import central_days
from molinete.plans import catalog
from molinete.plans.inputs import Inputs
from molinete.plans.live import LIVE_TABLES
from molinete.sources.lake import Lake
from molinete.streaming.demand import LiveDailyMart, LiveDemandTrend
from molinete.streaming.weather import LiveLocalDemand
from molinete.warehouse import Batch
from tests.support import plain
from tests.support.lakes import (
    assert_agrees_with_sql,
    make_document,
    make_hourly,
    append_rows,
    read_rows,
    run_sql,
    make_site,
    table,
    make_trip,
)
from tests.support.rows import assert_same_rows, to_tuples
from tests.support.stops import stopped


def read_distinct_files(lake):
    contents = [file["content"] for file in read_rows(lake, "trip_files")]
    null_contents = [content for content in contents if content is None]
    return [
        plain.read_trip_file(content)
        for content in [*(set(contents) - {None}), *null_contents]
    ]


def compute_expected_fact_rows(lake):
    weather_by_day = {
        row[0]: row[1:]
        for row in to_tuples(run_sql(lake, catalog.sql("weather_daily")))
    }
    records = [record for file in read_distinct_files(lake) for record in file.records]
    return plain.build_fact_rows(records, weather_by_day)


@pytest.fixture
def landing(spark, tmp_path):
    return Lake(spark, str(tmp_path / "landing"))


@pytest.fixture
def replay(spark, odd_lake, warehouse, landing):
    """Replay randomly ordered rows in two halves, interrupting and restarting the job in the second."""

    def run_replay(name):
        def create_job():
            return LIVE_TABLES[name](warehouse, Inputs(spark, odd_lake))

        def land_half(offset):
            for source in job.sources:
                rows = read_rows(odd_lake, source)
                random.Random(11).shuffle(rows)
                append_rows(Path(landing.path), source, rows[offset::2])

        job = create_job()
        land_half(0)
        job.catch_up(landing)
        land_half(1)
        with stopped(after_changes=1):
            job.catch_up(landing)
        job = create_job()
        job.catch_up(landing)
        return job

    return run_replay


def test_streaming_weather_matches_batch_and_quarantines_rejects(replay, odd_lake):
    job = replay("site-weather")
    assert_agrees_with_sql(job.read(), odd_lake, catalog.sql("site_weather_daily"))
    validation_rows = to_tuples(
        run_sql(odd_lake, catalog.sql("weather_response_validation"))
    )
    assert_same_rows(
        job.rejects.read().select("response_id", "site_id", "status"),
        [row[:3] for row in validation_rows if row[2] != "ok"],
    )


def test_ingestion_deduplicates_files_by_content(replay, odd_lake):
    job = replay("fact")
    assert_same_rows(
        job.read().select(*FACT_COLUMNS), compute_expected_fact_rows(odd_lake)
    )
    reject_reasons = [
        (file.status,) for file in read_distinct_files(odd_lake) if file.status != "ok"
    ]
    assert_same_rows(job.rejected().select("status"), reject_reasons)


def test_daily_rows_are_consistent_after_restart_with_newer_weather(warehouse, landing):
    rainy_document = make_document(1, make_hourly("2025-01-06", [20.0], [3.0]))
    for province, documents in (("SALTA", []), ("JUJUY", [rainy_document])):
        append_rows(Path(landing.path), "trips", [make_trip(provincia=province)])
        job = LiveDailyMart(warehouse, central_days(table("weather_docs", *documents)))
        job.catch_up(landing)
    assert_same_rows(
        job.read().select("provincia", "lluvia"), [("Salta", 3.0), ("Jujuy", 3.0)]
    )


def test_late_record_updates_subsequent_moving_averages(warehouse, landing):
    job = LiveDemandTrend(warehouse)
    append_rows(Path(landing.path), "trips", [make_trip("ayer")])
    query = job.start(landing, every="100 milliseconds")

    def ingest_and_get_averages(*records):
        append_rows(Path(landing.path), "trips", records)
        query.processAllAvailable()
        return [row.tendencia for row in job.read().orderBy("dia_transporte").collect()]

    try:
        assert ingest_and_get_averages() == []
        assert ingest_and_get_averages(
            make_trip("1/2/2025", 10), make_trip("2/2/2025", 20)
        ) == [10, 15]
        assert ingest_and_get_averages(make_trip("31/12/2024", 60)) == [60, 35, 30]
    finally:
        query.stop()


def test_local_demand_aggregates_trips_before_merging_with_weather(
    warehouse, monkeypatch
):
    job = LiveLocalDemand(warehouse, table("weather_sites", make_site(1)))
    merged_dfs = []
    monkeypatch.setattr(
        job.table, "merge", lambda changes_df, *_: merged_dfs.append(changes_df)
    )
    batch_df = job.prepare(
        table("trips", *[make_trip()] * 50), table("weather_responses")
    )
    job.absorb(batch_df, Batch(job.name))
    assert_same_rows(merged_dfs[0].select("site_id", "pasajeros"), [(1, 500)])
