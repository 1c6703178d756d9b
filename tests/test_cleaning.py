"""Tests for transforming raw records into fact, serving and demand rows."""

from collections import Counter
from datetime import date

import pytest

from molinete.columns import DAY, LINE_KEY, PASSENGERS, TRIP_COLUMNS, TRIP_DIMENSIONS
from molinete.errors import InvalidInputError
from molinete.lookups import Lookup
from molinete.operators import demand, fortnights
from molinete.operators.cleaning import (
    CleaningOptions,
    CleaningCounts,
    clean_and_count,
    clean_trips,
)
from molinete.operators.enrichment import with_required_weather
from molinete.operators.serving import serve_fact, serve_raw
from molinete.sources.lake import Lake
from molinete.warehouse import schemas
from tests.support.lakes import table, make_trip
from tests.support.rows import assert_same_rows, frame, to_tuples

MONDAY = date(2025, 1, 6)
DAILY_WEATHER_SCHEMA = f"{DAY} date, {schemas.WEATHER}"


@pytest.fixture(scope="module")
def trips(spark, odd_lake):
    return Lake(spark, odd_lake).trips()


@pytest.fixture(scope="module")
def served(trips):
    return to_tuples(serve_fact(clean_trips(trips)).select(*TRIP_COLUMNS))


def test_fills_missing_values_without_dropping_records():
    trip_with_nulls = make_trip(
        passengers=None, provincia=None, municipio=None, jurisdiccion=None
    )
    raw_df = table(
        "trips",
        trip_with_nulls,
        make_trip(jurisdiccion=" SIN DATOS", municipio="LA POMA\xa0"),
    )
    cleaned_df = clean_trips(raw_df.toDF(*map(str.upper, raw_df.columns)))
    assert cleaned_df.columns == [*TRIP_COLUMNS, "received_at"]
    assert_same_rows(
        cleaned_df.select(DAY, "jurisdiccion", "provincia", "municipio", "cantidad"),
        [
            (MONDAY, "Desconocida", "Desconocida", "Desconocido", 0),
            (MONDAY, "Sin datos", "Salta", "La Poma", 10),
        ],
    )


def test_only_the_day_column_is_required():
    cleaned_df = clean_trips(
        frame("Dia_Transporte string, `Nota.1` string", [("6/1/2025", "x")])
    )
    record = cleaned_df.first().asDict()
    assert (record["nota.1"], record["provincia"], record["cantidad"]) == (
        "x",
        "Desconocida",
        0,
    )


@pytest.mark.parametrize(
    "schema", ["linea string", f"{DAY} string, linea string, LINEA string"]
)
def test_rejects_invalid_schemas(spark, schema):
    with pytest.raises(InvalidInputError):
        clean_trips(spark.createDataFrame([], schema))


@pytest.mark.parametrize(
    "province, other_province, bad_day, clean",
    [("buenos AIRES", 3, 1, 1), ("", 0, 2, 3), (None, 0, 2, 3)],
)
def test_province_filter_runs_before_alias_resolution(
    province, other_province, bad_day, clean
):
    valid_date_trips = [
        make_trip(provincia=name) for name in (" buenos aires", "C.A.B.A", None)
    ]
    raw_df = table(
        "trips",
        *valid_date_trips,
        make_trip("ayer", provincia="BUENOS AIRES"),
        make_trip(None),
    )
    cleaned_df, counts = clean_and_count(raw_df, CleaningOptions(province))
    assert len(cleaned_df.collect()) == clean == 5 - other_province - bad_day
    assert counts == CleaningCounts(read=5, other_province=other_province, bad_day=2)


def test_raises_when_new_spelling_arrives_after_planning(spark):
    table("trips", make_trip()).write.partitionBy("linea").saveAsTable("growing")
    cleaned_df = clean_trips(spark.table("growing"))
    late_df = table(
        "trips",
        make_trip("7/1/2025", linea="2"),
        make_trip(provincia="JUJUY", linea="3"),
    )
    late_df.select(*spark.table("growing").columns).write.insertInto("growing")
    with pytest.raises(Exception, match="has changed since its spellings were read"):
        cleaned_df.collect()
    assert clean_trips(spark.table("growing")).count() == 3


def test_weather_join_preserves_row_count():
    records_df = frame(
        f"{DAY} date, temp_max string", [(MONDAY, "a"), (date(2025, 1, 7), "b")]
    )
    weather = Lookup.of(
        frame(
            DAILY_WEATHER_SCHEMA, [(MONDAY, 20, 25, 15, 0), (date(2025, 1, 8), 1, 1, 1)]
        )
    )
    joined_df = with_required_weather(records_df, weather).select(
        "temp_max_input", "temp_max"
    )
    assert_same_rows(joined_df, [("a", 25.0), ("b", None)])
    assert with_required_weather(
        records_df, Lookup.of(frame(DAILY_WEATHER_SCHEMA, []))
    ).isEmpty()


def test_serve_raw_matches_clean_then_serve(trips, served):
    assert_same_rows(serve_raw(trips), served)


@pytest.mark.parametrize("route", [demand.coarse, demand.fine])
def test_normalizing_before_or_after_aggregation_gives_same_demand(
    trips, served, route
):
    passengers = Counter()
    row_counts = Counter(record[:-1] for record in served)
    for *key, count in served:
        passengers[tuple(key)] += count
    totals_df = demand.aggregate_totals(
        route(trips, *TRIP_DIMENSIONS), *TRIP_DIMENSIONS
    )
    assert_same_rows(
        totals_df, [(*key, passengers[key], row_counts[key]) for key in row_counts]
    )


def test_fortnights_unpack_to_daily_totals(trips, served):
    expected = Counter()
    for day, operator, line, *_, count in served:
        expected[operator, line, day] += count
    daily_df = fortnights.aggregate_daily(trips, LINE_KEY).select(
        *LINE_KEY, DAY, PASSENGERS
    )
    assert_same_rows(daily_df, [(*key, total) for key, total in expected.items()])
