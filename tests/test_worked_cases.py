"""Tests that compare reports on small synthetic datasets with hand-calculated results.

The cases cover ties, nulls and boundary values, and were derived independently of the reports' SQL.
"""

from datetime import date, datetime, timedelta

import pytest

from molinete.plans import catalog
from tests.support.lakes import (
    make_document,
    make_hourly,
    make_response,
    make_revision,
    make_site,
    make_trip,
    write_lake,
)
from tests.support.rows import assert_same_rows

REPORTS = catalog.discover_reports()
SOL, BUS = "El Sol S.A.", "Colectivo"
JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


def day(number):
    """Return the date for a 1-based day of the year in 2025. Day 6 is a Monday."""
    return JANUARY + timedelta(number - 1)


def make_trip_on_day(number, passengers=10.0, operator="EL SOL S.A.", **columns):
    return make_trip(
        f"{day(number):%d/%m/%Y}", passengers, nombre_empresa=operator, **columns
    )


def weather(readings_by_day):
    return [
        make_document(
            number, make_hourly(str(day(number)), [temperature], [precipitation])
        )
        for number, (temperature, precipitation) in readings_by_day.items()
    ]


@pytest.fixture
def reports_on(spark, tmp_path):
    def make_report_runner(trips, **tables):
        lake = write_lake(tmp_path, trips=trips, **tables)
        return lambda name: REPORTS[name](spark, lake)

    return make_report_runner


def test_etl_stage_metrics_account_for_every_record(reports_on):
    trips = [
        make_trip_on_day(6, 7.9),
        make_trip_on_day(6, -2.9, tipo_transporte="LANCHAS"),
        make_trip_on_day(7, None),
        make_trip("31/2/2025", 4),
    ]
    assert_same_rows(
        reports_on(trips, weather_docs=weather({6: (None, None)}))("etl_run_metrics"),
        [
            *[("read", 4, 9), ("bad_day", 1, 4), ("clean", 3, 5), ("no_weather", 1, 0)],
            *[("boats", 1, -2), ("served", 2, 7)],
            *[("weather_hours", 1, None), ("weather_days", 1, None)],
        ],
    )


def test_name_variants_and_quality_issues_are_counted_on_raw_values(reports_on):
    raw_names = [None, "none", "\xa0", " a", "ï¿½ï¿½u", "ÑU", "ÑU"]
    raw_dates = ["2025-01-06", "2025-02-07", None, "ayer", *["6/1/2025"] * 3]
    run_report = reports_on(
        [
            make_trip(raw_date, nombre_empresa=raw_name)
            for raw_date, raw_name in zip(raw_dates, raw_names)
        ]
    )
    assert_same_rows(
        run_report("operator_names"),
        [
            *[(None, "None", 1, 2), ("none", "None", 1, 2), ("\xa0", "\xa0", 1, 1)],
            *[(" a", " A", 1, 1), ("ï¿½ï¿½u", "Ñu", 1, 2), ("ÑU", "Ñu", 2, 2)],
        ],
    )
    profile_df = run_report("column_quality").filter("column_name = 'nombre_empresa'")
    assert_same_rows(profile_df, [(JANUARY, "nombre_empresa", 7, 1, 1, 1, 1, 5)])
    assert_same_rows(
        run_report("unreadable_days"),
        [
            ("9999-99-99", 2, 20, "2025-01-06"),
            (None, 1, 10, None),
            ("a", 1, 10, "ayer"),
        ],
    )


def test_repeated_keys_are_duplicates_only_when_passenger_counts_match(reports_on):
    trips = [
        make_trip_on_day(6, 5.2),
        make_trip_on_day(6, 5.9, linea="bsas_linea_1"),
        make_trip_on_day(6, 3),
        make_trip_on_day(7),
        make_trip_on_day(6, linea="2"),
    ]
    assert_same_rows(
        reports_on(trips)("repeated_records"), [(day(6), SOL, "1", 3, 2, 13, 5)]
    )


def test_placeholders_are_defaulted_and_blanks_are_not(reports_on):
    trips = [
        *[
            make_trip_on_day(6, provincia=name)
            for name in (None, "\tjn ", "SIN DATOS DE PROVINCIA", "", "Jnx")
        ],
        make_trip_on_day(
            6, 1, provincia="Desconocida", jurisdiccion=None, tipo_transporte=None
        ),
    ]
    assert_same_rows(
        reports_on(trips)("missing_place_audit"),
        [
            ("provincia", SOL, BUS, 3, 30, 75.0),
            ("provincia", SOL, None, 1, 1, 25.0),
            ("jurisdiccion", SOL, None, 1, 1, 100.0),
        ],
    )


def test_missing_mode_is_imputed_from_line_with_operator_fallback(reports_on):
    modes_by_line = {
        "1": [None, "TREN", "SUBTE"],
        "2": [None, None],
        "3": ["LANCHA", "lancha"],
    }
    trips = [
        make_trip_on_day(6, linea=line, tipo_transporte=mode)
        for line, modes in modes_by_line.items()
        for mode in modes
    ]
    null_operator_trips = [
        make_trip_on_day(6, operator=None, tipo_transporte=mode)
        for mode in (None, "TREN")
    ]
    assert_same_rows(
        reports_on(trips + null_operator_trips)("missing_mode_fill"),
        [
            (SOL, "1", 1, 10, "Subte", "line"),
            (SOL, "2", 2, 20, "Lancha", "operator"),
            ("None", "1", 1, 10, None, "none"),
        ],
    )


def test_p99_arrival_delay_is_exact_at_boundary(reports_on):
    trips = [
        *[make_trip_on_day(6, 1, "A")] * 98,
        make_trip_on_day(5, 2, "A"),
        make_trip_on_day(1, 4, "A"),
        make_trip_on_day(9, 1, "B"),
    ]
    assert_same_rows(
        reports_on(trips)("arrival_delays"),
        [("A", 100, 2, 6, 2, 6), ("B", 1, 0, 0, -2, -2)],
    )


def test_revision_impact_handles_updated_unchanged_and_inserted_records(reports_on):
    earlier = datetime(2025, 3, 1, 12)
    later = datetime(2025, 3, 2)
    revisions = [
        make_revision(9, earlier, passengers=99.0),
        make_revision(1, later, passengers=11.0),
        make_revision(2, later, passengers=15.0),
        make_revision(3, earlier, day="7/1/2025"),
        make_revision(4, earlier, day="1/2/2025"),
    ]
    assert_same_rows(
        reports_on(
            [make_trip_on_day(6), make_trip_on_day(7)], trip_revisions=revisions
        )("revision_impact"),
        [(JANUARY, SOL, 20, 25, 1, 0, 25.0), (FEBRUARY, SOL, 0, 10, 0, 1, 0.0)],
    )


def test_kpi_threshold_and_top_operator_are_computed_per_group(reports_on):
    capital = {"provincia": "C.A.B.A.", "jurisdiccion": None}
    run_report = reports_on(
        [
            make_trip_on_day(6, 100),
            make_trip_on_day(7, 60),
            make_trip_on_day(11, 20),
            make_trip_on_day(32, 5, "B", **capital),
            make_trip_on_day(32, 5, "A", **capital),
        ],
        weather_docs=weather({6: (20.0, 0.0), 7: (30.0, 0.1), 32: (30.1, 0.0)}),
        saved_views=[
            {
                "view_id": 1,
                "start_date": day(6),
                "end_date": day(11),
                "jurisdiccion": "CABA",
            },
            {"view_id": 2, "start_date": day(40), "provincia": "Buenos Aires"},
            {"view_id": 3, "provincia": "salta"},
        ],
    )
    salta_impact_kpis = (
        60.0,
        100.0,
        -40.0,
        28.0,
        60.0,
        100.0,
        -40.0,
        20.0,
        80.0,
        -75.0,
    )
    capital_kpis = (
        None,
        10.0,
        0.0,
        30.0,
        10.0,
        None,
        0.0,
        10.0,
        None,
        0.0,
        "A",
        5,
        50.0,
    )
    empty_kpis = (
        None,
        None,
        0.0,
        None,
        None,
        None,
        0.0,
        None,
        None,
        0.0,
        "Sin Datos",
        0,
        0.0,
    )
    salta_kpis = (*salta_impact_kpis, SOL, 180, 100.0)
    assert_same_rows(
        run_report("monthly_kpis"), [(JANUARY, *salta_kpis), (FEBRUARY, *capital_kpis)]
    )
    assert_same_rows(
        run_report("saved_view_kpis"),
        [(1, *salta_kpis), (2, *capital_kpis), (3, *empty_kpis)],
    )
    assert_same_rows(
        run_report("province_kpis"),
        [
            ("Salta", None, *salta_kpis),
            ("Buenos Aires", None, *capital_kpis),
            ("Buenos Aires", "CABA", *capital_kpis),
        ],
    )
    assert_same_rows(
        run_report("municipality_kpis"),
        [("Salta", "Cachi", *salta_kpis), ("Buenos Aires", "Cachi", *capital_kpis)],
    )
    resilience_df = run_report("operator_weather_resilience").filter("wet_days > 0")
    assert_same_rows(resilience_df, [(SOL, *salta_impact_kpis, 1, 40.0)])


def test_correlation_requires_three_days_and_nonzero_variance(reports_on):
    readings_by_day = {
        6: (20.0, 0.0),
        7: (20.0, 2.0),
        8: (20.0, 1.0),
        11: (10.0, 1.0),
        12: (20.0, 2.0),
    }
    trips = [
        make_trip_on_day(6, 10),
        make_trip_on_day(7, 20),
        make_trip_on_day(8, 30),
        make_trip_on_day(9, 99),
        make_trip_on_day(11, 1),
        make_trip_on_day(12, 2),
    ]
    assert_same_rows(
        reports_on(trips, weather_docs=weather(readings_by_day))("weather_correlation"),
        [("Salta", BUS, False, 3, 0.5, None), ("Salta", BUS, True, 2, None, None)],
    )


def test_wet_day_is_matched_only_within_same_weekday_and_month(reports_on):
    readings_by_day = {
        6: (9.0, 0.0),
        13: (9.0, 0.0),
        20: (9.0, 3.0),
        21: (9.0, 3.0),
        34: (9.0, 3.0),
    }
    trips = [
        make_trip_on_day(6, 100),
        make_trip_on_day(13, 60),
        make_trip_on_day(20, 60),
        make_trip_on_day(21, 1),
        make_trip_on_day(27, 999),
        make_trip_on_day(34, 1),
    ]
    assert_same_rows(
        reports_on(trips, weather_docs=weather(readings_by_day))("matched_rain_impact"),
        [("Salta", BUS, 1, 60, 80.0, -25.0)],
    )


def test_heat_spell_starts_at_thirty_degrees_and_ends_at_data_gap(reports_on):
    temperature_by_day = {12: 29.9, 13: 30.0, 14: 33.0, 15: None, 16: 31.0}
    documents = weather(
        {
            number: (temperature, 0.0)
            for number, temperature in temperature_by_day.items()
        }
    )
    trips = [
        make_trip_on_day(7, 4),
        make_trip_on_day(12, 100),
        make_trip_on_day(13, 1),
        make_trip_on_day(16, 2),
        make_trip_on_day(16, 50, tipo_transporte=None),
    ]
    assert_same_rows(
        reports_on(trips, weather_docs=documents)("heat_spells"),
        [(day(13), BUS, day(14), 33.0, 1, 4), (day(16), BUS, day(16), 31.0, 2, 0)],
    )


def test_local_rain_impact_uses_latest_response_from_lowest_site_id(reports_on):
    def make_rain_response(number, site_id, day_number, precipitation_mm):
        return make_response(
            number,
            make_hourly(str(day(day_number)), [9.0], [precipitation_mm]),
            site_id=site_id,
        )

    run_report = reports_on(
        [
            make_trip_on_day(6, 30),
            make_trip_on_day(7, 40),
            make_trip_on_day(8, 99),
            make_trip_on_day(6, municipio="Otro"),
        ],
        weather_sites=[make_site(2), make_site(1, " salta"), make_site(0, None)],
        weather_responses=[
            make_rain_response(1, 1, 6, 0),
            make_rain_response(2, 1, 6, 2),
            make_rain_response(3, 1, 7, 0),
            make_rain_response(4, 2, 8, 5),
        ],
    )
    assert_same_rows(
        run_report("local_rain_impact"),
        [("Salta", "Cachi", 1, 1, 1, 30.0, 40.0, -25.0)],
    )


def test_line_directory_reporting_gaps_and_moving_averages(reports_on):
    trips = [
        make_trip_on_day(1, 10, tipo_transporte=None, provincia="JUJUY"),
        make_trip_on_day(4, None, tipo_transporte=None, provincia="JUJUY"),
        make_trip_on_day(8, 20, tipo_transporte="TREN"),
        make_trip_on_day(8, 30),
    ]
    run_report = reports_on(trips)
    assert_same_rows(
        run_report("line_directory"), [(SOL, "1", day(1), day(8), 3, 60, BUS, "Jujuy")]
    )
    assert_same_rows(run_report("reporting_gaps"), [(SOL, "1", day(5), day(7), 3)])
    assert_same_rows(
        run_report("line_trend").drop("nombre_empresa", "linea"),
        [(day(1), 10, 10.0, 10.0), (day(4), 0, 5.0, 5.0), (day(8), 50, 20.0, 25.0)],
    )


def test_anomaly_must_exceed_five_median_absolute_deviations(reports_on):
    monday_totals_by_line = {
        "1": [89, 98, 98, 99, 101, 102, 102, 110],
        "steady": [5] * 7 + [500],
        "young": [1, 2, 3, 4, 5, 6, 500],
    }
    trips = [
        make_trip_on_day(6 + 7 * week, total, linea=line)
        for line, totals in monday_totals_by_line.items()
        for week, total in enumerate(totals)
    ]
    anomalies_df = reports_on(trips)("line_anomalies")
    assert_same_rows(anomalies_df, [(SOL, "1", day(6), 89, 100.0, 2.0, "low")])


def test_municipality_demand_and_rollup_subtotals(reports_on):
    trips = [
        make_trip_on_day(6, 20),
        make_trip_on_day(7, 10, None),
        make_trip_on_day(7, 10, municipio=None, tipo_transporte=None),
    ]
    run_report = reports_on([*trips, make_trip_on_day(32, -5, provincia="JUJUY")])
    assert_same_rows(
        run_report("municipality_demand"),
        [
            ("Salta", "Cachi", 30, 2, 15.0, 2, 2, 75.0),
            ("Salta", "Desconocido", 10, 1, 10.0, 1, 1, 25.0),
            ("Jujuy", "Cachi", -5, 1, -5.0, 1, 1, 0.0),
        ],
    )
    assert_same_rows(
        run_report("demand_rollup").filter("month_start IS NULL AND provincia IS NULL"),
        [
            (None, None, None, True, 35, 4, 3),
            (None, None, None, False, 10, 1, 1),
            (None, None, BUS, False, 25, 3, 3),
        ],
    )


def test_market_ranks_break_ties_by_name_and_skip_missing_months(reports_on):
    trips = [
        make_trip_on_day(6, 10, "B"),
        make_trip_on_day(6, 10, "A"),
        make_trip_on_day(32, 50, "C", provincia="JUJUY"),
    ]
    run_report = reports_on(
        [
            *trips,
            make_trip_on_day(60, 10, "A"),
            make_trip_on_day(60, 10, "C"),
            make_trip_on_day(60, 10, "B"),
        ]
    )
    assert_same_rows(
        run_report("operator_market_share"),
        [("C", 60, 1, 60.0, 60.0), ("A", 20, 2, 20.0, 80.0), ("B", 20, 3, 20.0, 100.0)],
    )
    assert_same_rows(
        run_report("monthly_market_share")
        .filter("month(month_start) = 3")
        .drop("month_start"),
        [
            ("A", 10, 100 / 3, 1, None),
            ("B", 10, 100 / 3, 2, None),
            ("C", 10, 100 / 3, 3, 100.0),
        ],
    )
    assert_same_rows(
        run_report("top_operators_by_province"),
        [
            *[("Salta", 1, "A", 20, 40.0), ("Salta", 2, "B", 20, 40.0)],
            *[("Salta", 3, "C", 10, 20.0), ("Jujuy", 1, "C", 50, 100.0)],
        ],
    )
