"""Tests for dashboard KPIs, charts and sidebar filters, using data that can be checked by hand."""

from datetime import date

import pytest

from molinete.operators import demand, kpis, market, selection
from molinete.operators.dashboard import Dashboard
from molinete.operators.kpis import HeatRule
from molinete.operators.selection import Selection
from molinete.warehouse import schemas
from tests.support.rows import assert_same_rows, frame, to_tuples


def january(day):
    """Return the given day of January 2025. The 6th is a Monday."""
    return date(2025, 1, day)


@pytest.fixture(scope="module")
def mart():
    return frame(
        schemas.MART,
        [
            (january(6), "Buenos Aires", "CABA", "Subte", "Sur", 3000, 2, 0.0, 20.0),
            (january(6), "Salta", "Municipal", None, "Norte", 1000, 1, 0.0, 20.0),
            (january(7), "Buenos Aires", "CABA", "Subte", "Norte", 1500, 3, 2.5, 31.0),
            (
                january(11),
                "Buenos Aires",
                "Nacional",
                "Tren",
                "Sur",
                2000,
                1,
                0.0,
                30.0,
            ),
            (
                january(20),
                "Buenos Aires",
                "CABA",
                "Subte",
                "Norte",
                2000,
                2,
                None,
                None,
            ),
        ],
    )


@pytest.fixture(scope="module")
def panels(mart):
    return Dashboard.of(mart)


def test_headline_kpis(panels):
    assert panels.kpi.first().asDict() == pytest.approx(
        {
            "d_lluvia": 1500,
            "d_seco": 3000,
            "imp_lluvia": -50,
            "umbral": 30,
            "d_calor": 1750,
            "d_fresco": 4000,
            "imp_calor": -56.25,
            "p_fin": 2000,
            "p_lab": 2500,
            "imp_finde": -20,
            "top_empresa": "Sur",
            "pasajeros_top": 5000,
            "cuota": 5000 / 95,
        }
    )


def test_cards(panels):
    assert to_tuples(panels.cards) == [
        (1, "Impacto lluvias", "1.500 pas/día", "-50.0% vs secos", "neg"),
        (2, "Impacto calor (≥30°C)", "1.750 pas/día", "-56.2% vs templados", "neg"),
        (3, "Fin de semana", "2.000 pas/día", "-20.0% vs laborales", "neg"),
        (4, "Empresa líder", "Sur", "52.6% cuota de mercado", "neutral"),
    ]


def test_heat_threshold_falls_back_to_quantile_when_no_day_exceeds_limit(mart):
    weather_df = mart.select("dia_transporte", "lluvia", "temp_max").distinct()
    kpi_row = kpis.headline(
        demand.compute_marginal_totals(mart), weather_df, heat=HeatRule(degrees=31)
    ).first()
    assert (kpi_row.umbral, kpi_row.d_calor, kpi_row.d_fresco) == pytest.approx(
        (30.6, 1500, 3000)
    )


def test_trend_window_uses_rows_not_calendar_days(panels):
    assert_same_rows(
        panels.trend,
        [
            (january(6), "Subte", 3000, 3000.0),
            (january(7), "Subte", 1500, 2250.0),
            (january(11), "Tren", 2000, 2000.0),
            (january(20), "Subte", 2000, 6500 / 3),
        ],
    )


def test_rain_chart_averages_per_record_and_treats_null_weather_as_dry(panels):
    assert_same_rows(
        panels.rain,
        [
            ("Subte", "Seco", 4, 1250.0),
            ("Subte", "Lluvia", 3, 500.0),
            ("Tren", "Seco", 1, 2000.0),
        ],
    )


def test_heatmap_includes_all_weekdays(panels):
    assert to_tuples(panels.week) == [
        ("Subte", 2500, 1500, 0, 0, 0, 0, 0),
        ("Tren", 0, 0, 0, 0, 0, 2000, 0),
    ]


def test_top_operators_are_sorted_ascending_with_share_of_grand_total(mart, panels):
    assert to_tuples(panels.top.drop("cuota")) == [(2, "Norte", 4500), (1, "Sur", 5000)]
    assert_same_rows(market.top_operators(mart, k=1), [(1, "Sur", 5000, 5000 / 95)])


def test_empty_selection_returns_only_kpis(mart):
    empty_dashboard = Dashboard.of(mart, Selection(province="Atlántida"))
    assert [row.panel for row in empty_dashboard.as_one_table().collect()] == [
        "kpi"
    ] * 12
    assert [(card.title, card.headline) for card in empty_dashboard.cards.collect()][
        1::2
    ] == [
        ("Impacto calor (≥nan°C)", "0 pas/día"),
        ("Empresa líder", "Sin Datos"),
    ]


@pytest.mark.parametrize(
    "chosen, n_rows",
    [
        (Selection(), 5),
        (Selection(january(7), january(11)), 2),
        (Selection(january(11), january(7)), 0),
        (Selection(first_day=january(11)), 5),
        (Selection(province="salta"), 0),
        (Selection(province="Salta", jurisdiction="CABA"), 1),
        (Selection(province=None, jurisdiction="CABA"), 5),
        (Selection(province="Buenos Aires"), 4),
        (Selection(province="Buenos Aires", jurisdiction="CABA"), 3),
    ],
)
def test_selection_filters_rows(mart, chosen, n_rows):
    assert len(chosen.apply(mart).collect()) == n_rows


@pytest.mark.parametrize(
    "province, jurisdictions",
    [("Buenos Aires", ["Todas", "CABA", "Nacional"]), ("Salta", [])],
)
def test_filter_options_cascade(mart, province, jurisdictions):
    assert_same_rows(
        selection.options(mart, Selection(january(7), january(11), province)),
        [
            *[("periodo", 0, "2025-01-06"), ("periodo", 1, "2025-01-20")],
            *[("provincia", 0, "Todas"), ("provincia", 1, "Buenos Aires")],
            *[
                ("jurisdiccion", *indexed_option)
                for indexed_option in enumerate(jurisdictions)
            ],
        ],
    )
