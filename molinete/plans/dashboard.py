"""Reports for the dashboard's KPIs and charts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from molinete.columns import (
    DAY,
    MODE,
    MONTH,
    OPERATOR,
    PASSENGERS,
    PLACE_KEY,
    RAIN,
    TEMP_MAX,
    WEEKEND,
)
from molinete.frames import empty_dataframe
from molinete.functions.names import BUENOS_AIRES, CAPITAL
from molinete.jobs import serving
from molinete.lookups import Lookup
from molinete.operators import charts, kpis, market, selection
from molinete.operators.cards import build_kpi_cards
from molinete.operators.demand import (
    compute_marginal_totals_from_raw,
    compute_marginal_totals,
    with_travel_month,
)
from molinete.operators.selection import AREA_KEY, Selection
from molinete.operators.serving import with_weekdays
from molinete.plans.inputs import Inputs, empty_input_allowed
from molinete.warehouse import Table, Warehouse, schemas

WINTER_IN_THE_CAPITAL = Selection(
    date(2025, 6, 1), date(2025, 8, 31), BUENOS_AIRES, CAPITAL
)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rain, heat and weekend effects on daily ridership, and the top operator's share."""
    inputs = Inputs(spark, data_dir)
    return kpis.headline(
        compute_marginal_totals_from_raw(inputs.trips()), inputs.conditions()
    )


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the four headline KPI cards for display."""
    return build_kpi_cards(dashboard_kpis(spark, data_dir))


def province_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline KPIs per province and per Buenos Aires jurisdiction."""
    inputs = Inputs(spark, data_dir)
    return kpis.compute_area_kpis(
        compute_marginal_totals_from_raw(inputs.trips(), AREA_KEY), inputs.conditions()
    )


def municipality_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline KPIs per municipality."""
    inputs = Inputs(spark, data_dir)
    municipality_totals = compute_marginal_totals(
        inputs.fine_demand(DAY, *PLACE_KEY, OPERATOR), PLACE_KEY
    )
    return kpis.headline(
        municipality_totals, Lookup.of(inputs.conditions()).for_join(), PLACE_KEY
    )


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline KPIs per month, with a separate heat threshold for each."""
    inputs = Inputs(spark, data_dir)
    monthly_totals = compute_marginal_totals_from_raw(
        with_travel_month(inputs.trips()), [MONTH]
    )
    return kpis.headline(monthly_totals, inputs.conditions(), [MONTH])


def saved_view_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline KPIs for each saved view."""
    inputs = Inputs(spark, data_dir)
    demand = inputs.fine_demand(DAY, *AREA_KEY, OPERATOR)
    return kpis.compute_view_kpis(demand, inputs.conditions(), inputs.saved_views())


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national daily passenger totals with weather and weekday columns."""
    inputs = Inputs(spark, data_dir)
    totals = with_weekdays(
        kpis.compute_daily_totals(inputs.coarse_demand(DAY), inputs.conditions())
    )
    return totals.select(DAY, PASSENGERS, RAIN, TEMP_MAX, "dia_semana_es", WEEKEND)


def demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily passengers per mode with a rolling mean over seven reported days."""
    return charts.demand_trend(
        Inputs(spark, data_dir).coarse_demand(DAY, MODE)
    ).orderBy(DAY, MODE)


def rain_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean passengers per record on rainy and dry days for each mode."""
    inputs = Inputs(spark, data_dir)
    return charts.compute_rain_by_mode(
        inputs.coarse_demand(DAY, MODE), inputs.conditions()
    )


def weekday_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean daily passengers per mode, pivoted by weekday."""
    return charts.build_weekday_heatmap(
        Inputs(spark, data_dir).coarse_demand(DAY, MODE)
    )


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean daily passengers as one row per mode and weekday, with axis labels."""
    return charts.compute_weekday_profile(
        Inputs(spark, data_dir).coarse_demand(DAY, MODE)
    )


def top_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten operators by passenger count, with their market shares."""
    return market.top_operators(Inputs(spark, data_dir).coarse_demand(OPERATOR))


def filter_options(
    spark: SparkSession, data_dir: str, chosen: Selection = WINTER_IN_THE_CAPITAL
) -> DataFrame:
    """Return the sidebar filter options for a selection (default: winter in the capital)."""
    return selection.options(
        Inputs(spark, data_dir).coarse_demand(DAY, *AREA_KEY), chosen
    )


def dashboard_slice(
    spark: SparkSession, data_dir: str, chosen: Selection = WINTER_IN_THE_CAPITAL
) -> DataFrame:
    """Return the serving records matching a selection (default: winter in the capital)."""
    return serving.read_selected_records(
        _rebuild_prepared_table(Inputs(spark, data_dir)), chosen
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, chosen: Selection = WINTER_IN_THE_CAPITAL
) -> DataFrame:
    """Compute all dashboard metrics for a selection (default: winter in the capital)."""
    return serving.refresh_dashboard(
        _rebuild_prepared_table(Inputs(spark, data_dir)), chosen
    ).as_one_table()


def dashboard_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the filter options and all dashboard metrics for each saved view."""
    inputs = Inputs(spark, data_dir)
    return serving.serve_views(_rebuild_prepared_table(inputs), inputs.saved_views())


def _rebuild_prepared_table(inputs: Inputs) -> Table:
    """Rebuild the serving table. A dashboard does this once and reuses it for every request."""
    target = Warehouse.scratch(inputs.spark).serving
    with empty_input_allowed():
        serving.build_serving_from_trips(inputs.trips(), inputs.central_days(), target)
    if not target.exists():
        target.replace(empty_dataframe(inputs.spark, schemas.SERVING))
    return target
