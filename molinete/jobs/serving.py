"""Build the serving table and daily mart, and compute the dashboard data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from molinete.columns import (
    DAY,
    FACT_COLUMNS,
    JURISDICTION,
    MODE,
    N_ROWS,
    OPERATOR,
    PASSENGERS,
    PRECIPITATION,
    PROVINCE,
    RAIN,
    TEMP_MAX,
)
from molinete.errors import LoadRejectedError
from molinete.lookups import Lookup
from molinete.operators import demand
from molinete.operators.dashboard import Dashboard, build_view_panels
from molinete.operators.enrichment import with_required_weather
from molinete.operators.selection import Selection
from molinete.operators.serving import serve_fact, serve_raw, with_weekdays
from molinete.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

MART_KEY = (DAY, PROVINCE, JURISDICTION, MODE, OPERATOR)


def build_serving(warehouse: Warehouse) -> int:
    """Materialize the serving table from the fact table and return its row count.

    Raises `MissingTableError` if the fact table does not exist, or `EmptyLoadError` if it produces
    no serving rows.
    """
    n_rows = warehouse.serving.load(serve_fact(warehouse.fact.read()))
    log.info("prepared %d rows in %s", n_rows, warehouse.serving.path)
    return n_rows


def build_serving_from_trips(
    trips: DataFrame, weather_days: DataFrame, target: Table
) -> int:
    """Build the serving table directly from raw trips when no fact table is needed."""
    return target.load(
        with_weekdays(with_required_weather(serve_raw(trips), Lookup.of(weather_days)))
    )


def sync_serving(fact_table: Table, serving_table: Table) -> int:
    """Incrementally update the serving table and return the number of rows prepared.

    Appends process only the new rows. Months that were updated or overwritten are reprocessed.
    """
    n_rows = serving_table.follow(fact_table, serve_fact)
    log.info("prepared %d rows in %s", n_rows, serving_table.path)
    return n_rows


def prepare(warehouse: Warehouse) -> None:
    """Sync the serving table and the mart with the fact table."""
    sync_serving(warehouse.fact, warehouse.serving)
    demand_df = _as_demand(warehouse.serving.read())
    build_mart(demand_df, demand_df, warehouse.mart)


def aggregate_to_mart_grain(demand_df: DataFrame) -> DataFrame:
    """Aggregate weather-enriched demand rows to the grain of the mart."""
    totals_df = demand.aggregate_totals(demand_df, *MART_KEY, RAIN, TEMP_MAX)
    return totals_df.select(*MART_KEY, PASSENGERS, N_ROWS, RAIN, TEMP_MAX)


def build_mart(demand_df: DataFrame, control_df: DataFrame, target: Table) -> int:
    """Overwrite the mart after validating the written files against control totals.

    `control_df` holds the same demand as `demand_df`, in whichever form is cheapest to aggregate.
    """

    def validate_totals(written_df: DataFrame) -> None:
        expected = demand.aggregate_totals(control_df).first()
        actual = demand.aggregate_totals(written_df).first()
        if actual != expected:
            raise LoadRejectedError(
                f"the mart adds up to {actual}, its source to {expected}"
            )

    n_rows = target.load(aggregate_to_mart_grain(demand_df), check=validate_totals)
    log.info("wrote %d rows to %s", n_rows, target.path)
    return n_rows


def read_selected_records(serving_table: Table, selection: Selection) -> DataFrame:
    """Read the serving records matching a selection, pruning months outside its period."""
    return selection.apply(serving_table.read(selection.period))


def refresh_dashboard(serving_table: Table, selection: Selection) -> Dashboard:
    """Compute all panels for a selection from a single scan of the matching serving records."""
    return Dashboard.of(_as_demand(read_selected_records(serving_table, selection)))


def serve_views(serving_table: Table, views: DataFrame) -> DataFrame:
    """Compute the sidebar filter options and panels for all views from one table snapshot."""
    return build_view_panels(_as_demand(serving_table.read()), views)


def _as_demand(records: DataFrame) -> DataFrame:
    return demand.from_records(records.select(*FACT_COLUMNS)).withColumnRenamed(
        PRECIPITATION, RAIN
    )
