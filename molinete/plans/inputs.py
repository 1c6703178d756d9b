"""Input datasets shared across reports."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame

from molinete.columns import LINE_KEY
from molinete.errors import MissingTableError, EmptyLoadError
from molinete.frames import empty_dataframe
from molinete.operators import demand, fortnights, weather
from molinete.period import Period
from molinete.sources import weather_responses
from molinete.sources.lake import Lake
from molinete.warehouse import Table

log = logging.getLogger(__name__)

# Default date range for jobs that fetch and load weather data.
WEATHER_YEAR = Period(date(2025, 1, 1), date(2025, 12, 31))


class Inputs(Lake):
    """Input tables and their common preprocessing steps."""

    def coarse_demand(self, *dimensions: str) -> DataFrame:
        return demand.coarse(self.trips(), *dimensions)

    def fine_demand(self, *dimensions: str) -> DataFrame:
        return demand.fine(self.trips(), *dimensions)

    def line_days(self) -> DataFrame:
        return fortnights.aggregate_daily(self.trips_in_small_splits(), LINE_KEY)

    def central_days(self) -> DataFrame:
        return weather.central_days(self.weather_docs())

    def conditions(self) -> DataFrame:
        return weather.conditions(self.central_days())

    def parsed_responses(self) -> DataFrame:
        return weather_responses.parse(self.weather_responses())

    def site_days(self) -> DataFrame:
        return weather.site_days(self.parsed_responses())

    def central_site_days(self) -> DataFrame:
        responses = self.weather_responses()
        sites = self.weather_sites()
        central_responses = weather.filter_responses_by_point(
            responses, sites, weather.CENTRAL_POINT
        )
        return weather.site_days(weather_responses.parse(central_responses))


@contextmanager
def empty_input_allowed() -> Iterator[None]:
    """Log and suppress empty-load and missing-table errors so a report can return no rows."""
    try:
        yield
    except (EmptyLoadError, MissingTableError) as error:
        log.error("nothing was stored: %s", error)


def read_or_empty(table: Table, schema: str) -> DataFrame:
    """Read the `schema` columns from a table, or return an empty DataFrame if it does not exist."""
    empty_df = empty_dataframe(table.spark, schema)
    return table.read().select(*empty_df.columns) if table.exists() else empty_df
