"""Jobs that fetch weather data and load it into warehouse tables."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molinete.columns import DAY, SITE, WEATHER_COLUMNS
from molinete.errors import EmptyLoadError
from molinete.frames import empty_dataframe
from molinete.functions.days import month_start
from molinete.jobs.reporting import quarantine_rejects
from molinete.lookups import Lookup
from molinete.operators import enrichment, nearest, weather
from molinete.operators.weather import Point
from molinete.period import Period
from molinete.scratch import checkpoint, checkpoint_with_metrics
from molinete.sources import weather_documents, weather_responses
from molinete.sources.lake import SCHEMAS
from molinete.sources.weather_archive import WeatherArchive
from molinete.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


def fetch_missing(
    sites: DataFrame,
    period: Period,
    archive: WeatherArchive,
    landing_table: Table,
    days_per_request: int = 366,
    requests_per_wave: int = 5000,
) -> int:
    """Fetch each site's days missing from `landing_table` and return the number of requests.

    Successful and failed responses are both appended, one batch (wave) at a time. An interrupted
    run loses at most one wave, and the next run requests only what is still missing.
    """
    schema = SCHEMAS["weather_responses"]
    existing = (
        landing_table.read()
        if landing_table.exists()
        else empty_dataframe(landing_table.spark, schema)
    )
    ranges = weather.find_uncovered_ranges(
        sites, weather_responses.parse(existing), period
    )
    requests, metrics = checkpoint_with_metrics(
        _split_date_ranges(ranges, days_per_request), n=F.count("*")
    )
    n_waves = math.ceil(metrics["n"] / requests_per_wave)
    for wave in range(n_waves):
        next_id = (existing.agg(F.max("response_id")).first()[0] or 0) + 1
        wave_requests = requests.filter(
            F.pmod(F.xxhash64(SITE, "start_date"), F.lit(n_waves)) == wave
        )
        responses = archive.ask(wave_requests).withColumns(
            {
                "response_id": F.monotonically_increasing_id() + next_id,
                "fetched_at": F.convert_timezone(
                    None, F.lit(archive.timezone), F.localtimestamp()
                ),
            }
        )
        n_appended = landing_table.append(responses.select(*existing.columns))
        log.info("wave %d of %d landed %d responses", wave + 1, n_waves, n_appended)
        existing = landing_table.read()
    return metrics["n"]


def extract_valid_days(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the latest weather per site and day from raw responses, quarantining invalid ones."""
    return weather.site_days(
        _quarantine_invalid(weather_responses.parse(responses), warehouse)
    )


def read_saved_days(path: str, warehouse: Warehouse) -> DataFrame:
    """Aggregate all weather documents in JSON files into daily rows, quarantining invalid ones."""
    documents = _quarantine_invalid(
        weather_responses.read_json_files(warehouse.spark, path), warehouse
    )
    return weather.aggregate_hourly_to_daily(weather_documents.explode_hours(documents))


def fetch_archive_days(
    archive: WeatherArchive, point: Point, period: Period, warehouse: Warehouse
) -> DataFrame:
    """Return the daily weather for one point, after fetching any days missing from the period."""
    site = warehouse.spark.createDataFrame([point], "latitude double, longitude double")
    site = site.withColumn(SITE, F.xxhash64(*site.columns))
    landing_table = warehouse.weather_responses
    fetch_missing(site, period, archive, landing_table)
    return extract_valid_days(
        weather.filter_responses_by_point(landing_table.read(), site, point), warehouse
    )


def _quarantine_invalid(validated: DataFrame, warehouse: Warehouse) -> DataFrame:
    checkpointed = checkpoint(validated)
    quarantine_rejects(
        "weather responses",
        weather_responses.rejected(checkpointed),
        warehouse.rejected_responses,
    )
    return checkpointed


def _split_date_ranges(ranges: DataFrame, max_days: int) -> DataFrame:
    offset = F.explode(F.sequence(F.lit(0), F.col("n_days") - 1, F.lit(max_days)))
    start = F.date_add("start_date", "offset")
    return ranges.withColumn("offset", offset).select(
        SITE,
        "latitude",
        "longitude",
        start.alias("start_date"),
        F.least(F.date_add(start, max_days - 1), "end_date").alias("end_date"),
    )


def build_site_weather(responses: DataFrame, target: Table) -> int:
    """Overwrite the daily weather table for all sites and return the row count."""
    return target.load(weather.site_days(weather_responses.parse(responses)))


def build_completed_weather(
    sites: DataFrame, site_days: DataFrame, period: Period, target: Table
) -> int:
    """Overwrite `target` with daily weather per site, filling gaps from the nearest site."""
    return target.load(nearest.fill_from_nearest_sites(sites, site_days, period))


def build_local_weather_fact(
    records: DataFrame,
    sites: DataFrame,
    site_days: DataFrame,
    central_days: DataFrame,
    target: Table,
) -> int:
    """Overwrite `target` with served records enriched with their municipality's weather."""
    central_lookup = Lookup.of(central_days)
    if not central_lookup.n_rows:
        raise EmptyLoadError(f"no central weather for {target.path} to fall back on")
    place_lookup = Lookup.of(weather.map_places_to_sites(sites))
    local_lookup = Lookup.of(site_days.select(SITE, DAY, *WEATHER_COLUMNS))
    return target.load(
        enrichment.with_local_weather(
            records, place_lookup, local_lookup, central_lookup
        )
    )


def backfill(fact_table: Table, new_days: DataFrame) -> DataFrame:
    """Backfill missing weather in the fact table from `new_days` and return the updated days.

    Only the affected months are rewritten. The operation is idempotent.
    """
    backfill_days = Lookup.of(
        enrichment.find_backfill_days(fact_table.read(), new_days)
    )
    if backfill_days.n_rows:
        months = backfill_days.rows.agg(F.collect_set(month_start(F.col(DAY)))).first()[
            0
        ]
        fact_table.update(
            months,
            lambda existing: enrichment.backfill_weather(existing, backfill_days),
        )
    log.info(
        "filled the weather of %d days in %s", backfill_days.n_rows, fact_table.path
    )
    return backfill_days.rows.select(DAY)
