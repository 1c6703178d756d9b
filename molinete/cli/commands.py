"""CLI command handlers. Each handler's docstring is used as its help text."""

from __future__ import annotations

import logging
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from molinete.jobs import fact_load, folder_load, revisions, serving
from molinete.jobs.fact_load import LoadOptions
from molinete.jobs.weather import (
    fetch_archive_days,
    backfill,
    build_completed_weather,
    build_local_weather_fact,
    build_site_weather,
    fetch_missing,
    read_saved_days,
)
from molinete.operators import selection, weather
from molinete.operators.cleaning import CleaningOptions
from molinete.operators.selection import Selection
from molinete.operators.weather import Point
from molinete.period import Period
from molinete.plans import catalog
from molinete.plans.inputs import Inputs
from molinete.plans.live import LIVE_TABLES
from molinete.sources import trip_files, weather_responses
from molinete.sources.weather_archive import WeatherArchive
from molinete.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_files(spark: SparkSession, options: Namespace) -> None:
    """Load CSV files into the fact table, with weather from saved responses or the archive."""
    warehouse = _get_warehouse(spark, options)
    if options.archive:
        archive = WeatherArchive(options.archive)
        weather_days = fetch_archive_days(
            archive, _get_point(options), _get_period(options), warehouse
        )
    else:
        weather_days = read_saved_days(options.weather, warehouse)
    folder_load.load_folder(
        options.trips, weather_days, warehouse, _build_load_options(options)
    )


def account_files(spark: SparkSession, options: Namespace) -> None:
    """List each file in the latest folder load with its status and its fact table totals."""
    _write_or_show(folder_load.reconcile_files(_get_warehouse(spark, options)), options)


def load_deliveries(spark: SparkSession, options: Namespace) -> None:
    """Load the trip file and weather response landing tables into the fact table."""
    inputs = Inputs(spark, options.data)
    fact_load.load_deliveries(
        trip_files.read_delivery(inputs.trip_files()),
        inputs.weather_responses(),
        inputs.weather_sites(),
        _get_warehouse(spark, options),
        _get_point(options),
        _build_load_options(options),
    )


def load_trips(spark: SparkSession, options: Namespace) -> None:
    """Load previously extracted trips and weather documents into the fact table."""
    inputs = Inputs(spark, options.data)
    target = _get_warehouse(spark, options).fact
    trips = inputs.trips_as_stored()
    weather_days = inputs.central_days()
    fact_load.load_fact(trips, weather_days, target, _build_load_options(options))


def append_months(spark: SparkSession, options: Namespace) -> None:
    """Append each complete arrival month that is not yet in the fact table."""
    inputs = Inputs(spark, options.data)
    target = _get_warehouse(spark, options).fact
    trips = inputs.trips_as_stored()
    weather_days = inputs.central_days()
    fact_load.append_new_months(trips, weather_days, target, options.before)


def fetch_weather(spark: SparkSession, options: Namespace) -> None:
    """Fetch each site's missing days from the weather archive and store the raw responses."""
    sites = Inputs(spark, options.data).weather_sites()
    archive = WeatherArchive(options.archive)
    fetch_missing(
        sites,
        _get_period(options),
        archive,
        _get_warehouse(spark, options).weather_responses,
    )


def backfill_weather(spark: SparkSession, options: Namespace) -> None:
    """Backfill missing weather in the fact table from archive responses, without a reload."""
    inputs = Inputs(spark, options.data)
    warehouse = _get_warehouse(spark, options)
    responses = weather.filter_responses_by_point(
        _read_weather_responses(inputs, warehouse),
        inputs.weather_sites(),
        _get_point(options),
    )
    backfill(warehouse.fact, weather.site_days(weather_responses.parse(responses)))


def localize_weather(spark: SparkSession, options: Namespace) -> None:
    """Store daily weather per site, and the serving records enriched with local weather."""
    inputs = Inputs(spark, options.data)
    warehouse = _get_warehouse(spark, options)
    build_site_weather(
        _read_weather_responses(inputs, warehouse), warehouse.site_weather
    )
    build_local_weather_fact(
        warehouse.serving.read(),
        inputs.weather_sites(),
        warehouse.site_weather.read(),
        inputs.central_days(),
        warehouse.local_weather_fact,
    )


def complete_weather(spark: SparkSession, options: Namespace) -> None:
    """Store daily weather per site, imputing missing days from the nearest site."""
    inputs = Inputs(spark, options.data)
    warehouse = _get_warehouse(spark, options)
    site_days = weather.site_days(
        weather_responses.parse(_read_weather_responses(inputs, warehouse))
    )
    target = warehouse.completed_weather
    build_completed_weather(
        inputs.weather_sites(), site_days, _get_period(options), target
    )


def merge_revisions(spark: SparkSession, options: Namespace) -> None:
    """Merge the published corrections into the table of passengers per line and day."""
    inputs = Inputs(spark, options.data)
    target = _get_warehouse(spark, options).line_days
    if options.rebuild or not target.exists():
        revisions.build_line_days(inputs.trips(), target)
    revisions.merge_revisions(inputs.trip_revisions(), target)


def prepare(spark: SparkSession, options: Namespace) -> None:
    """Sync the serving table and the daily mart with the fact table."""
    serving.prepare(_get_warehouse(spark, options))


def dashboard(spark: SparkSession, options: Namespace) -> None:
    """Output the sidebar filter options, cards and all chart data for one selection."""
    warehouse = _get_warehouse(spark, options)
    filters = Selection(
        options.first_day, options.last_day, options.province, options.jurisdiction
    )
    filter_options = selection.options(warehouse.mart.read(), filters).orderBy(
        "selector", "option_no"
    )
    dashboard_data = serving.refresh_dashboard(warehouse.serving, filters)
    for name, df in {
        "choices": filter_options,
        "cards": dashboard_data.cards,
        **dashboard_data.panels,
    }.items():
        _write_or_show(df, options, name)


def serve_views(spark: SparkSession, options: Namespace) -> None:
    """Output the sidebar filter options and panels for every saved view, from the serving table."""
    views = Inputs(spark, options.data).saved_views()
    _write_or_show(
        serving.serve_views(_get_warehouse(spark, options).serving, views), options
    )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming query that updates a live table as new input files arrive."""
    inputs = Inputs(spark, options.data)
    live_table = LIVE_TABLES[options.name](_get_warehouse(spark, options), inputs)
    live_table.start(inputs, options.every, options.files_per_batch).awaitTermination()


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a table into a few large files and print the folders it no longer uses."""
    table = _get_warehouse(spark, options).table(options.table)
    table.compact()
    print(*table.unused_folders(), sep="\n")


def report(spark: SparkSession, options: Namespace) -> None:
    """Run a named report over the input tables."""
    _write_or_show(
        catalog.discover_reports()[options.name](spark, options.data), options
    )


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL query over the warehouse tables, each exposed as a view named after its folder."""
    _get_warehouse(spark, options).create_views()
    _write_or_show(spark.sql(options.query), options)


def _get_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.table)


def _get_point(options: Namespace) -> Point:
    return Point(options.latitude, options.longitude)


def _get_period(options: Namespace) -> Period:
    return Period(options.first_day, options.last_day)


def _build_load_options(options: Namespace) -> LoadOptions:
    cleaning = CleaningOptions(options.province, options.day_format)
    return LoadOptions(_get_period(options), cleaning, options.mode)


def _read_weather_responses(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Union the input table's weather responses with any stored by `fetch_weather`."""
    input_responses = inputs.weather_responses()
    fetched_table = warehouse.weather_responses
    return (
        input_responses.unionByName(fetched_table.read())
        if fetched_table.exists()
        else input_responses
    )


def _write_or_show(rows: DataFrame, options: Namespace, part: str = "") -> None:
    if options.output:
        output_path = f"{options.output}/{part}"
        rows.write.save(output_path, options.format, header=True)
        log.info("wrote %s", output_path)
    else:
        print(part)
        rows.show(options.rows, truncate=60)
