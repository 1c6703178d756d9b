"""Reports that ingest, validate and clean source data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from molinete.columns import TRIP_COLUMNS
from molinete.jobs.reporting import log_rejections
from molinete.jobs.weather import build_completed_weather, build_site_weather
from molinete.operators import cleaning, weather
from molinete.plans.inputs import (
    WEATHER_YEAR,
    Inputs,
    empty_input_allowed,
    read_or_empty,
)
from molinete.scratch import checkpoint
from molinete.sources import trip_files, weather_documents, weather_responses
from molinete.warehouse import Warehouse, schemas

log = logging.getLogger(__name__)


def trip_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source CSV file's encoding, validation status and any rejection reason."""
    files = Inputs(spark, data_dir).trip_files()
    validation_results = checkpoint(
        trip_files.validate(files.select("file_id", "content"))
    )
    log_rejections("trip files", validation_results)
    return validation_results


def trip_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records from all readable CSV files, regardless of encoding or layout."""
    files = Inputs(spark, data_dir).trip_files()
    return trip_files.read_records(files.select("file_id", "content"))


def trips_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with parsed dates, normalized locations and integer passenger counts."""
    cleaned, counts = cleaning.clean_and_count(Inputs(spark, data_dir).trips())
    log.info("dropped %d of %d trips for their day", counts.bad_day, counts.read)
    return cleaned.select(*TRIP_COLUMNS)


def weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid weather documents into one row per hourly reading."""
    documents = weather_documents.validate(Inputs(spark, data_dir).weather_docs())
    log_rejections("weather documents", documents)
    return weather_documents.explode_hours(documents, "doc_id")


def weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mean, max and min temperature and total rainfall at the central point."""
    return Inputs(spark, data_dir).central_days()


def weather_response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and date coverage of each weather archive response."""
    validation_results = checkpoint(
        weather_responses.summarize(Inputs(spark, data_dir).parsed_responses())
    )
    log_rejections("weather responses", validation_results)
    return validation_results


def site_weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read the site weather table, using the latest fetch per site and day."""
    target = Warehouse.scratch(spark).site_weather
    with empty_input_allowed():
        build_site_weather(Inputs(spark, data_dir).weather_responses(), target)
    return read_or_empty(target, schemas.SITE_WEATHER)


def nearest_site_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a year of daily weather per site, imputing gaps from the nearest site with data."""
    inputs = Inputs(spark, data_dir)
    target = Warehouse.scratch(spark).completed_weather
    with empty_input_allowed():
        build_completed_weather(
            inputs.weather_sites(), inputs.site_days(), WEATHER_YEAR, target
        )
    return read_or_empty(target, schemas.COMPLETED_WEATHER)


def weather_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's date ranges in `WEATHER_YEAR` that are still missing weather data."""
    inputs = Inputs(spark, data_dir)
    return weather.find_uncovered_ranges(
        inputs.weather_sites(), inputs.parsed_responses(), WEATHER_YEAR
    )
