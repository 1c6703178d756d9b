"""Daily weather transformations for the central reference point and individual sites."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molinete.columns import (
    DAY,
    PLACE_KEY,
    PRECIPITATION,
    RAIN,
    SITE,
    TEMP_MAX,
    TEMP_MEAN,
    TEMP_MIN,
)
from molinete.functions.days import day_of_hour
from molinete.functions.measures import finite_or_null
from molinete.operators.ranking import get_latest_per_key
from molinete.operators.series import find_gaps
from molinete.operators.serving import with_display_names
from molinete.period import Period
from molinete.sources import weather_documents
from molinete.sources.status import is_ok
from molinete.sources.weather_documents import RAINFALL, TEMPERATURE, TIME

FETCH_ORDER = ("fetched_at", "response_id")

_MILLION = 1e6


class Point(NamedTuple):
    latitude: float
    longitude: float


# The centre of Buenos Aires, used as a proxy for nationwide weather.
CENTRAL_POINT = Point(-34.6037, -58.3816)


def aggregate_hourly_to_daily(hourly_weather: DataFrame, *keys: str) -> DataFrame:
    """Compute mean, max and min temperature (to one decimal) and total rainfall per key and day.

    Null readings are ignored. A day with no readings has null temperatures and zero rainfall.
    """
    mean_tenths = F.try_divide(
        _sum_in_millionths(TEMPERATURE), F.count(TEMPERATURE) * _MILLION / 10
    )
    return hourly_weather.groupBy(*keys, DAY).agg(
        (F.bround(mean_tenths) / 10).alias(TEMP_MEAN),
        F.bround(F.max(TEMPERATURE), 1).alias(TEMP_MAX),
        F.bround(F.min(TEMPERATURE), 1).alias(TEMP_MIN),
        F.coalesce(_sum_in_millionths(RAINFALL) / _MILLION, F.lit(0.0)).alias(
            PRECIPITATION
        ),
    )


def _sum_in_millionths(column_name: str) -> Column:
    """Sum readings scaled by one million to avoid floating-point error.

    Floating-point sums depend on row order, so a mean of 22.25 could round either way. Scaling
    turns readings with up to six decimal places into whole numbers, which sum exactly.
    """
    scaled = F.col(column_name) * _MILLION
    rounded = F.rint(scaled)
    return F.sum(
        F.when(rounded / _MILLION == F.col(column_name), rounded).otherwise(scaled)
    )


def central_days(documents: DataFrame) -> DataFrame:
    """Aggregate hourly readings from all valid documents into one row per day."""
    return aggregate_hourly_to_daily(
        weather_documents.explode_hours(weather_documents.validate(documents))
    )


def explode_response_days(parsed_responses: DataFrame) -> DataFrame:
    """Return one row per valid response and day it covers."""
    fetch_keys = (SITE, *FETCH_ORDER)
    return aggregate_hourly_to_daily(
        weather_documents.explode_hours(parsed_responses, *fetch_keys), *fetch_keys
    )


def keep_latest_fetch(daily_weather: DataFrame) -> DataFrame:
    """Deduplicate by site and day, keeping only the latest fetch."""
    return get_latest_per_key(daily_weather, (SITE, DAY), FETCH_ORDER)


def site_days(parsed_responses: DataFrame) -> DataFrame:
    return keep_latest_fetch(explode_response_days(parsed_responses))


def filter_responses_by_point(
    responses: DataFrame, sites: DataFrame, point: Point
) -> DataFrame:
    """Filter responses to the site at exactly `point`, using the lowest ID if several match.

    The site ID is collected first so that the filter can be pushed down to the scan.
    """
    matches_point = (F.col("latitude") == point.latitude) & (
        F.col("longitude") == point.longitude
    )
    (site_id,) = sites.filter(matches_point).agg(F.min(SITE)).first()
    return responses.filter(F.col(SITE) == F.lit(site_id))


def map_places_to_sites(sites: DataFrame) -> DataFrame:
    """Map each place, normalized to its display name, to its lowest site ID."""
    normalized = with_display_names(
        sites.select(SITE, *PLACE_KEY).dropna(subset=list(PLACE_KEY))
    )
    return normalized.groupBy(*PLACE_KEY).agg(F.min(SITE).alias(SITE))


def conditions(daily_weather: DataFrame) -> DataFrame:
    """Select the columns used by the analyses: the date, `lluvia` and `temp_max`."""
    return daily_weather.select(DAY, F.col(PRECIPITATION).alias(RAIN), TEMP_MAX)


def get_forecast_conditions(forecasts: DataFrame, as_of_date: Column) -> DataFrame:
    """Return `conditions` for days after `as_of_date`, from the latest forecasts issued by then.

    Rainfall and temperature each use their latest finite value. The highest ID breaks ties.
    """

    def get_latest_value(column_name: str) -> Column:
        value = finite_or_null(F.col(column_name))
        return F.max_by(
            value, F.when(value.isNotNull(), F.struct("issued_at", "forecast_id"))
        )

    available = forecasts.filter(
        (F.to_date("issued_at") <= as_of_date) & (F.col("forecast_day") > as_of_date)
    )
    by_day = available.groupBy(F.col("forecast_day").alias(DAY))
    return by_day.agg(
        get_latest_value(PRECIPITATION).alias(RAIN),
        get_latest_value(TEMP_MAX).alias(TEMP_MAX),
    )


def find_uncovered_ranges(
    sites: DataFrame, parsed_responses: DataFrame, period: Period
) -> DataFrame:
    """Find each site's date ranges within `period` that no valid response covers."""
    response_days = F.array_distinct(F.transform(F.col("hourly")[TIME], day_of_hour))
    covered = (
        parsed_responses.filter(is_ok())
        .select(SITE, F.explode(response_days).alias(DAY))
        .filter(period.contains(F.col(DAY)))
    )
    # Add sentinel dates just outside the period so that leading and trailing gaps are detected.
    sentinel_days = F.array(
        F.date_sub(F.lit(period.first), 1), F.date_add(F.lit(period.last), 1)
    )
    sentinel_rows = sites.filter(F.lit(period.first <= period.last)).select(
        SITE, F.explode(sentinel_days).alias(DAY)
    )
    return (
        find_gaps(covered.unionByName(sentinel_rows).distinct(), [SITE])
        .withColumnsRenamed({"first_day": "start_date", "last_day": "end_date"})
        .join(sites.select(SITE, "latitude", "longitude"), SITE)
    )
