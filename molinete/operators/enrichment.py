"""Enrich trip records with weather data. Records for days without weather are preserved."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molinete.columns import DAY, PLACE_KEY, SITE, TRIP_COLUMNS, WEATHER_COLUMNS
from molinete.frames import rename_conflicting_columns, unique_column_name
from molinete.lookups import Lookup


def with_optional_weather(trips: DataFrame, daily_weather: Lookup) -> DataFrame:
    """Left join the four weather columns by day, leaving them null for days without weather.

    An input column whose name conflicts with one of them is renamed to `<name>_input`.
    """
    renamed = rename_conflicting_columns(trips, *WEATHER_COLUMNS)
    return renamed.join(
        daily_weather.for_join().select(DAY, *WEATHER_COLUMNS), DAY, "left"
    )


def with_required_weather(trips: DataFrame, daily_weather: Lookup) -> DataFrame:
    """Like `with_optional_weather`, but return no rows if the weather lookup is empty.

    That means weather extraction failed, and a load must not overwrite good rows with rows that
    lack weather.
    """
    return with_optional_weather(trips, daily_weather).filter(
        F.lit(daily_weather.n_rows > 0)
    )


def with_local_weather(
    records: DataFrame,
    place_sites: Lookup,
    site_weather: Lookup,
    central_weather: Lookup,
) -> DataFrame:
    """Return served records' trip columns plus `site_id`, `weather_source` and weather columns.

    All four weather values come from one source: the place's own site if it has data for the day
    ('local'), falling back to the central point ('central'). Otherwise they are null ('none').
    """
    weather = F.struct(*WEATHER_COLUMNS)
    local = F.col("local")
    central = F.col("central")
    source = F.when(local.isNotNull(), "local").when(central.isNotNull(), "central")
    return (
        records.join(place_sites.for_join(), list(PLACE_KEY), "left")
        .join(
            site_weather.for_join().select(SITE, DAY, weather.alias("local")),
            [SITE, DAY],
            "left",
        )
        .join(
            central_weather.for_join().select(DAY, weather.alias("central")),
            DAY,
            "left",
        )
        .select(
            *TRIP_COLUMNS,
            SITE,
            source.otherwise("none").alias("weather_source"),
            *[F.coalesce(local, central)[name].alias(name) for name in WEATHER_COLUMNS],
        )
    )


def find_backfill_days(fact: DataFrame, new_weather: DataFrame) -> DataFrame:
    """Return the `new_weather` rows for days where the fact table has records without any weather.

    Each column gets its own null check, so a Parquet scan can skip row groups with no nulls.
    """
    is_missing = reduce(and_, map(F.isnull, WEATHER_COLUMNS))
    missing_days = fact.filter(is_missing).select(DAY).distinct()
    return new_weather.select(DAY, *WEATHER_COLUMNS).join(missing_days, DAY)


def backfill_weather(fact: DataFrame, new_weather: Lookup) -> DataFrame:
    """Backfill weather by day where all four values are null. Other records are unchanged."""
    is_missing = F.coalesce(*WEATHER_COLUMNS).isNull()
    backfill_col = unique_column_name(fact, "offer")
    updates = new_weather.for_join().select(
        DAY, F.struct(*WEATHER_COLUMNS).alias(backfill_col)
    )
    filled_columns = {
        name: F.when(is_missing, F.col(backfill_col)[name]).otherwise(F.col(name))
        for name in WEATHER_COLUMNS
    }
    return (
        fact.join(updates, DAY, "left").withColumns(filled_columns).drop(backfill_col)
    )
