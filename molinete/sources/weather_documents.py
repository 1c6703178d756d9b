"""Hourly weather documents: an `hourly` struct of parallel arrays of timestamps and readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molinete.columns import DAY
from molinete.frames import with_columns_evaluated_once
from molinete.functions.days import are_hours, day_of_hour
from molinete.functions.measures import finite_or_null
from molinete.sources.status import OK, is_ok

TIME = "time"
TEMPERATURE = "temperature_2m"
RAINFALL = "precipitation"
HOURLY_FIELDS = (TIME, TEMPERATURE, RAINFALL)


def get_shape_error(hourly: Column) -> Column:
    """Return 'no_hourly' or 'unequal_lists' if the arrays cannot be zipped into rows, else null."""
    n_times, n_temperatures, n_rainfalls = (
        F.array_size(hourly[name]) for name in HOURLY_FIELDS
    )
    is_missing_or_empty = (
        F.coalesce(n_times + n_temperatures + n_rainfalls, F.lit(0)) == 0
    )
    has_length_mismatch = (n_times != n_temperatures) | (n_times != n_rainfalls)
    return F.when(is_missing_or_empty, "no_hourly").when(
        has_length_mismatch, "unequal_lists"
    )


def get_hourly_status(hourly: Column) -> Column:
    """Return 'ok', a `get_shape_error` code, or 'bad_value' for a malformed non-null timestamp."""
    has_malformed_time = ~are_hours(hourly[TIME])
    return F.coalesce(
        get_shape_error(hourly), F.when(has_malformed_time, "bad_value"), F.lit(OK)
    )


def validate(documents: DataFrame) -> DataFrame:
    """Add each document's `status`. Unlike a response, a document is valid if all arrays are empty."""
    hourly = F.col("hourly")
    is_empty = sum(F.array_size(hourly[name]) for name in HOURLY_FIELDS) == 0
    return with_columns_evaluated_once(
        documents, status=F.when(is_empty, OK).otherwise(get_hourly_status(hourly))
    )


def explode_hours(validated: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode valid documents into one row per non-null timestamp, keeping `passthrough_columns`.

    Timestamps stay in local time, with no time zone conversion. Non-finite readings become null.
    """
    zipped = F.arrays_zip(
        *[F.col("hourly")[name].alias(name) for name in HOURLY_FIELDS]
    )
    hour = F.col("hour")
    return (
        validated.filter(is_ok())
        .select(*passthrough_columns, F.posexplode(zipped).alias("hour_no", "hour"))
        .filter(hour[TIME].isNotNull())
        .select(
            *passthrough_columns,
            "hour_no",
            hour[TIME].try_cast("timestamp_ntz").alias("local_time"),
            day_of_hour(hour[TIME]).alias(DAY),
            finite_or_null(hour[TEMPERATURE]).alias(TEMPERATURE),
            finite_or_null(hour[RAINFALL]).alias(RAINFALL),
        )
    )
