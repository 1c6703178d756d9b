"""Parse raw weather archive responses: an `http_status` and a `body` that should be JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from molinete.columns import SITE
from molinete.errors import opening
from molinete.frames import with_columns_evaluated_once
from molinete.functions.days import day_of_hour
from molinete.sources.lake import HOURLY_SCHEMA
from molinete.sources.status import STATUS, is_ok
from molinete.sources.weather_documents import TIME, get_hourly_status, get_shape_error

MIN_HTTP_ERROR_STATUS = 400

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
# A string column accepts any JSON value, so this schema checks only that the fields are arrays.
_HOURLY_STRING_SCHEMA = HOURLY_SCHEMA.replace("double", "string")


def parse(responses: DataFrame) -> DataFrame:
    """Replace `body` with its parsed `hourly` arrays and add a `status`.

    The status is 'ok' or the first error found: 'no_response', 'http_error', 'bad_json',
    'no_hourly', 'unequal_lists' or 'bad_value'. A body that matches the schema is parsed once;
    only the others are parsed again to classify the error.
    """
    body = F.col("body")
    http_status = F.col("http_status")
    typed = F.col("typed")
    hourly = F.get(typed["values"], 0)["hourly"]
    hourly_strings = F.from_json(
        body, f"hourly {_HOURLY_STRING_SCHEMA}", _STRICT_JSON_OPTIONS
    )["hourly"]
    status = (
        F.when(http_status.isNull() | body.isNull(), "no_response")
        .when(http_status >= MIN_HTTP_ERROR_STATUS, "http_error")
        .when(_is_single_object(typed, body), get_hourly_status(hourly))
        .when(~_is_single_object(F.col("untyped"), body), "bad_json")
        .otherwise(F.coalesce(get_shape_error(hourly_strings), F.lit("bad_value")))
    )
    parsed = with_columns_evaluated_once(
        responses, typed=_parse_with_sentinel(body, f"hourly: {HOURLY_SCHEMA}")
    )
    parsed = with_columns_evaluated_once(
        parsed,
        untyped=F.when(~_is_single_object(typed, body), _parse_with_sentinel(body)),
    )
    return with_columns_evaluated_once(parsed, hourly=hourly, status=status).drop(
        "body", "typed", "untyped"
    )


def summarize(parsed: DataFrame) -> DataFrame:
    """Return one row per response with its status and, if valid, its hour count and date range."""
    times = F.when(is_ok(), F.col("hourly")[TIME])
    return parsed.select(
        "response_id",
        SITE,
        STATUS,
        F.coalesce(F.array_size(F.array_compact(times)), F.lit(0))
        .cast("bigint")
        .alias("n_hours"),
        day_of_hour(F.array_min(times)).alias("first_day"),
        day_of_hour(F.array_max(times)).alias("last_day"),
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the invalid responses, with the rejection reason in `status`."""
    return parsed.filter(~is_ok()).drop("hourly")


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Read saved responses, one JSON document per file, as validated weather documents."""
    with opening(path):
        raw_files = spark.read.text(path, wholetext=True)
    responses = raw_files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )
    return parse(responses).drop("http_status")


def _parse_with_sentinel(body: Column, *fields: str) -> Column:
    """Parse the body as the first element of a JSON array that ends with a sentinel.

    `from_json` stops after one value and ignores trailing content. The sentinel is the array's
    second element only if the body contains exactly one JSON value.
    """
    wrapped_json = F.concat(
        F.lit('{"values":['),
        body,
        F.lit(',{"seal":"'),
        _build_sentinel(body),
        F.lit('"}]}'),
    )
    element_fields = ", ".join([*fields, "seal: string"])
    return F.from_json(
        wrapped_json,
        f"values array<struct<{element_fields}>>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )


def _is_single_object(parsed: Column, body: Column) -> Column:
    values = parsed["values"]
    sentinel_matches = F.get(values, 1)["seal"].eqNullSafe(_build_sentinel(body))
    return (
        parsed["unreadable"].isNull() & F.get(values, 0).isNotNull() & sentinel_matches
    )


def _build_sentinel(body: Column) -> Column:
    return F.xxhash64(body).cast("string")
