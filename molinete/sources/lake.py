"""Readers for landed input tables, each a Parquet file or directory named `<table>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from molinete.errors import opening
from molinete.frames import empty_dataframe, repartition_if_few_splits
from molinete.session import with_max_partition_bytes

_RAW_TRIP = (
    "dia_transporte string, nombre_empresa string, linea string, tipo_transporte string, "
    "jurisdiccion string, provincia string, municipio string, cantidad double, "
    "dato_preliminar string"
)
HOURLY_SCHEMA = "struct<time: array<string>, temperature_2m: array<double>, precipitation: array<double>>"

SCHEMAS = {
    "trips": f"{_RAW_TRIP}, received_at timestamp_ntz",
    "trip_files": "file_id bigint, file_name string, landed_at timestamp_ntz, content binary",
    "trip_revisions": f"revision_id bigint, published_at timestamp_ntz, {_RAW_TRIP}",
    "weather_docs": (
        f"doc_id bigint, latitude double, longitude double, timezone string, hourly {HOURLY_SCHEMA}"
    ),
    "weather_sites": (
        "site_id bigint, latitude double, longitude double, provincia string, municipio string"
    ),
    "weather_responses": (
        "response_id bigint, site_id bigint, start_date date, end_date date, "
        "fetched_at timestamp_ntz, http_status int, body string"
    ),
    "weather_forecasts": (
        "forecast_id bigint, issued_at timestamp_ntz, forecast_day date, temp_max double, "
        "precipitacion_total double"
    ),
    "saved_views": (
        "view_id bigint, start_date date, end_date date, provincia string, jurisdiccion string"
    ),
}

# By default, a file stream skips files over a week older than its newest, such as copied archives.
_MAX_FILE_AGE = "36500d"
# About three million trips, as Parquet.
_SMALL_SPLIT_BYTES = 32 * 2**20


@dataclass(frozen=True)
class Lake:
    """A directory of input tables. Explicit schemas avoid a schema inference job on read."""

    spark: SparkSession
    path: str

    def location(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        with opening(self.location(name)):
            return self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name))

    def stream(
        self,
        name: str,
        files_per_batch: int | None = None,
        bytes_per_batch: int | None = None,
    ) -> DataFrame:
        """Read a table directory as a file stream, in arrival order.

        Each micro-batch is limited by `files_per_batch` if set, otherwise by `bytes_per_batch`.
        """
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        elif bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        with opening(self.location(name)):
            return reader.option("maxFileAge", _MAX_FILE_AGE).parquet(
                self.location(name)
            )

    def trips(self) -> DataFrame:
        return self.read("trips")

    def trips_in_small_splits(self) -> DataFrame:
        """Read trips in small splits to limit memory in high-cardinality aggregations, e.g. by line."""
        small_split_lake = replace(
            self, spark=with_max_partition_bytes(self.spark, _SMALL_SPLIT_BYTES)
        )
        # A union inherits the session of its left side, so the result stays in the caller's session.
        return empty_dataframe(self.spark, SCHEMAS["trips"]).union(
            small_split_lake.trips()
        )

    def trips_as_stored(self) -> DataFrame:
        """Read trips with an inferred schema, for loads that pass extra columns through."""
        with opening(self.location("trips")):
            return self.spark.read.parquet(self.location("trips"))

    def trip_files(self) -> DataFrame:
        return repartition_if_few_splits(self.read("trip_files"), "file_id")

    def trip_revisions(self) -> DataFrame:
        return self.read("trip_revisions")

    def weather_docs(self) -> DataFrame:
        return self.read("weather_docs")

    def weather_sites(self) -> DataFrame:
        return self.read("weather_sites")

    def weather_responses(self) -> DataFrame:
        return repartition_if_few_splits(self.read("weather_responses"), "response_id")

    def weather_forecasts(self) -> DataFrame:
        return self.read("weather_forecasts")

    def saved_views(self) -> DataFrame:
        return self.read("saved_views")
