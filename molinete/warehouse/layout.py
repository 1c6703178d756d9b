"""Warehouse table definitions and their storage paths."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from molinete.columns import DAY
from molinete.scratch import new_scratch_path
from molinete.warehouse.folder import Folder
from molinete.warehouse.table import Table
from molinete.warehouse.versions import VERSIONS

FACT_TABLE = "usos_vs_clima"


@dataclass(frozen=True)
class Warehouse:
    """A folder on shared storage with one subfolder per table."""

    spark: SparkSession
    path: str
    fact_name: str = FACT_TABLE

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return a new, empty warehouse in the session's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(
        self, name: str, day_column: str | None = None, regroup: bool = True
    ) -> Table:
        return Table(self.spark, f"{self.path}/{name}", day_column, regroup)

    def records(self, name: str) -> Table:
        """Return a table with one row per trip record, written without a shuffle."""
        return self.table(name, DAY, regroup=False)

    def stored_tables(self) -> dict[str, Table]:
        """Return every table that has been loaded, keyed by name."""
        version_paths = Folder(self.spark, self.path).matching(f"*/{VERSIONS}")
        return {
            name: self.table(name)
            for name in (path.partition("/")[0] for path in version_paths)
        }

    def create_views(self) -> None:
        """Register the current version of every table as a temporary view for `spark.sql`."""
        for name, table in self.stored_tables().items():
            table.read_for_queries().createOrReplaceTempView(f"`{name}`")

    def stream_folder(self, name: str) -> str:
        """Return a stream's checkpoint folder, colocated with its tables as they must stay in sync."""
        return f"{self.path}/streams/{name}"

    @property
    def fact(self) -> Table:
        """Cleaned trip records joined with the central daily weather."""
        return self.records(self.fact_name)

    @property
    def serving(self) -> Table:
        """Land-transport records with normalized names and weekday labels for the dashboard."""
        return self.records("serving")

    @property
    def local_weather_fact(self) -> Table:
        """Serving records joined with their municipality's weather."""
        return self.records("usos_vs_clima_local")

    @property
    def mart(self) -> Table:
        """Passengers per day, province, jurisdiction, mode and operator."""
        return self.table("daily_mart", DAY)

    @property
    def line_days(self) -> Table:
        """Passengers per line and day, with the published corrections applied.

        Aggregation barely reduces the row count, so the totals are written without another shuffle.
        """
        return self.table("line_days", DAY, regroup=False)

    @property
    def site_weather(self) -> Table:
        """Weather per site and day."""
        return self.table("site_weather", DAY)

    @property
    def completed_weather(self) -> Table:
        """Weather for every site and day, with gaps imputed from the nearest site."""
        return self.table("completed_weather", DAY)

    @property
    def weather_responses(self) -> Table:
        """Raw weather archive responses, including failed requests."""
        return self.table("weather_responses", regroup=False)

    @property
    def delivered_files(self) -> Table:
        """The validation status of every file in the most recently loaded folder."""
        return self.table("delivered_files")

    @property
    def rejected_files(self) -> Table:
        """Trip files rejected by the last full load, with the reasons."""
        return self.table("rejected_files")

    @property
    def rejected_responses(self) -> Table:
        """Weather responses rejected by the last load, with the reasons."""
        return self.table("rejected_responses")
