"""Client for the hourly weather archive API. Requests are sent from the executors."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from molinete.sources import web
from molinete.sources.weather_documents import RAINFALL, TEMPERATURE


@dataclass(frozen=True)
class WeatherArchive:
    """Client for the endpoint `url?latitude=&longitude=&start_date=&end_date=&hourly=&timezone=`."""

    url: str
    timezone: str = "America/Argentina/Buenos_Aires"
    timeout_seconds: float = 10.0
    connections: int = 8
    """The number of tasks that send requests concurrently, regardless of cluster size."""

    transport: web.Transport = web.get

    def ask(self, requests: DataFrame) -> DataFrame:
        """Fetch the weather for each row's coordinates and dates, adding `http_status` and `body`.

        Failures are returned as ordinary rows: both columns are null after a timeout. Every action
        on the result resends the requests, so write it to storage once and read it back.
        """
        requests_with_url = requests.withColumn("url", self._address()).repartition(
            self.connections, "url"
        )
        schema = (
            StructType([*requests_with_url.schema])
            .add("http_status", "integer")
            .add("body", "string")
        )
        fetch_partition = partial(
            web.answer_all, transport=self.transport, timeout=self.timeout_seconds
        )
        return requests_with_url.mapInPandas(fetch_partition, schema).drop("url")

    def _address(self) -> Column:
        query_params = {
            **{
                name: F.col(name)
                for name in ("latitude", "longitude", "start_date", "end_date")
            },
            "hourly": F.lit(f"{TEMPERATURE},{RAINFALL}"),
            "timezone": F.lit(self.timezone),
        }
        encoded_params = [
            F.concat(F.lit(f"{name}="), F.url_encode(value.cast("string")))
            for name, value in query_params.items()
        ]
        separator = "&" if "?" in self.url else "?"
        return F.concat(F.lit(self.url + separator), F.concat_ws("&", *encoded_params))
