"""Live tables built from the stream of weather archive responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molinete.columns import (
    DAY,
    MODE,
    PASSENGERS,
    PLACE_KEY,
    PRECIPITATION,
    QUANTITY,
    SITE,
    TEMP_MAX,
    WEATHER_COLUMNS,
)
from molinete.frames import repartition_if_few_splits
from molinete.lookups import Lookup
from molinete.operators import demand, weather
from molinete.scratch import checkpoint
from molinete.sources import weather_responses
from molinete.streaming.live_table import LiveTable
from molinete.warehouse import Batch, Fold, Warehouse


class LiveSiteWeather(LiveTable):
    """Daily weather per site. An older fetch that arrives late never overwrites a newer one."""

    name = "live_site_weather"
    sources = ("weather_responses",)

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.rejects = warehouse.table(f"{self.name}_rejects")

    def absorb(self, batch_df: DataFrame, batch: Batch) -> None:
        parsed = checkpoint(
            weather_responses.parse(repartition_if_few_splits(batch_df, "response_id"))
        )
        self.rejects.append(weather_responses.rejected(parsed), batch)
        merge_rule = Fold((SITE, DAY), newest_by=weather.FETCH_ORDER)
        self.table.merge(weather.explode_response_days(parsed), merge_rule, batch)

    def read(self) -> DataFrame:
        return self.table.read().select(SITE, DAY, "response_id", *WEATHER_COLUMNS)


class LiveLocalDemand(LiveTable):
    """Daily passengers and weather per site, from two streams that may arrive in either order.

    A stream-stream outer join needs a watermark and cannot retract a row when a newer fetch
    arrives. Instead, each stream is merged into its own columns of one stored row per site and day.
    """

    name = "live_local_demand"
    sources = ("trips", "weather_responses")

    def __init__(self, warehouse: Warehouse, sites: DataFrame) -> None:
        super().__init__(warehouse)
        self._place_sites = Lookup.of(weather.map_places_to_sites(sites))

    def prepare(self, trips: DataFrame, responses: DataFrame) -> DataFrame:
        """Union the two streams so that they share a single query and checkpoint."""
        projected_trips = trips.select(DAY, MODE, *PLACE_KEY, QUANTITY)
        return projected_trips.unionByName(responses, allowMissingColumns=True)

    def absorb(self, batch_df: DataFrame, batch: Batch) -> None:
        is_trip = F.col("response_id").isNull()
        passengers = demand.fine(batch_df.filter(is_trip), DAY, *PLACE_KEY).join(
            self._place_sites.for_join(), list(PLACE_KEY)
        )
        parsed = weather_responses.parse(
            repartition_if_few_splits(batch_df.filter(~is_trip), "response_id")
        )
        fetches = weather.explode_response_days(parsed).select(
            SITE,
            DAY,
            F.struct(*weather.FETCH_ORDER, PRECIPITATION, TEMP_MAX).alias("fetch"),
        )
        # Pre-aggregate the records, because the merge sorts its input to find the latest fetch.
        passenger_totals = passengers.groupBy(SITE, DAY).agg(
            F.sum(PASSENGERS).alias(PASSENGERS)
        )
        changes = passenger_totals.unionByName(fetches, allowMissingColumns=True)
        self.table.merge(changes, Fold((SITE, DAY), sums=[PASSENGERS]), batch)

    def read(self) -> DataFrame:
        days_with_trips = self.table.read().filter(F.col(PASSENGERS).isNotNull())
        return days_with_trips.select(SITE, DAY, PASSENGERS, "fetch.*").drop(
            *weather.FETCH_ORDER
        )
