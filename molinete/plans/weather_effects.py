"""Plans that measure the effect of weather on ridership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from molinete.columns import DAY, MODE, OPERATOR, PLACE_KEY, PROVINCE
from molinete.lookups import Lookup
from molinete.operators import estimates, fortnights, weather, weather_effects
from molinete.plans.inputs import Inputs


def operator_weather_resilience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rain, heat and weekend effects on each operator's ridership, and its losses to rain."""
    inputs = Inputs(spark, data_dir)
    conditions = Lookup.of(inputs.conditions()).for_join()
    operator_days = fortnights.aggregate_daily(
        inputs.trips_in_small_splits(), [OPERATOR]
    )
    return weather_effects.compute_operator_resilience(operator_days, conditions)


def weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate ridership with rain and temperature by province, mode and day type."""
    inputs = Inputs(spark, data_dir)
    demand = inputs.coarse_demand(DAY, PROVINCE, MODE)
    return weather_effects.compute_correlations(demand, inputs.conditions())


def matched_rain_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rain impact from matched wet and dry days, controlling for season and weekday."""
    inputs = Inputs(spark, data_dir)
    demand = inputs.coarse_demand(DAY, PROVINCE, MODE)
    return weather_effects.matched_rain_impact(demand, inputs.conditions())


def heat_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ridership per mode during each heat spell with the same days a week earlier."""
    inputs = Inputs(spark, data_dir)
    spells = weather_effects.heat_spells(inputs.conditions())
    return weather_effects.compare_heat_spell_ridership(
        inputs.coarse_demand(DAY, MODE), spells
    )


def local_rain_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rain impact per municipality using local precipitation."""
    inputs = Inputs(spark, data_dir)
    return weather_effects.local_rain_impact(
        fortnights.aggregate_daily(inputs.trips_in_small_splits(), PLACE_KEY),
        weather.map_places_to_sites(inputs.weather_sites()),
        inputs.site_days(),
    )


def rain_impact_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rain impact per province with a 95% bootstrap confidence interval."""
    inputs = Inputs(spark, data_dir)
    return estimates.bootstrap_rain_impact_intervals(
        inputs.coarse_demand(DAY, PROVINCE), inputs.conditions()
    )
