"""Impute missing daily weather from the nearest site with data for that day.

Sites are joined on the cells of a global 3D grid, with their days collected into arrays so the
join does not fan out by day. The search radius starts at two kilometres and expands only for
days that are still unmatched.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molinete.columns import DAY, SITE, WEATHER_COLUMNS
from molinete.period import Period
from molinete.scratch import checkpoint, checkpoint_with_metrics

SOURCE = "source_site_id"
DISTANCE = "distance_km"

EARTH_RADIUS_KM = 6371.0
_INITIAL_RADIUS_KM = 2.0
_RADIUS_GROWTH_FACTOR = 4
_COORDINATE_COLUMNS = ("latitude", "longitude")
_GRID_CELL_KEY = ("x", "y", "z")


def fill_from_nearest_sites(
    sites: DataFrame, site_days: DataFrame, period: Period
) -> DataFrame:
    """Return daily weather and its source over `period` for each site with valid coordinates.

    Distances are compared in whole metres, with ties broken by lowest site id. Values are null on
    days when no site has data. Imputed values are never used as a source for other sites.
    """
    has_valid_coords = F.col("latitude").between(-90, 90) & F.col("longitude").between(
        -180, 180
    )
    valid_sites = sites.filter(has_valid_coords).select(SITE, *_COORDINATE_COLUMNS)
    period_weather = site_days.filter(period.contains(F.col(DAY))).select(
        SITE, DAY, *WEATHER_COLUMNS
    )
    observations = checkpoint(period_weather.join(valid_sites, SITE))
    date_spine = valid_sites.withColumn(DAY, F.explode(period.days()))
    missing = date_spine.join(observations, [SITE, DAY], "left_anti")
    imputable = missing.join(observations.select(DAY).distinct(), DAY, "left_semi")
    self_matches = observations.select(
        SITE, DAY, F.col(SITE).alias(SOURCE), F.lit(0.0).alias(DISTANCE)
    )
    source_weather = observations.select(
        F.col(SITE).alias(SOURCE), DAY, *WEATHER_COLUMNS
    )
    matched = self_matches.unionByName(
        _find_nearest_sources(imputable, observations)
    ).join(source_weather, [SOURCE, DAY])
    filled = date_spine.join(matched, [SITE, DAY], "left")
    return filled.select(SITE, DAY, SOURCE, DISTANCE, *WEATHER_COLUMNS)


def great_circle_km(point_a: Column, point_b: Column) -> Column:
    """Return the haversine distance between two latitude/longitude structs."""
    sin_half_dlat, sin_half_dlon = (
        F.sin(F.radians(point_a[name] - point_b[name]) / 2)
        for name in _COORDINATE_COLUMNS
    )
    cos_lat_product = F.cos(F.radians(point_a["latitude"])) * F.cos(
        F.radians(point_b["latitude"])
    )
    haversine = F.least(
        sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2, F.lit(1.0)
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(haversine))


def _find_nearest_sources(missing: DataFrame, observations: DataFrame) -> DataFrame:
    """Find the nearest source site and its distance for each missing site and day.

    Every missing day must have an observation at some site, or the search will not terminate.
    """
    deduplicated = observations.groupBy(*_COORDINATE_COLUMNS, DAY).agg(
        F.min(SITE).alias(SOURCE)
    )
    sources = checkpoint(
        deduplicated.groupBy(SOURCE, *_COORDINATE_COLUMNS).agg(
            F.collect_list(DAY).alias("offered")
        )
    )
    matches = []
    for iteration in count():
        radius_km = _INITIAL_RADIUS_KM * _RADIUS_GROWTH_FACTOR**iteration
        joined = missing.join(
            _find_nearest_within_radius(missing, sources, radius_km),
            [SITE, DAY],
            "left",
        )
        joined, metrics = checkpoint_with_metrics(
            joined, n_open=F.count_if(F.isnull(SOURCE))
        )
        matches.append(
            joined.dropna(subset=[SOURCE]).select(SITE, DAY, SOURCE, DISTANCE)
        )
        if not metrics["n_open"]:
            break
        missing = joined.filter(F.isnull(SOURCE)).drop(SOURCE, DISTANCE)
    return reduce(DataFrame.union, matches)


def _find_nearest_within_radius(
    missing: DataFrame, sources: DataFrame, radius_km: float
) -> DataFrame:
    """Find the nearest source within `radius_km` for each missing site and day.

    Rounded distances must be at least a metre below the radius, so no source outside it can tie.
    Grid cells are twice as wide as the radius, so each search covers at most eight cells.
    """
    location = F.struct(*_COORDINATE_COLUMNS)
    targets = missing.groupBy(SITE, *_COORDINATE_COLUMNS).agg(
        F.collect_list(DAY).alias("wanted")
    )
    for axis, coord in zip(_GRID_CELL_KEY, _cartesian_coordinates()):
        min_cell, max_cell = (
            F.floor((coord + offset) / (2 * radius_km))
            for offset in (-radius_km, radius_km)
        )
        targets = targets.withColumn(axis, F.explode(F.sequence(min_cell, max_cell)))
        sources = sources.withColumn(axis, F.floor(coord / (2 * radius_km)))
    distance = F.col(DISTANCE)
    return (
        targets.join(
            sources.select(*_GRID_CELL_KEY, SOURCE, "offered", location.alias("there")),
            list(_GRID_CELL_KEY),
        )
        .withColumn(DISTANCE, great_circle_km(location, F.col("there")))
        .filter(F.round(1000 * distance) < 1000 * radius_km)
        .withColumn(DAY, F.explode(F.array_intersect("wanted", "offered")))
        .groupBy(SITE, DAY)
        .agg(F.min(F.struct(F.round(1000 * distance), SOURCE, DISTANCE)).alias("best"))
        .select(SITE, DAY, f"best.{SOURCE}", f"best.{DISTANCE}")
    )


def _cartesian_coordinates() -> list[Column]:
    """Convert latitude and longitude to Earth-centred Cartesian coordinates in kilometres."""
    lat, lon = (F.radians(name) for name in _COORDINATE_COLUMNS)
    unit_vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [EARTH_RADIUS_KM * component for component in unit_vector]
