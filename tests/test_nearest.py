"""Test filling missing weather from the nearest site. All sites and readings are synthetic."""

import math
import random
from datetime import date

from molinete.operators.nearest import fill_from_nearest_sites
from molinete.period import Period
from molinete.warehouse import schemas
from tests.support.lakes import make_site, table
from tests.support.rows import assert_same_rows, frame

DAYS = [date(2025, 1, day) for day in range(1, 6)]


def haversine_km(point1, point2):
    (lat1, lon1), (lat2, lon2) = (
        map(math.radians, point) for point in (point1, point2)
    )
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 12742 * math.asin(
        math.sqrt(min(math.sin((lat1 - lat2) / 2) ** 2 + lon_term, 1))
    )


def test_fills_gaps_from_nearest_site_by_great_circle_distance():
    rng = random.Random(4)
    ties = [(0.0, 0.0), (0.0, 0.0), (0.0, 0.01), (0.0, -0.01)]
    edge_cases = [
        (90.0, 0.0),
        (-90.0, 50.0),
        (10.0, 179.99),
        (10.0, -179.99),
        (0.0, 180.0),
    ]
    coords = (
        ties + edge_cases + [(rng.gauss(-34, 2), rng.gauss(-58, 2)) for _ in range(60)]
    )
    indexed_coords = enumerate([*coords, (91.0, 0.0)])
    sites = [
        make_site(site_id, latitude=lat, longitude=lon)
        for site_id, (lat, lon) in indexed_coords
    ]
    site_ids = range(len(coords))
    reporting_sites = dict(
        zip(
            DAYS, [[1, 6, *rng.sample(site_ids[9:], 40)], [2, 3, 20], [8], [], site_ids]
        )
    )
    readings = [
        (site_id, day, 0, float(site_id))
        for day in DAYS
        for site_id in (*reporting_sites[day], len(coords))
    ]

    def build_expected_row(site_id, day):
        distances = {
            other_id: haversine_km(coords[site_id], coords[other_id])
            for other_id in reporting_sites[day]
        }
        source_id = min(
            distances,
            key=lambda x: (x != site_id, round(1000 * distances[x]), x),
            default=None,
        )
        return (
            site_id,
            day,
            source_id,
            distances.get(source_id),
            None if source_id is None else float(source_id),
        )

    filled_df = fill_from_nearest_sites(
        table("weather_sites", *sites),
        frame(schemas.SITE_WEATHER, readings),
        Period(*DAYS[::4]),
    )
    expected = [
        build_expected_row(site_id, day) for site_id in site_ids for day in DAYS
    ]
    assert_same_rows(filled_df.select(filled_df.columns[:5]), expected, tolerance=1e-7)
