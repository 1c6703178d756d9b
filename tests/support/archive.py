"""A fake weather archive that serves synthetic data without network access."""

from __future__ import annotations

import json
from datetime import date, timedelta
from urllib.parse import parse_qsl, urlparse

from molinete.sources.weather_archive import WeatherArchive
from molinete.sources.web import HttpResponse

ARCHIVE_URL = "https://weather-archive.invalid/archive"


def make_fake_archive(
    failures_by_latitude: dict[float, HttpResponse],
) -> WeatherArchive:
    """Build an archive that returns one hourly reading per day: 20 degrees, no precipitation.

    Requests for a latitude in `failures_by_latitude` get the mapped response instead.
    """

    def handle_request(url: str, timeout: float) -> HttpResponse:
        params = dict(parse_qsl(urlparse(url).query))
        start_date = date.fromisoformat(params["start_date"])
        end_date = date.fromisoformat(params["end_date"])
        n_days = (end_date - start_date).days + 1
        hourly = {
            "time": [
                f"{start_date + timedelta(offset)}T12:00" for offset in range(n_days)
            ],
            "temperature_2m": [20.0] * n_days,
            "precipitation": [0.0] * n_days,
        }
        return failures_by_latitude.get(
            float(params["latitude"]), (200, json.dumps({"hourly": hourly}))
        )

    return WeatherArchive(ARCHIVE_URL, connections=2, transport=handle_request)
