"""Tests for weather documents, responses and the archive API. Invalid responses are synthetic."""

import io
import json
import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import nan
from urllib import error, request
from urllib.parse import parse_qsl, urlparse
from urllib.response import addinfourl

import pytest

from molinete.jobs.reporting import log_rejections
from molinete.jobs.weather import fetch_missing
from molinete.operators import weather
from molinete.period import Period
from molinete.sources import weather_documents, weather_responses, web
from molinete.sources.weather_archive import WeatherArchive
from tests.support import plain
from tests.support.archive import ARCHIVE_URL, make_fake_archive
from tests.support.lakes import (
    make_document,
    make_hourly,
    make_response,
    make_site,
    table,
)
from tests.support.rows import assert_same_rows, to_tuples

JANUARY = Period(date(2025, 1, 1), date(2025, 1, 31))
VALID_HOURLY = make_hourly("2025-01-06", [20, None])
VALID_BODY = json.dumps({"hourly": VALID_HOURLY})


def make_body(**overrides):
    return json.dumps({"hourly": {**VALID_HOURLY, **overrides}})


def parse(*responses):
    return weather_responses.parse(table("weather_responses", *responses))


def test_daily_aggregates_use_decimal_half_even_rounding():
    documents_df = table(
        "weather_docs",
        make_document(1, make_hourly("2025-01-01", [22.0, 22.5], [0.1, 0.2])),
        make_document(2, make_hourly("2025-01-02", [0.15, 0.45, 0.45])),
        make_document(
            3, make_hourly("2025-01-03", [-0.25, nan, None], [None, 0.04, nan])
        ),
        make_document(4, make_hourly("2025-01-04", [None], [None])),
    )
    assert sorted(to_tuples(weather.central_days(documents_df))) == [
        (date(2025, 1, 1), 22.2, 22.5, 22.0, 0.3),
        (date(2025, 1, 2), 0.4, 0.4, 0.2, 0.0),
        (date(2025, 1, 3), -0.2, -0.2, -0.2, 0.04),
        (date(2025, 1, 4), None, None, None, 0.0),
    ]


def test_daily_aggregates_match_decimal_arithmetic():
    rng = random.Random(12)
    documents = []
    expected = []
    for index in range(2000):
        day, decimal_places = date(2020, 1, 1) + timedelta(index), rng.choice(
            [1, 1, 2, 9]
        )
        exact_readings = [
            round(Decimal(rng.uniform(-5, 40)), decimal_places)
            for _ in range(rng.choice([2, 24]))
        ]
        readings = list(map(float, exact_readings))
        documents.append(
            make_document(index, make_hourly(str(day), readings, readings))
        )
        rounded = [
            round(value, 1)
            for value in (
                sum(exact_readings) / len(exact_readings),
                max(exact_readings),
                min(exact_readings),
            )
        ]
        expected.append((day, *map(float, [*rounded, sum(exact_readings)])))
    assert_same_rows(
        weather.central_days(table("weather_docs", *documents)), expected, 1e-12
    )


def test_invalid_documents_yield_no_hourly_rows_and_are_reported():
    with_null_time = {
        **make_hourly("2025-09-07", [1, 2]),
        "time": [None, "2025-09-07T00:30"],
    }
    valid = [with_null_time, make_hourly("2025-01-01", [])]
    invalid = [None, {**VALID_HOURLY, "precipitation": [0]}, make_hourly("x", [1])]
    documents = [
        make_document(*id_and_hourly) for id_and_hourly in enumerate([*valid, *invalid])
    ]
    validated_df = weather_documents.validate(table("weather_docs", *documents))
    assert to_tuples(weather_documents.explode_hours(validated_df)) == [
        (1, datetime(2025, 9, 7, 0, 30), date(2025, 9, 7), 2.0, 0.0)
    ]
    rejection_counts = log_rejections("documents", validated_df)
    assert rejection_counts == {"no_hourly": 1, "unequal_lists": 1, "bad_value": 1}


def test_body_status_reports_first_failed_check():
    cases = {
        "ok": [
            f" \n{VALID_BODY}\n",
            json.dumps(
                {"seal": 1, "hourly": VALID_HOURLY, "values": [{}]},
                indent=2,
                sort_keys=True,
            ),
            make_body(time=[None, None], other="x"),
            make_body(precipitation=[1e-3, 10**30]),
        ],
        "bad_json": [
            *("", "null", "7", '"text"', "<html>", f"[{VALID_BODY}]"),
            *(
                VALID_BODY[:-1],
                f"{VALID_BODY} x",
                VALID_BODY * 2,
                f"{VALID_BODY},{VALID_BODY}",
            ),
            VALID_BODY.replace('"', "'"),
            make_body(precipitation=[nan, 0]),
        ],
        "no_hourly": [
            *(
                "{}",
                '{"hourly": null}',
                '{"hourly": []}',
                '{"hourly": "x"}',
                '{"hourly": {}}',
            ),
            json.dumps({"Hourly": VALID_HOURLY}),
            json.dumps({"hourly": [VALID_HOURLY]}),
            make_body(time=None),
            make_body(time="2025-01-06T00:00"),
            make_body(precipitation={}, temperature_2m=["x"]),
            make_body(time=[], temperature_2m=[], precipitation=[]),
        ],
        "unequal_lists": [make_body(time=[]), make_body(precipitation=["x"])],
        "bad_value": [
            *[make_body(time=[time, None]) for time in ("2025-02-30T00:00", "", 7, [])],
            *[
                make_body(precipitation=[value, 0])
                for value in ("0.5", "NaN", "", True, [1], {})
            ],
        ],
    }
    expected = [(body, status) for status, bodies in cases.items() for body in bodies]
    parsed_df = parse(
        *[
            make_response(response_id, body=body)
            for response_id, (body, _) in enumerate(expected)
        ]
    )
    actual = sorted(to_tuples(parsed_df.select("response_id", "status")))
    assert [
        (expected[response_id][0], status) for response_id, status in actual
    ] == expected


def test_fuzzed_body_statuses_match_reference_parser():
    rng = random.Random(13)
    tokens = re.findall(
        r'"[^"]*"|[\w.]+|\S',
        json.dumps({"x": [1, {}], "hourly": VALID_HOURLY, "y": "z"}),
    )
    replacements = [
        *'{}[]:,"\\ \n-',
        "",
        "null",
        "true",
        "1e3",
        "01",
        "[]",
        "{}",
        '"a"',
        '""',
        "[[1]]",
    ]

    def make_fuzzed_body():
        mutated = list(tokens)
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(mutated) + 1)
            mutated[position : position + rng.choice([0, 1, 1, 2, 5])] = [
                rng.choice(replacements)
            ]
        return "".join(mutated)

    bodies = [make_fuzzed_body() for _ in range(10_000)]
    parsed_df = parse(
        *[
            make_response(response_id, body=body)
            for response_id, body in enumerate(bodies)
        ]
    )
    actual = {
        bodies[response_id]: status
        for response_id, status in to_tuples(parsed_df.select("response_id", "status"))
    }
    assert actual == {body: plain.get_body_status(body) for body in bodies}
    assert len(set(actual.values())) == 5


def test_request_failures_take_precedence_over_body_validation():
    parsed_df = parse(
        make_response(1, VALID_HOURLY, http_status=None),
        make_response(2, body=None),
        make_response(3, VALID_HOURLY, http_status=400),
        make_response(4, VALID_HOURLY, http_status=399),
    )
    assert_same_rows(
        weather_responses.summarize(parsed_df),
        [
            (1, 1, "no_response", 0, None, None),
            (2, 1, "no_response", 0, None, None),
            (3, 1, "http_error", 0, None, None),
            (4, 1, "ok", 2, date(2025, 1, 6), date(2025, 1, 6)),
        ],
    )


def test_site_days_uses_latest_valid_response():
    parsed_df = parse(
        make_response(
            9, make_hourly("2025-01-06", [1.0], [1.0]), fetched_at=datetime(2025, 1, 8)
        ),
        make_response(2, make_hourly("2025-01-06", [2.0], [2.0])),
        make_response(3, make_hourly("2025-01-06", [None], [None])),
        make_response(4, make_hourly("2025-01-06", [4.0], [4.0]), http_status=500),
    )
    daily_df = weather.site_days(parsed_df).select(
        "response_id", "temp_max", "precipitacion_total"
    )
    assert to_tuples(daily_df) == [(3, None, 0.0)]


def test_uncovered_ranges_are_gaps_between_covered_dates():
    covered_dates = (
        "2024-12-20",
        "2025-01-01",
        "2025-01-10",
        "2025-01-10",
        "2025-01-12",
    )
    parsed_df = parse(
        *[
            make_response(response_id, make_hourly(day, [None]))
            for response_id, day in enumerate(covered_dates)
        ]
    )
    ranges_df = weather.find_uncovered_ranges(
        table("weather_sites", make_site(1), make_site(2)), parsed_df, JANUARY
    )
    actual = [
        (row.site_id, row.start_date.day, row.end_date.day, row.n_days)
        for row in ranges_df.collect()
    ]
    assert sorted(actual) == [
        (1, 2, 9, 8),
        (1, 11, 11, 1),
        (1, 13, 31, 19),
        (2, 1, 31, 31),
    ]


def test_archive_request_sets_local_timezone_and_timeout(warehouse):
    echo_archive = WeatherArchive(
        f"{ARCHIVE_URL}?plan=free", transport=lambda url, timeout: (timeout, url)
    )
    fetch_missing(
        table("weather_sites", make_site(1)),
        JANUARY,
        echo_archive,
        warehouse.weather_responses,
    )
    (response,) = warehouse.weather_responses.read().collect()
    assert response.http_status == 10
    assert dict(parse_qsl(urlparse(response.body).query)) == {
        "plan": "free",
        "latitude": "-25.1",
        "longitude": "-66.2",
        "start_date": "2025-01-01",
        "end_date": "2025-01-31",
        "hourly": "temperature_2m,precipitation",
        "timezone": "America/Argentina/Buenos_Aires",
    }


def test_second_fetch_retries_only_failed_ranges(warehouse):
    sites_df = table(
        "weather_sites",
        make_site(1),
        make_site(2, latitude=-40.0),
        make_site(3, latitude=-50.0),
    )
    responses_table = warehouse.weather_responses
    flaky_archive = make_fake_archive({-40.0: (None, None), -50.0: (503, "<html>")})
    batch_options = {"days_per_request": 20, "requests_per_wave": 3}
    assert (
        fetch_missing(
            sites_df, JANUARY, flaky_archive, responses_table, **batch_options
        )
        == 6
    )
    assert fetch_missing(sites_df, JANUARY, make_fake_archive({}), responses_table) == 2
    assert fetch_missing(sites_df, JANUARY, flaky_archive, responses_table) == 0
    summary = weather_responses.summarize(
        weather_responses.parse(responses_table.read())
    ).collect()
    assert len({row.response_id for row in summary}) == 8
    assert sorted((row.site_id, row.status, row.n_hours) for row in summary) == [
        *[(1, "ok", 11), (1, "ok", 20)],
        *[(2, "no_response", 0), (2, "no_response", 0), (2, "ok", 31)],
        *[(3, "http_error", 0), (3, "http_error", 0), (3, "ok", 31)],
    ]


def test_request_returns_status_and_decoded_body(monkeypatch):
    def fake_urlopen(url, timeout):
        return addinfourl(io.BytesIO(f"°C within {timeout}".encode()), {}, url, 200)

    monkeypatch.setattr(request, "urlopen", fake_urlopen)
    assert web.get(ARCHIVE_URL, 10) == (200, "°C within 10")


@pytest.mark.parametrize(
    "failure, answer",
    [
        (TimeoutError(), (None, None)),
        (error.URLError("no route"), (None, None)),
        (
            error.HTTPError(ARCHIVE_URL, 429, "", {}, io.BytesIO(b"slow down")),
            (429, "slow down"),
        ),
    ],
)
def test_failed_request_returns_result_instead_of_raising(monkeypatch, failure, answer):
    def fake_urlopen(url, timeout):
        raise failure

    monkeypatch.setattr(request, "urlopen", fake_urlopen)
    assert web.get(ARCHIVE_URL, 10) == answer
