"""Test that syncing the serving table reads only the months it needs. Data is synthetic."""

import re
from datetime import datetime

import pytest

from molinete.columns import DAY
from molinete.operators.weather import CENTRAL_POINT
from molinete.plans.loads import serving_table_sync
from tests.support.lakes import (
    make_document,
    make_hourly,
    make_response,
    make_site,
    make_trip,
    write_lake,
)
from tests.support.rows import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def states(spark, tmp_path_factory):
    """Return snapshots as May gains records, June gains weather and January is dropped. July is unchanged."""
    initial_trips = [make_trip(f"6/{month}/2025") for month in (1, 5, 6, 7, 7)]
    late_trips = [
        make_trip("6/5/2025"),
        make_trip("6/5/2025", None, provincia=None),
        make_trip(None),
    ]
    lake = write_lake(
        tmp_path_factory.mktemp("changing"),
        trips=[
            *initial_trips,
            *[{**trip, "received_at": datetime(2025, 12, 9)} for trip in late_trips],
        ],
        weather_docs=[
            make_document(month, make_hourly(f"2025-0{month}-06", [20.0]))
            for month in (1, 5, 7)
        ],
        weather_sites=[make_site(1, **CENTRAL_POINT._asdict())],
        weather_responses=[make_response(1, make_hourly("2025-06-06", [9.0]))],
    )
    return serving_table_sync(spark, lake)


def test_snapshots_scan_only_changed_months(states):
    pushed_filters = re.findall(r"PushedFilters: (.*)", get_physical_plan(states))
    months = [
        re.findall(rf"GreaterThanOrEqual\({DAY},2025-(\d+)-01", filters)
        for filters in pushed_filters
    ]
    assert months == [
        ["01", "05", "06", "07"],
        ["05"],
        ["06"],
        ["01", "05", "06", "07"],
    ]


def test_every_snapshot_is_complete(states):
    actual_df = states.selectExpr(
        "change_no", f"month({DAY})", "n_rows", "pasajeros", "temp_max"
    )
    expected = [
        *[(change_no, 1, 1, 10, 20.0) for change_no in (1, 2, 3)],
        (1, 5, 1, 10, 20.0),
        *[
            (change_no, 5, *sums, 20.0)
            for change_no in (2, 3, 4)
            for sums in ((2, 20), (1, 0))
        ],
        *[
            (change_no, 6, 1, 10, None if change_no < 3 else 9.0)
            for change_no in (1, 2, 3, 4)
        ],
        *[(change_no, 7, 2, 20, 20.0) for change_no in (1, 2, 3, 4)],
    ]
    assert_same_rows(actual_df, expected)
