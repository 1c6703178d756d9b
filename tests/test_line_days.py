"""Tests that daily totals per line are written with a single shuffle, using synthetic rows."""

import re
from datetime import date, datetime

from molinete.plans.loads import line_days_upsert
from molinete.warehouse.writing import write_folders
from tests.support.lakes import make_revision, make_trip, write_lake
from tests.support.rows import assert_same_rows, get_physical_plan

MONDAY = date(2025, 1, 6)
SOL = "El Sol S.A."
PUBLISHED = datetime(2025, 4, 1)


def test_totals_and_revisions_are_partially_aggregated_before_single_shuffle(
    spark, tmp_path, monkeypatch
):
    plans = []

    def capture_plan_and_write(df, *args):
        plans.append(get_physical_plan(df))
        write_folders(df, *args)

    monkeypatch.setattr(
        "molinete.warehouse.table.write_folders", capture_plan_and_write
    )
    lake = write_lake(
        tmp_path, trips=[make_trip()], trip_revisions=[make_revision(1, PUBLISHED)]
    )
    line_days_upsert(spark, lake)
    plan_steps = [re.findall(r"partial_sum|(?<=\d\) )Exchange", plan) for plan in plans]
    assert plan_steps == [["partial_sum", "Exchange"]] * 2


def test_upsert_yields_one_row_per_key_with_nulls_and_duplicates_across_months(
    spark, tmp_path
):
    null_dimensions = {"nombre_empresa": None, "linea": None, "tipo_transporte": None}
    trips = [
        make_trip(),
        make_trip("7/2/2025", None),
        make_trip(**null_dimensions),
        make_trip(None),
    ]
    revisions = [
        make_revision(1, PUBLISHED, passengers=3.9, **null_dimensions),
        make_revision(2, PUBLISHED, day="1/3/2025", passengers=None),
        make_revision(3, PUBLISHED, day=None),
    ]
    lake = write_lake(tmp_path, trips=trips * 2, trip_revisions=revisions * 2)
    assert_same_rows(
        line_days_upsert(spark, lake),
        [
            (MONDAY, SOL, "1", 20, None, "kept"),
            (date(2025, 2, 7), SOL, "1", 0, None, "kept"),
            (MONDAY, "None", "None", 3, 1, "updated"),
            (date(2025, 3, 1), SOL, "1", 0, 2, "inserted"),
        ],
    )
