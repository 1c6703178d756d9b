"""Test ranking and top-row selection against a reference sort in Python."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from molinete.operators import ranking
from molinete.session import overridden
from tests.support.rows import assert_same_rows, frame, to_tuples

SCHEMA = "league string, name string, points bigint"


@pytest.fixture(scope="module")
def players():
    rng = random.Random(4)
    return [(rng.choice("aaaaabc"), f"n{i}", rng.randint(-3, 9)) for i in range(900)]


@pytest.fixture(autouse=True)
def several_slices(spark):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def get_ranking_order():
    return [-F.col("points"), F.col("name")]


def compute_expected_ranks(rows):
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[1]))
    running_totals = list(accumulate(points for *_, points in sorted_rows))
    return [
        (*row, i + 1, running_totals[i], running_totals[-1])
        for i, row in enumerate(sorted_rows)
    ]


def compute_expected_ranks_by_league(rows):
    return [
        entry
        for league in "abc"
        for entry in compute_expected_ranks(row for row in rows if row[0] == league)
    ]


def test_ranks_and_running_totals_continue_across_partitions(players):
    players_df = frame(SCHEMA, players)
    columns = [
        *players_df.columns,
        ranking.RANKING,
        ranking.RUNNING_TOTAL,
        ranking.GROUP_TOTAL,
    ]
    overall_df = ranking.rank_all(players_df, get_ranking_order(), amount="points")
    assert_same_rows(overall_df.select(columns), compute_expected_ranks(players))
    by_league_df = ranking.rank_all(
        players_df, get_ranking_order(), ["league"], "points"
    )
    assert_same_rows(
        by_league_df.select(columns), compute_expected_ranks_by_league(players)
    )


@pytest.mark.parametrize("k", [3, 200])
def test_top_k_is_correct_below_and_above_window_group_limit_threshold(
    spark, players, k
):
    with overridden(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "100"}):
        by_league_df = ranking.top_k(
            frame(SCHEMA, players), get_ranking_order(), k, ["league"]
        )
        assert_same_rows(
            by_league_df,
            [
                row[:4]
                for row in compute_expected_ranks_by_league(players)
                if row[3] <= k
            ],
        )
        overall_df = ranking.top_k(frame(SCHEMA, players), get_ranking_order(), k)
        assert_same_rows(
            overall_df, [row[:4] for row in compute_expected_ranks(players)[:k]]
        )


def test_latest_per_key_returns_entire_row_including_nulls():
    df = frame(
        SCHEMA,
        [("a", "old", 1), ("a", None, 2), ("a", "undated", None), (None, "x", 0)],
    )
    assert_same_rows(
        ranking.get_latest_per_key(df, ["league"], ["points"]),
        [("a", None, 2), (None, "x", 0)],
    )


def test_max_by_weight_skips_nulls_and_breaks_ties_by_code_point():
    df = frame(SCHEMA, [("a", None, 9), ("a", "a", 5), ("a", "Z", 5), ("a", "A", 4)])
    assert to_tuples(df.agg(ranking.max_by_weight(F.col("name"), F.col("points")))) == [
        ("Z",)
    ]
