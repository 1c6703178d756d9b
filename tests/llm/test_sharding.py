"""Tests for the shard lookup table: balance, low data movement and shuffle-free assignment."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from molinete.llm.__main__ import main
from molinete.llm.sharding import ShardTable
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_extra_columns
from tests.support.rows import assert_same_rows, get_physical_plan


@pytest.mark.parametrize("n_shards", [1, 7, 256, 1000])
def test_slot_counts_differ_by_at_most_one(n_shards):
    slot_counts = np.bincount(ShardTable.of(range(n_shards)).owners)
    assert (
        len(slot_counts) == n_shards
        and slot_counts.min() >= 100
        and np.ptp(slot_counts) <= 1
    )


def test_slot_allocation_follows_weights_regardless_of_input_order():
    table = ShardTable.of({0: 1, 5: 3})
    assert np.mean(table.owners == 5) == pytest.approx(0.75, abs=1e-4)
    assert np.array_equal(table.owners, ShardTable.of({5: 3, 0: 1}).owners)


def test_removing_shard_reassigns_few_slots_of_remaining_shards():
    before = ShardTable.of(range(100)).owners
    after = ShardTable.of(range(1, 100)).owners
    assert np.mean((before != after)[before != 0]) < 0.01


@pytest.mark.parametrize(
    "shards, n_slots", [([], 0), ([-1], 0), ({1: 0}, 0), ([1], 9), ([1], 2**31)]
)
def test_rejects_invalid_shard_configuration(shards, n_slots):
    with pytest.raises(ValueError):
        ShardTable.of(shards, n_slots)


def test_assigns_shards_by_hash_slot_without_shuffle(spark):
    table = ShardTable.of(range(5), 101)
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (-3, "twice"), (-3, "twice")]
    docs_df = with_extra_columns(documents(spark, rows), "slot", "row", "shard")
    assigned_df = table.assign(docs_df, ["doc_id"])
    assert assigned_df.columns == docs_df.columns
    assert "BroadcastHashJoin" in get_physical_plan(
        assigned_df
    ) and "hashpartitioning" not in get_physical_plan(assigned_df)
    hashed_rows = docs_df.withColumn("shard", F.xxhash64("doc_id")).collect()
    assert_same_rows(
        assigned_df,
        [(*row[:-1], int(table.owners[row.shard % 101])) for row in hashed_rows],
    )
    assert table.assign(documents(spark, []), ["doc_id"]).collect() == []


def test_write_preserves_all_rows_and_adding_shard_moves_few_rows(spark, tmp_path):
    df = spark.range(5000)
    table = ShardTable.of(range(9), 1009)
    table.write(df, ["id"], str(tmp_path / "shards"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")), table.assign(df, ["id"])
    )
    moves = table.moves_to(ShardTable.of(range(10), 1009), df, ["id"]).collect()
    assert 400 < sum(move.to_shard == 9 for move in moves) <= len(moves) < 750


def test_cli_writes_every_document_with_its_shard(spark, medium_lake, tmp_path):
    main(["document-shards", "--data", medium_lake, "--output", str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(
        output_df.drop("shard"), spark.read.parquet(f"{medium_lake}/documents.parquet")
    )
