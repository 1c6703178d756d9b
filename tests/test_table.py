"""Test that writes to warehouse tables are atomic."""

import re
from datetime import date
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from molinete.errors import LoadRejectedError, MissingTableError, EmptyLoadError
from molinete.period import Period
from molinete.warehouse import Batch, Fold, LoadMode
from molinete.warehouse.folder import Folder
from molinete.warehouse.versions import VersionLog
from tests.support.rows import assert_same_rows, frame, get_physical_plan
from tests.support.stops import stopped

OLD_ROWS = [(date(2025, 1, 31), 1), (date(2025, 2, 1), 2)]
NEW_ROWS = [(date(2025, 2, 1), 10)]

counts = partial(frame, "day date, n bigint")
SUM_BY_DAY = Fold(["day"], sums=["n"])


@pytest.fixture
def table(warehouse):
    counts_table = warehouse.table("counts", "day")
    counts_table.load(counts(OLD_ROWS), LoadMode.FAIL)
    return counts_table


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(MissingTableError, match="usos_vs_clima"):
        warehouse.fact.read()


def test_fail_append_and_replace_load_modes(table):
    with pytest.raises(LoadRejectedError):
        table.load(counts(NEW_ROWS), "fail")
    assert table.load(counts(OLD_ROWS), "append") == 2
    assert_same_rows(table.read(), OLD_ROWS * 2)
    assert table.load(counts(NEW_ROWS), "replace") == 1
    assert_same_rows(table.read(), NEW_ROWS)


def test_rejected_and_failed_loads_leave_table_unchanged(table):
    def reject_load(written_df):
        raise LoadRejectedError(f"{written_df.count()} is too few")

    for mode in (LoadMode.APPEND, LoadMode.REPLACE):
        with pytest.raises(EmptyLoadError):
            table.load(counts([]), mode)
    with pytest.raises(LoadRejectedError, match="1 is too few"):
        table.load(counts(NEW_ROWS), check=reject_load)
    with pytest.raises(LoadRejectedError, match="n is stored as bigint"):
        table.load(
            frame("day date, n string", [(date(2025, 1, 1), "x")]), LoadMode.APPEND
        )
    with pytest.raises(Exception, match="a row has no day"):
        table.load(counts([*NEW_ROWS, (None, 1)]))
    with stopped(after_changes=0):
        table.load(counts(NEW_ROWS))
    assert table.version().number == 1
    assert_same_rows(table.read(), OLD_ROWS)


def test_reads_have_snapshot_isolation(table):
    snapshot_df = table.read()
    table.load(counts(NEW_ROWS))
    assert_same_rows(snapshot_df, OLD_ROWS)


def test_concurrent_write_conflict_rejects_later_commit(table):
    with pytest.raises(LoadRejectedError, match="another job"):
        table.load(counts(OLD_ROWS), check=lambda _: table.load(counts(NEW_ROWS)))
    assert_same_rows(table.read(), NEW_ROWS)


def test_append_supports_schema_evolution(table):
    table.append(counts(NEW_ROWS).withColumn("note", F.lit("late")))
    assert_same_rows(
        table.read(),
        [(*OLD_ROWS[0], None), (*OLD_ROWS[1], None), (*NEW_ROWS[0], "late")],
    )


def test_batch_writes_are_idempotent(table):
    for _ in range(2):
        table.append(counts(NEW_ROWS), Batch("files", 0))
        table.merge(counts(NEW_ROWS), SUM_BY_DAY, Batch("stream", 0))
    table.merge(counts(NEW_ROWS), SUM_BY_DAY, Batch("stream", 1))
    assert_same_rows(table.read(), [OLD_ROWS[0], (date(2025, 2, 1), 32)])


def count_rows_on_disk(table):
    files = Path(urlparse(table.path).path).rglob("*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)


def test_merge_writes_only_changed_rows(spark, warehouse):
    table = warehouse.table("many", "day")
    keyed_df = spark.range(5000).select(
        F.lit(NEW_ROWS[0][0]).alias("day"), "id", F.col("id").alias("n")
    )
    table.load(keyed_df)
    table.merge(keyed_df.filter("id = 7"), Fold(["day", "id"], sums=["n"]))
    assert count_rows_on_disk(table) == 5001
    reopened_table = warehouse.stored_tables()["many"]
    assert_same_rows(
        reopened_table.read().filter("n != id").select("id", "n"), [(7, 14)]
    )
    reopened_table.compact()
    assert table.version().pending == []
    assert_same_rows(table.read().filter("n != id").select("id", "n"), [(7, 14)])


def test_repeated_merges_trigger_compaction(table, monkeypatch):
    monkeypatch.setattr("molinete.warehouse.table._PENDING_WRITES", 2)
    for _ in range(5):
        table.merge(counts(NEW_ROWS), SUM_BY_DAY)
    assert len(table.version().pending) == 1
    assert_same_rows(table.read(), [OLD_ROWS[0], (date(2025, 2, 1), 52)])
    with pytest.raises(LoadRejectedError, match="compact it first"):
        table.update([date(2025, 2, 1)], lambda df: df)


def test_finds_latest_version_without_directory_listing(warehouse, table, monkeypatch):
    version_log = VersionLog(Folder(warehouse.spark, table.path))
    for _ in range(76):
        version_log.publish(version_log.newest(), None)
    exists_calls, original_exists = [], Folder.exists
    monkeypatch.delattr(Folder, "paths")
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    assert warehouse.table("counts", "day").version().number == 77
    assert len(exists_calls) < 16


def test_date_filters_prune_month_partitions(warehouse, table):
    warehouse.create_views()
    january_df = table.read(Period(date(2025, 1, 15), date(2025, 1, 31)))
    single_day_df = warehouse.spark.sql(
        "SELECT * FROM counts WHERE day = DATE '2025-01-31'"
    )
    for df in (january_df, single_day_df):
        assert re.search(
            r"PartitionFilters: .*_month#\d+ >?= 2025-01-01", get_physical_plan(df)
        )
        assert_same_rows(df, OLD_ROWS[:1])


def test_compaction_preserves_rows_and_partitions_and_marks_old_folders_unused(
    warehouse, table
):
    table.append(counts(OLD_ROWS))
    assert table.unused_folders() == []
    warehouse.stored_tables()["counts"].compact()
    assert_same_rows(table.read(), OLD_ROWS * 2)
    assert (len(table.read().inputFiles()), len(table.unused_folders())) == (2, 2)
