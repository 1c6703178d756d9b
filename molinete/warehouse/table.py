"""A versioned Parquet table with atomic commits.

Spark's built-in overwrite deletes the old files before the new ones exist, and its append exposes
files one by one. Here every write goes to a new directory and is committed by a small version file
that lists the directories making up the table::

    <table>/data/_write=<id>/_batch=all/_month=2025-01-01/part-*.parquet
    <table>/versions/0000000007.json

A job that fails before the commit leaves the table unchanged, and a DataFrame keeps reading the
snapshot it was opened on. Nothing is ever deleted; `Table.unused_folders` lists cleanup candidates.
Column names that start with an underscore are stored with an extra one, so they cannot collide
with the partition columns.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence
from datetime import date
from enum import StrEnum
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from molinete.errors import LoadRejectedError, MissingTableError, EmptyLoadError
from molinete.frames import empty_dataframe, unique_column_name
from molinete.functions.days import month_start
from molinete.lookups import split_by_keys
from molinete.period import Period
from molinete.warehouse.fold import Fold
from molinete.warehouse.folder import Folder
from molinete.warehouse.versions import Batch, Version, VersionLog
from molinete.warehouse.writing import write_folders

Transform = Callable[[DataFrame], DataFrame]

_WRITE = "_write"
_BATCH = "_batch"
_MONTH = "_month"
# After this many merges, pending changes are compacted into one write, so readers open few files.
_PENDING_WRITES = 32


class LoadMode(StrEnum):
    """How a load behaves when the table already exists."""

    FAIL = "fail"
    APPEND = "append"
    REPLACE = "replace"


class Table:
    """A Parquet table that supports a single writer and any number of concurrent readers.

    With a `day_column` the table is partitioned by month, so period reads and updates touch only
    the relevant partitions; an existing table stores it in its metadata. `regroup` repartitions by
    month before writing. Use it for aggregation output, where every task would otherwise write a
    small file per month. Leave it off for records that arrive roughly in date order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        day_column: str | None = None,
        regroup: bool = False,
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self._versions = VersionLog(self._folder)
        self._day_column = day_column or self.version().day_column
        self._regroup = regroup

    @property
    def path(self) -> str:
        return self._folder.path

    def version(self) -> Version:
        return self._versions.newest()

    def exists(self) -> bool:
        return self.version().number > 0

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the current snapshot, optionally for one period. Later commits do not affect it."""
        if period is None:
            return self._rows(self._existing_version())
        month_filter = Period(period.first.replace(day=1), period.last).contains(
            F.col(_MONTH)
        )
        rows = self._rows(self._existing_version(), month_filter)
        return rows.filter(period.contains(F.col(self._day_column)))

    def read_for_queries(self) -> DataFrame:
        """Like `read`, but a filter on a single day also prunes the month partitions."""
        month_filter = (
            F.col(_MONTH) == month_start(F.col(self._day_column))
            if self._day_column
            else None
        )
        return self._rows(self._existing_version(), month_filter)

    def changed_since(self, previous: Version) -> Column:
        """Return a predicate for rows in months with files added or removed since `previous`.

        Filtering on it lets a scan skip the unchanged months.
        """
        old_folders, new_folders = (
            {*v.folders, *v.pending} for v in (previous, self.version())
        )
        months = sorted(
            {_parse_partition_month(name) for name in old_folders ^ new_folders}
        )
        predicates = [
            f"`{self._day_column}` BETWEEN DATE '{m}' AND last_day('{m}')"
            for m in months
        ]
        return F.expr(" OR ".join(predicates) or "false")

    def load(
        self,
        rows: DataFrame,
        mode: LoadMode | str = LoadMode.REPLACE,
        check: Callable[[DataFrame], None] | None = None,
    ) -> int:
        """Write `rows`, creating the table from their schema if needed, and return the row count.

        An empty load is rejected in every mode, so a broken extract cannot wipe the table.
        `check` validates the staged rows before the commit and aborts the load by raising.
        """
        mode, current = LoadMode(mode), self.version()
        if mode is LoadMode.FAIL and current.number:
            raise LoadRejectedError(f"{self.path} exists already")
        base = current if mode is LoadMode.APPEND else current.emptied()
        schema = _merge_schemas(base.schema, rows.schema)
        folders, n_rows = self._write(self._arranged(rows))
        if not n_rows:
            raise EmptyLoadError(f"no rows to load into {self.path}")
        if check:
            check(self._scan(schema, folders))
        self._publish(base, schema=schema, folders=[*base.folders, *folders])
        return n_rows

    def replace(self, rows: DataFrame, batch: Batch | None = None) -> int:
        """Like `append`, but overwrite the whole table, even if `rows` is empty."""
        return self._add(self.version().emptied(), rows, batch)

    def append(self, rows: DataFrame, batch: Batch | None = None) -> int:
        """Append `rows` unless `batch` is already committed, and return the number appended."""
        return self._add(self.version(), rows, batch)

    def append_each(
        self, rows: DataFrame, source_col: Column, batches: Sequence[Batch]
    ) -> None:
        """Append several batches in a single pass over `rows`, in order and one commit per batch.

        `source_col` identifies each row's batch. Its values must be safe in a directory name.
        """
        version = self.version()
        schema = _merge_schemas(version.schema, rows.schema)
        folders, _ = self._write(self._arranged(rows), source_col)
        for batch in batches:
            if not version.holds(batch):
                batch_folders = [
                    name
                    for name in folders
                    if f"{_BATCH}={batch.source}" in name.split("/")
                ]
                version = self._publish(
                    version,
                    batch,
                    schema=schema,
                    folders=[*version.folders, *batch_folders],
                )

    def merge(self, changes: DataFrame, fold: Fold, batch: Batch | None = None) -> None:
        """Upsert `changes`, combining rows by key with `fold`, unless `batch` is already committed.

        Only the changes are written. They are merged on read until `compact` rewrites the table.
        """
        base = self.version()
        aggregated = fold.apply(changes)
        if base.holds(batch) or not base.folders:
            self._add(base, aggregated, batch)
            return
        schema = _merge_schemas(base.schema, aggregated.schema)
        pending = base.pending
        n_pending = 0
        if len(_get_write_dirs(pending)) < _PENDING_WRITES:
            n_pending = base.n_pending
        else:
            pending_rows = self._scan(schema, pending)
            pending = []
            aggregated = fold.apply(
                pending_rows.unionByName(changes, allowMissingColumns=True)
            )
        folders, n_rows = self._write(self._arranged(aggregated))
        pending_metadata = {
            "pending": [*pending, *folders],
            "n_pending": n_pending + n_rows,
        }
        self._publish(base, batch, schema=schema, fold=fold, **pending_metadata)

    def update(
        self, months: Collection[date], transform: Transform, batch: Batch | None = None
    ) -> None:
        """Rewrite the partitions for `months`, each given by its first day, with `transform`."""
        base = self._settled_version()
        if not base.holds(batch):
            affected = [
                name for name in base.folders if _parse_partition_month(name) in months
            ]
            unchanged = [
                name
                for name in base.folders
                if _parse_partition_month(name) not in months
            ]
            rows = transform(self._scan(base.schema, affected))
            schema, (folders, _) = _merge_schemas(
                base.schema, rows.schema
            ), self._write(rows)
            self._publish(base, batch, schema=schema, folders=[*unchanged, *folders])

    def follow(self, source: Table, transform: Transform) -> int:
        """Incrementally refresh this table from `source` and return the number of rows written.

        `transform` must process each row independently and preserve its day. It receives the source
        rows added since the last refresh, plus every month with deleted or updated rows in full.
        """
        base = self.version()
        upstream = source._settled_version()
        processed = set(base.made_from)
        if base.number and processed and processed == set(upstream.folders):
            return 0
        stale_months = {
            _parse_partition_month(name)
            for name in processed.difference(upstream.folders)
        }
        to_process = [
            name
            for name in upstream.folders
            if name not in processed or _parse_partition_month(name) in stale_months
        ]
        unchanged = [
            name
            for name in base.folders
            if processed and _parse_partition_month(name) not in stale_months
        ]
        rows = transform(source._scan(upstream.schema, to_process))
        folders, n_rows = self._write(self._arranged(rows))
        self._publish(
            base,
            schema=rows.schema,
            folders=[*unchanged, *folders],
            made_from=upstream.folders,
        )
        return n_rows

    def compact(self) -> None:
        """Rewrite the table into a few large files. Run this after many appends or merges."""
        base = self._existing_version()
        folders, _ = self._write(self._regrouped(self._rows(base)))
        self._publish(base, folders=folders, pending=[], n_pending=0)

    def unused_folders(self) -> list[str]:
        """List the write directories the current version does not reference, for retention cleanup.

        A write in progress, or a reader of an earlier version, may still be using them.
        """
        version = self.version()
        referenced = _get_write_dirs([*version.folders, *version.pending])
        return [
            f"{self.path}/{name}"
            for name in self._folder.matching("data/*")
            if name not in referenced
        ]

    def _existing_version(self) -> Version:
        version = self.version()
        if not version.number:
            raise MissingTableError(f"{self.path} has not been loaded")
        return version

    def _settled_version(self) -> Version:
        version = self._existing_version()
        if version.pending:
            raise LoadRejectedError(f"{self.path} has merged changes; compact it first")
        return version

    def _rows(self, version: Version, month_filter: Column | None = None) -> DataFrame:
        """Read a version. Only rows whose keys have pending changes are shuffled."""
        base_rows = self._scan(version.schema, version.folders, month_filter)
        if not version.pending:
            return base_rows
        changes = self._scan(version.schema, version.pending, month_filter)
        matched, unmatched = split_by_keys(
            base_rows, changes, version.n_pending, version.fold.keys
        )
        return version.fold.apply(matched.union(changes)).union(unmatched)

    def _scan(
        self,
        schema: StructType,
        folders: Sequence[str],
        month_filter: Column | None = None,
    ) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, schema)
        read_schema = StructType(
            [StructField(_escape_column_name(f.name), f.dataType) for f in schema]
        )
        read_schema.add(_WRITE, "string").add(_BATCH, "string").add(_MONTH, "date")
        reader = self.spark.read.schema(read_schema).option(
            "basePath", f"{self.path}/data"
        )
        rows = reader.parquet(*[f"{self.path}/{name}" for name in folders])
        filtered = rows if month_filter is None else rows.filter(month_filter)
        return filtered.drop(_WRITE, _BATCH, _MONTH).toDF(*schema.names)

    def _add(self, base: Version, rows: DataFrame, batch: Batch | None) -> int:
        if base.holds(batch):
            return 0
        schema = _merge_schemas(base.schema, rows.schema)
        folders, n_rows = self._write(self._arranged(rows))
        self._publish(base, batch, schema=schema, folders=[*base.folders, *folders])
        return n_rows

    def _month(self) -> Column:
        null_day_error = F.raise_error(f"a row has no {self._day_column}")
        return F.coalesce(month_start(F.col(self._day_column)), null_day_error)

    def _regrouped(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by output partition. Spark splits a skewed month across multiple tasks."""
        if not self._day_column:
            return rows.hint("rebalance")
        month = unique_column_name(rows, "month")
        return (
            rows.withColumn(month, self._month()).hint("rebalance", month).drop(month)
        )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return self._regrouped(rows) if self._regroup else rows

    def _write(
        self, rows: DataFrame, source_col: Column | None = None
    ) -> tuple[list[str], int]:
        """Stage rows without committing them; return the partition directories and row count."""
        write_dir = f"data/{_WRITE}={uuid.uuid4().hex}"
        partition_cols = {}
        if source_col is None:
            write_dir += f"/{_BATCH}=all"
        else:
            partition_cols[_BATCH] = source_col
        if self._day_column:
            partition_cols[_MONTH] = self._month()
        output_df = rows.toDF(*map(_escape_column_name, rows.columns)).withColumns(
            partition_cols
        )
        metrics = Observation()
        observed_df = output_df.observe(metrics, F.count("*").alias("n_rows"))
        write_folders(observed_df, f"{self.path}/{write_dir}", *partition_cols)
        n_rows = metrics.get["n_rows"]
        partition_glob = write_dir + "".join(
            f"/{column}=*" for column in partition_cols
        )
        return (self._folder.matching(partition_glob) if n_rows else []), n_rows

    def _publish(
        self, base: Version, batch: Batch | None = None, **changes: Any
    ) -> Version:
        return self._versions.publish(
            base, batch, day_column=self._day_column, **changes
        )


def _escape_column_name(column: str) -> str:
    return f"_{column}" if column.startswith("_") else column


def _parse_partition_month(folder: str) -> date:
    return date.fromisoformat(folder.rpartition(f"{_MONTH}=")[2])


def _get_write_dirs(folders: Sequence[str]) -> set[str]:
    return {"/".join(name.split("/")[:2]) for name in folders}


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema, rejecting any change to a column's type."""
    types = {column.name: column.dataType.simpleString() for column in existing}
    for column in incoming:
        incoming_type = column.dataType.simpleString()
        if types.get(column.name, incoming_type) != incoming_type:
            raise LoadRejectedError(
                f"{column.name} is stored as {types[column.name]}, not {incoming_type}"
            )
    return StructType(
        [*existing, *[column for column in incoming if column.name not in types]]
    )
