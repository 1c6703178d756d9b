"""Helpers for building, comparing and inspecting small DataFrames."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout

import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Rows = DataFrame | pa.Table | Iterable[Sequence]


def to_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(schema: str, rows: Iterable[Sequence | dict]) -> DataFrame:
    return SparkSession.active().createDataFrame(to_arrow_table(schema, rows), schema)


def to_tuples(rows: Rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*[column.to_pylist() for column in rows.columns]))
    return [tuple(row) for row in rows]


def evaluate(
    column_fn: Callable[[Column], Column], values: Iterable, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results."""
    df = frame(f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in to_tuples(df.select(column_fn(df["value"])))]


def assert_maps(
    column_fn: Callable[[Column], Column], cases: dict, data_type: str = "string"
) -> None:
    assert dict(zip(cases, evaluate(column_fn, cases, data_type))) == cases


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, counting duplicates, with a tolerance for floats."""
    actual_rows, expected_rows = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        if row != expected_row:
            assert row == tuple(_approx(value, tolerance) for value in expected_row)
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan, which includes shuffle sizes once an action has run on `rows`."""
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()


@contextmanager
def plans_run() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame collected or checkpointed within the block."""
    plans = []
    dataframe_cls = type(SparkSession.active().range(0))

    def with_plan_capture(action: Callable) -> Callable:
        return lambda rows: plans.append(get_physical_plan(rows)) or action(rows)

    with pytest.MonkeyPatch.context() as patch:
        for name in ("collect", "checkpoint"):
            patch.setattr(
                dataframe_cls, name, with_plan_capture(getattr(dataframe_cls, name))
            )
        yield plans


def _approx(value: object, tolerance: float) -> object:
    return (
        pytest.approx(value, tolerance, tolerance)
        if isinstance(value, float)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that rounding errors cannot pair the wrong rows."""
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]
