"""Helpers for test data lakes, with row factories for the input tables. All rows are synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from molinete.sources.lake import SCHEMAS
from tests.support.rows import to_arrow_table, assert_same_rows, frame

HEADER = (
    "DIA_TRANSPORTE;NOMBRE_EMPRESA;LINEA;TIPO_TRANSPORTE;JURISDICCION;PROVINCIA;MUNICIPIO;"
    "CANTIDAD;DATO_PRELIMINAR"
)


def make_trip(
    day: str | None = "06/01/2025", passengers: float | None = 10.0, **overrides
) -> dict:
    return {
        "dia_transporte": day,
        "nombre_empresa": "EL SOL S.A.",
        "linea": "1",
        "tipo_transporte": "COLECTIVO",
        "jurisdiccion": "MUNICIPAL",
        "provincia": "SALTA",
        "municipio": "CACHI",
        "cantidad": passengers,
        "dato_preliminar": "NO",
        "received_at": datetime(2025, 1, 7),
        **overrides,
    }


def make_revision(number: int, published_at: datetime, **overrides) -> dict:
    return make_trip(revision_id=number, published_at=published_at, **overrides)


def make_trip_file(number: int, content: bytes | str | None) -> dict:
    return {
        "file_id": number,
        "file_name": f"delivery-{number}.csv",
        "landed_at": datetime(2025, 2, 1),
        "content": content.encode() if isinstance(content, str) else content,
    }


def make_hourly(
    day: str, temperatures: Sequence, precipitation: Sequence | None = None
) -> dict:
    """Build hourly weather arrays starting at midnight on the given day."""
    return {
        "time": [f"{day}T{hour:02d}:00" for hour in range(len(temperatures))],
        "temperature_2m": list(temperatures),
        "precipitation": (
            [0.0] * len(temperatures) if precipitation is None else list(precipitation)
        ),
    }


def make_document(number: int, hourly: dict | None) -> dict:
    return {"doc_id": number, "hourly": hourly}


def make_site(
    number: int,
    province: str | None = "SALTA",
    municipality: str | None = "CACHI",
    **overrides,
) -> dict:
    location = {"provincia": province, "municipio": municipality}
    return {
        "site_id": number,
        "latitude": -25.1,
        "longitude": -66.2,
        **location,
        **overrides,
    }


def make_response(number: int, hourly: dict | None = None, **overrides) -> dict:
    return {
        "response_id": number,
        "site_id": 1,
        "start_date": date(2025, 1, 1),
        "end_date": date(2025, 1, 7),
        "fetched_at": datetime(2025, 2, 1),
        "http_status": 200,
        "body": json.dumps({"hourly": hourly}),
        **overrides,
    }


def table(table_name: str, *rows: dict) -> DataFrame:
    return frame(SCHEMAS[table_name], rows)


def append_rows(lake_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append a file to an input table atomically, so a running stream never sees a partial file."""
    table_dir = lake_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_file = table_dir / "_draft"
    pq.write_table(to_arrow_table(SCHEMAS[table_name], rows), temp_file)
    temp_file.rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_lake(lake_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables, creating empty ones for any not provided."""
    for table_name in SCHEMAS:
        append_rows(lake_dir, table_name, tables.get(table_name, []))
    return str(lake_dir)


def read_rows(lake_dir: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(f"{lake_dir}/{table_name}.parquet").to_pylist()


def run_sql(lake_dir: Path | str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.register(
                table_name, pq.read_table(f"{lake_dir}/{table_name}.parquet")
            )
        return connection.sql(query).to_arrow_table()


def assert_agrees_with_sql(
    actual: DataFrame | pa.Table, lake_dir: Path | str, query: str
) -> None:
    expected = run_sql(lake_dir, query)
    assert actual.schema.names == expected.schema.names
    assert_same_rows(actual, expected)
