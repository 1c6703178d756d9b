"""Pure-Python, row-by-row reference implementations used to compute expected results."""

from __future__ import annotations

import csv
import io
import json
import math
import re
from collections.abc import Iterable
from datetime import date, datetime
from itertools import groupby
from typing import NamedTuple

from molinete.columns import RAW_TRIP_COLUMNS
from molinete.sources.csv_dialect import MISSING_TOKENS
from molinete.sources.weather_documents import HOURLY_FIELDS

_NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", re.ASCII | re.IGNORECASE)
_SENTINEL_LINE = "the end"


class TripFile(NamedTuple):
    encoding: str | None
    status: str
    records: list[dict]


def title(text: str) -> str:
    return "".join("".join(run).capitalize() for _, run in groupby(text, str.isalpha))


def day(text: str | None) -> date | None:
    match = re.fullmatch(r"(\d\d?)/(\d\d?)/(\d{4})", text or "", re.ASCII)
    try:
        return date(*map(int, reversed(match.groups()))) if match else None
    except ValueError:
        return None


def to_passenger_count(quantity: float | None) -> int:
    return int(quantity) if quantity is not None and math.isfinite(quantity) else 0


def build_fact_rows(
    records: Iterable[dict], weather_by_date: dict[date, tuple]
) -> list[tuple]:
    def get_location(record: dict, column: str, default: str) -> str:
        return default if record[column] is None else record[column].strip()

    return [
        (
            trip_date,
            record["nombre_empresa"],
            record["linea"],
            record["tipo_transporte"],
            get_location(record, "jurisdiccion", "Desconocida").capitalize(),
            title(get_location(record, "provincia", "Desconocida")),
            title(get_location(record, "municipio", "Desconocido")),
            to_passenger_count(record["cantidad"]),
            *weather_by_date.get(trip_date, [None] * 4),
        )
        for record in records
        if (trip_date := day(record["dia_transporte"]))
    ]


def read_trip_file(content: bytes | None) -> TripFile:
    if content is None:
        return TripFile(None, "missing", [])
    encoding = (
        "utf-8" if content.decode("utf-8", "ignore").encode() == content else "latin1"
    )
    text = content.removeprefix(b"\xef\xbb\xbf").decode(encoding)
    # Append a sentinel line to detect an unclosed quote, which would absorb it into the field.
    reader = csv.reader(
        io.StringIO(f"{text}\n{_SENTINEL_LINE}", newline=""), delimiter=";"
    )
    lines = [fields for fields in reader if fields]
    quotes_closed = lines[-1] == [_SENTINEL_LINE]
    lines = lines[:-1] if quotes_closed else lines
    header = [name.lower() for name in lines[0]] if lines else []
    records = [_build_record(dict(zip(header, fields))) for fields in lines[1:]]
    quantities = [
        record["cantidad"] for record in records if record["cantidad"] is not None
    ]
    error_checks = {
        "empty": not records,
        "bad_header": "dia_transporte" not in header or len(set(header)) < len(header),
        "bad_quote": not quotes_closed,
        "long_row": any(len(fields) > len(header) for fields in lines),
        "bad_quantity": not all(map(_NUMBER.fullmatch, quantities)),
    }
    for status, failed in error_checks.items():
        if failed:
            return TripFile(encoding, status, [])
    parsed_records = [
        {**record, "cantidad": record["cantidad"] and float(record["cantidad"])}
        for record in records
    ]
    return TripFile(encoding, "ok", parsed_records)


def _build_record(fields: dict[str, str]) -> dict:
    non_null_fields = {
        name: value for name, value in fields.items() if value not in MISSING_TOKENS
    }
    return {name: non_null_fields.get(name) for name in RAW_TRIP_COLUMNS}


def get_body_status(body: str) -> str:
    try:
        document = json.loads(body, parse_constant=int)
    except ValueError:
        return "bad_json"
    if not isinstance(document, dict):
        return "bad_json"
    hourly = document.get("hourly")
    arrays = (
        [hourly.get(name) for name in HOURLY_FIELDS]
        if isinstance(hourly, dict)
        else [None]
    )
    if not all(isinstance(values, list) for values in arrays) or not any(arrays):
        return "no_hourly"
    if len(set(map(len, arrays))) > 1:
        return "unequal_lists"
    readings_valid = all(
        type(value) in (int, float, type(None)) for value in arrays[1] + arrays[2]
    )
    timestamps_valid = all(
        timestamp is None or _is_valid_timestamp(timestamp) for timestamp in arrays[0]
    )
    return "ok" if readings_valid and timestamps_valid else "bad_value"


def _is_valid_timestamp(value: object) -> bool:
    try:
        return (
            len(value) == 16
            and datetime.fromisoformat(value).isoformat("T", "minutes") == value
        )
    except (TypeError, ValueError):
        return False


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict[object, frozenset]:
    """Map each node to its connected component."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node
