"""Synthetic edge-case rows for every input table. The corrupted text is intentional."""

from __future__ import annotations

from datetime import date, datetime
from math import inf, nan

from tests.support.lakes import (
    HEADER,
    make_document,
    make_hourly,
    make_response,
    make_revision,
    make_site,
    make_trip,
    make_trip_file,
)

_BASE_ID = 10**9
_NOON = datetime(2025, 7, 1, 12)
_EDGE_CASE_NAMES = (
    None,
    "",
    " \t\xa0",
    "None",
    "Todas",
    "o'higgins 2a",
    "COMPAï¿½ï¿½IA",
    "V�A | SUR",
    "\U0001f68c Ａ",
    "dos\nrenglones",
    "muy largo " * 300,
)
_COLUMNS = (
    "nombre_empresa",
    "linea",
    "tipo_transporte",
    "jurisdiccion",
    "provincia",
    "municipio",
)
_INVALID_DATES = (
    None,
    "",
    "31/02/2025",
    "2025-01-06",
    " 6/1/2025",
    "6/1/25",
    "6 /01/2025",
    "ayer",
)
_BOUNDARY_DATES = (
    "29/2/2024",
    "31/12/1969",
    "1/1/1970",
    "1/1/0025",
    "10/10/1582",
    "31/12/9999",
)

EDGE_CASE_ROWS = {
    "trips": [
        *[
            make_trip("15/07/2025", **{column: name})
            for column in _COLUMNS
            for name in _EDGE_CASE_NAMES
        ],
        make_trip("16/07/2025", None, **dict.fromkeys(_COLUMNS)),
        *[make_trip(day) for day in (*_INVALID_DATES, *_BOUNDARY_DATES * 3)],
        *[
            make_trip("7/1/2025", count)
            for count in (None, nan, inf, -inf, 0.9, -1.9, -500.0, 3e9)
        ],
        *[make_trip("08/01/2025", 7.0)] * 500,
        *[
            make_trip(nombre_empresa=name, provincia="EMPATE")
            for name in ("b", "a", "Á", "Z")
        ],
        make_trip(passengers=-5.0, nombre_empresa="EN ROJO", provincia="NEGATIVA"),
        make_trip(tipo_transporte=" Lanchas ", nombre_empresa="EL DELTA"),
        make_trip(tipo_transporte=None, nombre_empresa="EL DELTA"),
        make_trip(received_at=datetime(2024, 12, 31, 23, 59)),
    ],
    "trip_revisions": [
        *[make_revision(_BASE_ID, _NOON, passengers=1.0)] * 2,
        make_revision(
            _BASE_ID + 2, _NOON, passengers=nan, nombre_empresa="el sol s.a."
        ),
        make_revision(_BASE_ID + 3, datetime(2025, 1, 9), passengers=3.0),
        make_revision(_BASE_ID + 4, datetime(2025, 12, 1), tipo_transporte="LANCHA"),
        make_revision(_BASE_ID + 5, _NOON, day="5/5/2023", **dict.fromkeys(_COLUMNS)),
        make_revision(_BASE_ID + 6, _NOON, day="30/02/2025"),
        *[
            make_revision(_BASE_ID + offset, _NOON, day=day)
            for offset, day in enumerate(_BOUNDARY_DATES * 3, 10)
        ],
    ],
    "trip_files": [
        make_trip_file(_BASE_ID, None),
        make_trip_file(_BASE_ID + 1, ""),
        make_trip_file(_BASE_ID + 2, f'{HEADER}\n6/1/2025;"abierta'),
        *[
            make_trip_file(_BASE_ID + n, f"{HEADER};Nota.1\n6/1/2025;ÑU;;;;;;1.5;;x")
            for n in (3, 4)
        ],
        make_trip_file(
            _BASE_ID + 5,
            "cantidad;dia_transporte;provincia\r\n2;7/1/2025;Río".encode("latin1"),
        ),
        make_trip_file(_BASE_ID + 6, ";Unnamed: 0;DIA_TRANSPORTE\n0;0;8/1/2025"),
    ],
    "weather_docs": [
        make_document(_BASE_ID, None),
        make_document(
            _BASE_ID + 1, make_hourly("2026-01-01", [22.0, 22.5], [0.1, 0.2])
        ),
        make_document(
            _BASE_ID + 2, make_hourly("2026-01-02", [None, nan, inf], [nan, None, -inf])
        ),
        make_document(_BASE_ID + 3, make_hourly("2026-01-03", [40.0, 41.0], [1.0])),
        make_document(_BASE_ID + 4, make_hourly("2026-02-30", [40.0])),
    ],
    "weather_sites": [
        make_site(_BASE_ID + 1, " salta", "cachi\t"),
        make_site(_BASE_ID),
        make_site(_BASE_ID + 2, None, None),
        make_site(_BASE_ID + 3, "SALTA", ""),
    ],
    "weather_responses": [
        make_response(
            _BASE_ID + 1,
            make_hourly("2025-01-06", [20, None], [1, 0.5]),
            site_id=_BASE_ID,
        ),
        make_response(_BASE_ID, make_hourly("2025-01-06", [35.0]), site_id=_BASE_ID),
        make_response(
            _BASE_ID + 2, make_hourly("2025-01-07", [None], [None]), site_id=_BASE_ID
        ),
        make_response(
            _BASE_ID + 3, make_hourly("2025-01-08", ["warm"]), site_id=_BASE_ID
        ),
        make_response(
            _BASE_ID + 4, make_hourly("2025-01-08", [5.0]), site_id=_BASE_ID + 1
        ),
        make_response(_BASE_ID + 5, make_hourly("2024-01-08", [5.0]), site_id=-1),
        make_response(_BASE_ID + 6, body="[]"),
        make_response(_BASE_ID + 7, body=None, http_status=None),
    ],
    "saved_views": [
        {"view_id": _BASE_ID},
        {"view_id": _BASE_ID + 1, "provincia": ""},
        {"view_id": _BASE_ID + 2, "provincia": "Negativa", "jurisdiccion": "CABA"},
        {
            "view_id": _BASE_ID + 3,
            "provincia": "Buenos Aires",
            "start_date": date(2025, 7, 1),
        },
        {
            "view_id": _BASE_ID + 4,
            "start_date": date(2026, 1, 2),
            "end_date": date(2026, 1, 2),
        },
        {
            "view_id": _BASE_ID + 5,
            "start_date": date(2025, 2, 1),
            "end_date": date(2025, 1, 1),
        },
    ],
}

# A synthetic CSV file in which each extra column holds its own name as its value. It covers names
# that are preserved unchanged and names that collide with the tables' own columns.
PRESERVED_COLUMN_NAMES = [
    *(
        "a`b",
        "*",
        "x.y z",
        "status",
        "count",
        "site_id",
        "pasajeros",
        "lluvia",
        "month",
        "offer",
    ),
    *(
        "spelling",
        "_spelling",
        "respelt",
        "_respelt",
        "known",
        "_computed",
        "_metadata",
    ),
    *("_month", "__month", "_source", "_write", "_batch", "file_name"),
]
CONFLICTING_COLUMN_NAMES = [
    "temp_max",
    "temp_max_input",
    "lınea",
    "source_file",
    "dia_semana",
]
_EXTRA_HEADER = ";".join([*PRESERVED_COLUMN_NAMES, *CONFLICTING_COLUMN_NAMES])
EDGE_CASE_FILE = f"dia_transporte;cantidad;{_EXTRA_HEADER}\n6/1/2025;5;{_EXTRA_HEADER}"
