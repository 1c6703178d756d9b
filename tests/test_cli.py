"""End-to-end CLI tests, from synthetic input files to printed output."""

import inspect
import json
from datetime import datetime

import pytest

from molinete.cli import commands
from molinete.cli.parser import main
from molinete.operators.weather import CENTRAL_POINT
from tests.support.archive import ARCHIVE_URL, make_fake_archive
from tests.support.lakes import (
    HEADER,
    make_document,
    make_hourly,
    make_response,
    make_revision,
    make_site,
    make_trip,
    make_trip_file,
    write_lake,
)
from tests.support.rows import assert_same_rows, to_tuples

CSV = f"""{HEADER}
06/01/2025;COMPAÑIA SUR;BSAS_LINEA_1;COLECTIVO;;C.A.B.A;;1500;NO
07/01/2025;COMPAÑIA SUR;BSAS_LINEA_1;COLECTIVO;;C.A.B.A;;1200;NO
07/01/2025;EL SOL;2;TREN;PROVINCIAL;SALTA;CACHI;9000;SI
"""


@pytest.fixture(scope="module")
def lake(tmp_path_factory):
    return write_lake(
        tmp_path_factory.mktemp("lake"),
        trips=[
            make_trip(),
            make_trip("7/1/2025"),
            make_trip("2025-01-08", provincia="JUJUY"),
        ],
        trip_files=[make_trip_file(1, CSV)],
        trip_revisions=[make_revision(1, datetime(2025, 2, 1), passengers=4.0)],
        weather_docs=[make_document(1, make_hourly("2025-01-06", [25.0]))],
        weather_sites=[make_site(1, **CENTRAL_POINT._asdict())],
        weather_responses=[make_response(1, make_hourly("2025-03-01", [5.0]))],
    )


@pytest.fixture
def run(warehouse, capsys):
    def run_command(*args):
        assert main([*map(str, args), "--warehouse", warehouse.path]) == 0
        return capsys.readouterr().out

    return run_command


def test_builds_dashboard_from_input_files(run, tmp_path):
    trips_path = tmp_path / "trips.csv"
    weather_dir = tmp_path / "weather"
    trips_path.write_bytes(CSV.encode("latin1"))
    weather_dir.mkdir()
    for day, rain in (("2025-01-06", 0.0), ("2025-01-07", 3.0)):
        payload = json.dumps({"hourly": make_hourly(day, [31.0], [rain])}, indent=1)
        (weather_dir / f"{day}.json").write_text(payload)
    run("load-files", trips_path, "--weather", weather_dir)
    run("prepare")
    output = run("dashboard", "--province", "Buenos Aires", "--jurisdiction", "CABA")
    assert "1.200 pas/día" in output and "-20.0% vs secos" in output
    assert "Compañia Sur" in output and "El Sol" not in output
    assert "11700" in run("sql", "SELECT sum(cantidad) FROM usos_vs_clima")


def test_load_commands_accept_table_mode_province_and_day_format(run, lake, warehouse):
    common_args = ["--data", lake, "--table", "north"]
    run("load-trips", *common_args, "--province", "jujuy", "--day-format", "yyyy-MM-dd")
    run("load-deliveries", *common_args, "--province", "salta", "--mode", "append")
    assert (
        main(
            [
                "load-trips",
                *common_args,
                "--mode",
                "fail",
                "--warehouse",
                warehouse.path,
            ]
        )
        == 1
    )
    stored_df = warehouse.table("north").read().select("provincia", "cantidad")
    assert_same_rows(stored_df, [("Jujuy", 10), ("Salta", 9000)])


def test_fetched_weather_propagates_to_fact_tables(run, lake, warehouse, monkeypatch):
    monkeypatch.setattr(commands, "WeatherArchive", lambda url: make_fake_archive({}))
    run("append-months", "--data", lake, "--before", "2025-02-01")
    run(
        "fetch-weather",
        "--data",
        lake,
        "--archive",
        ARCHIVE_URL,
        "--last-day",
        "2025-01-31",
    )
    run("backfill-weather", "--data", lake)
    assert len(run("compact").split()) == 2
    run("prepare")
    run("localize-weather", "--data", lake)
    assert_same_rows(warehouse.fact.read().select("temp_max"), [(25.0,), (20.0,)])
    local_weather_df = warehouse.local_weather_fact.read().select(
        "weather_source", "temp_max"
    )
    assert to_tuples(local_weather_df) == [("local", 20.0)] * 2


def test_applies_revisions_in_batch_and_streaming_modes(run, lake, warehouse):
    run("merge-revisions", "--data", lake)
    run("stream", "revisions", "--data", lake)
    assert list(warehouse.stored_tables()) == ["line_days", "live_revisions"]
    assert to_tuples(warehouse.table("live_revisions").read().select("pasajeros")) == [
        (4,)
    ]


def test_sql_command_exports_table_to_catalog_or_csv(run, warehouse, tmp_path):
    warehouse.table("numbers").load(warehouse.spark.range(1))
    run("sql", "CREATE TABLE shared_numbers AS SELECT * FROM numbers")
    assert to_tuples(warehouse.spark.table("default.shared_numbers")) == [(0,)]
    run("sql", "SELECT * FROM numbers", "--output", tmp_path / "out", "--format", "csv")
    assert [part.read_text() for part in tmp_path.glob("out/*.csv")] == ["id\n0\n"]


def test_help_includes_docstring_for_every_command(capsys):
    for name, command in inspect.getmembers(commands, inspect.isfunction):
        if command.__module__ == commands.__name__ and not name.startswith("_"):
            with pytest.raises(SystemExit, match="0"):
                main([name.replace("_", "-"), "--help"])
            assert command.__doc__ in " ".join(capsys.readouterr().out.split())


def test_reports_are_listed_and_written(spark, lake, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    assert "top_operators" in capsys.readouterr().out
    output_path = str(tmp_path / "top")
    assert (
        main(["report", "top_operators", "--data", lake, "--output", output_path]) == 0
    )
    assert to_tuples(spark.read.parquet(output_path)) == [(1, "El Sol S.A.", 20, 100.0)]


def test_missing_input_exits_with_error_message(tmp_path, caplog):
    assert main(["report", "top_operators", "--data", str(tmp_path)]) == 1
    assert "trips.parquet: PATH_NOT_FOUND" in caplog.text
