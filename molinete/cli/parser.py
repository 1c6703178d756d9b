"""The commands' arguments, and the running of one command."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

import molinete
from molinete.cli import commands
from molinete.errors import MolineteError
from molinete.operators.selection import ALL
from molinete.operators.weather import CENTRAL_POINT
from molinete.plans import catalog
from molinete.plans.inputs import WEATHER_YEAR
from molinete.plans.live import LIVE_TABLES
from molinete.session import build_session
from molinete.warehouse import LoadMode
from molinete.warehouse.layout import FACT_TABLE

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]
Arguments = Callable[[ArgumentParser], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if it was refused or its input is unusable."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(molinete.__name__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        options.master, dict(options.conf)
    )
    try:
        options.run(spark, options)
    except MolineteError as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="molinete", description=molinete.__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a Spark setting, which overrides the library's own",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(run: Command, *groups: Arguments) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for add_arguments in groups:
            add_arguments(command)
        return command

    add(commands.load_files, _files, _warehouse, _point, _weather_period, _loading)
    add(commands.account_files, _warehouse, _output)
    add(commands.load_deliveries, _data, _warehouse, _point, _weather_period, _loading)
    add(commands.load_trips, _data, _warehouse, _weather_period, _loading)
    add(commands.append_months, _data, _warehouse).add_argument(
        "--before",
        type=date.fromisoformat,
        default=date.today(),
        help="load the months that had ended by this day (default: today)",
    )
    add(commands.fetch_weather, _data, _warehouse, _weather_period).add_argument(
        "--archive", required=True, help="the address of the weather archive"
    )
    add(commands.backfill_weather, _data, _warehouse, _point)
    add(commands.localize_weather, _data, _warehouse)
    add(commands.complete_weather, _data, _warehouse, _weather_period)
    add(commands.merge_revisions, _data, _warehouse).add_argument(
        "--rebuild",
        action="store_true",
        help="sum the trips anew, even if the table exists",
    )
    add(commands.prepare, _warehouse)
    add(commands.dashboard, _warehouse, _selection, _output)
    add(commands.serve_views, _data, _warehouse, _output)
    add(commands.stream, _streaming, _data, _warehouse)
    add(commands.compact, _warehouse)
    add(commands.report, _report_name, _data, _output)
    add(commands.sql, _warehouse, _output).add_argument(
        "query", help="a Spark SQL query"
    )
    return parser


def _data(command: ArgumentParser) -> None:
    command.add_argument("--data", required=True, help="the folder of input tables")


def _warehouse(command: ArgumentParser) -> None:
    command.add_argument(
        "--warehouse", required=True, help="the folder of stored tables"
    )
    command.add_argument(
        "--table", default=FACT_TABLE, help=f"in place of {FACT_TABLE}"
    )


def _files(command: ArgumentParser) -> None:
    command.add_argument(
        "trips", help="a CSV file, a folder of them or a glob; may be compressed"
    )
    weather = command.add_mutually_exclusive_group(required=True)
    weather.add_argument(
        "--weather", help="saved JSON answers: a file, a folder or a glob"
    )
    weather.add_argument("--archive", help="the address of the weather archive")


def _point(command: ArgumentParser) -> None:
    for name, default in CENTRAL_POINT._asdict().items():
        command.add_argument(
            f"--{name}", type=float, default=default, help="of the weather"
        )


def _weather_period(command: ArgumentParser) -> None:
    _add_date_range_args(
        command, "of the weather", WEATHER_YEAR.first, WEATHER_YEAR.last
    )


def _add_date_range_args(
    command: ArgumentParser, what: str, first: date | None, last: date | None
) -> None:
    for name, default in (("first", first), ("last", last)):
        command.add_argument(
            f"--{name}-day", type=date.fromisoformat, default=default, help=what
        )


def _loading(command: ArgumentParser) -> None:
    command.add_argument("--province", help="load only this province")
    command.add_argument(
        "--day-format",
        action="append",
        default=[],
        help="a Spark datetime pattern to accept besides d/M/yyyy",
    )
    command.add_argument(
        "--mode",
        type=LoadMode,
        choices=list(LoadMode),
        default=LoadMode.REPLACE,
        help="what to do if the table exists (default: replace)",
    )


def _selection(command: ArgumentParser) -> None:
    _add_date_range_args(command, "of the selection", None, None)
    command.add_argument("--province", default=ALL)
    command.add_argument(
        "--jurisdiction", default=ALL, help="applies in Buenos Aires only"
    )


def _streaming(command: ArgumentParser) -> None:
    command.add_argument("name", choices=LIVE_TABLES)
    command.add_argument(
        "--every", help="an interval such as '5 minutes'; else catch up and stop"
    )
    command.add_argument("--files-per-batch", type=int)


def _report_name(command: ArgumentParser) -> None:
    reports = catalog.discover_reports()
    command.add_argument(
        "name", choices=reports, metavar="name", help="one of those below"
    )
    command.formatter_class = RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}\n    {report.__doc__}" for name, report in reports.items()
    )


def _output(command: ArgumentParser) -> None:
    command.add_argument(
        "--output", help="write to this new folder instead of printing"
    )
    command.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    command.add_argument("--rows", type=int, default=20, help="how many rows to print")
