"""Registry of reports and the reference SQL used to verify their results."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from importlib.resources import files
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from molinete.plans import (
    dashboard,
    estimates,
    extraction,
    lines,
    loads,
    market,
    quality,
    weather_effects,
)

Report = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    extraction,
    loads,
    dashboard,
    market,
    lines,
    weather_effects,
    quality,
    estimates,
)

_SQL_FOLDER = files(__package__) / "sql"
_USES_DIRECTIVE = "-- uses:"


def discover_reports(modules: Iterable[ModuleType] = TOPICS) -> dict[str, Report]:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def sql(name: str) -> str:
    """Build the DuckDB reference query over the input tables that the named report must match.

    A SQL file can declare dependencies on its first line, as in `-- uses: one two`. These are
    included as CTEs.
    """
    ctes = ",\n".join(
        f"{step} AS (\n{query})" for step, query in _resolve_sql_steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_sql_steps(name: str) -> dict[str, str]:
    query = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    dependencies = (
        query.splitlines()[0].removeprefix(_USES_DIRECTIVE).split()
        if query.startswith(_USES_DIRECTIVE)
        else []
    )
    upstream_steps = {
        step: step_query
        for dep in dependencies
        for step, step_query in _resolve_sql_steps(dep).items()
    }
    return {**upstream_steps, name: query}
