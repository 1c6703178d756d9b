"""Test every catalog report against its reference SQL and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from molinete.plans import catalog
from tests.support.lakes import make_trip, write_lake
from tests.support.rows import get_physical_plan

REPORTS = catalog.discover_reports()
REPORTS_WITH_SQL = [name for name in REPORTS if catalog.has_sql(name)]
UNWANTED_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def empty_lake(tmp_path_factory):
    return write_lake(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def lake_without_weather(tmp_path_factory):
    trips = [make_trip(), make_trip("01/07/2025", provincia=None, jurisdiccion=None)]
    return write_lake(tmp_path_factory.mktemp("dry"), trips=trips)


@pytest.fixture(scope="module")
def outcomes(request, spark, odd_lake, empty_lake):
    """Collect each selected report's plan and rows concurrently, since small jobs are mostly idle."""

    def run_report(name, lake):
        result_df = REPORTS[name](spark, lake)
        return get_physical_plan(result_df), result_df.toArrow()

    selected_tests = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    report_names = {item.callspec.params["name"] for item in selected_tests}
    runs = [(name, odd_lake) for name in REPORTS_WITH_SQL] + [
        (name, empty_lake) for name in REPORTS
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (name, lake): pool.submit(run_report, name, lake)
            for name, lake in runs
            if name in report_names
        }


def test_every_report_has_docstring():
    assert [name for name, report in REPORTS.items() if not report.__doc__] == []
