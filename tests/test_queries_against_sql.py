"""Compare query results against their reference SQL and brute-force implementations.

Each query runs on the sample tables with the default limits, and on the edge-case tables with
limits low enough to trigger the code paths for hot keys, hubs and very large files.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from kithlink.cli import QUERIES
from kithlink.queries import (
    datasets_sql,
    files_sql,
    graphs_sql,
    run_times_sql,
    topology_sql,
    updates_sql,
)
from tests.brute_force import EXPECTED
from tests.support import arrow_to_rows, assert_rows, get_executed_plan, run_sql

MODULES = (
    datasets_sql,
    files_sql,
    topology_sql,
    updates_sql,
    graphs_sql,
    run_times_sql,
)
SQL_BY_QUERY = {
    name: getattr(sql_module, name.upper())
    for sql_module in MODULES
    for name in QUERIES
    if hasattr(sql_module, name.upper())
}


@pytest.fixture(scope="session")
def outcomes(request, spark, tight_spark, data_root, awkward_dir):
    setups = {
        "sample": (spark, str(data_root / "sf0.001")),
        "awkward": (tight_spark, awkward_dir),
    }

    def run_query(name, tables):
        result_df = QUERIES[name](*setups[tables])
        expected = (
            run_sql(SQL_BY_QUERY[name], setups[tables][1])
            if name in SQL_BY_QUERY
            else None
        )
        return get_executed_plan(result_df), result_df.toArrow(), expected

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    executor = ThreadPoolExecutor(4)
    yield {
        case: executor.submit(run_query, *case)
        for case in dict.fromkeys(selected_cases)
    }
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(outcomes, name, tables):
    plan, actual, expected = outcomes[name, tables].result()
    assert actual.column_names == expected.column_names
    assert len(expected) > 0
    assert_rows(arrow_to_rows(actual), arrow_to_rows(expected))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.mark.parametrize("tables", ["awkward"])
@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_brute_force(outcomes, name, tables):
    expected = list(EXPECTED[name]())
    assert expected
    assert_rows(arrow_to_rows(outcomes[name, tables].result()[1]), expected)
