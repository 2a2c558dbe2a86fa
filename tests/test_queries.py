"""Test that every built-in query with reference SQL matches the DuckDB result."""

from __future__ import annotations

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from reviewlake.queries import discover_queries
from tests.support import assert_matches_sql, get_physical_plan, without_broadcast

QUERIES = discover_queries()
SQL_BY_QUERY = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}
UNSCALABLE_OPERATORS = ("EvalPython", "CartesianProduct", "NestedLoop")


def compare_with_sql(spark, name, folder):
    df = QUERIES[name](spark, folder)
    assert_matches_sql(df, SQL_BY_QUERY[name], folder)
    plan = get_physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def compare_without_broadcasts(spark, name, folder):
    with without_broadcast(spark):
        compare_with_sql(spark, name, folder)


@pytest.fixture(scope="module", params=["data_dir", "odd_dir", "empty_dir"])
def comparisons(request, spark):
    """Run the selected comparisons on one dataset concurrently, each in its own Spark session.

    On tables this small, runtime is dominated by query planning, which is single-threaded.
    """
    folder = request.getfixturevalue(request.param)
    compare = (
        compare_without_broadcasts if request.param == "odd_dir" else compare_with_sql
    )
    selected = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    query_names = [
        case["name"] for case in selected if case.get("comparisons") == request.param
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(compare, spark.newSession(), name, folder)
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in SQL_BY_QUERY])
def test_query_without_sql_runs_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).count() == (
        1 if name == "approx_unique_counts" else 0
    )
