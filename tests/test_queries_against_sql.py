"""Tests that each named query with a SQL definition matches that definition's DuckDB result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.plans import get_named_queries, get_sql_definitions
from tests.support import assert_rows_equal, collect_rows, sql

QUERIES = get_named_queries()
SQL_DEFINITIONS = get_sql_definitions()


@pytest.fixture(scope="module", params=["data", "awkward_data"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def runs(spark, request, folder):
    """Run the selected queries concurrently and yield their futures, keyed by query name.

    On tables this small, a single query leaves most cores idle.
    """

    def run_query(name):
        result_df = QUERIES[name](spark, folder)
        return result_df.columns, collect_rows(result_df)

    tests = (item for item in request.session.items if item.module is request.module)
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", sorted(SQL_DEFINITIONS))
def test_query_matches_sql_definition(runs, folder, name):
    columns, rows = runs[name].result()
    expected_columns, expected_rows = sql(folder, SQL_DEFINITIONS[name])
    assert columns == expected_columns
    assert expected_rows
    assert_rows_equal(rows, expected_rows)
