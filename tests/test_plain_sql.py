"""Tests that every query matches its reference SQL, if it has any, and handles empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_sql
from thermotrail.catalog import all_queries, get_reference_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future for each selected test's query. Small queries leave most cores idle, so they run concurrently."""

    def run_query(name, path):
        return QUERIES[name](spark.newSession(), path).toArrow()

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir", "empty_dir"])
def test_query_matches_reference_sql(request, results, folder, name):
    expected = run_sql(
        request.getfixturevalue(folder), get_reference_sql(QUERIES[name])
    )
    assert expected.num_rows > 0 or folder == "empty_dir"
    assert_same_rows(results[name, folder].result(), expected)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
@pytest.mark.parametrize("folder", ["empty_dir"])
def test_query_returns_no_rows_for_empty_tables(results, folder, name):
    assert results[name, folder].result().num_rows == 0
