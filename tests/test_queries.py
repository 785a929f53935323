"""Tests that compare each registered query with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from feeproof.plans.registry import QUERIES
from tests.comparison import assert_tables_equal, run_sql, get_reference_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.fixture(scope="module")
def results(request, spark, awkward):
    """Run the selected queries concurrently, since a single query on such small tables leaves most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            lambda query: query(spark, awkward.folder).toArrow(), QUERIES[name]
        )
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_edge_case_data(results, awkward, name):
    expected = run_sql(get_reference_sql(QUERIES[name]), awkward.folder)
    assert expected.num_rows > 0
    assert_tables_equal(results[name].result(), expected)


@pytest.mark.parametrize(
    "name", ["control_table", "deviation_summary", "priority_ranking"]
)
def test_query_matches_reference_sql_on_realistic_data(spark, medium, name):
    assert_tables_equal(
        QUERIES[name](spark, medium.folder),
        run_sql(get_reference_sql(QUERIES[name]), medium.folder),
    )


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
