"""Tests that each query with a SQL equivalent returns the same rows, across four input scenarios."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyfurrow.plans.index import get_equivalent_sql, get_queries_by_name
from tests.support import LARGE_SCALE_CONF, assert_matches_sql, session_settings

QUERIES_WITH_SQL = {
    name: query
    for name, query in get_queries_by_name().items()
    if get_equivalent_sql(query)
}

INPUTS = {
    "sample": ("sample_dir", {}),
    "awkward": ("awkward_dir", {}),
    "hot_keys_split": ("awkward_dir", LARGE_SCALE_CONF),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=INPUTS)
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each needs only one core on small inputs."""
    fixture_name, settings = INPUTS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    query_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]

    def compare_with_sql(query):
        assert_matches_sql(query(spark, data_dir), data_dir, get_equivalent_sql(query))

    with session_settings(spark, settings), ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(compare_with_sql, QUERIES_WITH_SQL[name])
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(comparisons, name):
    comparisons[name].result()
