"""Test each named query against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tacticmap.plans.listing import discover_queries, get_reference_sql
from tests.building import write_tables
from tests.comparing import assert_same_table, run_sql

QUERIES = discover_queries()


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def results(request, spark, unkind_spark, tmp_path_factory):
    """Run the selected queries in a thread pool and yield the data directory and their futures."""
    if request.param == "empty":
        data_dir = write_tables(tmp_path_factory.mktemp("empty"))
    else:
        data_dir = request.getfixturevalue(f"{request.param}_dir")
    session = unkind_spark if request.param == "awkward" else spark
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["results"] == request.param
    ]
    pool = ThreadPoolExecutor(5)
    yield data_dir, {
        name: pool.submit(
            lambda query: query(session, data_dir).toArrow(), QUERIES[name]
        )
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, name):
    data_dir, futures = results
    result = futures[name].result()
    if sql := get_reference_sql(QUERIES[name]):
        assert_same_table(result, run_sql(sql, data_dir))
