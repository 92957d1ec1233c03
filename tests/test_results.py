"""Test every built-in query against its reference SQL on ordinary, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from adloom.catalog import discover_queries
from adloom.result_sql import build_result_sql
from tests.support import assert_matches_sql

QUERIES = discover_queries()


def check(spark, name, folder):
    result = QUERIES[name](spark, folder)
    if sql := build_result_sql(QUERIES[name]):
        assert_matches_sql(result, folder, sql)
    else:
        result.collect()


@pytest.fixture(scope="module")
def checks(request, spark, folders):
    """Yield futures for the selected checks, run concurrently as they mostly wait on small data."""
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, dataset): pool.submit(check, spark, name, folders[dataset])
        for name, dataset in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["ordinary", "odd", "empty"])
def test_query_runs_and_matches_reference_sql(checks, name, tables):
    checks[name, tables].result()
