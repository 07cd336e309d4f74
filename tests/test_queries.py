"""Test catalog queries against independent reference implementations in DuckDB SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, sample_dir
from wardlight.queries.catalog import QUERIES
from wardlight.queries.duckdb_sql import get_query_sql
from wardlight.scratch import scratch_scope


def check(spark, name, data_dir):
    """Run a query and compare the result with its reference SQL, if any.

    Estimate and theme queries have no reference SQL. They are only smoke-tested here and have
    dedicated tests elsewhere.
    """
    query = QUERIES[name]
    with scratch_scope(spark):
        result_df = query(spark, data_dir)
        if sql := get_query_sql(query):
            assert_matches_sql(result_df, sql, data_dir)
        else:
            result_df.collect()


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def checks(request, session, awkward_dir, empty_dir):
    """Run the selected query checks concurrently, since small jobs leave most cores idle."""
    data_dirs = {
        "sample": sample_dir("sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(check, session, name, data_dirs[request.param])
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name):
    checks[name].result()
