"""Test that every query with reference SQL returns the same rows in Spark and DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from statlake.cli import JOBS
from statlake.sqltext import get_query_sql
from tests.oracle import assert_matches_sql

QUERIES = {name: query for name, query in JOBS.items() if get_query_sql(query)}


@pytest.fixture(scope="module")
def folders(awkward_dir, data_root):
    return {"awkward": awkward_dir, "generated": str(data_root / "sf0.01")}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since query planning dominates on small tables."""

    def run_query(name, tables):
        df = QUERIES[name](spark, folders[tables])
        return df.dtypes, df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward", "generated"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, folders, name, tables):
    dtypes, rows = results[name, tables].result()
    assert_matches_sql(dtypes, rows, get_query_sql(QUERIES[name]), folders[tables])
