"""Tests that every exact query matches its reference SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from spinledger.cli import get_named_queries
from spinledger.queries.definitions import load_sql_definitions
from spinledger.sources.inputs import SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.builders import table
from tests.comparing import assert_same_rows, run_sql

QUERIES = get_named_queries()
SQL_DEFINITIONS = load_sql_definitions()


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, tmp_path_factory):
    if request.param == "sample":
        return request.getfixturevalue("data_dir")
    path = tmp_path_factory.mktemp("awkward")
    for name, rows in generate_edge_case_tables().items():
        pq.write_table(table(rows, SCHEMAS[name]), path / f"{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Yield a future per selected query. Small queries mostly wait, so run them concurrently."""
    selected_tests = [
        item for item in request.session.items if item.path == request.path
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)

    def run_query(name):
        return QUERIES[name](spark, folder).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_definition(name, folder, results):
    expected = run_sql(SQL_DEFINITIONS[name], folder)
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)
