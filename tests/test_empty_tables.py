"""Tests that every query runs on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from spinledger.cli import get_named_queries
from spinledger.sources.inputs import SCHEMAS
from tests.builders import table

QUERIES = get_named_queries()

# These reports return one row per metric or bin, even when the input is empty.
FIXED_ROW_COUNTS = {
    "history_column_audit": 13,
    "feature_histograms": 70,
    "feature_correlations": 36,
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected query. With no data they mostly wait, so run concurrently."""
    input_dir = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        pq.write_table(table([], schema), input_dir / f"{name}.parquet")

    def run_query(name):
        return QUERIES[name](spark, str(input_dir)).toArrow()

    pool = ThreadPoolExecutor(4)
    selected_tests = [
        item for item in request.session.items if item.path == request.path
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(name, results):
    assert results[name].result().num_rows == FIXED_ROW_COUNTS.get(name, 0)
