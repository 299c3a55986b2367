"""Test that every query with a fixed expected result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cardmart.expected import load_expected_sql
from cardmart.registry import get_all_queries
from tests.support import LARGE_DATA_CONF, assert_matches_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if load_expected_sql(query)]

# The edge-case dataset also exercises large-table code paths, with non-default session settings.
SPARK_CONF_BY_DATASET = {
    "sample": {},
    "awkward": {**LARGE_DATA_CONF, "spark.sql.session.timeZone": "America/Bogota"},
    "empty": {},
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_data, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since each leaves most cores idle."""
    data_dirs = {
        "sample": str(sample_data / "sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }

    def run_comparison(name: str, tables: str) -> None:
        session = spark.newSession()
        for key, value in SPARK_CONF_BY_DATASET[tables].items():
            session.conf.set(key, value)
        assert_matches_sql(session, QUERIES[name], data_dirs[tables])

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        item.nodeid: pool.submit(run_comparison, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", SPARK_CONF_BY_DATASET)
def test_matches_sql(request, comparisons, name, tables):
    comparisons[request.node.nodeid].result()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_queries_without_reference_sql_handle_empty_tables(spark, empty_dir, name):
    rows = QUERIES[name](spark, empty_dir).collect()
    assert all(row.asDict().get("row_count") == 0 for row in rows)
