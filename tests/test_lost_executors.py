"""Test that query results remain correct after all executor-local state is lost."""

import pytest

from cardmart.expected import load_expected_sql
from cardmart.registry import get_all_queries
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    connect_duckdb,
    simulate_executor_loss,
    settings,
    collect_tuples,
)


@pytest.mark.parametrize(
    "name",
    [
        "resolve_keys",
        "snapshot_detail",
        "peer_risk_benchmark",
        "consolidated_risk_ranking",
    ],
)
def test_result_is_recomputed_from_shared_storage(spark, sample_data, name):
    query = get_all_queries()[name]
    data_dir = str(sample_data / "sf0.001")
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(load_expected_sql(query)).fetchall()
    with settings(spark, LARGE_DATA_CONF):
        result_df = query(spark, data_dir)
        for _ in range(2):
            assert simulate_executor_loss(spark) > 0
            assert_same_rows(collect_tuples(result_df), expected)
