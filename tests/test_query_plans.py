"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest

from cardmart import model
from cardmart.plans.audit.cutoff import rank_matching_rows, total_by_description
from cardmart.plans.modelling.fact import final_fact
from cardmart.plans.modelling.star import Star
from cardmart.registry import get_all_queries
from cardmart.sources.tables import read_table, read_tables
from tests.support import LARGE_DATA_CONF, get_physical_plan, settings

QUERIES = get_all_queries()


@pytest.fixture
def sample_dir(sample_data) -> str:
    return str(sample_data / "sf0.001")


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("star_join", 0),
        ("split_measure", 0),
        ("clean_locale_numbers", 0),
        ("largest_values", 0),
        ("csv_ingest_report", 1),
        ("diff_downloads", 1),
        ("balance_by_description", 1),
        ("orphan_keys", 1),
        ("check_columns", 1),
        ("holder_risk_mix", 1),
        ("card_usage_ratios", 1),
        ("risk_trend", 2),
        ("closing_balances", 2),
        ("value_outliers", 2),
    ],
)
def test_shuffle_count(spark, sample_dir, name, expected):
    assert (
        count_shuffles(get_physical_plan(QUERIES[name](spark, sample_dir))) == expected
    )


def test_surrogate_key_lookup_shuffles_only_dimensions(spark, sample_dir):
    tables = read_tables(
        spark, sample_dir, "card_raw", "dim_institution", "dim_description"
    )
    plan = get_physical_plan(final_fact(*tables))
    assert plan.count("BroadcastHashJoin") == 2
    assert count_shuffles(plan[: plan.index("FileScan parquet [tipoentidad")]) == 0


def test_audit_pushes_down_key_filters_and_prunes_columns(spark, sample_dir):
    plan = get_physical_plan(QUERIES["entity_balance"](spark, sample_dir))
    (fact_scan,) = [line for line in plan.splitlines() if "card_fact" in line]
    assert (
        "EqualTo(id_fecha,20260712)" in fact_scan
        and "EqualTo(id_nombre_identidad,28)" in fact_scan
    )
    assert fact_scan.partition("ReadSchema: ")[2].count(":") == 4


def test_audit_prunes_stored_fact_to_one_partition(spark, sample_dir, layers):
    layers.curated.save(
        model.FACT_TABLE, read_table(spark, sample_dir, "card_fact"), "id_fecha"
    )
    layers.curated.save(
        model.DIM_DESCRIPTION, read_table(spark, sample_dir, "dim_description")
    )
    plan = get_physical_plan(
        total_by_description(Star.in_warehouse(layers.curated), 20250131)
    )
    assert re.search(r"PartitionFilters: \[[^]]*id_fecha#\d+ = 20250131", plan)


def test_dimension_above_broadcast_threshold_uses_salted_join(spark, sample_dir):
    star = Star.in_folder(spark, sample_dir)
    with settings(spark, LARGE_DATA_CONF):
        plan = get_physical_plan(star.label(star.fact, model.DIM_INSTITUTION))
    assert re.search(r"SortMergeJoin \[id_nombre_identidad#\w+, _salt", plan)
    assert not re.search(r"BroadcastHashJoin \[id_nombre_identidad", plan)


def test_foreign_key_check_scans_fact_once(spark, sample_dir):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_physical_plan(QUERIES["check_foreign_keys"](spark, sample_dir))
    assert plan.count("card_fact") == 1


def test_rank_matching_rows_scans_fact_once(spark, sample_dir):
    source_star = Star.in_folder(spark, sample_dir)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    instrumented_df = source_star.fact.mapInArrow(
        count_scanned_rows, source_star.fact.schema
    )
    star = Star(
        lambda name: (
            instrumented_df if name == model.FACT_TABLE else source_star.table(name)
        )
    )
    assert rank_matching_rows(star, model.AUDIT_DATE).collect()
    assert rows_scanned.value == source_star.fact.count()
