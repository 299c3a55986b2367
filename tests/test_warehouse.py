"""Tests for warehouse tables, scratch storage and SQL views."""

from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, input_file_name, isnull, lit

from cardmart import model
from cardmart.errors import UnknownTableError
from cardmart.operators.upsert import upsert
from cardmart.sources import layout, scratch
from cardmart.sources.catalog import register_layers, register_views
from tests.support import (
    LARGE_DATA_CONF,
    get_file_mtimes,
    make_df,
    count_row_occurrences,
    settings,
    collect_tuples,
)

COLUMNS = {"día": "date", "key": "string", "value": "int"}
JANUARY = date(2025, 1, 31)
FEBRUARY = date(2025, 2, 28)
ROWS = [(JANUARY, "a", 1), (FEBRUARY, "a", 2), (FEBRUARY, None, 3), (None, "a", 4)]


@pytest.fixture
def warehouse(layers):
    return layers.curated


@pytest.fixture
def rows(spark):
    return make_df(spark, ROWS, COLUMNS).withColumnRenamed("día", "day")


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_table_round_trip_preserves_schema_and_rows(warehouse, rows, partition_by):
    for _ in range(2):
        stored_df = warehouse.save("t", rows, partition_by)
    assert stored_df.dtypes == rows.dtypes
    assert count_row_occurrences(warehouse.read("t")) == count_row_occurrences(rows)


def test_reader_keeps_snapshot_after_overwrite(warehouse, rows):
    snapshot_df = warehouse.save("t", rows)
    warehouse.save("t", snapshot_df.filter("value = 1"))
    assert (snapshot_df.count(), warehouse.read("t").count()) == (4, 1)


def test_failed_transaction_commits_no_changes(warehouse, rows):
    warehouse.save("old", rows)
    with pytest.raises(ZeroDivisionError), warehouse.change() as txn:
        txn.drop("old")
        txn.save("new", rows)
        raise ZeroDivisionError
    assert list(warehouse.current().tables) == ["old"]


def test_second_concurrent_commit_is_rejected(warehouse):
    with pytest.raises(FileExistsError), warehouse.change() as outer_txn:
        with warehouse.change() as inner_txn:
            inner_txn.declare("quick", COLUMNS)
        outer_txn.declare("slow", COLUMNS)
    assert list(warehouse.current().tables) == ["quick"]


def test_declare_insert_compact_rename_and_drop(spark, warehouse):
    with warehouse.change() as txn:
        txn.declare("t", COLUMNS)
        assert txn.read("t").count() == 0
        txn.insert("t", make_df(spark, ROWS[:1], COLUMNS))
        txn.insert("t", spark.range(1).select(col("id").alias("value")))
        txn.compact("t")
        txn.rename("t", "final")
    assert len(warehouse.read("final").inputFiles()) == 1
    assert set(collect_tuples(warehouse.read("final"))) == {ROWS[0], (None, None, 0)}
    with pytest.raises(UnknownTableError):
        warehouse.current().drop("t")


def test_invalid_partition_writes_are_rejected(warehouse, rows):
    snapshot = warehouse.current()
    with pytest.raises(ValueError, match="key is no column of type"):
        snapshot.save("t", rows, "key")
    snapshot.declare("t", dict(rows.dtypes))
    with pytest.raises(ValueError, match="no partitions"):
        snapshot.insert("t", rows, replacing=[JANUARY])


def test_upsert_rewrites_only_affected_partitions(spark, warehouse, rows):
    january_files = warehouse.save("t", rows, "day").filter(col("day") == JANUARY)
    january_files = collect_tuples(january_files.select(input_file_name()))
    changes = [(FEBRUARY, None, 30), (FEBRUARY, "b", 5), (None, "a", None)]
    with warehouse.change() as txn:
        changes_df = make_df(spark, changes, dict(rows.dtypes))
        affected_partitions = upsert(
            txn, "t", changes_df, ["day", "key"], is_delete=isnull("value")
        )

    stored_df = warehouse.read("t")
    assert set(affected_partitions) == {FEBRUARY, None}
    assert set(collect_tuples(stored_df)) == {*ROWS[:2], *changes[:2]}
    assert january_files[0][0] in stored_df.inputFiles()


def test_single_institution_upsert_preserves_most_partition_files(
    spark, layers, monkeypatch
):
    monkeypatch.setattr(layout, "PARTITIONS_PER_BUCKET", 8)
    fact_df = spark.range(3000, numPartitions=1).selectExpr(
        "id % 100 AS id_nombre_identidad", "int(id % 3) AS id_fecha", "id AS valor"
    )
    warehouse = layers.curated

    def count_files_by_date(paths) -> Counter:
        return Counter(path.split("/")[-2] for path in paths)

    with settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "64"}):
        files_before = set(warehouse.save("t", fact_df, "id_fecha").inputFiles())
        register_layers(layers)
        for institution_key in (7, 8):
            restated_df = fact_df.filter(f"valor = {institution_key}").withColumn(
                "id_fecha", lit(0)
            )
            with warehouse.change() as txn:
                upsert(txn, "t", restated_df, model.FACT_FILING_KEY)
    files_after = set(warehouse.read("t").inputFiles())

    assert (
        6
        <= min(count_files_by_date(files_after).values())
        <= max(count_files_by_date(files_after).values())
        <= 8
    )
    assert count_files_by_date(files_before - files_after) in (
        {"id_fecha=0": 1},
        {"id_fecha=0": 2},
    )
    assert warehouse.read("t").count() == 3000 - 2 * 9
    assert count_row_occurrences(
        spark.table(f"{model.CURATED_LAYER}.t")
    ) == count_row_occurrences(warehouse.read("t"))
    assert not any(
        folder in path for folder in warehouse.unused_folders() for path in files_after
    )


def test_views_match_current_rows_for_all_table_layouts(spark, warehouse, rows):
    with warehouse.change() as txn:
        txn.declare("empty", COLUMNS)
        txn.save("dim_concepto", make_df(spark, ROWS, COLUMNS))
        txn.save("patched", rows, "day")
        txn.insert("patched", rows.filter("value = 2"), replacing=[FEBRUARY])
        txn.insert("patched", rows.filter("value = 4"))
    register_views(txn, "views_under_test")
    for name in txn.tables:
        view_df = spark.table(f"views_under_test.{name}")
        assert view_df.dtypes == txn.read(name).dtypes
        assert count_row_occurrences(view_df) == count_row_occurrences(txn.read(name))

    txn.drop("dim_concepto")
    register_views(txn, "views_under_test")
    assert not spark.catalog.tableExists("views_under_test.dim_concepto")


def test_scratch_tables_are_written_to_shared_storage(spark, rows):
    shared_uri = Path(
        scratch.get_shared_storage_dir(spark).removeprefix("file:")
    ).as_uri()
    assert all(
        path.startswith(shared_uri) for path in scratch.materialize(rows).inputFiles()
    )


def test_cluster_requires_shared_storage_dir():
    def make_fake_session(master: str, conf: dict):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_fake_session(
        "yarn", {scratch.CHECKPOINT_SETTING: "/shared"}
    )
    assert scratch.get_shared_storage_dir(configured_session) == "/shared"
    assert Path(
        scratch.get_shared_storage_dir(make_fake_session("local[2]", {}))
    ).is_dir()
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_storage_dir(make_fake_session("yarn", {}))


def test_unused_folders_contain_exactly_the_unreferenced_files(warehouse, rows):
    with warehouse.change() as txn:
        txn.save("replaced", rows)
        txn.save("replaced", rows)
        txn.save("patched", rows, "day")
        txn.insert("patched", rows.filter("value = 2"), replacing=[FEBRUARY])
    active_files = {path for name in txn.tables for path in txn.read(name).inputFiles()}
    unused_files = {
        path
        for folder in warehouse.unused_folders()
        for path in get_file_mtimes(folder)
    }
    for path in Path(warehouse.root).rglob("*.parquet"):
        assert (path in unused_files) != (
            path.as_uri().replace("%3D", "=") in active_files
        )


def test_existing_files_are_never_deleted_or_modified(warehouse, rows):
    warehouse.save("t", rows, "day")
    mtimes_before = get_file_mtimes(warehouse.root)
    with warehouse.change() as txn:
        txn.save("t", rows)
        txn.drop("t")
    assert mtimes_before.items() <= get_file_mtimes(warehouse.root).items()
