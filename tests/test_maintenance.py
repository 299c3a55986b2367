"""Test that incremental jobs preserve unchanged data, quarantine bad rows and are idempotent."""

from datetime import date

import pytest

from cardmart import model
from cardmart.plans.ingest.export_files import load_export
from cardmart.plans.maintenance import deliveries, downloads, queries
from cardmart.plans.modelling.build import Download, build_star
from cardmart.plans.modelling.dimensions import extract_dates
from cardmart.sources.tables import read_table
from cardmart.sources.warehouse import Layers
from tests.support import (
    fact_row,
    feed_row,
    make_df,
    count_row_occurrences,
    raw_row,
    collect_tuples,
    write_input_tables,
)

JANUARY = date(2025, 1, 31)
MID_FEBRUARY = date(2025, 2, 14)
FEBRUARY = date(2025, 2, 28)


def collect_change_kinds(changes_df) -> set[str]:
    return {row.change_kind for row in changes_df.collect()}


@pytest.fixture
def small_dir(tmp_path) -> str:
    return write_input_tables(
        tmp_path,
        card_raw_prior=[
            raw_row(total_tarjetas=1),
            raw_row(fechacorte=MID_FEBRUARY),
            raw_row(fechacorte=date(2027, 7, 1)),
        ],
        card_raw=[
            raw_row(),
            raw_row(),
            raw_row(fechacorte=MID_FEBRUARY),
            raw_row(fechacorte=None),
        ],
        card_fact=[
            fact_row(),
            fact_row(id_nombre_identidad=None),
            fact_row(id_fecha=20241231),
        ],
        card_deliveries=[
            feed_row(1, 9, total_tarjetas=900),
            feed_row(1, 9, total_tarjetas=900),
            feed_row(2, 8, total_tarjetas=800),
            feed_row(3, 10, nombreentidad="Nueva", fechacorte=FEBRUARY),
            feed_row(4, 11, nombreentidad=None),
            feed_row(5, 12, fechacorte=None),
        ],
        dim_institution=[(1, "Banco Uno"), (40, None)],
    )


@pytest.mark.parametrize(
    ("job", "layer", "figure", "figures", "rejected"),
    [
        (
            queries.merge_deliveries,
            "raw",
            "total_tarjetas",
            [100, 100, 100, 900],
            {4, 5},
        ),
        (queries.incremental_fact_load, "curated", "valor", [100, 100, 900], {3, 4, 5}),
    ],
)
def test_feed_merge_is_idempotent(
    spark, layers, small_dir, job, layer, figure, figures, rejected
):
    first_run_df, second_run_df = (
        job(spark, small_dir, layers.location) for _ in range(2)
    )
    assert sorted(row[figure] for row in first_run_df.collect()) == figures
    assert count_row_occurrences(first_run_df) == count_row_occurrences(second_run_df)
    quarantine_df = getattr(layers, layer).read(deliveries.REJECTED_LINES)
    assert {row.line_id for row in quarantine_df.collect()} == rejected


@pytest.mark.parametrize(
    ("job", "layer"),
    [
        (queries.merge_deliveries, "raw"),
        (queries.incremental_fact_load, "curated"),
        (queries.update_published_star, "raw"),
    ],
)
def test_incremental_batches_match_single_batch_load(
    spark, tmp_path_factory, job, layer
):
    newer_batch = [
        feed_row(3, 5, total_tarjetas=500),
        feed_row(6, 7, nombreentidad=None),
    ]
    late_batch = [
        feed_row(1, 2, total_tarjetas=200),
        feed_row(4, 5, total_tarjetas=501),
        newer_batch[1],
    ]
    stale_batch = [feed_row(2, 2, total_tarjetas=201), feed_row(7, 8, fechacorte=None)]

    def load_batches(*batches: list[dict]):
        layers = Layers(spark)
        for batch in batches:
            data_dir = write_input_tables(
                tmp_path_factory.mktemp("instalment"),
                card_raw=[raw_row()],
                card_fact=[fact_row()],
                card_deliveries=batch,
                dim_institution=[(1, "Banco Uno")],
            )
            merged_df = job(spark, data_dir, layers.location)
        return count_row_occurrences(merged_df), count_row_occurrences(
            getattr(layers, layer).read(deliveries.REJECTED_LINES)
        )

    merged_counts, quarantine_counts = load_batches(
        newer_batch, late_batch, stale_batch
    )
    assert (merged_counts, quarantine_counts) == load_batches(
        stale_batch + late_batch + newer_batch
    )
    assert merged_counts.total() == quarantine_counts.total() == 2


def test_late_arriving_rows_are_merged_into_their_version(spark, layers):
    raw_df = layers.raw.save(
        model.RAW_TABLE, make_df(spark, [raw_row()], model.RAW_COLUMNS)
    )
    build_star(layers.curated, Download(raw_df))
    batches = [
        [feed_row(3, 9, total_tarjetas=900)],
        [feed_row(4, 9, total_tarjetas=901), feed_row(1, 8, total_tarjetas=800)],
        [feed_row(2, 8, total_tarjetas=801)],
    ]
    for batch in batches:
        star = deliveries.update_mart(layers, make_df(spark, batch, model.FEED_COLUMNS))
    assert sorted(collect_tuples(star.fact.select("valor"))) == [(900,), (901,)]


def test_extend_dimension_keys_is_idempotent(spark, layers, small_dir):
    first_run_df = queries.extend_dimension_keys(spark, small_dir, layers.location)
    second_run_df = queries.extend_dimension_keys(spark, small_dir, layers.location)
    assert set(collect_tuples(first_run_df)) == {
        (1, "Banco Uno", False),
        (40, None, False),
        (41, "Nueva", True),
    }
    assert set(collect_tuples(second_run_df)) == {
        (1, "Banco Uno", False),
        (40, None, False),
        (41, "Nueva", False),
    }


def test_date_dimension_refresh_matches_full_rebuild(spark, layers, small_dir):
    changes_df = queries.refresh_date_dimension(spark, small_dir, layers.location)
    change_kinds = dict(collect_tuples(changes_df.select("fecha_corte", "change_kind")))
    assert change_kinds == {
        JANUARY: "unchanged",
        MID_FEBRUARY: "updated",
        FEBRUARY: "inserted",
    }
    rebuilt_df = extract_dates(
        make_df(spark, [(day,) for day in change_kinds], {"day": "date"}), "day"
    )
    assert count_row_occurrences(
        layers.curated.read(model.DIM_DATE)
    ) == count_row_occurrences(rebuilt_df)


def test_risk_view_refresh_matches_full_rebuild(spark, layers, awkward_dir):
    first_run_df, second_run_df = (
        queries.refresh_risk_view(spark, awkward_dir, layers.location) for _ in range(2)
    )
    assert collect_change_kinds(first_run_df) == {
        "inserted",
        "updated",
        "deleted",
        "unchanged",
    }
    assert collect_change_kinds(second_run_df) == {"unchanged"}
    rebuilt_df = downloads.filing_risk_view(read_table(spark, awkward_dir, "card_raw"))
    assert count_row_occurrences(
        layers.reports.read(downloads.FILING_RISK_VIEW)
    ) == count_row_occurrences(rebuilt_df)
    assert layers.reports.current().number == 2


def test_reload_preserves_files_of_unchanged_partitions(spark, layers, small_dir):
    prior_df, raw_df = (
        read_table(spark, small_dir, name) for name in ("card_raw_prior", "card_raw")
    )
    original_files = set(
        layers.raw.save(model.RAW_TABLE, prior_df, "fechacorte").inputFiles()
    )

    report_df = downloads.reload_changed_partitions(layers.raw, raw_df)
    assert set(collect_tuples(report_df)) == {
        (JANUARY, "replaced", 1, 2),
        (MID_FEBRUARY, "kept", 1, 1),
        (date(2027, 7, 1), "removed", 1, 0),
        (None, "added", 0, 1),
    }
    stored_df = layers.raw.read(model.RAW_TABLE)
    assert count_row_occurrences(stored_df) == count_row_occurrences(raw_df)
    assert original_files & set(stored_df.inputFiles()) == {
        path for path in original_files if "2025-02-14" in path
    }

    version = layers.raw.current().number
    assert collect_change_kinds(
        downloads.reload_changed_partitions(layers.raw, raw_df)
    ) == {"kept"}
    assert layers.raw.current().number == version


def test_table_loaded_from_export_files_can_be_reloaded(layers, tmp_path):
    (tmp_path / "a.csv").write_text(
        "1,7,Banco Uno,31/01/2025,1,Sello A,85,Saldo,60,40,100\n"
    )
    raw_df = load_export(layers.raw, str(tmp_path / "a.csv"))
    assert collect_tuples(downloads.reload_changed_partitions(layers.raw, raw_df)) == [
        (JANUARY, "kept", 1, 1)
    ]
