"""Tests for star schema builds, including resuming, publishing and dry runs."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, raise_error, upper, when

from cardmart import model
from cardmart.errors import IntegrityError
from cardmart.plans.modelling import build, dimensions, fact, queries, validation
from cardmart.plans.modelling.build import (
    FIRST_STAR_STAGES,
    LOAD_EXCEPTIONS,
    Download,
    build_star,
)
from cardmart.plans.modelling.rehearsal import rehearse
from cardmart.plans.modelling.star import Star
from cardmart.plans.steps.queries import seed_dimension
from tests.support import (
    get_file_mtimes,
    make_df,
    count_row_occurrences,
    raw_row,
    collect_tuples,
    write_input_tables,
)

RAW_ROWS = [
    raw_row(),
    raw_row(),
    raw_row(
        nombreentidad="Ábaco",
        nombre_uca="Sello A bis",
        subcuenta=5,
        descripcion="Plásticos",
    ),
    raw_row(nombreentidad=None, descripcion=None, fechacorte=None, subcuenta=None),
    raw_row(persona_natural="N/A", fechacorte=date(2025, 1, 15)),
]
EXPECTED_FINAL_FACT = {
    (1, 1, 60, 40, 100, 1, 2, 1, 20250131): 2,
    (1, 1, 60, 40, 100, 2, 1, 2, 20250131): 1,
    (1, 1, 60, 40, 100, None, None, 1, None): 1,
    (1, 1, None, 40, 100, 1, 2, 1, 20250115): 1,
}


@pytest.fixture
def raw(spark):
    return make_df(spark, RAW_ROWS, model.RAW_COLUMNS)


def patch_fact_column(patch, column_name: str, value) -> None:
    patch.setattr(
        build,
        "final_fact",
        lambda *args: fact.final_fact(*args).withColumn(column_name, value),
    )


def test_latest_cutoff_in_each_month_is_flagged_as_month_end(spark):
    expected = [
        (20270703, date(2027, 7, 3), 3, 7, 2027, "sábado", "julio", False),
        (20270705, date(2027, 7, 5), 5, 7, 2027, "lunes", "julio", False),
        (20270707, date(2027, 7, 7), 7, 7, 2027, "miércoles", "julio", False),
        (20270708, date(2027, 7, 8), 8, 7, 2027, "jueves", "julio", False),
        (20270710, date(2027, 7, 10), 10, 7, 2027, "sábado", "julio", False),
        (20270712, date(2027, 7, 12), 12, 7, 2027, "lunes", "julio", True),
        (20280402, date(2028, 4, 2), 2, 4, 2028, "domingo", "abril", True),
        (20280604, date(2028, 6, 4), 4, 6, 2028, "domingo", "junio", True),
        (20280701, date(2028, 7, 1), 1, 7, 2028, "sábado", "julio", False),
        (20280703, date(2028, 7, 3), 3, 7, 2028, "lunes", "julio", True),
    ]
    cutoffs_df = make_df(
        spark, [(row[1],) for row in expected * 2] + [(None,)], {"day": "date"}
    )
    dim_date_df = dimensions.extract_dates(cutoffs_df, "day")
    assert dim_date_df.dtypes == list(model.DATE_COLUMNS.items())
    assert sorted(collect_tuples(dim_date_df)) == expected


def test_count_metrics_can_be_classified_by_label(spark, raw):
    concepts_df = dimensions.standard_concepts(spark)
    classified_df = fact.classify_by_concept(
        raw, concepts_df, count_labels=[model.CONCEPTS[85]]
    )
    assert dict(
        collect_tuples(classified_df.select("subcuenta", "id_tipo_metrica"))
    ) == {85: 2, 5: 1, None: 1}


def test_seed_dimension_lists_lookups_with_usage_counts(spark, tmp_path):
    usage_rows = collect_tuples(
        seed_dimension(spark, write_input_tables(tmp_path, card_raw=RAW_ROWS))
    )
    assert len(usage_rows) == len(model.CONCEPTS) + len(model.INSTITUTION_TYPES)
    assert {row for row in usage_rows if row[3]} == {
        (model.DIM_INSTITUTION_TYPE, 1, model.INSTITUTION_TYPES[1], 5),
        (model.DIM_CONCEPT, 85, model.CONCEPTS[85], 3),
        (model.DIM_CONCEPT, 5, model.CONCEPTS[5], 1),
    }


def test_final_build_drops_obsolete_dimensions_and_keeps_unrelated_tables(layers, raw):
    layers.curated.save("unrelated", raw)
    first_snapshot = build_star(layers.curated, Download(raw), FIRST_STAR_STAGES)
    assert {model.DIM_CONCEPT, model.DIM_DETAILED_DESCRIPTION} <= set(
        first_snapshot.tables
    )

    build_star(layers.curated, Download(raw))
    final_snapshot = layers.curated.current()
    dropped_tables = set(first_snapshot.tables) - set(final_snapshot.tables)
    assert dropped_tables == {model.DIM_CONCEPT, model.DIM_DETAILED_DESCRIPTION}
    assert final_snapshot.read(model.FACT_TABLE).dtypes == list(
        model.FACT_COLUMNS.items()
    )
    assert (
        count_row_occurrences(final_snapshot.read(model.FACT_TABLE))
        == EXPECTED_FINAL_FACT
    )
    keys_by_name = dict(collect_tuples(final_snapshot.read(model.DIM_INSTITUTION)))
    assert keys_by_name == {"Banco Uno": 1, "Ábaco": 2, None: 3}


def test_star_with_duplicate_dimension_key_is_not_published(spark, layers, raw):
    snapshot_before = build_star(layers.curated, Download(raw), FIRST_STAR_STAGES)
    types_df = dimensions.standard_institution_types(spark)
    with pytest.raises(IntegrityError, match="repeated_key"):
        build_star(layers.curated, Download(raw, types_df.union(types_df)))
    assert layers.curated.current().tables == snapshot_before.tables
    assert layers.curated.read(model.FACT_TABLE).count() == len(RAW_ROWS)


def test_build_resumes_from_failed_fact_write(layers, raw, monkeypatch):
    stored_df = layers.raw.save(model.RAW_TABLE, raw.repartition(3))
    failing_expr = when(col("id_tipo_metrica") == 2, raise_error("lost")).otherwise(
        col("valor")
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch_fact_column(patch, "valor", failing_expr)
        build_star(layers.curated, Download(stored_df), build_id="january")
    staged = layers.curated.staging("january").current()
    assert model.DIM_DATE in staged.tables and model.FACT_TABLE not in staged.tables
    assert not layers.curated.current().tables

    published = build_star(layers.curated, Download(stored_df), build_id="january")
    assert all(published.tables[name] == table for name, table in staged.tables.items())
    assert (
        count_row_occurrences(published.read(model.FACT_TABLE)) == EXPECTED_FINAL_FACT
    )

    mtimes_before = get_file_mtimes(layers.location)
    build_star(layers.curated, Download(stored_df), build_id="january")
    assert get_file_mtimes(layers.location) == mtimes_before


def test_resumed_build_restarts_when_input_changes(spark, layers, raw):
    other_inputs = Download(
        make_df(spark, [raw_row(nombreentidad="Otro")], model.RAW_COLUMNS)
    )
    build.run_stages(
        layers.curated, other_inputs, build.FINAL_STAR_STAGES[:2], "download"
    )
    resumed = build_star(layers.curated, Download(raw), build_id="download")
    assert count_row_occurrences(resumed.read(model.FACT_TABLE)) == EXPECTED_FINAL_FACT
    rebuilt = build_star(layers.curated, other_inputs, build_id="download")
    assert collect_tuples(rebuilt.read(model.DIM_INSTITUTION)) == [("Otro", 1)]


@pytest.mark.parametrize(
    ("key", "value"), [("id_nombre_identidad", None), ("id_descripcion", 99)]
)
def test_fact_with_missing_or_orphan_keys_is_not_published(
    layers, raw, monkeypatch, key, value
):
    patch_fact_column(monkeypatch, key, lit(value).cast("bigint"))
    with pytest.raises(IntegrityError, match=f"need a listed {key}"):
        build_star(layers.curated, Download(raw))
    assert not layers.curated.current().tables


def test_surrogate_keys_are_stable_across_rebuilds(spark, layers, tmp_path_factory):
    for names in (["Zeta"], ["Alfa", "Zeta"]):
        data_dir = write_input_tables(
            tmp_path_factory.mktemp("download"),
            card_raw=[raw_row(nombreentidad=name) for name in names],
            dim_institution=[(1, "Banco Uno")],
        )
        queries.rebuild_keeping_keys(spark, data_dir, layers.location)
    keys_by_name = dict(collect_tuples(layers.curated.read(model.DIM_INSTITUTION)))
    assert keys_by_name == {"Banco Uno": 1, "Zeta": 2, "Alfa": 3}


def test_lost_or_changed_rows_are_detected(layers, raw):
    with pytest.raises(IntegrityError, match="lost or multiplied"):
        validation.require_equal_row_counts(raw.distinct(), raw)
    star = Star(build_star(layers.curated, Download(raw)).read)
    validation.require_lossless(star, raw)
    with pytest.raises(IntegrityError, match="does not give back"):
        validation.require_lossless(
            star, raw.withColumn("descripcion", upper("descripcion"))
        )


def test_jobs_write_load_exceptions_and_largest_values(spark, layers, tmp_path):
    data_dir = write_input_tables(tmp_path, card_raw=RAW_ROWS)
    queries.build_star_v2(spark, data_dir, layers.location)
    exceptions_df = layers.reports.read(LOAD_EXCEPTIONS)
    flagged_df = exceptions_df.select("persona_natural", "null_date", "bad_number")
    assert sorted(collect_tuples(flagged_df)) == [
        ("60,00", True, False),
        ("N/A", False, True),
    ]

    with pytest.raises(IntegrityError, match="holds a star"):
        queries.institution_dimension(spark, data_dir, layers.location)

    queries.validate_load(spark, data_dir, layers.location)
    largest_df = layers.reports.read(validation.LARGEST_FIGURES).select(
        "place", "persona_natural"
    )
    assert sorted(collect_tuples(largest_df)) == [(rank, 60) for rank in range(1, 5)]


def test_dry_run_reports_all_issues_without_modifying_warehouse(spark, layers, raw):
    build_star(layers.curated, Download(raw))
    mtimes_before = get_file_mtimes(layers.location)

    # The new name shifts every institution surrogate key, which must not appear in the diff.
    new_row = raw_row(nombreentidad="A", fechacorte=date(2025, 2, 28), tipoentidad=22)
    types_df = make_df(
        spark, [(1, "a"), (1, "b")], {"id_tipo_entidad": "bigint", "name": "string"}
    )
    inputs = Download(
        make_df(spark, [*RAW_ROWS[1:], new_row], model.RAW_COLUMNS), types_df
    )
    dry_run = rehearse(inputs, Star.in_warehouse(layers.curated))

    checks = dict(collect_tuples(dry_run.checks))
    assert (checks.pop("raw_rows"), checks.pop("fact_rows")) == (5, 5)
    assert len(checks) == 8 and set(checks.values()) == {1}
    diff_df = dry_run.fact_differences.select("side", "nombre_entidad")
    assert set(collect_tuples(diff_df)) == {
        ("rebuilt", "A"),
        ("published", "Banco Uno"),
    }
    assert collect_tuples(dry_run.date_differences.select("side", "id_fecha")) == [
        ("rebuilt", 20250228)
    ]
    assert collect_tuples(dry_run.key_violations) == [
        (model.DIM_INSTITUTION_TYPE, 1, 2, "repeated_key")
    ]
    assert get_file_mtimes(layers.location) == mtimes_before
