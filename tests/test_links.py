"""Tests for rejecting and repairing star schemas with foreign key violations."""

from pyspark.sql.functions import isnull, trim

from cardmart import model
from cardmart.plans.modelling.links import (
    BROKEN_ROWS,
    publish_star_if_valid,
    repair_foreign_keys,
)
from cardmart.plans.modelling.star import (
    DIMENSION_LABEL_COLUMNS,
    Star,
    join_fact_labels,
)
from cardmart.sources.catalog import register_layers
from tests.support import (
    fact_row,
    count_row_occurrences,
    collect_tuples,
    write_input_tables,
)


def test_catalog_views_serve_latest_valid_version(spark, layers, tmp_path_factory):
    def try_publish(*fact_rows: dict):
        input_dir = write_input_tables(
            tmp_path_factory.mktemp("offer"),
            card_fact=list(fact_rows),
            dim_institution_type=[(1, "Banca")],
            dim_franchise=[(1, "Sello A"), (1, "Sello A bis")],
            dim_institution=[(1, "Banco Uno")],
            dim_description=[(model.PORTFOLIO, "Saldo de cartera")],
        )
        return publish_star_if_valid(layers, Star.in_folder(spark, input_dir))

    register_layers(layers)
    reader_session = spark.newSession()

    def read_portfolios() -> set:
        views = spark.table("IndiceDeRiesgo"), reader_session.table(
            "datos_tarjetas.IndiceDeRiesgo"
        )
        return {row.portfolio for view in views for row in view.collect()}

    assert try_publish(fact_row(), fact_row(cod_uca=None, id_fecha=None)).published
    assert read_portfolios() == {100}

    rejection = try_publish(fact_row(valor=5), fact_row(cod_uca=8, id_fecha=20250231))
    assert (rejection.offered_rows, rejection.broken_rows, rejection.published) == (
        2,
        1,
        False,
    )
    violations_df = layers.reports.read(BROKEN_ROWS).select("cod_uca", "broken_links")
    assert collect_tuples(violations_df) == [(8, ["cod_uca", "id_fecha"])]
    assert read_portfolios() == {100} and layers.curated.current().number == 1

    assert try_publish(fact_row(valor=7)).published
    assert read_portfolios() == {7}


def test_foreign_key_repair_labels_every_row_and_is_idempotent(
    spark, layers, awkward_dir
):
    star = Star.in_folder(spark, awkward_dir)
    repaired_once = repair_foreign_keys(layers.curated, star)
    fact_columns = ("id_fecha", "persona_natural", "persona_juridica", "valor")
    assert count_row_occurrences(
        join_fact_labels(repaired_once).select(*fact_columns)
    ) == count_row_occurrences(star.fact.select(*fact_columns))
    for name, label_column in DIMENSION_LABEL_COLUMNS.items():
        assert (
            repaired_once.table(name)
            .filter(isnull(label_column) | (trim(label_column) == ""))
            .isEmpty()
        )

    repaired_twice = repair_foreign_keys(layers.curated, repaired_once)
    for name in layers.curated.current().tables:
        assert count_row_occurrences(
            repaired_twice.table(name)
        ) == count_row_occurrences(repaired_once.table(name))
