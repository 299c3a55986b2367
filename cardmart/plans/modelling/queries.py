"""Dimensional modelling jobs that read from a data directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, isnull, when

from cardmart import model
from cardmart.errors import IntegrityError
from cardmart.functions.numbers import parse_locale_number, total
from cardmart.operators.columns import rename_columns
from cardmart.operators.compare import row_counts
from cardmart.operators.joins import lookup_join
from cardmart.plans.modelling import dimensions, fact, links, validation
from cardmart.plans.modelling.build import (
    FIRST_STAR_STAGES,
    Download,
    build_mart,
    build_star,
    load_published_star,
    refactor_dimensions,
    run_stages,
    write_first_dimensions,
)
from cardmart.plans.modelling.rehearsal import rehearse
from cardmart.plans.modelling.star import Star, join_fact_labels
from cardmart.sources.tables import read_table, read_tables
from cardmart.sources.warehouse import Layers, Warehouse


def _read_build_inputs(
    spark: SparkSession, data_dir: str, table: str = "card_raw"
) -> Download:
    return Download(
        *read_tables(spark, data_dir, table, "dim_institution_type", "dim_concept")
    )


def _read_build_inputs_without_concepts(
    spark: SparkSession, data_dir: str, table: str
) -> Download:
    return Download(*read_tables(spark, data_dir, table, "dim_institution_type"))


def _get_standalone_dimension_warehouse(
    spark: SparkSession, output: str | None
) -> Warehouse:
    """Return the curated warehouse, or raise if it has a fact whose keys could be invalidated."""
    curated = Layers(spark, output).curated
    if model.FACT_TABLE in curated.current().tables:
        raise IntegrityError(
            f"{output} holds a star, whose dimensions change only with its fact"
        )
    return curated


def build_star_v1(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the v1 star schema and return its fact table joined with descriptions."""
    star = build_star(
        Layers(spark, output).curated,
        _read_build_inputs(spark, data_dir),
        FIRST_STAR_STAGES,
    )
    descriptions = star.read(model.DIM_DETAILED_DESCRIPTION)
    labelled_fact = lookup_join(
        star.read(model.FACT_TABLE), descriptions, "id_descr_detallada"
    )
    return labelled_fact.select(*fact.FIRST_FACT_COLUMNS, "descripcion")


def build_star_v2(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the final star schema and return its fact table joined with descriptions.

    Rows with a null date or an unparseable number are still loaded, and are listed in a report.
    """
    star = build_mart(Layers(spark, output), _read_build_inputs(spark, data_dir))
    labelled_fact = star.label(star.fact, model.DIM_DESCRIPTION, how="left")
    return labelled_fact.select(*model.FACT_COLUMNS, "descripcion")


def rebuild_keeping_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild and publish the star schema, preserving surrogate keys so dashboards keep working.

    Keys come from the star published in ``output``, falling back to the one in ``data_dir``.
    """
    layers = Layers(spark, output)
    existing_star = load_published_star(layers.curated) or Star.in_folder(
        spark, data_dir
    )
    return build_mart(
        layers, replace(_read_build_inputs(spark, data_dir), keys_from=existing_star)
    ).fact


def publish_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replace the prior download's v1 star with the current final star; count rows per table."""
    curated = Layers(spark, output).curated
    build_star(
        curated,
        _read_build_inputs(spark, data_dir, "card_raw_prior"),
        FIRST_STAR_STAGES,
    )
    build_star(curated, _read_build_inputs(spark, data_dir))
    published = curated.current()
    return row_counts(
        {name: published.read(name) for name in published.tables}, "table_name"
    )


def resume_star_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    build_id: str = "download",
) -> DataFrame:
    """Run the dimension stages, resume the build, and aggregate the fact by date and metric."""
    curated = Layers(spark, output).curated
    inputs = _read_build_inputs_without_concepts(spark, data_dir, "card_raw")
    run_stages(curated, inputs, (write_first_dimensions, refactor_dimensions), build_id)
    published = build_star(curated, inputs, build_id=build_id)
    return (
        published.read(model.FACT_TABLE)
        .groupBy("id_fecha", "id_tipo_metrica")
        .agg(
            count("*").alias("row_count"),
            count_distinct("id_nombre_identidad").alias("institutions"),
            count_distinct("id_descripcion").alias("descriptions"),
            total("valor").alias("total_valor"),
        )
    )


def repair_star_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add placeholder dimension members for orphan and null keys, and report usage per member."""
    repaired = links.repair_foreign_keys(
        Layers(spark, output).curated, Star.in_folder(spark, data_dir)
    )
    return links.summarize_member_usage(repaired)


def etl_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current download's data quality issues and differences from the prior star."""
    curated = Layers(spark).curated
    build_star(
        curated, _read_build_inputs_without_concepts(spark, data_dir, "card_raw_prior")
    )
    inputs = _read_build_inputs_without_concepts(spark, data_dir, "card_raw")
    return rehearse(inputs, Star.in_warehouse(curated)).checks


def validate_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a download, parse its numeric strings, and return fact and raw control totals."""
    raw = read_table(spark, data_dir, "card_raw")
    return validation.load_and_reconcile(Layers(spark, output), raw)


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the stored fact table and the raw table."""
    tables = read_tables(spark, data_dir, "card_fact", "card_raw")
    return validation.reconcile_row_counts(*tables)


def lossless_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model a download and reconstruct its rows from the saved tables, raising on any mismatch."""
    return validation.verify_round_trip(
        Layers(spark).curated, read_table(spark, data_dir, "card_raw")
    )


def institution_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the institution dimension, with surrogate keys assigned from 1 in name order."""
    institutions = dimensions.extract_institutions(
        read_table(spark, data_dir, "card_raw")
    )
    return _get_standalone_dimension_warehouse(spark, output).save(
        model.DIM_INSTITUTION, institutions
    )


def franchise_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the franchise dimension; return it with row counts per code to expose join fan-out."""
    franchises = dimensions.extract_franchises(read_table(spark, data_dir, "card_raw"))
    dimension = _get_standalone_dimension_warehouse(spark, output).save(
        model.DIM_FRANCHISE, franchises
    )
    counts = dimension.groupBy("cod_uca").agg(count("*").alias("rows_for_code"))
    return lookup_join(dimension, counts, "cod_uca", nulls_match=True)


def date_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the date dimension: cut-off dates with keys, Spanish names and a month-end flag."""
    dates = dimensions.extract_dates(
        read_table(spark, data_dir, "card_raw"), "fechacorte"
    )
    with _get_standalone_dimension_warehouse(spark, output).change() as draft:
        draft.declare(model.DIM_DATE, model.DATE_COLUMNS)
        draft.insert(model.DIM_DATE, dates)
        validation.require_valid_dimension_keys(draft)
    return rename_columns(draft.read(model.DIM_DATE), {"año": "anio"})


def resolve_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up surrogate keys for raw rows in the stored dimensions; unmatched values get null."""
    tables = read_tables(
        spark, data_dir, "card_raw", "dim_institution", "dim_description"
    )
    return fact.final_fact(*tables).select(
        "id_tipo_entidad",
        "cod_uca",
        "id_nombre_identidad",
        "id_descripcion",
        "id_fecha",
        "valor",
    )


def classify_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account code's metric type (money or count) and whether it was defaulted."""
    tables = read_tables(spark, data_dir, "card_raw", "dim_concept")
    return fact.summarize_classification(*tables)


def clean_locale_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``persona_natural`` as a decimal and mark each value as ok, missing or invalid."""
    parse_status = (
        when(isnull("raw_text"), "missing")
        .when(isnull("amount"), "invalid")
        .otherwise("ok")
    )
    parsed_df = read_table(spark, data_dir, "card_raw").select(
        *model.RAW_FILING_KEY,
        "cod_uca",
        "subcuenta",
        col("persona_natural").alias("raw_text"),
        parse_locale_number("persona_natural").alias("amount"),
    )
    return parsed_df.withColumn("outcome", parse_status)


def split_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split amounts and counts into separate columns so that aggregations cannot mix units."""
    return fact.split_by_metric(read_table(spark, data_dir, "card_fact"))


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact to its institution type, institution, franchise and description labels."""
    return join_fact_labels(Star.in_folder(spark, data_dir))
