"""Data profiling reports for a newly loaded star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from cardmart import model
from cardmart.functions.numbers import is_whole_number, total
from cardmart.operators.joins import lookup_join, find_unmatched_keys
from cardmart.operators.selection import union_all, filter_by_values, filter_isin
from cardmart.plans.modelling.star import Star

PREVIEW_ROWS = 10


def build_profile_reports(
    star: Star,
    raw_df: DataFrame,
    concepts_df: DataFrame,
    description_key: int = model.PORTFOLIO,
) -> dict[str, DataFrame]:
    """Build the eight profiling reports, keyed by name. ``description_key`` filters the preview."""
    descriptions_df = star.table(model.DIM_DESCRIPTION)
    return {
        "descriptions": descriptions_df,
        "count_labels": find_count_descriptions(descriptions_df, concepts_df),
        "preview": preview_description(star, description_key),
        "metric_types": count_by_metric_type(star.fact, star.table(model.DIM_METRIC)),
        "metric_sample": preview_metric_types(star),
        "orphans": find_unmatched_keys(star.fact, descriptions_df, "id_descripcion"),
        "code_labels": list_descriptions_by_code(raw_df, concepts_df),
        "dates": star.table(model.DIM_DATE),
    }


def find_count_descriptions(
    descriptions_df: DataFrame, concepts_df: DataFrame
) -> DataFrame:
    """Return the descriptions that exactly match the label of a count-type account code."""
    count_concepts_df = filter_isin(concepts_df, "id_concepto", model.COUNT_CODES)
    labels_df = count_concepts_df.select(
        col("descripcion_concepto").alias("descripcion")
    )
    return descriptions_df.join(labels_df, "descripcion", "left_semi")


def preview_description(
    star: Star, description_key: int, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Preview labelled fact rows for one description, unordered so that Spark can stop early."""
    fact_df = filter_by_values(star.fact, id_descripcion=description_key)
    dimensions = (model.DIM_INSTITUTION, model.DIM_FRANCHISE, model.DIM_DESCRIPTION)
    label_cols = ("nombre_entidad", "nombre_uca", "descripcion")
    preview_df = star.preview(fact_df, limit, *dimensions)
    return preview_df.select(
        *label_cols, "persona_juridica", "persona_natural", "valor"
    )


def preview_metric_types(star: Star, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Preview up to ``limit`` rows each of the count and money metric types, with descriptions."""
    dimensions = (model.DIM_DESCRIPTION, model.DIM_METRIC)
    preview_df = union_all(
        star.preview(
            filter_by_values(star.fact, id_tipo_metrica=metric_key), limit, *dimensions
        )
        for metric_key in (model.COUNT, model.MONEY)
    )
    return preview_df.select("descripcion", "tipo_metrica", "valor")


def count_by_metric_type(fact_df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Return each metric type in the fact table with its dimension attributes and ``row_count``."""
    counts_df = fact_df.groupBy("id_tipo_metrica").agg(count("*").alias("row_count"))
    return counts_df.join(metrics_df, "id_tipo_metrica", "left").select(
        *metrics_df.columns, "row_count"
    )


def list_descriptions_by_code(raw_df: DataFrame, concepts_df: DataFrame) -> DataFrame:
    """List the descriptions reported for each account code, with its manually maintained label."""
    counts_df = raw_df.groupBy("subcuenta", "descripcion").agg(
        count("*").alias("row_count")
    )
    matches_label = coalesce(
        col("descripcion") == col("descripcion_concepto"), lit(False)
    )
    labels_df = concepts_df.withColumnRenamed("id_concepto", "subcuenta")
    return (
        lookup_join(counts_df, labels_df, "subcuenta")
        .withColumn("same_text", matches_label)
        .select(
            "subcuenta", "descripcion", "descripcion_concepto", "same_text", "row_count"
        )
    )


def profile_values(star: Star) -> DataFrame:
    """Compute the range, total and count of fractional values per description and metric type."""
    grain = ["id_descripcion", "id_tipo_metrica"]
    stats = {
        "row_count": count("*"),
        "fractional_rows": count_if(~is_whole_number(col("valor"))),
        "min_valor": F.min("valor"),
        "max_valor": F.max("valor"),
        "total_valor": total("valor"),
    }
    profile_df = star.fact.groupBy(*grain).agg(
        *(expr.alias(name) for name, expr in stats.items())
    )
    labelled_df = star.label(profile_df, model.DIM_DESCRIPTION, how="left")
    return labelled_df.select(*grain, "descripcion", *stats)
