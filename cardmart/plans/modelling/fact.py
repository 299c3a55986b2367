"""Transform raw rows into fact rows, one output row per input row.

Each step is a lazy projection or lookup join, so the whole transformation runs in a single pass.
Columns outside the raw schema, such as a feed's line ids, are passed through.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from cardmart import model
from cardmart.functions.dates import date_key
from cardmart.functions.numbers import is_whole_number, parse_locale_number, total
from cardmart.operators.columns import (
    convert_locale_numbers,
    drop_columns,
    fill_defaults,
    rename_columns,
)
from cardmart.operators.joins import lookup_join, lookup_dimension_key
from cardmart.plans.ingest.layers import build_curated_copy

FIRST_FACT_COLUMNS = (
    "id_tipo_entidad",
    "fecha_corte",
    "cod_uca",
    "id_concepto",
    "persona_natural",
    "persona_juridica",
    "total_tarjetas",
    "id_nombre_identidad",
    "id_descr_detallada",
)


def build_first_fact(
    raw: DataFrame, institutions: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Build the v1 fact table, replacing institution names and descriptions with surrogate keys."""
    df = rename_columns(
        drop_columns(build_curated_copy(raw), "nombre_uca"),
        {"nombreentidad": "nombre_entidad", "subcuenta": "id_concepto"},
    )
    df = lookup_dimension_key(df, descriptions, "descripcion", "id_descr_detallada")
    df = lookup_dimension_key(df, institutions, "nombre_entidad", "id_nombre_identidad")
    return _move_columns_to_end(df, FIRST_FACT_COLUMNS)


def refactor_fact(first_fact: DataFrame) -> DataFrame:
    """Convert the v1 fact to the final schema: derive metric type and date keys, parse measures."""
    keyed_df = first_fact.withColumns(
        {
            "id_tipo_metrica": metric_type(col("id_concepto")),
            "id_fecha": date_key("fecha_corte"),
        }
    )
    df = rename_columns(
        drop_columns(keyed_df, "id_concepto", "fecha_corte"),
        {"total_tarjetas": "valor", "id_descr_detallada": "id_descripcion"},
    )
    df = convert_locale_numbers(df, "persona_natural", on_error="null")
    return _move_columns_to_end(df, model.FACT_COLUMNS)


def final_fact(
    raw: DataFrame, institutions: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Build the final fact table from raw rows, looking up keys in the final dimensions."""
    first_descriptions = rename_columns(
        descriptions, {"id_descripcion": "id_descr_detallada"}
    )
    return refactor_fact(build_first_fact(raw, institutions, first_descriptions))


def _move_columns_to_end(df: DataFrame, columns: Collection[str]) -> DataFrame:
    return df.select(*(name for name in df.columns if name not in columns), *columns)


def metric_type(account_code: Column) -> Column:
    """Return ``COUNT`` for codes in ``COUNT_CODES`` and ``MONEY`` otherwise, including for null."""
    return when(account_code.isin(*model.COUNT_CODES), model.COUNT).otherwise(
        model.MONEY
    )


def classify_by_concept(
    df: DataFrame, concepts: DataFrame, count_labels: Collection[str] | None = None
) -> DataFrame:
    """Join the concept lookup on ``subcuenta`` to add ``id_tipo_metrica`` and a ``listed`` flag.

    Unmatched codes default to money. ``count_labels`` identifies counts by label instead of code.
    """
    metric = metric_type(col("id_concepto"))
    if count_labels is not None:
        is_count = col("descripcion_concepto").isin(list(count_labels))
        metric = when(is_count, model.COUNT).otherwise(model.MONEY)
    concept_lookup = concepts.select(
        col("id_concepto").alias("subcuenta"),
        lit(True).alias("listed"),
        metric.alias("id_tipo_metrica"),
    )
    defaults = {"listed": False, "id_tipo_metrica": model.MONEY}
    return fill_defaults(lookup_join(df, concept_lookup, "subcuenta"), defaults)


def summarize_classification(raw: DataFrame, concepts: DataFrame) -> DataFrame:
    """Report metric type and totals per account code, to check that counts are whole numbers."""
    code_stats = raw.groupBy("subcuenta").agg(
        count("*").alias("row_count"),
        count_if(is_whole_number(col("total_tarjetas"))).alias("whole_rows"),
        total("total_tarjetas").alias("total"),
    )
    return classify_by_concept(code_stats, concepts).select(
        "subcuenta", "listed", "id_tipo_metrica", "row_count", "whole_rows", "total"
    )


def has_unparseable_number() -> Column:
    """Return whether ``persona_natural`` is non-null but cannot be parsed as a number."""
    return (
        isnotnull("persona_natural") & parse_locale_number("persona_natural").isNull()
    )


def load_exceptions(raw: DataFrame) -> DataFrame:
    """Return raw rows that are loaded despite a null date or an unparseable ``persona_natural``."""
    flags = {"null_date": isnull("fechacorte"), "bad_number": has_unparseable_number()}
    return raw.withColumns(flags).filter(col("null_date") | col("bad_number"))


def split_by_metric(fact: DataFrame) -> DataFrame:
    """Select the dimension keys and split ``valor`` into money and count columns by metric type."""
    metric = col("id_tipo_metrica")
    return fact.select(
        *(name for name in fact.columns if name in model.DIMENSION_KEYS.values()),
        when(metric == model.MONEY, col("valor")).alias("monto_total"),
        when(metric == model.COUNT, col("valor")).alias("cantidad_tarjetas"),
    )
