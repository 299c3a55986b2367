"""Dimension tables of the star schema, defined statically or extracted from raw data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, month, trunc, year

from cardmart import model
from cardmart.functions.dates import date_key, month_name, weekday_name
from cardmart.operators.columns import add_columns, update_where
from cardmart.operators.ranking import assign_surrogate_keys, assign_new_member_keys
from cardmart.sources.tables import INPUT_COLUMNS, create_literal_table


def standard_institution_types(spark: SparkSession) -> DataFrame:
    """Return the default lookup table of the regulator's institution types."""
    columns = INPUT_COLUMNS["dim_institution_type"]
    return create_literal_table(spark, model.INSTITUTION_TYPES.items(), columns)


def standard_concepts(spark: SparkSession) -> DataFrame:
    """Return the default lookup table of the filing form's account codes."""
    return create_literal_table(
        spark, model.CONCEPTS.items(), INPUT_COLUMNS["dim_concept"]
    )


def metric_types(spark: SparkSession) -> DataFrame:
    """Build the metric type dimension (monetary amounts and counts) with units and descriptions."""
    rows = [(metric_id, name) for metric_id, (name, _, _) in model.METRIC_TYPES.items()]
    metrics = create_literal_table(
        spark, rows, {"id_tipo_metrica": "int", "tipo_metrica": "string"}
    )
    metrics = add_columns(
        metrics, {"medida": "string", "metrica_descripcion": "string"}
    )
    for metric_id, (_, unit, description) in model.METRIC_TYPES.items():
        updates = {"medida": unit, "metrica_descripcion": description}
        metrics = update_where(metrics, col("id_tipo_metrica") == metric_id, updates)
    return metrics


def extract_institutions(
    raw: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Assign keys to distinct institution names in sorted order, extending ``existing`` if given.

    Each spelling of a name gets its own key.
    """
    names = raw.select(col("nombreentidad").alias("nombre_entidad"))
    return _assign_label_keys(names, "nombre_entidad", "id_nombre_identidad", existing)


def extract_descriptions(
    raw: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Assign keys to distinct descriptions in sorted order, extending ``existing`` if given."""
    return _assign_label_keys(raw, "descripcion", "id_descripcion", existing)


def _assign_label_keys(
    df: DataFrame, label_column: str, key_column: str, existing: DataFrame | None
) -> DataFrame:
    if existing is None:
        return assign_surrogate_keys(df, label_column, key_column)
    return assign_new_member_keys(df, existing, label_column, key_column).unionByName(
        existing
    )


def extract_franchises(raw: DataFrame) -> DataFrame:
    """Return distinct franchise (code, name) pairs. A code filed under two names appears twice."""
    return raw.select("cod_uca", "nombre_uca").distinct()


def extract_dates(df: DataFrame, date_column: str) -> DataFrame:
    """Build the date dimension from the distinct dates in ``date_column``. Gaps are not filled."""
    cutoff_date = col("fecha_corte")
    dates = (
        df.select(col(date_column).alias("fecha_corte"))
        .filter(cutoff_date.isNotNull())
        .distinct()
    )
    # Flag each month's last cut-off, which is not necessarily its last calendar day.
    is_last_cutoff = cutoff_date == F.max(cutoff_date).over(
        Window.partitionBy(trunc(cutoff_date, "month"))
    )
    return dates.select(
        date_key(cutoff_date).alias("id_fecha"),
        cutoff_date,
        dayofmonth(cutoff_date).alias("dia_num"),
        month(cutoff_date).alias("mes_num"),
        year(cutoff_date).alias("año"),
        weekday_name(cutoff_date).alias("dia_name"),
        month_name(month(cutoff_date)).alias("mes_name"),
        is_last_cutoff.alias("final_mes"),
    )
