"""Stage source data as an unmodified raw copy for audits and a curated copy for the build."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from cardmart import model
from cardmart.functions.numbers import total
from cardmart.operators.columns import drop_columns, rename_columns
from cardmart.operators.selection import union_with_source_label
from cardmart.session import run_concurrently
from cardmart.sources.warehouse import Layers


def build_curated_copy(raw: DataFrame) -> DataFrame:
    """Rename raw columns to match the data model and drop the unused institution code."""
    renamed = rename_columns(
        raw, {"tipoentidad": "id_tipo_entidad", "fechacorte": "fecha_corte"}
    )
    return drop_columns(renamed, "codigoentidad")


def stage_download(layers: Layers, raw: DataFrame) -> DataFrame:
    """Write the raw and curated copies and return control totals per layer and cut-off date."""
    raw_copy, curated_copy = run_concurrently(
        layers.spark,
        [
            lambda: layers.raw.save(model.RAW_TABLE, raw),
            lambda: layers.curated.save(model.RAW_TABLE, build_curated_copy(raw)),
        ],
    )
    return union_with_source_label(
        {
            model.RAW_LAYER: _compute_control_totals(raw_copy, "fechacorte"),
            model.CURATED_LAYER: _compute_control_totals(curated_copy, "fecha_corte"),
        },
        "layer",
    )


def _compute_control_totals(df: DataFrame, date_column: str) -> DataFrame:
    return df.groupBy(col(date_column).alias("fecha_corte")).agg(
        lit(len(df.columns)).alias("column_count"),
        count("*").alias("row_count"),
        total("total_tarjetas").alias("total"),
    )
