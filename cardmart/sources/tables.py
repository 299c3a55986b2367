"""Read input tables from a data directory and build small tables from literals."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, DataType

from cardmart import model

INPUT_COLUMNS = {
    "card_raw": model.RAW_COLUMNS,
    "card_raw_prior": model.RAW_COLUMNS,
    "card_deliveries": model.FEED_COLUMNS,
    "card_fact": model.FACT_COLUMNS,
    "card_export_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "dim_institution": {"id_nombre_identidad": "bigint", "nombre_entidad": "string"},
    "dim_description": {"id_descripcion": "bigint", "descripcion": "string"},
    "dim_franchise": {"cod_uca": "bigint", "nombre_uca": "string"},
    "dim_institution_type": {
        "id_tipo_entidad": "bigint",
        "nombre_tipo_entidad": "string",
    },
    "dim_concept": {"id_concepto": "bigint", "descripcion_concepto": "string"},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    schema = model.to_ddl(INPUT_COLUMNS[name])
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from a data directory."""
    return [read_table(spark, data_dir, name) for name in names]


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], columns: dict[str, str]
) -> DataFrame:
    """Create a small DataFrame from rows of numeric and string literals.

    Unlike ``createDataFrame``, this starts no Python worker, and the optimizer knows it is small.
    """
    records_json = lit(
        json.dumps([dict(zip(columns, row, strict=True)) for row in rows])
    )
    schema = ArrayType(DataType.fromDDL(model.to_ddl(columns)))
    return spark.range(1, numPartitions=1).select(
        inline(from_json(records_json, schema))
    )
