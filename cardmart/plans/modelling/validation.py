"""Validate load completeness and key integrity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cardmart import model
from cardmart.errors import IntegrityError
from cardmart.functions.numbers import total
from cardmart.operators.columns import convert_locale_numbers, rename_columns
from cardmart.operators.compare import multiset_difference, row_counts
from cardmart.operators.constraints import (
    count_foreign_key_violations,
    key_violations,
    require_empty,
)
from cardmart.operators.selection import top_rows_from_parquet
from cardmart.plans.modelling import dimensions
from cardmart.plans.modelling.fact import final_fact
from cardmart.plans.modelling.star import Star, denormalize_fact
from cardmart.session import run_concurrently
from cardmart.sources.warehouse import Layers, Version, Warehouse

# Source labels used in reconciliation output.
FACT_ORIGIN = "ANALISIS (Tabla Hechos)"
RAW_ORIGIN = "ORIGINAL (Tabla Cruda)"

# Intermediate fact table with parsed measures but no surrogate keys yet.
LOADED_FACT = "loaded_fact"
LARGEST_FIGURES = "largest_individual_figures"

# Maps star schema columns to the raw columns they reconstruct losslessly.
_FACT_TO_RAW_COLUMNS = {
    "id_tipo_entidad": "tipoentidad",
    "nombre_entidad": "nombreentidad",
    "fecha_corte": "fechacorte",
    "cod_uca": "cod_uca",
    "descripcion": "descripcion",
    "persona_juridica": "persona_juridica",
    "valor": "total_tarjetas",
}

# Raw column holding the natural key of each dimension that a build extracts.
_SOURCE_COLUMN_BY_DIMENSION = {
    model.DIM_INSTITUTION: "nombreentidad",
    model.DIM_DESCRIPTION: "descripcion",
    model.DIM_DETAILED_DESCRIPTION: "descripcion",
    model.DIM_FRANCHISE: "cod_uca",
    model.DIM_DATE: "fechacorte",
}


def find_dimension_key_violations(version: Version) -> DataFrame:
    """Find null and duplicate dimension keys, skipping franchises as their codes may repeat."""
    return key_violations(
        {
            name: (version.read(name), key)
            for name, key in model.DIMENSION_KEYS.items()
            if name in version.tables and name != model.DIM_FRANCHISE
        }
    )


def require_valid_dimension_keys(version: Version) -> None:
    """Raise unless the keys of the stored dimensions are non-null and unique."""
    require_empty(
        find_dimension_key_violations(version), "dimension keys are null or repeated"
    )


def reconcile_row_counts(fact: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the row counts of the fact and raw tables, which should match after a load."""
    counts = row_counts({FACT_ORIGIN: fact, RAW_ORIGIN: raw}, "origen_datos")
    return counts.select(col("row_count").alias("total_registros"), "origen_datos")


def require_equal_row_counts(fact: DataFrame, raw: DataFrame) -> None:
    """Raise unless the fact has exactly as many rows as the raw table."""
    counts = {
        origin: count for count, origin in reconcile_row_counts(fact, raw).collect()
    }
    if counts[FACT_ORIGIN] != counts[RAW_ORIGIN]:
        raise IntegrityError(f"the load lost or multiplied rows: {counts}")


def require_complete_fact(version: Version, raw: DataFrame) -> None:
    """Raise unless the fact has one row per raw row and a valid key per non-null source value.

    Institution types are exempt: their lookup is maintained manually and may lag behind a download.
    """
    foreign_keys = {
        model.DIMENSION_KEYS[name]: name
        for name in _SOURCE_COLUMN_BY_DIMENSION
        if name in version.tables
    }
    dimensions_by_key = {key: version.read(name) for key, name in foreign_keys.items()}
    non_null_counts = [
        F.count(_SOURCE_COLUMN_BY_DIMENSION[name]).alias(key)
        for key, name in foreign_keys.items()
    ]
    expected, key_stats = run_concurrently(
        version.spark,
        [
            raw.agg(F.count("*").alias("rows"), *non_null_counts).first,
            count_foreign_key_violations(
                version.read(model.FACT_TABLE), dimensions_by_key
            ).collect,
        ],
    )
    for stats in key_stats:
        if stats.fact_rows != expected.rows:
            raise IntegrityError(
                f"the load turned {expected.rows} rows into {stats.fact_rows}"
            )
        matched = stats.fact_rows - stats.orphan_rows
        if matched != expected[stats.key_column] or stats.orphan_rows > stats.null_rows:
            raise IntegrityError(
                f"{expected[stats.key_column]} rows need a listed {stats.key_column}, but {matched}"
                f" have one and {stats.orphan_rows - stats.null_rows} an unlisted one"
            )


def load_and_reconcile(layers: Layers, raw: DataFrame) -> DataFrame:
    """Load raw data as a fact, check row counts, parse numeric strings and return control totals.

    The ten rows with the largest ``persona_natural`` are saved as a report for manual review.
    """
    loaded_df = layers.curated.save(
        LOADED_FACT, rename_columns(raw, {"total_tarjetas": "valor"})
    )
    parsed_df = convert_locale_numbers(loaded_df, "persona_natural", on_error="null")
    with layers.curated.change() as draft:
        jobs = [
            lambda: require_equal_row_counts(loaded_df, raw),
            lambda: draft.save(LOADED_FACT, parsed_df),
        ]
        run_concurrently(draft.spark, jobs)
    fact = draft.read(LOADED_FACT)
    layers.reports.save(LARGEST_FIGURES, top_rows_from_parquet(fact, "persona_natural"))

    return _compute_control_totals(
        fact, FACT_ORIGIN, "valor", total("persona_natural")
    ).unionByName(
        _compute_control_totals(
            raw, RAW_ORIGIN, "total_tarjetas", lit(None).cast(model.TOTAL_TYPE)
        )
    )


def _compute_control_totals(
    df: DataFrame, origin: str, measure: str, individuals_total: Column
) -> DataFrame:
    return df.agg(
        F.count("*").alias("total_registros"),
        lit(origin).alias("origen_datos"),
        total(measure).alias("total_valor"),
        F.count("persona_natural").alias("natural_filled"),
        individuals_total.alias("total_natural"),
    )


def verify_round_trip(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Save a fact table and its three generated dimensions, then rebuild the raw rows from them.

    Raises if the rebuilt rows differ from the raw ones in any way.
    """
    with warehouse.change() as draft:
        draft.save_all(
            {
                model.DIM_INSTITUTION: lambda: dimensions.extract_institutions(raw),
                model.DIM_DESCRIPTION: lambda: dimensions.extract_descriptions(raw),
                model.DIM_DATE: dimensions.extract_dates(raw, "fechacorte"),
            }
        )
        fact = final_fact(
            raw, draft.read(model.DIM_INSTITUTION), draft.read(model.DIM_DESCRIPTION)
        )
        draft.save(model.FACT_TABLE, fact.drop("persona_natural", "id_tipo_metrica"))
    return require_lossless(Star(draft.read), raw)


def require_lossless(star: Star, raw: DataFrame) -> DataFrame:
    """Rebuild the raw rows from a star schema, raising if they differ from ``raw``."""
    rebuilt = rename_columns(
        denormalize_fact(star).select(*_FACT_TO_RAW_COLUMNS), _FACT_TO_RAW_COLUMNS
    )
    differences = multiset_difference(
        rebuilt, raw.select(*rebuilt.columns), ("rebuilt", "raw")
    )
    require_empty(differences, "the star does not give back the raw rows")
    return rebuilt
