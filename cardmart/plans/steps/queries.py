"""Standalone queries that apply each load and audit operator to a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, lit, year

from cardmart import model
from cardmart.functions import dates
from cardmart.functions.numbers import parse_locale_number, total
from cardmart.operators import columns, selection
from cardmart.operators.compare import row_counts
from cardmart.plans.audit.cutoff import PORTFOLIO_PATTERN
from cardmart.plans.modelling import dimensions
from cardmart.plans.modelling.star import Star
from cardmart.sources.tables import INPUT_COLUMNS, read_table
from cardmart.sources.warehouse import Layers

_RAW_TO_FACT_COLUMNS = {"tipoentidad": "id_tipo_entidad", "total_tarjetas": "valor"}


def table_scan(
    spark: SparkSession, data_dir: str, table: str = "card_fact"
) -> DataFrame:
    """Read a full table with its declared schema."""
    return read_table(spark, data_dir, table)


def preview(
    spark: SparkSession, data_dir: str, table: str = "card_fact", count: int = 10
) -> DataFrame:
    """Return up to ``count`` arbitrary rows of a table."""
    return read_table(spark, data_dir, table).limit(count)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of every table in the data directory."""
    tables = {name: read_table(spark, data_dir, name) for name in INPUT_COLUMNS}
    return row_counts(tables, "table_name")


def distinct_values(
    spark: SparkSession, data_dir: str, column: str = "id_fecha"
) -> DataFrame:
    """Return the distinct values of a fact table column, including null."""
    return read_table(spark, data_dir, "card_fact").select(column).distinct()


def seed_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard institution type and concept lookups, with raw row counts per code."""
    raw_df = read_table(spark, data_dir, "card_raw")

    def add_row_counts(lookup_df: DataFrame, column: str) -> DataFrame:
        counts_df = raw_df.groupBy(col(column).alias("code")).agg(
            F.count("*").alias("row_count")
        )
        return lookup_df.toDF("code", "label").join(counts_df, "code", "left").fillna(0)

    lookups = {
        model.DIM_INSTITUTION_TYPE: (
            dimensions.standard_institution_types(spark),
            "tipoentidad",
        ),
        model.DIM_CONCEPT: (dimensions.standard_concepts(spark), "subcuenta"),
    }
    counts_by_table = {
        name: add_row_counts(*lookup) for name, lookup in lookups.items()
    }
    return selection.union_with_source_label(counts_by_table, "table_name")


def surrogate_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 1-based surrogate keys to the distinct raw descriptions, in lexicographic order."""
    return dimensions.extract_descriptions(read_table(spark, data_dir, "card_raw"))


def create_table_as(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the row count and total per filing and metric type as a table."""
    totals_df = (
        read_table(spark, data_dir, "card_fact")
        .groupBy(*model.FACT_FILING_KEY, "id_tipo_metrica")
        .agg(F.count("*").alias("row_count"), total("valor").alias("total_valor"))
    )
    return Layers(spark, output).reports.save("filing_totals", totals_df)


def insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the columns that need no lookup into a declared fact table, leaving the rest null."""
    raw_df = columns.rename_columns(
        read_table(spark, data_dir, "card_raw"), _RAW_TO_FACT_COLUMNS
    )
    projected_df = raw_df.select(
        "valor", "persona_juridica", "cod_uca", "id_tipo_entidad"
    )
    with Layers(spark).curated.change() as draft:
        draft.declare(model.FACT_TABLE, model.FACT_COLUMNS)
        draft.insert(model.FACT_TABLE, projected_df)
    return draft.read(model.FACT_TABLE)


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw institution, cut-off date, description and total, plus the source layer."""
    return read_table(spark, data_dir, "card_raw").select(
        col("nombreentidad").alias("nombre_entidad"),
        col("fechacorte").alias("fecha_corte"),
        "descripcion",
        col("total_tarjetas").alias("valor"),
        lit(model.RAW_LAYER).alias("origen_datos"),
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw institution type and total columns to match the fact table."""
    return columns.rename_columns(
        read_table(spark, data_dir, "card_raw"), _RAW_TO_FACT_COLUMNS
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the two raw columns that the fact table does not use."""
    raw_df = read_table(spark, data_dir, "card_raw")
    return columns.drop_columns(raw_df, "codigoentidad", "nombre_uca")


def add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add typed null columns for the metric type and date key to the raw table."""
    raw_df = read_table(spark, data_dir, "card_raw")
    return columns.add_columns(raw_df, {"id_tipo_metrica": "int", "id_fecha": "int"})


def conditional_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the metric type to count for rows with a count account code, leaving the rest null."""
    is_count = col("subcuenta").isin(*model.COUNT_CODES)
    unclassified_df = add_columns(spark, data_dir)
    return columns.update_where(
        unclassified_df, is_count, {"id_tipo_metrica": model.COUNT}
    )


def fill_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default the metric type to money for rows not classified as counts."""
    partly_classified_df = conditional_update(spark, data_dir)
    return columns.fill_defaults(partly_classified_df, {"id_tipo_metrica": model.MONEY})


def retype_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw institution code to string and ``persona_natural`` to decimal."""
    return columns.cast_columns(
        read_table(spark, data_dir, "card_raw"),
        {
            "codigoentidad": "string",
            "persona_natural": model.MEASURE_TYPE.simpleString(),
        },
        using={"persona_natural": parse_locale_number("persona_natural")},
    )


def filter_equals(
    spark: SparkSession,
    data_dir: str,
    date_key: int = model.AUDIT_DATE,
    institution_key: int = model.AUDIT_INSTITUTION,
) -> DataFrame:
    """Select the fact rows of one filing."""
    fact_df = read_table(spark, data_dir, "card_fact")
    return selection.filter_by_values(
        fact_df, id_fecha=date_key, id_nombre_identidad=institution_key
    )


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw rows that report card or transaction counts."""
    raw_df = read_table(spark, data_dir, "card_raw")
    return selection.filter_isin(raw_df, "subcuenta", model.COUNT_CODES)


def filter_like(
    spark: SparkSession, data_dir: str, pattern: str = PORTFOLIO_PATTERN
) -> DataFrame:
    """Select the raw rows whose description matches a pattern."""
    return selection.filter_by_pattern(
        read_table(spark, data_dir, "card_raw"), "descripcion", pattern
    )


def sort_rows(spark: SparkSession, data_dir: str, column: str = "valor") -> DataFrame:
    """Sort the fact table by a column in descending order, nulls first."""
    return selection.sort_rows(
        read_table(spark, data_dir, "card_fact"), column, descending=True
    )


def top_k(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the raw rows with the largest totals, to compare with the fact table's top values."""
    raw_df = read_table(spark, data_dir, "card_raw")
    return selection.top_rows_from_parquet(raw_df, "total_tarjetas", count)


def _read_filing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_raw").select(*model.RAW_FILING_KEY)


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive an integer date key from each raw row's cut-off date."""
    return _read_filing_dates(spark, data_dir).withColumn(
        "id_fecha", dates.date_key("fechacorte")
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the day, month and year from each raw row's cut-off date."""
    cutoff = col("fechacorte")
    parts = {
        "dia_num": dayofmonth(cutoff),
        "mes_num": F.month(cutoff),
        "anio": year(cutoff),
    }
    return _read_filing_dates(spark, data_dir).withColumns(parts)


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the Spanish weekday name for each raw row's cut-off date."""
    return _read_filing_dates(spark, data_dir).withColumn(
        "dia_name", dates.weekday_name("fechacorte")
    )


def month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the Spanish month name for each fact row's date key, or null if the month is invalid."""
    filings_df = read_table(spark, data_dir, "card_fact").select(*model.FACT_FILING_KEY)
    month = dates.month_from_key(col("id_fecha")) % 100
    return filings_df.withColumn("mes_name", dates.month_name(month))


def last_cutoff_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the fact rows that belong to the last cut-off date of their month."""
    star = Star.in_folder(spark, data_dir)
    joined_df = star.label(star.fact, model.DIM_DATE, how="left")
    return joined_df.select(*model.FACT_COLUMNS, "final_mes")
