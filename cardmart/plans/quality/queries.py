"""Data quality checks on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cardmart import model
from cardmart.operators import constraints
from cardmart.operators.compare import multiset_difference
from cardmart.plans.modelling.dimensions import extract_franchises
from cardmart.plans.modelling.fact import final_fact
from cardmart.plans.modelling.star import KEY_VALIDATORS, DIMENSION_LABEL_COLUMNS, Star
from cardmart.plans.quality import downloads, estimates, figures, filings
from cardmart.sources.tables import read_table, read_tables
from cardmart.sources.warehouse import Layers

REPAIRED_DOWNLOAD = "repaired_download"

# Functional dependencies between raw columns that the model either assumes or has ruled out.
CANDIDATE_DEPENDENCIES = (
    ("descripcion", "subcuenta"),
    ("subcuenta", "descripcion"),
    ("cod_uca", "nombre_uca"),
    ("nombre_uca", "cod_uca"),
    ("nombreentidad", "tipoentidad"),
    ("codigoentidad", "nombreentidad"),
)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows and key values for each of the fact table's six foreign keys."""
    star = Star.in_folder(spark, data_dir)
    return constraints.count_foreign_key_violations(
        star.fact, star.by_key(*DIMENSION_LABEL_COLUMNS), KEY_VALIDATORS
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List primary key violations in franchise codes, institution codes and line IDs."""
    raw = read_table(spark, data_dir, "card_raw")
    institutions = raw.select("codigoentidad", "nombreentidad").distinct()
    return constraints.key_violations(
        {
            "stored_franchise": (
                read_table(spark, data_dir, "dim_franchise"),
                "cod_uca",
            ),
            "feed_line": (read_table(spark, data_dir, "card_deliveries"), "line_id"),
            "raw_franchise": (extract_franchises(raw), "cod_uca"),
            "raw_institution": (institutions, "codigoentidad"),
        }
    )


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and strings that exceed the publishing length limit in each raw column."""
    raw = read_table(spark, data_dir, "card_raw")
    return constraints.count_column_violations(raw, raw.columns, model.MAX_TEXT_LENGTHS)


def check_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which raw columns are functionally dependent on others and so need no dimension."""
    raw = read_table(spark, data_dir, "card_raw")
    return constraints.check_functional_dependencies(raw, CANDIDATE_DEPENDENCIES)


def diff_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows whose occurrence count differs between the current and prior downloads."""
    tables = read_tables(spark, data_dir, "card_raw", "card_raw_prior")
    return multiset_difference(*tables, sides=("current", "prior"))


def _load_rebuilt_and_published_facts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = read_tables(
        spark, data_dir, "card_raw", "dim_institution", "dim_description"
    )
    return final_fact(*tables), read_table(spark, data_dir, "card_fact")


def diff_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from the download and diff its rows against the published table."""
    rebuilt, published = _load_rebuilt_and_published_facts(spark, data_dir)
    return multiset_difference(rebuilt, published, sides=("rebuilt", "published"))


def reconcile_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List filings whose published row count or total does not match the download."""
    return filings.find_unreconciled_filings(
        *_load_rebuilt_and_published_facts(spark, data_dir)
    )


def filing_timeliness(
    spark: SparkSession, data_dir: str, due_days: int = model.DUE_DAYS
) -> DataFrame:
    """Summarize late and restated filings for each institution in the feed."""
    return filings.summarize_filing_timeliness(
        read_table(spark, data_dir, "card_deliveries"), due_days
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's nulls, distinct values and most frequent value."""
    return downloads.profile_columns(read_table(spark, data_dir, "card_raw"))


def repeated_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate grain keys and measure how much exact duplicates inflate their totals."""
    return downloads.find_duplicate_grain_keys(read_table(spark, data_dir, "card_raw"))


def cutoff_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cut-offs by day of month in both downloads; early days suggest misparsed dates."""
    return downloads.profile_days_of_month(
        {
            "current": read_table(spark, data_dir, "card_raw"),
            "prior": read_table(spark, data_dir, "card_raw_prior"),
        }
    )


def repair_misread_dates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair misparsed month-end dates in the prior download, save it and report on each date."""
    raw = read_table(spark, data_dir, "card_raw_prior")
    repaired = Layers(spark, output).raw.save(
        REPAIRED_DOWNLOAD, downloads.repair_dates(raw)
    )
    return downloads.build_date_repair_report(raw, repaired)


def holder_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per institution that individual and corporate values sum to the total."""
    return figures.reconcile_holder_totals(read_table(spark, data_dir, "card_fact"))


def float_precision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loads whose large totals show signs of float32 precision loss."""
    return figures.detect_float_rounding(read_table(spark, data_dir, "card_fact"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of missing months between each institution's consecutive filings."""
    return figures.find_missing_months(read_table(spark, data_dir, "card_fact"))


def value_outliers(
    spark: SparkSession, data_dir: str, deviations: int = figures.OUTLIER_DEVIATIONS
) -> DataFrame:
    """List amounts that are outliers within their time series."""
    return figures.find_series_outliers(
        read_table(spark, data_dir, "card_fact"), deviations
    )


def approx_distinct_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save monthly cardinality sketches and estimate monthly, yearly and overall coverage."""
    sketches = estimates.build_monthly_sketches(read_table(spark, data_dir, "card_raw"))
    saved_sketches = Layers(spark, output).reports.save(
        estimates.COVERAGE_SKETCHES, sketches
    )
    return estimates.estimate_coverage_by_period(saved_sketches)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate value quantiles per description for use as plausibility bounds."""
    return estimates.estimate_quantiles(read_table(spark, data_dir, "card_fact"))
