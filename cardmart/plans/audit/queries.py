"""Audit report jobs that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from cardmart import model
from cardmart.operators.compare import row_counts
from cardmart.operators.joins import find_unmatched_keys
from cardmart.operators.sampling import stratified_sample
from cardmart.operators.selection import top_rows_from_parquet, union_with_source_label
from cardmart.plans.audit import cutoff, profiling
from cardmart.plans.modelling.dimensions import metric_types
from cardmart.plans.modelling.star import Star
from cardmart.sources.tables import read_table, read_tables
from cardmart.sources.warehouse import Layers, Warehouse


def _write_reports(
    warehouse: Warehouse, job: str, reports: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write a job's reports as ``<job>_<report>`` tables in one commit and read them back."""
    with warehouse.change() as draft:
        draft.save_all({f"{job}_{name}": df for name, df in reports.items()})
    return {name: draft.read(f"{job}_{name}") for name in reports}


def post_load_profile(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    description_key: int = model.PORTFOLIO,
) -> DataFrame:
    """Write all eight post-load profiling reports and return their row counts."""
    raw, concepts = read_tables(spark, data_dir, "card_raw", "dim_concept")
    star = Star.in_folder(spark, data_dir)
    reports = profiling.build_profile_reports(star, raw, concepts, description_key)
    return row_counts(
        _write_reports(Layers(spark, output).reports, "profile", reports), "report_name"
    )


def cutoff_audit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    date_key: int = model.AUDIT_DATE,
    institution_key: int = model.AUDIT_INSTITUTION,
) -> DataFrame:
    """Write all four audit reports for a cut-off date and institution; return control totals."""
    reports = cutoff.build_audit_reports(
        Star.in_folder(spark, data_dir), date_key, institution_key
    )
    return cutoff.compute_control_totals(
        _write_reports(Layers(spark, output).reports, "audit", reports)
    )


def snapshot_detail(
    spark: SparkSession,
    data_dir: str,
    date_key: int = model.AUDIT_DATE,
    pattern: str = cutoff.PORTFOLIO_PATTERN,
) -> DataFrame:
    """Return the portfolio rows for a cut-off date with dimension labels, ranked by value."""
    return cutoff.rank_matching_rows(Star.in_folder(spark, data_dir), date_key, pattern)


def balance_by_description(
    spark: SparkSession,
    data_dir: str,
    date_key: int = model.AUDIT_DATE,
    pattern: str = cutoff.BALANCE_PATTERN,
) -> DataFrame:
    """Sum balances by description across all institutions for a cut-off date."""
    return cutoff.total_by_description(
        Star.in_folder(spark, data_dir), date_key, pattern=pattern
    )


def entity_balance(
    spark: SparkSession,
    data_dir: str,
    date_key: int = model.AUDIT_DATE,
    institution_key: int = model.AUDIT_INSTITUTION,
) -> DataFrame:
    """Sum balances by description for one institution and cut-off date."""
    return cutoff.total_by_description(
        Star.in_folder(spark, data_dir), date_key, institution_key
    )


def description_detail(
    spark: SparkSession, data_dir: str, description_key: int = model.PORTFOLIO
) -> DataFrame:
    """Preview ten rows for a description to check whether it holds monetary amounts or counts."""
    return profiling.preview_description(
        Star.in_folder(spark, data_dir), description_key
    )


def sample_per_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview ten rows for each metric type (count and money)."""
    return profiling.preview_metric_types(Star.in_folder(spark, data_dir))


def metric_types_loaded(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the metric dimension and count fact rows by metric type."""
    metrics = Layers(spark, output).curated.save(model.DIM_METRIC, metric_types(spark))
    return profiling.count_by_metric_type(
        read_table(spark, data_dir, "card_fact"), metrics
    )


def code_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account code's reported descriptions with its manually maintained label."""
    tables = read_tables(spark, data_dir, "card_raw", "dim_concept")
    return profiling.list_descriptions_by_code(*tables)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fact rows by orphan description key; these would appear as blanks in a dashboard."""
    star = Star.in_folder(spark, data_dir)
    return find_unmatched_keys(
        star.fact, star.table(model.DIM_DESCRIPTION), "id_descripcion"
    )


def profile_mixed_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the value column by description to show that it mixes amounts and counts."""
    return profiling.profile_values(Star.in_folder(spark, data_dir))


def largest_values(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top fact rows by the value for individuals and by the total value."""
    fact = read_table(spark, data_dir, "card_fact")
    top_rows = {
        name: top_rows_from_parquet(fact, name, count)
        for name in ("persona_natural", "valor")
    }
    return union_with_source_label(top_rows, "sorted_by")


def latest_raw_rows(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the most recent raw rows by cut-off date to check data freshness."""
    return top_rows_from_parquet(
        read_table(spark, data_dir, "card_raw"), "fechacorte", count
    )


def stratified_audit_sample(
    spark: SparkSession, data_dir: str, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of raw rows, stratified by institution type and year."""
    raw = read_table(spark, data_dir, "card_raw").withColumn(
        "cutoff_year", year("fechacorte")
    )
    sample = stratified_sample(raw, ["tipoentidad", "cutoff_year"], one_in, seed)
    return sample.select("cutoff_year", "stratum_rows", *model.RAW_COLUMNS)
