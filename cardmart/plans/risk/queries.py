"""Risk reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardmart import model
from cardmart.functions.risk import BY_DESCRIPTION_KEY
from cardmart.plans.modelling.build import Download, build_star, load_published_star
from cardmart.plans.modelling.star import Star
from cardmart.plans.risk import business, changes, history, measures, summaries
from cardmart.sources.tables import read_table, read_tables
from cardmart.sources.warehouse import Layers


def risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank institutions by their impairment-to-portfolio ratio, riskiest first."""
    return measures.rank_institutions(Star.in_folder(spark, data_dir))


def risk_ranking_selected(
    spark: SparkSession,
    data_dir: str,
    institution_types: tuple[int, ...] = (model.BANK, model.FINANCE_COMPANY),
    first_date: int = 20250101,
    last_date: int = 20251231,
) -> DataFrame:
    """Rank institutions within each franchise, filtered by institution type and date range."""
    type_filter = col("id_tipo_entidad").isin(*institution_types)
    predicate = type_filter & col("id_fecha").between(first_date, last_date)
    return measures.rank_selection(
        read_table(spark, data_dir, "card_fact"), predicate, ["cod_uca"]
    )


def portfolio_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the card portfolio per filing; null if the filing reports none."""
    portfolio = BY_DESCRIPTION_KEY.total_of(BY_DESCRIPTION_KEY.portfolio).alias(
        "portfolio"
    )
    return (
        read_table(spark, data_dir, "card_fact")
        .groupBy(*model.FACT_FILING_KEY)
        .agg(portfolio)
    )


def impairment_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum arrears and write-offs per filing; null if the filing reports none."""
    impairment = BY_DESCRIPTION_KEY.total_of(BY_DESCRIPTION_KEY.impairment).alias(
        "impairment"
    )
    return (
        read_table(spark, data_dir, "card_fact")
        .groupBy(*model.FACT_FILING_KEY)
        .agg(impairment)
    )


def risk_index(
    spark: SparkSession, data_dir: str, by: tuple[str, ...] = ()
) -> DataFrame:
    """Compute the risk index overall, or grouped by the fact columns in ``by``."""
    return measures.compute_risk_measures(read_table(spark, data_dir, "card_fact"), by)


def risk_view(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save risk per institution and franchise for dashboards, overwriting existing rows."""
    view = summaries.compute_risk_by_franchise(Star.in_folder(spark, data_dir))
    return Layers(spark, output).reports.save(model.RISK_VIEW, view)


def financial_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute system-wide portfolio, impairment and risk index per cut-off date."""
    return summaries.compute_system_health(read_table(spark, data_dir, "card_fact"))


def mart_business_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    date_key: int = model.AUDIT_DATE,
) -> DataFrame:
    """Publish a download's star schema and report its risk view, top banks and system health."""
    layers = Layers(spark, output)
    raw, institution_types = read_tables(
        spark, data_dir, "card_raw", "dim_institution_type"
    )
    build_star(
        layers.curated,
        Download(raw, institution_types, keys_from=load_published_star(layers.curated)),
    )
    return business.combine_reports(business.build_business_reports(layers, date_key))


def measures_by_description(
    spark: SparkSession, data_dir: str, descriptions: tuple[int, ...] | None = None
) -> DataFrame:
    """Compare the totals of all or selected descriptions with their filing's portfolio."""
    fact = read_table(spark, data_dir, "card_fact")
    return measures.compute_description_totals_with_risk(fact, descriptions)


def risk_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute a cube of risk measures over institution type, franchise and year."""
    return summaries.build_risk_cube(read_table(spark, data_dir, "card_fact"))


def holder_risk_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split portfolio and risk between individuals and companies, per cut-off and type."""
    return summaries.compute_risk_by_holder(read_table(spark, data_dir, "card_fact"))


def peer_risk_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each institution's risk against institutions of the same type."""
    return summaries.compare_with_peers(read_table(spark, data_dir, "card_fact"))


def risk_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each institution's change in risk rank between consecutive cut-off dates."""
    return history.compute_rank_changes(read_table(spark, data_dir, "card_fact"))


def risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each institution's monthly risk with the prior month, prior year and trailing year."""
    return history.compute_monthly_trend(read_table(spark, data_dir, "card_fact"))


def smoothed_risk_index(
    spark: SparkSession, data_dir: str, weight: float = history.SMOOTHING_WEIGHT
) -> DataFrame:
    """Apply exponential smoothing to each institution's risk index."""
    return history.smooth_index(read_table(spark, data_dir, "card_fact"), weight)


def risk_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute monthly system-wide index changes to each institution's rate and mix effects."""
    return changes.attribute_risk_change(Star.in_folder(spark, data_dir))


def risk_band_migration(
    spark: SparkSession, data_dir: str, months: int = 3
) -> DataFrame:
    """Count transitions between low, watch, high and critical risk over ``months`` months."""
    return changes.compute_band_transitions(
        read_table(spark, data_dir, "card_fact"), months
    )
