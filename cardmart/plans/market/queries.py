"""Market reports that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cardmart import model
from cardmart.plans.market import balances, shares
from cardmart.plans.modelling.star import Star
from cardmart.sources.tables import read_table


def market_concentration(
    spark: SparkSession, data_dir: str, date_key: int = model.AUDIT_DATE, count: int = 5
) -> DataFrame:
    """List the largest banks by card portfolio at a cut-off, with their shares among banks."""
    return shares.get_market_leaders(
        Star.in_folder(spark, data_dir), date_key, count=count
    )


def franchise_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each franchise's portfolio by institution type and its market share per cut-off."""
    return shares.compute_franchise_shares(read_table(spark, data_dir, "card_fact"))


def concentration_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market concentration metrics for each cut-off date."""
    return shares.compute_concentration(read_table(spark, data_dir, "card_fact"))


def closing_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each institution's opening, closing and average portfolio balance per quarter."""
    return balances.compute_quarterly_balances(read_table(spark, data_dir, "card_fact"))


def portfolio_as_of(
    spark: SparkSession,
    data_dir: str,
    max_age_days: int = balances.MAX_BALANCE_AGE_DAYS,
) -> DataFrame:
    """Forward-fill portfolios over missing filings so each cut-off covers the whole market."""
    return balances.get_balances_as_of(Star.in_folder(spark, data_dir), max_age_days)


def year_to_date_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-to-date purchases and write-offs alongside the same period of the prior year."""
    return balances.compute_ytd_flows(Star.in_folder(spark, data_dir))


def card_usage_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return utilization, average purchase, balance per card and cancellation rate per filing."""
    return balances.compute_usage_ratios(read_table(spark, data_dir, "card_fact"))
