"""Machine learning jobs that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cardmart.plans.learning import (
    anomalies,
    early_warning,
    forecast,
    metric_types,
    segments,
)
from cardmart.plans.market.balances import get_portfolio_balances
from cardmart.sources.tables import read_table, read_tables


def institution_segments(
    spark: SparkSession, data_dir: str, count: int = 4
) -> DataFrame:
    """Segment institutions into peer groups by size, risk and share of corporate cardholders."""
    features = segments.build_institution_features(
        read_table(spark, data_dir, "card_fact")
    )
    return segments.assign_segments(features, count)


def portfolio_trend_forecast(
    spark: SparkSession, data_dir: str, horizon_days: int = forecast.HORIZON_DAYS
) -> DataFrame:
    """Extrapolate the linear trend of each institution's portfolio beyond its last filing."""
    balances = get_portfolio_balances(read_table(spark, data_dir, "card_fact"))
    return forecast.forecast_linear_trends(balances, horizon_days)


def high_risk_early_warning(
    spark: SparkSession,
    data_dir: str,
    last_training_month: int = early_warning.LAST_TRAINING_MONTH,
    max_factor: float = early_warning.MAX_FACTOR,
) -> DataFrame:
    """Predict each institution's probability of being high risk three months ahead."""
    fact = read_table(spark, data_dir, "card_fact")
    return early_warning.predict_high_risk(fact, last_training_month, max_factor)


def metric_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each reported description as count or money based on its text and values."""
    tables = read_tables(spark, data_dir, "card_raw", "dim_concept")
    return metric_types.predict_metric_types(*tables)


def filing_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    max_deviation: float = anomalies.MAX_DEVIATION,
    missing_deviation: float = anomalies.MISSING_DEVIATION,
) -> DataFrame:
    """Score each filing on its outliers and missing values, and report its largest deviation."""
    fact = read_table(spark, data_dir, "card_fact")
    return anomalies.score_filings(fact, max_deviation, missing_deviation)
