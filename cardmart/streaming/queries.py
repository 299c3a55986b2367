"""Streaming jobs over a data directory. Reruns with the same ``output`` process only new data."""

from pyspark.sql import DataFrame, SparkSession

from cardmart.sources.tables import read_tables
from cardmart.sources.warehouse import Layers
from cardmart.streaming import loads, monitors
from cardmart.streaming.feed import read_feed


def _read_delivery_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, f"{data_dir}/card_deliveries.parquet")


def stream_fact_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each feed line exactly once as a keyed, cleaned fact row, and return those rows."""
    institutions, descriptions = read_tables(
        spark, data_dir, "dim_institution", "dim_description"
    )
    curated = Layers(spark, output).curated
    return loads.append_feed_to_fact(
        curated, _read_delivery_feed(spark, data_dir), institutions, descriptions
    )


def stream_risk_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the risk index of each delivered filing's latest version and flag high risk."""
    return monitors.track_filing_risk(
        Layers(spark, output).reports, _read_delivery_feed(spark, data_dir)
    )


def stream_daily_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the feed's deliveries, lines, resent rows and overdue lines per day."""
    return monitors.track_daily_deliveries(
        Layers(spark, output).reports, _read_delivery_feed(spark, data_dir)
    )


def stream_restatement_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the filing versions that changed the portfolio by more than one percent."""
    return monitors.track_restatements(
        Layers(spark, output).reports, _read_delivery_feed(spark, data_dir)
    )
