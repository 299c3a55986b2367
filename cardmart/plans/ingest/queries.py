"""Ingestion and export jobs that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cardmart.plans.ingest.export_files import count_outcomes
from cardmart.plans.ingest.fact_export import export_fact, read_export
from cardmart.plans.ingest.layers import stage_download
from cardmart.plans.modelling.star import Star
from cardmart.sources.tables import read_table
from cardmart.sources.warehouse import Layers


def csv_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines a load would accept, skip or reject, by export file and reason."""
    return count_outcomes(read_table(spark, data_dir, "card_export_lines"))


def stage_raw_layers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage source data in the raw and curated layers and return totals for reconciliation."""
    return stage_download(
        Layers(spark, output), read_table(spark, data_dir, "card_raw")
    )


def csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the fact table to CSV and read it back as a downstream consumer would."""
    reports = Layers(spark, output).reports
    export_fact(Star.in_folder(spark, data_dir), reports)
    return read_export(reports)
