"""Maintenance jobs that read from a data directory.

Each job initializes its target table from the data directory unless it already exists in
``output``, so later runs with the same ``output`` continue from the previous state.
"""

from pyspark.sql import DataFrame, SparkSession

from cardmart import model
from cardmart.plans.maintenance import deliveries, dimensions, downloads
from cardmart.plans.modelling.build import Download, build_star
from cardmart.plans.modelling.dimensions import extract_dates
from cardmart.plans.modelling.star import denormalize_fact
from cardmart.plans.modelling.validation import require_valid_dimension_keys
from cardmart.sources.tables import read_table, read_tables
from cardmart.sources.warehouse import Layers, Warehouse


def _initialize_table(
    warehouse: Warehouse, table: str, df: DataFrame, partition_by: str | None = None
) -> Warehouse:
    if table not in warehouse.current().tables:
        warehouse.save(table, df, partition_by)
    return warehouse


def merge_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed's latest filings into the raw table and return the updated table."""
    raw, feed = read_tables(spark, data_dir, "card_raw", "card_deliveries")
    raw_layer = _initialize_table(
        Layers(spark, output).raw, model.RAW_TABLE, raw, "fechacorte"
    )
    with raw_layer.change() as draft:
        deliveries.merge_into_raw(draft, feed)
    return draft.read(model.RAW_TABLE)


def incremental_fact_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed's latest filings into the fact table and return the updated table."""
    fact, feed = read_tables(spark, data_dir, "card_fact", "card_deliveries")
    institutions, descriptions = read_tables(
        spark, data_dir, "dim_institution", "dim_description"
    )
    curated = _initialize_table(
        Layers(spark, output).curated, model.FACT_TABLE, fact, "id_fecha"
    )
    with curated.change() as draft:
        deliveries.merge_into_fact(draft, feed, institutions, descriptions)
    return draft.read(model.FACT_TABLE)


def update_published_star(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the feed into the raw, dimension and fact tables, and return the denormalized fact."""
    raw, feed = read_tables(spark, data_dir, "card_raw", "card_deliveries")
    layers = Layers(spark, output)
    _initialize_table(layers.raw, model.RAW_TABLE, raw, "fechacorte")
    if model.FACT_TABLE not in layers.curated.current().tables:
        build_star(layers.curated, Download(raw))
    return denormalize_fact(deliveries.update_mart(layers, feed))


def extend_dimension_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign surrogate keys to new institution names found in the download or the feed."""
    raw, feed = read_tables(spark, data_dir, "card_raw", "card_deliveries")
    institutions = read_table(spark, data_dir, "dim_institution")
    curated = _initialize_table(
        Layers(spark, output).curated, model.DIM_INSTITUTION, institutions
    )
    with curated.change() as draft:
        extended = dimensions.add_institutions(
            draft, raw.unionByName(feed.select(*raw.columns))
        )
        require_valid_dimension_keys(draft)
    return extended


def refresh_date_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add the feed's cut-off dates to the date dimension and return each date's ``change_kind``."""
    raw, feed = read_tables(spark, data_dir, "card_raw", "card_deliveries")
    dates = extract_dates(raw, "fechacorte")
    with _initialize_table(
        Layers(spark, output).curated, model.DIM_DATE, dates
    ).change() as draft:
        return dimensions.add_dates(draft, feed)


def refresh_risk_view(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the risk view from the prior download to the current one, merging changes by key."""
    view = downloads.filing_risk_view(read_table(spark, data_dir, "card_raw_prior"))
    reports = Layers(spark, output).reports
    _initialize_table(reports, downloads.FILING_RISK_VIEW, view, "fechacorte")
    return downloads.refresh_filing_risk(
        reports, read_table(spark, data_dir, "card_raw")
    )


def reload_changed_cutoffs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reload the raw date partitions that differ between the prior and current downloads."""
    prior = read_table(spark, data_dir, "card_raw_prior")
    raw_layer = _initialize_table(
        Layers(spark, output).raw, model.RAW_TABLE, prior, "fechacorte"
    )
    return downloads.reload_changed_partitions(
        raw_layer, read_table(spark, data_dir, "card_raw")
    )


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the filings whose risk measures differ between the prior and current downloads."""
    tables = read_tables(spark, data_dir, "card_raw_prior", "card_raw")
    return downloads.restated_filings(*tables)
