"""End-to-end pipeline from export files to the published star schema and risk ranking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from cardmart import model
from cardmart.functions.risk import BY_DESCRIPTION_TEXT, RiskAccounts
from cardmart.plans.ingest.export_files import load_export
from cardmart.plans.modelling.build import Download, build_mart, load_published_star
from cardmart.plans.modelling.star import Star
from cardmart.plans.risk.measures import (
    resolve_account_keys,
    compute_risk_measures,
    rank_by_risk,
)
from cardmart.plans.risk.summaries import compute_risk_by_franchise
from cardmart.sources.csv_files import STANDARD_EXPORT, ExportFormat
from cardmart.sources.warehouse import Layers
from cardmart.streaming.loads import load_new_exports

RISK_RANKING = "risk_ranking"


def run_risk_ranking_pipeline(
    spark: SparkSession,
    export_dir: str,
    output: str | None = None,
    *,
    institution_types: DataFrame | None = None,
    accounts: RiskAccounts = BY_DESCRIPTION_TEXT,
    layout: ExportFormat = STANDARD_EXPORT,
    only_new_files: bool = False,
    build_id: str | None = None,
) -> DataFrame:
    """Load export files, publish the star schema, write the risk reports and return the ranking.

    Surrogate keys are reused from the published star schema, if any. The build validates keys and
    row counts, and raises on failure before any risk report is written. With ``only_new_files``,
    the load is incremental and skips files loaded by earlier incremental runs.
    """
    layers = Layers(spark, output)
    load = load_new_exports if only_new_files else load_export
    raw = load(layers.raw, export_dir, layout).select(*model.RAW_COLUMNS)
    previous_star = load_published_star(layers.curated)
    star = build_mart(
        layers, Download(raw, institution_types, keys_from=previous_star), build_id
    )
    return write_risk_reports(layers, star, accounts)


def write_risk_reports(
    layers: Layers, star: Star, accounts: RiskAccounts = BY_DESCRIPTION_TEXT
) -> DataFrame:
    """Write the risk view and the ranking of all institutions, and return the ranking."""
    resolved_accounts = resolve_account_keys(star, accounts)
    with layers.reports.change() as draft:
        draft.save_all(
            {
                model.RISK_VIEW: compute_risk_by_franchise(star, resolved_accounts),
                RISK_RANKING: lambda: _rank_all_institutions(star, resolved_accounts),
            }
        )
    return draft.read(RISK_RANKING)


def _rank_all_institutions(star: Star, accounts: RiskAccounts) -> DataFrame:
    measures = compute_risk_measures(star.fact, ["id_nombre_identidad"], accounts)
    institutions = star.table(model.DIM_INSTITUTION).filter(isnotnull("nombre_entidad"))
    joined = institutions.join(measures, "id_nombre_identidad", "left").drop(
        "id_nombre_identidad"
    )
    return rank_by_risk(joined)
