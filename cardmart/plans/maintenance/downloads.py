"""Detect changes between full downloads and apply them incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from cardmart import model
from cardmart.functions.risk import BY_ACCOUNT_CODE, RiskAccounts, risk_index
from cardmart.operators.compare import diff_by_key, compute_group_fingerprints
from cardmart.operators.joins import lookup_join
from cardmart.operators.selection import filter_not_null
from cardmart.operators.upsert import (
    ensure_partitioned,
    in_partitions,
    get_partition_values,
    upsert,
)
from cardmart.plans.risk.measures import compute_risk_measures
from cardmart.sources.scratch import checkpoint, materialize
from cardmart.sources.warehouse import Warehouse

FILING_RISK_VIEW = "filing_risk_view"
FILING_RISK_GRAIN = ("nombreentidad", "cod_uca", "fechacorte")


def filing_risk_view(
    raw: DataFrame, accounts: RiskAccounts = BY_ACCOUNT_CODE
) -> DataFrame:
    """Compute risk measures from raw data by institution name, franchise and cut-off date."""
    return compute_risk_measures(
        filter_not_null(raw, *FILING_RISK_GRAIN), FILING_RISK_GRAIN, accounts
    )


def refresh_filing_risk(reports: Warehouse, raw: DataFrame) -> DataFrame:
    """Sync the stored risk view with a new download and return each key's ``change_kind``."""
    with reports.change() as draft:
        existing = draft.read(FILING_RISK_VIEW)
        diff = diff_by_key(existing, filing_risk_view(raw), FILING_RISK_GRAIN)
        changes = materialize(diff.select(*FILING_RISK_GRAIN, "change_kind", "new.*"))
        change_kind = col("change_kind")
        updates = changes.filter(change_kind != "unchanged")
        upsert(
            draft,
            FILING_RISK_VIEW,
            updates,
            FILING_RISK_GRAIN,
            is_delete=change_kind == "deleted",
        )
    return changes


def reload_changed_partitions(raw_layer: Warehouse, raw: DataFrame) -> DataFrame:
    """Sync the raw table with a new download, overwriting only the date partitions that changed.

    Partitions are compared by fingerprint to avoid shuffling either table. Returns each
    partition's ``change_kind`` and its row counts before and after the reload.
    """
    with raw_layer.change() as draft:
        ensure_partitioned(draft, model.RAW_TABLE, "fechacorte")
        old = compute_group_fingerprints(
            draft.read(model.RAW_TABLE).select(*raw.columns), "fechacorte"
        )
        new = compute_group_fingerprints(raw, "fechacorte")
        diff = checkpoint(diff_by_key(old, new, ["fechacorte"]))
        change_kind = col("change_kind")
        changed_dates = get_partition_values(
            diff.filter(change_kind != "unchanged"), "fechacorte"
        )
        if changed_dates:
            updates = raw.filter(in_partitions("fechacorte", changed_dates))
            draft.insert(model.RAW_TABLE, updates, replacing=changed_dates)

    row_counts = draft.read(model.RAW_TABLE).groupBy("fechacorte").count()
    return lookup_join(diff, row_counts, "fechacorte", nulls_match=True).select(
        "fechacorte",
        when(change_kind == "inserted", "added")
        .when(change_kind == "deleted", "removed")
        .when(change_kind == "updated", "replaced")
        .otherwise("kept")
        .alias("change_kind"),
        coalesce("old.row_count", lit(0)).alias("rows_before"),
        coalesce("count", lit(0)).alias("rows_after"),
    )


def restated_filings(
    old: DataFrame, new: DataFrame, accounts: RiskAccounts = BY_ACCOUNT_CODE
) -> DataFrame:
    """Return old and new measures for filings whose portfolio or impairment changed.

    Only filings present in both downloads are included.
    """

    def compute_measures(raw: DataFrame) -> DataFrame:
        filings = filter_not_null(raw, *model.RAW_FILING_KEY).groupBy(
            *model.RAW_FILING_KEY
        )
        return filings.agg(*accounts.totals()).withColumn("index", risk_index())

    changes = diff_by_key(
        compute_measures(old), compute_measures(new), model.RAW_FILING_KEY
    )
    return changes.filter(col("change_kind") == "updated").select(
        *model.RAW_FILING_KEY,
        *(
            col(f"{version}.{measure}").alias(f"{version}_{measure}")
            for measure in ("portfolio", "impairment", "index")
            for version in ("old", "new")
        ),
    )
