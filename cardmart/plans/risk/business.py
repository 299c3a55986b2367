"""Business reports on a published star schema, independent of its description surrogate keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cardmart import model
from cardmart.functions.numbers import safe_divide
from cardmart.functions.risk import BY_DESCRIPTION_TEXT, RiskAccounts
from cardmart.operators.columns import conform_to_schema
from cardmart.operators.selection import (
    top_rows,
    union_with_source_label,
    filter_by_values,
)
from cardmart.plans.modelling.star import Star
from cardmart.plans.risk.measures import (
    MEASURES,
    resolve_account_keys,
    compute_risk_measures,
    rank_selection,
)
from cardmart.plans.risk.summaries import (
    compute_risk_by_franchise,
    compute_system_health,
)
from cardmart.sources.warehouse import Layers

OVERVIEW_COLUMNS = {
    "id_fecha": "int",
    "nombre_entidad": "string",
    "cod_uca": "bigint",
    "portfolio": "decimal(38,2)",
    "impairment": "decimal(38,2)",
    "risk_index": "double",
    "place": "int",
    "market_share": "double",
}


def build_business_reports(
    layers: Layers, date_key: int, accounts: RiskAccounts = BY_DESCRIPTION_TEXT
) -> dict[str, DataFrame]:
    """Save the risk view and return it with the five largest banks at a date and system health."""
    star = Star.in_warehouse(layers.curated)
    resolved_accounts = resolve_account_keys(star, accounts)
    return {
        "risk_view": layers.reports.save(
            model.RISK_VIEW, compute_risk_by_franchise(star, resolved_accounts)
        ),
        "top_banks": get_largest_banks(star, date_key, resolved_accounts),
        "health": compute_system_health(star.fact, resolved_accounts),
    }


def get_largest_banks(
    star: Star, date_key: int, accounts: RiskAccounts, top_n: int = 5
) -> DataFrame:
    """Return the top banks by portfolio at a date, with their risk measures and market share.

    Ties are broken by name. The market total includes portfolios whose bank is unknown.
    """
    bank_rows = filter_by_values(
        star.fact, id_fecha=date_key, id_tipo_entidad=model.BANK
    )
    market_total = bank_rows.agg(accounts.total_of(accounts.portfolio)).scalar()
    measures = compute_risk_measures(bank_rows, model.FACT_FILING_KEY, accounts)
    with_names = measures.join(star.table(model.DIM_INSTITUTION), "id_nombre_identidad")
    top_banks = top_rows(
        with_names.select("id_fecha", "nombre_entidad", *MEASURES), "portfolio", top_n
    )
    return top_banks.withColumn(
        "market_share", safe_divide(col("portfolio"), market_total)
    )


def rank_published_institutions(
    layers: Layers,
    predicate: Column,
    within: Sequence[str] = (),
    accounts: RiskAccounts = BY_DESCRIPTION_TEXT,
) -> DataFrame:
    """Rank institutions per ``within`` group over rows matching ``predicate``, and add names."""
    star = Star.in_warehouse(layers.curated)
    ranking = rank_selection(
        star.fact, predicate, within, resolve_account_keys(star, accounts)
    )
    return star.label(ranking, model.DIM_INSTITUTION)


def combine_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the reports with a ``report_name`` label, filling missing columns with null."""

    def align_schema(df: DataFrame) -> DataFrame:
        return conform_to_schema(
            df.select(*OVERVIEW_COLUMNS.keys() & df.columns), OVERVIEW_COLUMNS
        )

    return union_with_source_label(
        {name: align_schema(df) for name, df in reports.items()}, "report_name"
    )
