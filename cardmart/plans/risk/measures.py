"""Risk measures and rankings at any grain."""

import logging
import math
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc_nulls_last, lit, nanvl, when

from cardmart import model
from cardmart.functions.numbers import safe_divide, total
from cardmart.functions.risk import (
    BY_DESCRIPTION_KEY,
    BY_DESCRIPTION_TEXT,
    ZeroDivisionMode,
    RiskAccounts,
    round_risk_index,
    risk_index,
)
from cardmart.operators.joins import lookup_join
from cardmart.operators.ranking import add_rank_columns
from cardmart.operators.selection import filter_not_null, filter_isin
from cardmart.plans.modelling.star import Star

logger = logging.getLogger(__name__)

MEASURES = ("portfolio", "impairment", "risk_index")


def resolve_account_keys(
    star: Star, accounts: RiskAccounts = BY_DESCRIPTION_TEXT
) -> RiskAccounts:
    """Resolve accounts specified by description text to this star schema's description keys.

    Keys vary between marts, but only a key filter can be pushed down to the fact table scan.
    """
    descriptions = star.table(model.DIM_DESCRIPTION).filter(accounts.is_relevant())
    matches = descriptions.select(accounts.selector, "id_descripcion").collect()
    missing = {*accounts.portfolio, *accounts.impairment} - {
        value for value, _ in matches
    }
    if missing:
        logger.warning("the star has no descriptions %s", sorted(missing))

    def lookup_keys(selector_values: tuple) -> tuple:
        return tuple(sorted(key for value, key in matches if value in selector_values))

    account_groups = (accounts.portfolio, accounts.arrears, accounts.write_offs)
    return RiskAccounts(
        "id_descripcion", *map(lookup_keys, account_groups), figure=accounts.figure
    )


def compute_risk_measures(
    df: DataFrame,
    by: Sequence[str | Column],
    accounts: RiskAccounts = BY_DESCRIPTION_KEY,
    *,
    also: Sequence[Column] = (),
    on_zero: ZeroDivisionMode = "null",
) -> DataFrame:
    """Compute portfolio, impairment and risk index per ``by`` group, or overall if ``by`` is empty.

    Balances are summed across all input dates, so filter or group by date for a snapshot.
    ``also`` adds extra aggregates over the risk account rows. Grouping by description raises
    ``ValueError``; see :func:`compute_description_totals_with_risk`.
    """
    _reject_account_selector(df, by, accounts)
    totals = (
        df.filter(accounts.is_relevant()).groupBy(*by).agg(*accounts.totals(), *also)
    )
    return totals.withColumn("risk_index", risk_index(on_zero))


def compute_description_totals_with_risk(
    fact: DataFrame,
    description_keys: Sequence[int] | None = None,
    accounts: RiskAccounts = BY_DESCRIPTION_KEY,
) -> DataFrame:
    """Compute totals per filing and description, joined to the filing-level risk measures.

    The measures use their own account filter, so neither the grouping nor ``description_keys``
    affects them. ``portfolio_ratio`` is the row's monetary total divided by the portfolio.
    """
    grain = [*model.FACT_FILING_KEY, "id_descripcion"]
    valid_rows = filter_not_null(fact, *grain)
    filtered = (
        valid_rows
        if description_keys is None
        else filter_isin(valid_rows, "id_descripcion", description_keys)
    )
    totals = filtered.groupBy(*grain).agg(
        total("valor").alias("total_valor"),
        total("valor", col("id_tipo_metrica") == model.MONEY).alias("money"),
    )
    with_measures = lookup_join(
        totals,
        compute_risk_measures(valid_rows, model.FACT_FILING_KEY, accounts),
        model.FACT_FILING_KEY,
    )
    portfolio_ratio = safe_divide(col("money"), col("portfolio")).alias(
        "portfolio_ratio"
    )
    return with_measures.select(*grain, "total_valor", *MEASURES, portfolio_ratio)


def rank_by_risk(
    measures: DataFrame, within: Sequence[str] = (), unbacked_first: bool = True
) -> DataFrame:
    """Add ``risk_rank``, the dense rank of ``risk_index`` in descending order.

    Rows without an index get a null rank. If ``unbacked_first`` is set, those with positive
    impairment but no portfolio are instead treated as infinitely risky and ranked first.
    """
    score = nanvl(round_risk_index("risk_index"), lit(None))
    if unbacked_first:
        score = coalesce(score, when(col("impairment") > 0, math.inf))
    ranked = add_rank_columns(measures, score, within=within, direction=desc_nulls_last)
    risk_rank = when(score.isNotNull(), col("dense_rank").cast("int"))
    return ranked.select(*measures.columns, risk_rank.alias("risk_rank"))


def rank_institutions(
    star: Star, accounts: RiskAccounts = BY_DESCRIPTION_KEY
) -> DataFrame:
    """Rank institutions that exist in the dimension and have portfolio or impairment rows."""
    measures = compute_risk_measures(star.fact, ["id_nombre_identidad"], accounts)
    with_names = measures.join(star.table(model.DIM_INSTITUTION), "id_nombre_identidad")
    return rank_by_risk(
        with_names.select("id_nombre_identidad", "nombre_entidad", *MEASURES)
    )


def rank_selection(
    fact: DataFrame,
    predicate: Column,
    within: Sequence[str],
    accounts: RiskAccounts = BY_DESCRIPTION_KEY,
) -> DataFrame:
    """Rank institutions per ``within`` group, using only the rows matching ``predicate``."""
    _reject_account_selector(fact, [predicate], accounts)
    grain = [*within, "id_nombre_identidad"]
    filtered = filter_not_null(fact.filter(predicate), *grain)
    return rank_by_risk(compute_risk_measures(filtered, grain, accounts), within)


def _reject_account_selector(
    df: DataFrame, expressions: Sequence[str | Column], accounts: RiskAccounts
) -> None:
    """Raise if a grouping or filter would separate portfolio rows from impairment rows."""
    if _can_resolve(df, expressions) and not _can_resolve(
        df.drop(accounts.selector), expressions
    ):
        raise ValueError(f"risk cannot be grouped or selected by {accounts.selector}")


def _can_resolve(df: DataFrame, expressions: Sequence[str | Column]) -> bool:
    try:
        df.select(*expressions)
    except AnalysisException:
        return False
    return True
