"""Attribution of system-wide risk changes, and institution transitions between risk bands."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when, zeroifnull

from cardmart import model
from cardmart.functions.dates import month_from_serial, month_serial
from cardmart.functions.numbers import safe_divide
from cardmart.functions.risk import (
    BY_DESCRIPTION_KEY,
    HIGH_RISK_INDEX,
    RiskAccounts,
    round_risk_index,
)
from cardmart.operators.compare import diff_by_key
from cardmart.operators.joins import lookup_join
from cardmart.operators.selection import filter_not_null
from cardmart.plans.modelling.star import Star
from cardmart.plans.risk.history import compute_filing_risk, get_latest_filing_per_month
from cardmart.plans.risk.measures import compute_risk_measures
from cardmart.sources.scratch import materialize

# Inclusive upper bound of each risk band. Anything above the last bound is critical.
RISK_BANDS = {
    "low": HIGH_RISK_INDEX / 2,
    "watch": HIGH_RISK_INDEX,
    "high": HIGH_RISK_INDEX * 2,
}


def attribute_risk_change(
    star: Star, accounts: RiskAccounts = BY_DESCRIPTION_KEY
) -> DataFrame:
    """Attribute monthly changes in the system-wide index to institutions, including the null key.

    A month's ``contribution`` values sum to the change since the previous month's closing cut-off.
    ``rate_effect`` is the change in the institution's own index, weighted by its mean market
    share. ``mix_effect`` is the residual: market share changes, entries and exits.
    """
    month_end_rows = star.fact.join(
        star.calendar().filter("final_mes"), "id_fecha", "left_semi"
    )
    measures = compute_risk_measures(month_end_rows, model.FACT_FILING_KEY, accounts)
    filings = materialize(measures.withColumn("month", month_serial(col("id_fecha"))))
    market_totals = (
        filings.groupBy("month")
        .agg(F.sum("portfolio").alias("market"))
        .filter("market != 0")
    )
    shares = lookup_join(filings, market_totals, "month", "inner").select(
        "month",
        "id_nombre_identidad",
        "risk_index",
        safe_divide(col("portfolio"), col("market")).alias("weight"),
        safe_divide(col("impairment"), col("market")).alias("part"),
    )

    def shift_to_next_month(df: DataFrame) -> DataFrame:
        return df.withColumn("month", col("month") + 1)

    comparable_months = market_totals.join(
        shift_to_next_month(market_totals), "month", "left_semi"
    )
    monthly_diff = diff_by_key(
        shift_to_next_month(shares), shares, ["month", "id_nombre_identidad"]
    )
    contribution = zeroifnull("new.part") - zeroifnull("old.part")
    mean_weight = (col("old.weight") + col("new.weight")) / 2
    rate_effect = zeroifnull(
        mean_weight * (col("new.risk_index") - col("old.risk_index"))
    )
    return lookup_join(monthly_diff, comparable_months, "month", "left_semi").select(
        month_from_serial(col("month")).alias("month_key"),
        "id_nombre_identidad",
        contribution.alias("contribution"),
        rate_effect.alias("rate_effect"),
        (contribution - rate_effect).alias("mix_effect"),
    )


def risk_band(index: Column | str) -> Column:
    """Map a risk index to the name of its risk band."""
    rounded = round_risk_index(index)
    band_cases = (
        when(rounded <= upper_bound, name) for name, upper_bound in RISK_BANDS.items()
    )
    return coalesce(*band_cases, when(rounded.isNotNull(), "critical"))


def compute_band_transitions(
    fact: DataFrame, months: int, accounts: RiskAccounts = BY_DESCRIPTION_KEY
) -> DataFrame:
    """Count risk band transitions over ``months`` months, with their share of the starting band."""
    institution_window = Window.partitionBy("id_nombre_identidad").orderBy(
        "month_serial"
    )
    with_bands = (
        get_latest_filing_per_month(
            filter_not_null(compute_filing_risk(fact, accounts), "risk_index")
        )
        .withColumn("from_band", risk_band("risk_index"))
        .withColumn(
            "to_band",
            F.max("from_band").over(institution_window.rangeBetween(months, months)),
        )
    )
    by_transition = filter_not_null(with_bands, "to_band").groupBy(
        "from_band", "to_band"
    )
    from_band_total = F.sum("transitions").over(Window.partitionBy("from_band"))
    return by_transition.agg(count("*").alias("transitions")).withColumn(
        "share", safe_divide(col("transitions"), from_band_total)
    )
