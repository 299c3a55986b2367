"""Balances and flows over time.

Balances are semi-additive snapshots: they are forward-filled or averaged, never summed across
dates. Flows are additive. Window functions run over each institution's dates after aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_diff,
    explode,
    last,
    lead,
    least,
    max_by,
    month,
    quarter,
    sequence,
    when,
    year,
)

from cardmart import model
from cardmart.functions.dates import (
    date_from_key,
    month_from_key,
    month_serial,
    year_from_key,
)
from cardmart.functions.numbers import safe_divide, total
from cardmart.operators.selection import filter_not_null, filter_isin
from cardmart.plans.market.shares import portfolio_rows
from cardmart.plans.modelling.star import Star

MAX_BALANCE_AGE_DAYS = 92

FLOWS = (model.PURCHASE_AMOUNT, model.PRINCIPAL_WRITE_OFFS, model.OTHER_WRITE_OFFS)

_USAGE_MEASURES = {
    "portfolio": model.PORTFOLIO,
    "unused_credit": model.UNUSED_CREDIT,
    "purchase_amount": model.PURCHASE_AMOUNT,
    "purchases": model.PURCHASE_COUNT,
    "active_cards": model.ACTIVE_CARDS,
    "cancelled_cards": model.CANCELLED_CARDS,
}


def get_portfolio_balances(
    fact: DataFrame, portfolio_key: int = model.PORTFOLIO
) -> DataFrame:
    """Return the reported portfolio ``balance`` per institution and valid calendar ``day``."""
    balances = (
        filter_not_null(portfolio_rows(fact, portfolio_key), *model.FACT_FILING_KEY)
        .groupBy(*model.FACT_FILING_KEY)
        .agg(total("valor").alias("balance"))
    )
    return filter_not_null(
        balances.withColumn("day", date_from_key(col("id_fecha"))), "day"
    )


def compute_quarterly_balances(
    fact: DataFrame, portfolio_key: int = model.PORTFOLIO
) -> DataFrame:
    """Compute the opening, closing and average portfolio per institution and calendar quarter."""
    quarterly_balances = (
        get_portfolio_balances(fact, portfolio_key)
        # Repartition by institution so the aggregation and the window share one shuffle.
        .repartition("id_nombre_identidad")
        .groupBy(
            "id_nombre_identidad",
            year("day").alias("cutoff_year"),
            quarter("day").alias("quarter_no"),
        )
        .agg(
            F.max("id_fecha").alias("closing_fecha"),
            max_by("balance", "id_fecha").alias("closing_balance"),
            safe_divide(F.sum("balance"), count("*")).alias("average_balance"),
        )
    )
    quarter_index = col("cutoff_year") * 4 + col("quarter_no")
    prior_quarter_window = (
        Window.partitionBy("id_nombre_identidad")
        .orderBy(quarter_index)
        .rangeBetween(-1, -1)
    )
    return quarterly_balances.select(
        "id_nombre_identidad",
        "cutoff_year",
        "quarter_no",
        "closing_fecha",
        F.max("closing_balance").over(prior_quarter_window).alias("opening_balance"),
        "closing_balance",
        "average_balance",
    )


def get_balances_as_of(
    star: Star,
    max_age_days: int = MAX_BALANCE_AGE_DAYS,
    portfolio_key: int = model.PORTFOLIO,
) -> DataFrame:
    """Return each institution's latest portfolio as of each cut-off, up to ``max_age_days`` old.

    A balance is valid until it is superseded or expires. Exploding that interval into one row per
    month turns the as-of join into an equi-join on the month.
    """
    institution_window = Window.partitionBy("id_nombre_identidad").orderBy("day")
    valid_until = least(
        date_add("day", max_age_days), lead("day").over(institution_window) - 1
    )
    valid_months = sequence(_month_index("day"), _month_index("valid_until"))
    balances = (
        get_portfolio_balances(star.fact, portfolio_key)
        .withColumnRenamed("id_fecha", "source_fecha")
        .withColumn("valid_until", valid_until)
        .withColumn("month", explode(valid_months))
    )
    cutoffs = star.calendar().withColumn("month", _month_index("fecha_corte"))
    return (
        balances.join(cutoffs, "month")
        .filter(col("fecha_corte").between(col("day"), col("valid_until")))
        .select(
            "id_fecha",
            "id_nombre_identidad",
            "source_fecha",
            date_diff("fecha_corte", "day").alias("age_days"),
            col("balance").alias("portfolio"),
        )
    )


def _month_index(date_column: str) -> Column:
    return year(date_column) * 12 + month(date_column)


def compute_ytd_flows(star: Star, description_keys: Sequence[int] = FLOWS) -> DataFrame:
    """Compute monthly flows with year-to-date totals for the current and prior year.

    Only each month's last cut-off is used, since its values include those of mid-month cut-offs.
    """
    group_columns = ["id_nombre_identidad", "id_descripcion"]
    date_key = col("id_fecha")
    monthly_flows = (
        filter_not_null(
            filter_isin(star.fact, "id_descripcion", description_keys),
            *group_columns,
            "valor",
        )
        .join(star.calendar().filter("final_mes"), "id_fecha", "left_semi")
        .groupBy(*group_columns, "id_fecha")
        .agg(total("valor").alias("month_amount"))
        .repartition(*group_columns)
        .withColumn("year", year_from_key(date_key))
    )
    ytd_window = Window.partitionBy(*group_columns, "year").orderBy(date_key)
    prior_year_window = (
        Window.partitionBy(*group_columns)
        .orderBy(month_serial(date_key))
        .rangeBetween(Window.unboundedPreceding, -12)
    )
    is_prior_year = last("year").over(prior_year_window) == col("year") - 1
    prior_ytd = when(is_prior_year, last("year_to_date").over(prior_year_window))
    return monthly_flows.withColumn(
        "year_to_date", F.sum("month_amount").over(ytd_window)
    ).select(
        *group_columns,
        month_from_key(date_key).alias("month_key"),
        "month_amount",
        "year_to_date",
        prior_ytd.alias("prior_year_to_date"),
    )


def compute_usage_ratios(fact: DataFrame) -> DataFrame:
    """Compute utilization, average purchase, balance per card and cancellation rate per filing."""
    usage_rows = filter_isin(fact, "id_descripcion", _USAGE_MEASURES.values())
    aggregations = [
        total("valor", col("id_descripcion") == key).alias(name)
        for name, key in _USAGE_MEASURES.items()
    ]
    totals = (
        filter_not_null(usage_rows, *model.FACT_FILING_KEY)
        .groupBy(*model.FACT_FILING_KEY)
        .agg(*aggregations)
    )
    return totals.select(
        *model.FACT_FILING_KEY,
        safe_divide(totals.portfolio, totals.portfolio + totals.unused_credit).alias(
            "credit_use"
        ),
        safe_divide(totals.purchase_amount, totals.purchases).alias("average_purchase"),
        safe_divide(totals.portfolio, totals.active_cards).alias("balance_per_card"),
        safe_divide(totals.cancelled_cards, totals.active_cards).alias(
            "cancellation_rate"
        ),
    )
