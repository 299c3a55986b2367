"""Risk time series per institution.

The fact table is first aggregated to one row per institution and date. Per-institution windows
and arrays are therefore bounded by the number of dates, regardless of the input row count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    try_element_at,
)

from cardmart import model
from cardmart.functions.dates import is_date_key, month_from_key, month_serial
from cardmart.functions.numbers import safe_divide
from cardmart.functions.risk import BY_DESCRIPTION_KEY, RiskAccounts
from cardmart.operators.selection import filter_not_null
from cardmart.plans.risk.measures import MEASURES, compute_risk_measures, rank_by_risk

SMOOTHING_WEIGHT = 0.3


def compute_filing_risk(
    fact: DataFrame, accounts: RiskAccounts = BY_DESCRIPTION_KEY
) -> DataFrame:
    """Compute risk measures for each filing with a non-null institution and a valid date key."""
    measures = compute_risk_measures(
        filter_not_null(fact, *model.FACT_FILING_KEY), model.FACT_FILING_KEY, accounts
    )
    return measures.filter(is_date_key(col("id_fecha")))


def get_latest_filing_per_month(filings: DataFrame) -> DataFrame:
    """Return each institution's latest filing per month, with ``month_key`` and ``month_serial``."""
    date_key = col("id_fecha")
    next_filing_month = lead("month_key").over(
        Window.partitionBy("id_nombre_identidad").orderBy(date_key)
    )
    return (
        filings.withColumns(
            {
                "month_key": month_from_key(date_key),
                "month_serial": month_serial(date_key),
            }
        )
        .withColumn("is_latest", ~next_filing_month.eqNullSafe(col("month_key")))
        .filter("is_latest")
        .drop("is_latest")
    )


def compute_monthly_trend(
    fact: DataFrame, accounts: RiskAccounts = BY_DESCRIPTION_KEY
) -> DataFrame:
    """Compute monthly risk measures with prior-month, prior-year and trailing 12-month indexes."""
    institution_window = Window.partitionBy("id_nombre_identidad").orderBy(
        "month_serial"
    )
    trailing_window = institution_window.rangeBetween(-11, 0)
    trailing_index = safe_divide(
        F.sum("impairment").over(trailing_window),
        F.sum("portfolio").over(trailing_window),
    )
    return get_latest_filing_per_month(compute_filing_risk(fact, accounts)).select(
        "id_nombre_identidad",
        "month_key",
        *MEASURES,
        F.max("risk_index")
        .over(institution_window.rangeBetween(-1, -1))
        .alias("index_month_ago"),
        F.max("risk_index")
        .over(institution_window.rangeBetween(-12, -12))
        .alias("index_year_ago"),
        trailing_index.alias("index_trailing"),
    )


def compute_rank_changes(
    fact: DataFrame, accounts: RiskAccounts = BY_DESCRIPTION_KEY
) -> DataFrame:
    """Rank institutions per date key and compute rank changes, where positive means riskier."""
    measures = compute_risk_measures(
        filter_not_null(fact, *model.FACT_FILING_KEY), model.FACT_FILING_KEY, accounts
    )
    risk_indexes = filter_not_null(measures, "risk_index").select(
        *model.FACT_FILING_KEY, "risk_index"
    )
    institution_window = Window.partitionBy("id_nombre_identidad").orderBy("id_fecha")
    return (
        rank_by_risk(risk_indexes, within=["id_fecha"], unbacked_first=False)
        .select(
            "id_fecha",
            "id_nombre_identidad",
            "risk_index",
            "risk_rank",
            lag("id_fecha").over(institution_window).alias("previous_fecha"),
            lag("risk_rank").over(institution_window).alias("previous_rank"),
        )
        .withColumn("places_up", col("previous_rank") - col("risk_rank"))
    )


def smooth_index(
    fact: DataFrame,
    weight: float = SMOOTHING_WEIGHT,
    accounts: RiskAccounts = BY_DESCRIPTION_KEY,
) -> DataFrame:
    """Exponentially smooth each institution's index, applying ``weight`` to the latest filing."""

    def append_smoothed(acc: Column, index: Column) -> Column:
        weighted_average = weight * index + (1 - weight) * try_element_at(acc, lit(-1))
        return array_append(acc, coalesce(weighted_average, index))

    series = (
        filter_not_null(compute_filing_risk(fact, accounts), "risk_index")
        .groupBy("id_nombre_identidad")
        .agg(sort_array(collect_list(struct("id_fecha", "risk_index"))).alias("filing"))
    )
    smoothed = aggregate(
        "filing.risk_index", array().cast("array<double>"), append_smoothed
    )
    return series.select(
        "id_nombre_identidad",
        inline(arrays_zip("filing", smoothed.alias("smoothed_index"))),
    ).select("id_nombre_identidad", "filing.*", "smoothed_index")
