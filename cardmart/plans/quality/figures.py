"""Data quality checks on the values and filings in a fact table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    inline,
    lead,
    lit,
    nullif,
    size,
    struct,
    transform,
    when,
)

from cardmart import model
from cardmart.functions.dates import is_date_key, month_from_serial, month_serial
from cardmart.functions.numbers import (
    doubled_median,
    is_whole_float32,
    total,
    sum_or_zero,
)
from cardmart.operators.selection import filter_not_null

SERIES_KEY = ("id_nombre_identidad", "cod_uca", "id_descripcion")

# Above this magnitude, float32 values are at least 128 apart, so few integers match one by chance.
LARGE_VALUE_THRESHOLD = 2**30

MIN_SERIES_DATES = 8
OUTLIER_DEVIATIONS = 10


def reconcile_holder_totals(fact: DataFrame) -> DataFrame:
    """Count each institution's rows by whether individual and corporate values sum to the total."""
    individual = col("persona_natural")
    corporate = col("persona_juridica")
    abs_diff, status = col("gap"), col("verdict")
    classified = fact.withColumn(
        "gap", F.abs(col("valor") - individual - corporate)
    ).withColumn(
        "verdict",
        when(abs_diff.isNull(), "incomplete")
        .when(abs_diff == 0, "balanced")
        .when((individual == 0) & (corporate == 0), "not_split")
        .otherwise("mismatched"),
    )
    statuses = ("incomplete", "balanced", "not_split", "mismatched")
    return classified.groupBy("id_nombre_identidad").agg(
        *(count_if(status == name).alias(name) for name in statuses),
        sum_or_zero(abs_diff, status == "mismatched").alias("total_gap"),
    )


def detect_float_rounding(fact: DataFrame) -> DataFrame:
    """Flag each date key and institution type where most large totals are exact float32 values."""
    return (
        fact.filter(F.abs("valor") > LARGE_VALUE_THRESHOLD)
        .groupBy("id_fecha", "id_tipo_entidad")
        .agg(
            count("*").alias("large_rows"),
            count_if(is_whole_float32(col("valor"))).alias("float_exact_rows"),
        )
        .withColumn("suspect", col("float_exact_rows") * 2 > col("large_rows"))
    )


def find_missing_months(fact: DataFrame) -> DataFrame:
    """Return each range of missing months between an institution's consecutive filings."""
    date_key = col("id_fecha")
    filings = (
        filter_not_null(fact, *model.FACT_FILING_KEY)
        .select(*model.FACT_FILING_KEY)
        .distinct()
    )
    institution_window = Window.partitionBy("id_nombre_identidad").orderBy(date_key)
    month = col("month")
    next_month = col("next_month")
    return (
        filings.filter(is_date_key(date_key))
        .withColumn("month", month_serial(date_key))
        .withColumn("next_month", lead(month).over(institution_window))
        .filter(next_month - month > 1)
        .select(
            "id_nombre_identidad",
            month_from_serial(month + 1).alias("first_missing"),
            month_from_serial(next_month - 1).alias("last_missing"),
            (next_month - month - 1).alias("months_missing"),
        )
    )


def find_series_outliers(
    fact: DataFrame,
    deviations: int = OUTLIER_DEVIATIONS,
    min_dates: int = MIN_SERIES_DATES,
) -> DataFrame:
    """Return amounts more than ``deviations`` median absolute deviations from their series median.

    Rows are summed per date before ``collect_list``, so array size is bounded by the number of
    dates. Medians are scaled by two to keep the comparison exact.
    """

    def compute_doubled_deviation(amount: Column) -> Column:
        return F.abs(amount + amount - col("median_x2"))

    series = (
        filter_not_null(fact, *SERIES_KEY, "id_fecha", "valor")
        .groupBy(*SERIES_KEY, "id_fecha")
        .agg(total("valor").alias("amount"))
        .groupBy(*SERIES_KEY)
        .agg(collect_list(struct("id_fecha", "amount")).alias("points"))
        .filter(size("points") >= min_dates)
        .withColumn("median_x2", doubled_median(col("points.amount")))
        .withColumn(
            "distances_x2", transform("points.amount", compute_doubled_deviation)
        )
        .withColumn("mad_x4", doubled_median(col("distances_x2")))
    )
    threshold = nullif("mad_x4", lit(0)) * deviations
    outliers = F.filter(
        "points",
        lambda point: compute_doubled_deviation(point["amount"]) * 2 > threshold,
    )
    return series.select(
        *SERIES_KEY,
        inline(outliers),
        (col("median_x2").cast("double") / 2).alias("series_median"),
        (col("mad_x4").cast("double") / 4).alias("series_mad"),
    )
