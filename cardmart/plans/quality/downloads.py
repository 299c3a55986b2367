"""Profile raw downloads, find duplicates and repair dates before modelling."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    dayofmonth,
    isnull,
    last_day,
    struct,
    when,
)

from cardmart import model
from cardmart.functions.dates import month_end_before_misreading
from cardmart.functions.numbers import total
from cardmart.operators.constraints import fill_missing_counts
from cardmart.operators.joins import lookup_join
from cardmart.operators.selection import union_with_source_label

RAW_GRAIN = (*model.RAW_FILING_KEY, "cod_uca", "descripcion")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count and mode in a single scan."""
    string_df = df.select(*(col(name).cast("string") for name in df.columns))
    value_groups = string_df.unpivot([], df.columns, "column_name", "value").groupBy(
        "column_name", "value"
    )
    is_null, count = isnull("value"), col("count")
    most_frequent = F.min(
        when(~is_null, struct((-count).alias("negated_count"), "value"))
    )
    profile = (
        value_groups.count()
        .groupBy("column_name")
        .agg(
            F.sum(when(is_null, count)).alias("null_rows"),
            F.count("value").alias("distinct_values"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["negated_count"]).alias("top_rows"),
        )
    )
    return fill_missing_counts(
        profile, ["column_name"], [(name,) for name in df.columns]
    )


def find_duplicate_grain_keys(raw: DataFrame) -> DataFrame:
    """Return grain keys with multiple rows, with totals including and excluding exact duplicates."""
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count("*").alias("copies"))
    key_stats = distinct_rows.groupBy(*RAW_GRAIN).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        total(col("total_tarjetas") * col("copies")).alias("total"),
        total("total_tarjetas").alias("total_once"),
    )
    return key_stats.filter(col("row_count") > 1)


def profile_days_of_month(downloads: Mapping[str, DataFrame]) -> DataFrame:
    """Count distinct cut-off dates, month-end dates and rows per download and day of month."""
    cutoff = col("fechacorte")
    date_groups = (
        union_with_source_label(downloads, "download")
        .filter(cutoff.isNotNull())
        .groupBy("download", cutoff)
    )
    return (
        date_groups.count()
        .groupBy("download", dayofmonth(cutoff).alias("dia_num"))
        .agg(
            F.count("*").alias("date_count"),
            count_if(cutoff == last_day(cutoff)).alias("month_ends"),
            F.sum("count").alias("row_count"),
        )
    )


def repair_dates(raw: DataFrame) -> DataFrame:
    """Correct misparsed month-end dates in ``fechacorte``. The repair is idempotent."""
    repaired_date = coalesce(month_end_before_misreading("fechacorte"), "fechacorte")
    return raw.withColumn("fechacorte", repaired_date)


def build_date_repair_report(raw: DataFrame, repaired: DataFrame) -> DataFrame:
    """Map each original date to its repaired date, with row counts before and after the repair."""
    month_end = month_end_before_misreading("fechacorte")
    counts_before = raw.groupBy("fechacorte").agg(
        coalesce(month_end, "fechacorte").alias("repaired_date"),
        month_end.isNotNull().alias("misread"),
        F.count("*").alias("row_count"),
    )
    counts_after = repaired.groupBy(col("fechacorte").alias("repaired_date")).agg(
        F.count("*").alias("rows_after")
    )
    return lookup_join(counts_before, counts_after, "repaired_date", nulls_match=True)
