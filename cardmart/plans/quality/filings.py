"""Filing-level checks: reconciliation against the star schema and delivery timeliness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, date_diff, zeroifnull

from cardmart import model
from cardmart.functions.dates import utc_date
from cardmart.functions.numbers import total
from cardmart.operators.compare import diff_by_key
from cardmart.operators.selection import filter_not_null


def find_unreconciled_filings(rebuilt: DataFrame, published: DataFrame) -> DataFrame:
    """Return filings whose row count or total differs between two fact tables with shared keys.

    Comparing per filing catches a missing filing that a duplicate would offset in a grand total.
    """

    def compute_filing_totals(fact: DataFrame) -> DataFrame:
        by_filing = fact.groupBy(*model.FACT_FILING_KEY)
        return by_filing.agg(count("*").alias("rows"), total("valor").alias("total"))

    diff = diff_by_key(
        compute_filing_totals(published),
        compute_filing_totals(rebuilt),
        model.FACT_FILING_KEY,
    )
    return diff.filter(col("change_kind") != "unchanged").select(
        *model.FACT_FILING_KEY,
        zeroifnull("new.rows").alias("rebuilt_rows"),
        zeroifnull("old.rows").alias("published_rows"),
        col("new.total").alias("rebuilt_total"),
        col("old.total").alias("published_total"),
    )


def summarize_filing_timeliness(
    feed: DataFrame, due_days: int = model.DUE_DAYS
) -> DataFrame:
    """Summarize late filings, restatements and first-delivery delays per institution name."""
    delay_days = date_diff(utc_date(F.min("sent_at")), "fechacorte")
    filings = (
        filter_not_null(feed, *model.RAW_FILING_KEY)
        .groupBy(*model.RAW_FILING_KEY)
        .agg(
            delay_days.alias("delay"),
            (F.min("delivery_id") < F.max("delivery_id")).alias("restated"),
        )
    )
    return filings.groupBy("nombreentidad").agg(
        count("*").alias("filings"),
        count_if(col("delay") > due_days).alias("late_filings"),
        count_if("restated").alias("restated_filings"),
        avg("delay").alias("mean_delay_days"),
        F.max("delay").alias("longest_delay_days"),
    )
