"""Streaming monitors that incrementally maintain reports on the delivery feed.

Each monitor keeps additive totals per delivery, so late-arriving lines simply add to them. A
micro-batch updates the totals for the affected dates and recomputes the report for those dates, so
a late line can retract an alert as well as raise one.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    lit,
    struct,
    trunc,
)

from cardmart import model
from cardmart.functions.dates import utc_date
from cardmart.functions.numbers import total
from cardmart.functions.risk import (
    BY_ACCOUNT_CODE,
    RiskAccounts,
    is_high_risk,
    risk_index,
)
from cardmart.operators.ranking import add_rank_columns
from cardmart.operators.selection import filter_not_null, filter_isin
from cardmart.operators.upsert import upsert_totals, in_partitions
from cardmart.session import run_concurrently
from cardmart.sources.warehouse import Version, Warehouse
from cardmart.streaming.feed import deduplicate_batch
from cardmart.streaming.runner import process_available_batches

CURRENT_RISK = "current_filing_risk"
DAILY_DELIVERIES = "daily_deliveries"
RESTATEMENT_ALERTS = "restatement_alerts"

ALERT_PERCENT = 1

_FILING_VERSION_KEYS = (*model.RAW_FILING_KEY, "delivery_id")


@dataclass(frozen=True)
class Monitor:
    """A report derived from additive aggregates of the feed's lines.

    ``summarize`` aggregates a deduplicated batch by ``keys``. ``derive`` takes all totals for a
    set of partitions and computes the report rows for those partitions.
    """

    name: str
    keys: Sequence[str]
    partition_by: str
    summarize: Callable[[DataFrame], DataFrame]
    derive: Callable[[DataFrame], DataFrame]

    def follow(self, reports: Warehouse, feed: DataFrame) -> DataFrame:
        """Process all available data in the feed stream and return the stored report."""
        process_available_batches(feed, reports, self.name, self._apply)
        with reports.change() as version:
            if self.name not in version.tables:
                empty_batch = reports.spark.read.schema(feed.schema).parquet()
                self._apply(version, empty_batch)
        return version.read(self.name)

    def _apply(self, version: Version, batch: DataFrame) -> None:
        seen_table = f"{self.name}_line_ids"
        totals_table = f"{self.name}_totals"
        version.declare(
            seen_table, {"line_id": "bigint"}, sort_by="line_id", if_absent=True
        )
        # Cache instead of writing to storage, so a long backlog leaves no temporary tables behind.
        lines = deduplicate_batch(batch, version, seen_table).persist()
        increments = self.summarize(lines)
        version.declare(
            totals_table, dict(increments.dtypes), self.partition_by, if_absent=True
        )
        try:
            affected_partitions, _ = run_concurrently(
                version.spark,
                [
                    lambda: upsert_totals(version, totals_table, increments, self.keys),
                    lambda: version.insert(
                        seen_table, lines.filter("is_new").select("line_id")
                    ),
                ],
            )
        finally:
            lines.unpersist()
        report = self.derive(
            version.read(totals_table).filter(
                in_partitions(self.partition_by, affected_partitions)
            )
        )
        version.declare(
            self.name, dict(report.dtypes), self.partition_by, if_absent=True
        )
        version.insert(self.name, report, replacing=affected_partitions)


def track_filing_risk(
    reports: Warehouse, feed: DataFrame, accounts: RiskAccounts = BY_ACCOUNT_CODE
) -> DataFrame:
    """Update and return the risk metrics for the latest version of each filing."""

    def aggregate_by_version(lines: DataFrame) -> DataFrame:
        versions = lines.filter("is_new").groupBy(*_FILING_VERSION_KEYS)
        return versions.agg(count("*").alias("line_count"), *accounts.totals())

    def compute_latest_risk(versions: DataFrame) -> DataFrame:
        version_struct = struct("delivery_id", "line_count", "portfolio", "impairment")
        return (
            versions.groupBy(*model.RAW_FILING_KEY)
            .agg(F.max(version_struct).alias("newest"))
            .select(*model.RAW_FILING_KEY, "newest.*")
            .withColumn("risk_index", risk_index())
            .withColumn("high_risk", coalesce(is_high_risk("risk_index"), lit(False)))
        )

    lines = feed.select(
        "line_id", *_FILING_VERSION_KEYS, accounts.selector, accounts.figure
    )
    monitor = Monitor(
        CURRENT_RISK,
        _FILING_VERSION_KEYS,
        "fechacorte",
        aggregate_by_version,
        compute_latest_risk,
    )
    return monitor.follow(reports, filter_not_null(lines, *model.RAW_FILING_KEY))


def track_restatements(
    reports: Warehouse,
    feed: DataFrame,
    threshold_percent: int = ALERT_PERCENT,
    accounts: RiskAccounts = BY_ACCOUNT_CODE,
) -> DataFrame:
    """Maintain an alert for each version whose portfolio changes by over ``threshold_percent``."""

    def aggregate_by_version(lines: DataFrame) -> DataFrame:
        versions = lines.filter("is_new").groupBy(*_FILING_VERSION_KEYS)
        return versions.agg(total(accounts.figure).alias("portfolio"))

    def compute_alerts(versions: DataFrame) -> DataFrame:
        # A filing can be restated any number of times, so avoid a window partitioned by filing.
        ranked = add_rank_columns(
            versions, col("delivery_id"), within=model.RAW_FILING_KEY
        )
        previous_versions = ranked.select(
            *model.RAW_FILING_KEY,
            (col("row_number") + 1).alias("row_number"),
            col("delivery_id").alias("previous_delivery_id"),
            col("portfolio").alias("previous_portfolio"),
        )
        current = col("portfolio")
        previous = col("previous_portfolio")
        return (
            ranked.join(previous_versions, [*model.RAW_FILING_KEY, "row_number"])
            .filter(
                F.abs(current - previous) * 100 > F.abs(previous) * threshold_percent
            )
            .select(*_FILING_VERSION_KEYS, "previous_delivery_id", current, previous)
        )

    portfolio_lines = filter_isin(feed, accounts.selector, accounts.portfolio)
    lines = portfolio_lines.select("line_id", *_FILING_VERSION_KEYS, accounts.figure)
    monitor = Monitor(
        RESTATEMENT_ALERTS,
        _FILING_VERSION_KEYS,
        "fechacorte",
        aggregate_by_version,
        compute_alerts,
    )
    return monitor.follow(reports, filter_not_null(lines, *lines.columns))


def track_daily_deliveries(
    reports: Warehouse, feed: DataFrame, due_days: int = model.DUE_DAYS
) -> DataFrame:
    """Maintain counts of lines, resends, deliveries and overdue lines per UTC day and type."""
    day_keys = ("sent_month", "sent_day", "tipoentidad")
    delivery_keys = (*day_keys, "delivery_id")

    def aggregate_by_delivery(lines: DataFrame) -> DataFrame:
        is_overdue = date_diff("sent_day", "fechacorte") > due_days
        return (
            lines.withColumn("sent_month", trunc("sent_day", "month"))
            .groupBy(*delivery_keys)
            .agg(
                F.sum("arrivals").alias("arrivals"),
                count_if("is_new").alias("lines"),
                count_if(col("is_new") & is_overdue).alias("overdue"),
            )
        )

    def aggregate_by_day(deliveries: DataFrame) -> DataFrame:
        return deliveries.groupBy(*day_keys).agg(
            F.sum("lines").alias("line_count"),
            F.sum(col("arrivals") - col("lines")).alias("resent_rows"),
            count("*").alias("deliveries"),
            F.sum("overdue").alias("overdue_lines"),
        )

    sent_day = utc_date("sent_at").alias("sent_day")
    lines = feed.select("line_id", "delivery_id", sent_day, "tipoentidad", "fechacorte")
    monitor = Monitor(
        DAILY_DELIVERIES,
        delivery_keys,
        "sent_month",
        aggregate_by_delivery,
        aggregate_by_day,
    )
    return monitor.follow(reports, lines).drop("sent_month")
