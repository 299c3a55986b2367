"""Merge the feed of new and restated filings into stored tables.

The latest version of a filing replaces all of its rows, and only files containing restated filings
are rewritten. Received lines are archived alongside the table, so the resulting table and
quarantine are the same regardless of how the feed is batched, ordered or replayed.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, when

from cardmart import model
from cardmart.operators.joins import lookup_join
from cardmart.operators.selection import filter_not_null
from cardmart.operators.upsert import (
    ensure_partitioned,
    in_partitions,
    get_partition_values,
    upsert,
)
from cardmart.plans.maintenance import dimensions
from cardmart.plans.modelling.fact import final_fact
from cardmart.plans.modelling.star import Star
from cardmart.plans.modelling.validation import (
    require_equal_row_counts,
    require_valid_dimension_keys,
)
from cardmart.session import run_concurrently
from cardmart.sources.scratch import materialize
from cardmart.sources.warehouse import Layers, Version

FEED_ARCHIVE = "feed_archive"
REJECTED_LINES = "rejected_feed_lines"

_DIMENSION_UPDATERS = (
    dimensions.add_institutions,
    dimensions.add_descriptions,
    dimensions.add_franchises,
    dimensions.add_dates,
)


def get_latest_deliveries(lines: DataFrame, filing_key: Sequence[str]) -> DataFrame:
    """Return the deduplicated lines with the highest ``delivery_id`` for each filing."""
    valid_lines = filter_not_null(lines, *filing_key).drop("sent_at")
    latest_ids = valid_lines.groupBy(*filing_key).agg(
        F.max("delivery_id").alias("delivery_id")
    )
    latest_lines = lookup_join(
        valid_lines, latest_ids, [*filing_key, "delivery_id"], "left_semi"
    )
    return latest_lines.distinct().drop("line_id", "delivery_id")


def merge_into_raw(draft: Version, feed: DataFrame) -> DataFrame:
    """Merge the feed into the raw table and return the upserted rows.

    Lines with a null institution name or date have no filing key and are quarantined.
    """
    updates = materialize(
        get_latest_deliveries(
            archive_and_get_filing_lines(draft, feed), model.RAW_FILING_KEY
        )
    )
    rejected = feed.filter(isnull("nombreentidad") | isnull("fechacorte"))
    ensure_partitioned(draft, model.RAW_TABLE, "fechacorte")
    _replace_filings(draft, model.RAW_TABLE, model.RAW_FILING_KEY, updates, rejected)
    return updates


def merge_into_fact(
    draft: Version, feed: DataFrame, institutions: DataFrame, descriptions: DataFrame
) -> None:
    """Merge the feed into the fact table using the existing dimension keys.

    Lines with a null date or no match in the institution dimension are quarantined.
    """
    lines = final_fact(
        archive_and_get_filing_lines(draft, feed), institutions, descriptions
    )
    updates = materialize(get_latest_deliveries(lines, model.FACT_FILING_KEY))
    known_names = institutions.select(col("nombre_entidad").alias("_name")).distinct()
    join_key = when(isnotnull("fechacorte"), col("nombreentidad"))
    rejected = lookup_join(
        feed.withColumn("_name", join_key), known_names, "_name", "left_anti"
    )
    _replace_filings(
        draft, model.FACT_TABLE, model.FACT_FILING_KEY, updates, rejected.drop("_name")
    )


def _replace_filings(
    draft: Version,
    table: str,
    filing_key: Sequence[str],
    updates: DataFrame,
    rejected: DataFrame,
) -> None:
    draft.declare(REJECTED_LINES, model.FEED_COLUMNS, if_absent=True)
    newly_rejected = rejected.distinct().join(
        draft.read(REJECTED_LINES), "line_id", "left_anti"
    )
    run_concurrently(
        draft.spark,
        [
            lambda: upsert(draft, table, updates, filing_key),
            lambda: draft.insert(REJECTED_LINES, newly_rejected),
        ],
    )


def archive_and_get_filing_lines(draft: Version, feed: DataFrame) -> DataFrame:
    """Archive a feed batch and return it with previously archived lines for the same filings.

    Without the archived lines, a single late-arriving line would overwrite its entire filing.
    """
    draft.declare(FEED_ARCHIVE, model.FEED_COLUMNS, "fechacorte", if_absent=True)
    partition_filter = in_partitions(
        "fechacorte", get_partition_values(feed, "fechacorte")
    )
    archived = draft.read(FEED_ARCHIVE).filter(partition_filter)
    filings = feed.select(*model.RAW_FILING_KEY).distinct()
    prior_lines = lookup_join(
        archived, filings, model.RAW_FILING_KEY, "left_semi", nulls_match=True
    )
    lines = materialize(feed.unionByName(prior_lines).distinct())
    upsert(draft, FEED_ARCHIVE, lines, model.RAW_FILING_KEY)
    return lines


def update_mart(layers: Layers, feed: DataFrame) -> Star:
    """Merge the feed into the mart's raw table and star schema, and return the updated star.

    Dimensions are extended first, so new institutions are loaded and existing keys stay stable.
    Neither layer is committed until the fact table has been reconciled with the raw table. Any
    risk view published with the star schema is dropped because it is now stale.
    """
    with layers.curated.change() as star, layers.raw.change() as raw:
        raw_updates = merge_into_raw(raw, feed)
        run_concurrently(
            layers.spark,
            [partial(updater, star, raw_updates) for updater in _DIMENSION_UPDATERS],
        )
        fact_updates = final_fact(
            raw_updates,
            star.read(model.DIM_INSTITUTION),
            star.read(model.DIM_DESCRIPTION),
        )
        upsert(star, model.FACT_TABLE, materialize(fact_updates), model.FACT_FILING_KEY)
        star.tables.pop(model.RISK_VIEW, None)
        require_valid_dimension_keys(star)
        require_equal_row_counts(star.read(model.FACT_TABLE), raw.read(model.RAW_TABLE))
    return Star(star.read)
