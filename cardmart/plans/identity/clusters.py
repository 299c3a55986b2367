"""Resolve an institution's names and codes to a single identity cluster.

Two names are in the same cluster if they share an institution type and code, either directly or
transitively through name and code changes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    isnull,
    struct,
    unix_date,
)

from cardmart.functions.risk import BY_ACCOUNT_CODE, RiskAccounts, risk_index
from cardmart.operators.components import connected_components
from cardmart.operators.joins import lookup_join
from cardmart.operators.selection import filter_not_null
from cardmart.plans.identity.names import REGISTRATION_KEY
from cardmart.plans.risk.measures import rank_by_risk
from cardmart.sources.scratch import materialize


def build_identity_clusters(raw: DataFrame) -> DataFrame:
    """Map each name to its cluster's lexicographically smallest name, size and latest name."""
    usages = _cluster_name_usages(raw, [F.max("fechacorte").alias("last_seen")])
    names = materialize(
        usages.groupBy("nombreentidad", "cluster_name").agg(
            F.max("last_seen").alias("last_seen")
        )
    )
    latest_first = struct(isnull("last_seen"), -unix_date("last_seen"), "nombreentidad")
    clusters = names.groupBy("cluster_name").agg(
        count("*").alias("cluster_size"),
        F.min(latest_first)["nombreentidad"].alias("current_name"),
    )
    return lookup_join(names, clusters, "cluster_name").select(
        "nombreentidad", "cluster_name", "cluster_size", "current_name"
    )


def rank_clusters(
    raw: DataFrame, accounts: RiskAccounts = BY_ACCOUNT_CODE
) -> DataFrame:
    """Rank clusters by risk, aggregating the rows for all names in each cluster."""
    clusters = (
        _cluster_name_usages(raw, accounts.totals())
        .groupBy("cluster_name")
        .agg(
            count_distinct("nombreentidad").alias("name_count"),
            F.sum("portfolio").alias("portfolio"),
            F.sum("impairment").alias("impairment"),
        )
    )
    return rank_by_risk(
        clusters.withColumn("risk_index", risk_index()), unbacked_first=False
    )


def _cluster_name_usages(raw: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    """Aggregate by institution name, type and code, and add the ``cluster_name``.

    This is the only scan of the raw data.
    """
    named_rows = filter_not_null(raw, "nombreentidad")
    usages = materialize(
        named_rows.groupBy("nombreentidad", *REGISTRATION_KEY).agg(*aggregates)
    )
    # Link each name to its key's minimum name to connect the group without generating all pairs.
    keyed_usages = filter_not_null(usages, *REGISTRATION_KEY)
    min_names = keyed_usages.groupBy(*REGISTRATION_KEY).agg(
        F.min("nombreentidad").alias("smallest")
    )
    edges = lookup_join(keyed_usages, min_names, REGISTRATION_KEY)
    roots = connected_components(edges, "nombreentidad", "smallest").toDF(
        "nombreentidad", "root"
    )
    clustered = lookup_join(usages, roots, "nombreentidad")
    return clustered.withColumn("cluster_name", coalesce("root", "nombreentidad"))
