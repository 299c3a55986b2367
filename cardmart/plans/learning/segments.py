"""Segment institutions into peer groups with k-means on size, risk and corporate share."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    isnotnull,
    lit,
    log,
    stddev_pop,
    struct,
    when,
)

from cardmart.functions.numbers import safe_divide, sum_or_zero
from cardmart.functions.risk import BY_DESCRIPTION_KEY, RiskAccounts
from cardmart.operators.selection import filter_not_null
from cardmart.plans.learning.training import repartition_for_training
from cardmart.plans.risk.measures import compute_risk_measures
from cardmart.session import run_concurrently
from cardmart.sources.scratch import checkpoint

FEATURES = ("log_portfolio", "risk_index", "corporate_share")

# Try several initializations and keep the best model. Random initialization always starts with
# k centres, whereas k-means|| can start with fewer when the data has outliers.
_INIT_MODES = ("k-means||", "k-means||", "random")


def build_institution_features(
    fact: DataFrame, accounts: RiskAccounts = BY_DESCRIPTION_KEY
) -> DataFrame:
    """Build features for each institution with a positive portfolio and non-null impairment."""
    is_portfolio = col(accounts.selector).isin(*accounts.portfolio)
    corporate_total = sum_or_zero("persona_juridica", is_portfolio).alias("corporate")
    valid_rows = filter_not_null(fact, "id_nombre_identidad")
    measures = compute_risk_measures(
        valid_rows, ["id_nombre_identidad"], accounts, also=[corporate_total]
    )
    return measures.filter((col("portfolio") > 0) & isnotnull("impairment")).select(
        "id_nombre_identidad",
        log("portfolio").alias("log_portfolio"),
        "risk_index",
        safe_divide(col("corporate"), col("portfolio")).alias("corporate_share"),
    )


def assign_segments(features: DataFrame, count: int = 4, seed: int = 0) -> DataFrame:
    """Add a ``segment`` column, numbered from 1 by ascending centroid portfolio size."""
    features = checkpoint(features)
    stats = features.agg(F.count("*").alias("rows"), *map(_moments, FEATURES)).first()
    if not stats.rows:
        return features.withColumn("segment", lit(1))

    scaled_features = array(*(_standardize(name, stats[name]) for name in FEATURES))
    vector = array_to_vector(scaled_features).alias("vector")
    distinct_points = features.groupBy(*FEATURES).count().select("*", vector)
    weighted = repartition_for_training(distinct_points, stats.rows, *FEATURES)
    runs = run_concurrently(
        features.sparkSession,
        [
            partial(_fit_kmeans, weighted, count, mode, seed + i)
            for i, mode in enumerate(_INIT_MODES)
        ],
    )
    best_model, nonempty_clusters = min(
        runs, key=lambda run: (-len(run[1]), run[0].summary.trainingCost)
    )
    centroids = best_model.clusterCenters()
    sorted_clusters = sorted(
        nonempty_clusters, key=lambda cluster: tuple(centroids[cluster])
    )
    segment = array_position(lit(sorted_clusters), col("prediction")).cast("int")
    predictions = best_model.transform(features.select("*", vector))
    return predictions.select(*features.columns, segment.alias("segment"))


def _moments(name: str) -> Column:
    has_variance = F.min(name) < F.max(name)
    stddev = when(has_variance, stddev_pop(name))
    return struct(avg(name).alias("mean"), stddev.alias("spread")).alias(name)


def _standardize(name: str, moments: Row) -> Column:
    return (col(name) - moments.mean) / moments.spread if moments.spread else lit(0.0)


def _fit_kmeans(
    weighted: DataFrame, count: int, mode: str, seed: int
) -> tuple[KMeansModel, list[int]]:
    """Fit a k-means model and return it with the indices of its non-empty clusters."""
    kmeans_model = KMeans(
        k=count,
        featuresCol="vector",
        weightCol="count",
        initMode=mode,
        seed=seed,
        maxIter=100,
        tol=1e-3,
        # The block solver fails when there are fewer distinct points than clusters.
        solver="row",
    ).fit(weighted)
    return kmeans_model, [
        cluster
        for cluster, size in enumerate(kmeans_model.summary.clusterSizes)
        if size
    ]
