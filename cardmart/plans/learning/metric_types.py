"""Predict the metric type (count or money) of account codes missing from the concept lookup."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    log10,
    sqrt,
    when,
)

from cardmart import model
from cardmart.functions.numbers import is_whole_number
from cardmart.functions.text import content_words
from cardmart.operators.selection import filter_not_null
from cardmart.plans.learning.training import repartition_for_training
from cardmart.plans.modelling.fact import classify_by_concept
from cardmart.sources.scratch import checkpoint

_PAIR_KEY = ("subcuenta", "descripcion")
_NUM_HASH_FEATURES = 2**12


def build_pair_features(raw: DataFrame) -> DataFrame:
    """Build text and numeric features for each (account code, description) pair."""
    value = col("total_tarjetas")
    pairs = (
        filter_not_null(raw, *_PAIR_KEY)
        .groupBy(*_PAIR_KEY)
        .agg(
            avg((~is_whole_number(value)).cast("int")).alias("fractional_share"),
            avg(log10(F.abs(value) + 1)).alias("digits"),
        )
    )
    tokens = content_words("descripcion")
    # The first word identifies what is measured, so add it as a separate prefixed token.
    first_token = concat_ws(":", lit("first"), get(tokens, 0))
    return pairs.select(
        *_PAIR_KEY,
        array_append(tokens, first_token).alias("words"),
        # The square root amplifies small fractional shares; both features default to a neutral 0.
        coalesce(4 * sqrt("fractional_share") - 1, lit(0.0)).alias("fractions"),
        coalesce((F.round("digits", 6) - 6) / 4, lit(0.0)).alias("magnitude"),
    )


def predict_metric_types(raw: DataFrame, concepts: DataFrame) -> DataFrame:
    """Train on pairs whose code has a ``known_type`` and assign every pair a ``predicted_type``.

    The account code is not a feature. If either class is absent from the training data, pairs
    whose values are nearly all whole numbers are classified as counts.
    """
    classified = classify_by_concept(build_pair_features(raw), concepts)
    known_type = when(col("listed"), col("id_tipo_metrica"))
    pairs = checkpoint(classified.withColumn("known_type", known_type))
    is_known_count = col("known_type") == model.COUNT
    labelled = pairs.filter("listed").withColumn("label", is_known_count.cast("double"))

    row_count, positive_count = labelled.agg(
        count("*"), count_if(is_known_count)
    ).first()
    if 0 < positive_count < row_count:
        pairs = (
            _build_classifier()
            .fit(repartition_for_training(labelled, row_count, *_PAIR_KEY))
            .transform(pairs)
        )
        is_count = col("prediction") == 1
    else:
        is_count = col("fractions") < 0
    predicted_type = when(is_count, model.COUNT).otherwise(model.MONEY)
    return pairs.select(
        *_PAIR_KEY, "known_type", predicted_type.alias("predicted_type")
    )


def _build_classifier() -> Pipeline:
    return Pipeline(
        stages=[
            HashingTF(
                inputCol="words",
                outputCol="wording",
                numFeatures=_NUM_HASH_FEATURES,
                binary=True,
            ),
            VectorAssembler(
                inputCols=["wording", "fractions", "magnitude"], outputCol="features"
            ),
            LogisticRegression(regParam=0.003, standardization=False, tol=1e-3),
        ]
    )
