"""Predict the probability that an institution will be high risk in three months."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
)

from cardmart.functions.dates import month_from_serial
from cardmart.functions.risk import HIGH_RISK_INDEX
from cardmart.operators.selection import filter_not_null
from cardmart.plans.learning.training import repartition_for_training
from cardmart.plans.risk.history import compute_filing_risk, get_latest_filing_per_month
from cardmart.sources.scratch import checkpoint

LEAD_MONTHS = 3
LAST_TRAINING_MONTH = 202512
MAX_FACTOR = 10.0


def build_monthly_examples(
    fact: DataFrame, max_factor: float = MAX_FACTOR
) -> DataFrame:
    """Build the risk index, trailing ``features`` and ``outcome`` label per institution and month.

    The features are the log ratio of the index to the high-risk threshold and its 3- and 12-month
    rolling averages, which separate a sustained rise from a single outlier. The ratio is clipped to
    ``[1 / max_factor, max_factor]``, as more extreme values add no signal and are often errors.
    """
    window = Window.partitionBy("id_nombre_identidad").orderBy("month_serial")
    ratio = col("risk_index") / HIGH_RISK_INDEX
    log_ratio = log(least(greatest(ratio, lit(1 / max_factor)), lit(max_factor)))
    rolling_avgs = [
        avg(log_ratio).over(window.rangeBetween(1 - span, 0)) for span in (3, 12)
    ]
    future_index = F.max("risk_index").over(
        window.rangeBetween(LEAD_MONTHS, LEAD_MONTHS)
    )
    return get_latest_filing_per_month(
        filter_not_null(compute_filing_risk(fact), "risk_index")
    ).select(
        "id_nombre_identidad",
        "month_key",
        "risk_index",
        (future_index > HIGH_RISK_INDEX).alias("outcome"),
        month_from_serial(col("month_serial") + LEAD_MONTHS).alias("outcome_month"),
        array(log_ratio, *rolling_avgs).alias("features"),
    )


def predict_high_risk(
    fact: DataFrame,
    last_training_month: int = LAST_TRAINING_MONTH,
    max_factor: float = MAX_FACTOR,
) -> DataFrame:
    """Train on outcomes known by ``last_training_month`` (YYYYMM) and score all later months.

    If either class is absent from the training data, ``probability`` falls back to a heuristic:
    the odds are the squared ratio of the risk index to the high-risk threshold.
    """
    examples = checkpoint(build_monthly_examples(fact, max_factor))
    examples = examples.withColumn("vector", array_to_vector("features"))
    history = examples.filter(
        isnotnull("outcome") & (col("outcome_month") <= last_training_month)
    )
    to_score = examples.filter(col("month_key") > last_training_month)

    row_count, positive_count = history.agg(count("*"), count_if("outcome")).first()
    if 0 < positive_count < row_count:
        labelled = history.withColumn("label", col("outcome").cast("double"))
        training = repartition_for_training(
            labelled, row_count, "id_nombre_identidad", "month_key"
        )
        lr_model = LogisticRegression(
            featuresCol="vector", regParam=1 / row_count, tol=1e-4
        ).fit(training)
        scored = lr_model.transform(to_score).withColumn(
            "probability", vector_to_array("probability")[1]
        )
    else:
        scored = to_score.withColumn(
            "probability", 1 / (1 + exp(-2 * col("features")[0]))
        )
    return scored.select(
        "id_nombre_identidad", "month_key", "risk_index", "outcome", "probability"
    )
