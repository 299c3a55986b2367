"""Approximate profiling with sketches, which shuffle kilobytes per task and group, not rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc_nulls_last,
    ceil,
    col,
    count,
    date_format,
    exists,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    trunc,
    when,
    xxhash64,
)

from cardmart.model import MEASURE_TYPE
from cardmart.operators.joins import lookup_join
from cardmart.operators.selection import filter_not_null
from cardmart.sources.scratch import materialize

COVERAGE_SKETCHES = "monthly_coverage_sketches"

# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

QUANTILES = {"p01": 0.01, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error is at most 1 / accuracy. Higher accuracy means larger sketches, and a
# single task has to merge all sketches of a group.
_QUANTILE_ACCURACY = 2_500

# The quantile sketch uses doubles, which preserve cent precision for values below this limit.
_DOUBLE_PRECISION_LIMIT = 1e13

_SKETCH_COLUMNS = {
    "institutions": ("nombreentidad",),
    "series_count": ("nombreentidad", "cod_uca", "descripcion"),
}


def build_monthly_sketches(raw: DataFrame) -> DataFrame:
    """Compute monthly row counts and HyperLogLog sketches of reporting institutions and series."""
    valid_df = filter_not_null(raw, "fechacorte", *_SKETCH_COLUMNS["series_count"])
    return valid_df.groupBy(trunc("fechacorte", "month").alias("month")).agg(
        count("*").alias("row_count"),
        *(
            hll_sketch_agg(xxhash64(*columns), _HLL_LG_CONFIG_K).alias(name)
            for name, columns in _SKETCH_COLUMNS.items()
        ),
    )


def estimate_coverage_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into distinct count estimates per month, per year and for ``all``."""
    month, year = (date_format("month", pattern) for pattern in ("yyyy-MM", "yyyy"))
    return (
        sketches.withColumn("period_label", explode(array(month, year, lit("all"))))
        .groupBy("period_label")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in _SKETCH_COLUMNS
            ),
        )
    )


def estimate_quantiles(fact: DataFrame) -> DataFrame:
    """Return each description's value count and approximate quantiles, all observed values."""
    values = filter_not_null(fact, "valor").select("id_descripcion", "valor")
    probabilities = list(QUANTILES.values())
    sketch = percentile_approx(
        col("valor").cast("double"), probabilities, _QUANTILE_ACCURACY
    )
    estimates = materialize(
        values.groupBy("id_descripcion").agg(
            count("*").alias("value_count"), sketch.alias("estimates")
        )
    )
    exceeds_precision = exists(
        "estimates", lambda estimate: F.abs(estimate) >= _DOUBLE_PRECISION_LIMIT
    )
    quantiles = [
        col("estimates")[index].cast(MEASURE_TYPE).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    cast_df = estimates.filter(~exceeds_precision).select(
        "id_descripcion", "value_count", *quantiles
    )
    return cast_df.unionByName(
        _restore_decimal_precision(values, estimates.filter(exceeds_precision))
    )


def _restore_decimal_precision(values: DataFrame, estimates: DataFrame) -> DataFrame:
    """Map double estimates back to the original decimals, picking the nearest to each target rank.

    If ``estimates`` is empty, adaptive query execution skips this second scan.
    """
    as_double = col("valor").cast("double")
    # Keep the exact decimal only for values matching an estimate; count the rest per bucket.
    bounds = [col("estimates")[index] for index in range(len(QUANTILES))]
    bucket = sum((as_double >= bound).cast("int") for bound in bounds).alias("stretch")
    exact_value = when(array_contains("estimates", as_double), col("valor")).alias(
        "exact"
    )
    bucket_counts = (
        lookup_join(values, estimates, "id_descripcion", "inner", nulls_match=True)
        .groupBy("id_descripcion", bucket, exact_value)
        .count()
    )
    window = Window.partitionBy("id_descripcion")
    ranked_df = bucket_counts.withColumns(
        {
            "value_count": F.sum("count").over(window),
            "last": F.sum("count").over(
                window.orderBy("stretch", asc_nulls_last("exact"))
            ),
        }
    ).filter(isnotnull("exact"))

    def get_nearest_rank_value(quantile: float) -> Column:
        target_rank = ceil(col("value_count") * quantile)
        first_rank = col("last") - col("count") + 1
        distance = greatest(first_rank - target_rank, target_rank - col("last"), lit(0))
        return F.min(struct(distance, "exact"))["exact"]

    return ranked_df.groupBy("id_descripcion", "value_count").agg(
        *(
            get_nearest_rank_value(quantile).alias(name)
            for name, quantile in QUANTILES.items()
        )
    )
