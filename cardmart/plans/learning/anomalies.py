"""Anomaly scoring for filings.

Values are compared on a log scale, since institutions differ in size by orders of magnitude.
A value's baseline is its median in the preceding and following filings, which accounts for
growth. With too few neighbours, the baseline comes from its typical ratio to the other values
across all filings. The spread of the residuals is estimated per description. All estimates use
medians or quartiles, so they are robust to outliers. A filing is also penalised for missing a
value that is present in most neighbouring filings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    array_position,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lag,
    lit,
    log1p,
    median,
    percentile_approx,
    signum,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from cardmart import model
from cardmart.functions.numbers import doubled_median
from cardmart.operators.joins import lookup_join
from cardmart.operators.selection import filter_not_null
from cardmart.sources.scratch import materialize

# Number of filings to compare on each side, and the minimum required across both sides.
NEIGHBOURS = 3

# Values more than this many standard deviations from the baseline are outliers.
ANOMALY_THRESHOLD = 6.0

MAX_DEVIATION = 30.0
MISSING_DEVIATION = 20.0

# Lower bound on the spread, so even constant series can vary by roughly this fraction.
_MIN_SPREAD = 0.05

_NORMAL_INTERQUARTILE_RANGE = 1.349

_FIGURE_KEY = (*model.FACT_FILING_KEY, "cod_uca", "id_descripcion")


def score_filings(
    fact: DataFrame,
    max_deviation: float = MAX_DEVIATION,
    missing_deviation: float = MISSING_DEVIATION,
) -> DataFrame:
    """Return the ``anomaly_score`` and largest deviation for each institution and date key.

    The score is the root mean square of the deviations, so a normal filing scores about 1.
    Deviations are clipped at ``max_deviation``, since a sign error is no worse than a unit
    error. Missing values are assigned a deviation of ``-missing_deviation``. The score is null
    if a filing has no reported or missing values with a description.
    """
    deviation = col("deviation")
    is_missing = col("is_missing")
    present = compute_figure_deviations(fact).select(
        *_FIGURE_KEY, deviation, lit(False).alias("is_missing")
    )
    missing = _find_missing_figures(present).select(
        *_FIGURE_KEY, lit(-missing_deviation), lit(True)
    )
    clipped = when(F.abs(deviation) > max_deviation, max_deviation).otherwise(deviation)
    worst = F.max(struct(F.abs(deviation), "id_descripcion", "cod_uca", deviation))
    has_deviations = count(deviation) > 0
    is_outlier = ~is_missing & (F.abs(deviation) > ANOMALY_THRESHOLD)
    return (
        present.union(missing)
        .groupBy(*model.FACT_FILING_KEY)
        .agg(
            (count(deviation) - count_if(is_missing)).alias("figures"),
            count_if(is_outlier).alias("unusual_figures"),
            count_if(is_missing).alias("missing_figures"),
            F.round(sqrt(avg(clipped**2)), 6).alias("anomaly_score"),
            when(has_deviations, worst["cod_uca"]).alias("worst_cod_uca"),
            when(has_deviations, worst["id_descripcion"]).alias("worst_id_descripcion"),
            F.round(worst["deviation"], 6).alias("worst_deviation"),
        )
    )


def compute_figure_deviations(fact: DataFrame) -> DataFrame:
    """Compute a robust z-score (``deviation``) for each value in each filing."""
    residuals = materialize(_compute_residuals(fact))
    group_keys = ["id_descripcion", "has_history"]
    quartiles = percentile_approx("residual", [0.25, 0.75])
    spread = (quartiles[1] - quartiles[0]) / _NORMAL_INTERQUARTILE_RANGE
    spreads = residuals.groupBy(*group_keys).agg(
        greatest(spread, lit(_MIN_SPREAD)).alias("spread")
    )
    deviation = col("residual") / col("spread")
    return lookup_join(residuals, spreads, group_keys).withColumn(
        "deviation", deviation
    )


def _find_missing_figures(deviations: DataFrame) -> DataFrame:
    """Find values missing from a filing but present in most (at least two) of its neighbours."""
    dates = sort_array(collect_set("id_fecha"))
    filings = deviations.groupBy("id_nombre_identidad").agg(dates.alias("filed"))
    series = (
        filter_not_null(deviations, "deviation")
        .groupBy("id_nombre_identidad", "cod_uca", "id_descripcion")
        .agg(dates.alias("stated"))
    )
    filing_index = array_position("filed", col("id_fecha")) - 1
    neighbours = F.filter(
        "filed", lambda _, i: F.abs(i - filing_index).between(1, NEIGHBOURS)
    )
    present_count = size(array_intersect(neighbours, "stated"))
    return (
        lookup_join(series, filings, "id_nombre_identidad")
        .withColumn("id_fecha", explode(array_except("filed", "stated")))
        .filter((present_count > 1) & (2 * present_count > size(neighbours)))
    )


def _signed_log(amount: Column) -> Column:
    """Apply a signed log1p transform, which supports zero and negative amounts."""
    return signum(amount) * log1p(F.abs(amount))


def _compute_residuals(fact: DataFrame) -> DataFrame:
    log_value = when(isnotnull("id_descripcion"), _signed_log(F.sum("valor")))
    log_values = (
        filter_not_null(fact, *model.FACT_FILING_KEY)
        .groupBy(*_FIGURE_KEY)
        .agg(log_value.alias("size"))
    )
    log_median = _signed_log(percentile_approx(col("valor").cast("double"), 0.5))
    medians = fact.groupBy("id_descripcion").agg(log_median.alias("typical"))

    # Both windows fit within one institution's franchise, bounded by descriptions x dates rows.
    partition_keys = ["id_nombre_identidad", "cod_uca"]
    series_window = Window.partitionBy(*partition_keys, "id_descripcion").orderBy(
        "id_fecha"
    )
    filing_window = Window.partitionBy(*partition_keys, "id_fecha")

    offsets = [offset for offset in range(-NEIGHBOURS, NEIGHBOURS + 1) if offset]
    neighbours = array_compact(
        array(*(lag("size", offset).over(series_window) for offset in offsets))
    )
    centred = col("size") - col("typical")
    has_history = size("neighbours") >= NEIGHBOURS
    history_residual = col("size") - doubled_median(col("neighbours")) / 2
    return (
        lookup_join(log_values, medians, "id_descripcion")
        .repartition(*partition_keys)
        .withColumns(
            {
                "neighbours": neighbours,
                "from_form": centred - median(centred).over(filing_window),
            }
        )
        .select(
            *_FIGURE_KEY,
            has_history.alias("has_history"),
            when(has_history, history_residual)
            .otherwise(col("from_form"))
            .alias("residual"),
        )
    )
