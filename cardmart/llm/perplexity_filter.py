"""Quality filter using perplexity under a trusted-text model and per-language quantile cutoffs."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    least,
    lit,
    log,
    log1p,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from cardmart.llm.kneser_ney import score_documents, train_model
from cardmart.llm.tables import filter_by_id
from cardmart.operators.joins import lookup_join
from cardmart.sources.scratch import materialize

# Quantiles are estimated from a log-perplexity histogram; each bin spans about 0.1% in perplexity.
_BINS_PER_NAT = 1000

# Trusted texts may be mislabeled, so the worst 10%, up to this many, contribute only their rank.
_MAX_OUTLIERS = 10


def classify_by_perplexity(
    docs: DataFrame,
    trusted_ids: DataFrame,
    *,
    keep_quantile: float = 0.999,
    holdout_share: float = 0.2,
    seed: int = 0,
    **model_options,
) -> DataFrame:
    """Train on the documents listed in ``trusted_ids``, then score and classify all documents.

    Perplexity is biased low on training data, so ``holdout_share`` of the trusted documents are
    held out to set the cutoffs in :func:`apply_quantiles`. Returns ``doc_id``, ``lang``,
    ``n_tokens``, ``perplexity``, ``held_out``, ``bucket``, ``cutoff`` and ``kept``.

    Null and empty texts contain only the end token and are never kept. Rows that share a ``doc_id``
    are treated as one document with their minimum ``lang``; rows with a null id are dropped.
    ``model_options`` are passed to :func:`~cardmart.llm.kneser_ney.train_model`.
    """
    is_held_out = pmod(xxhash64("doc_id", lit(seed)), lit(1000)) < 1000 * holdout_share
    trusted = trusted_ids.select("doc_id", is_held_out.alias("held_out")).distinct()
    train_docs = filter_by_id(
        docs.select("doc_id", "text"), trusted.filter(~col("held_out"))
    )
    scores = score_documents(docs, train_model(train_docs, **model_options))
    languages = docs.groupBy("doc_id").agg(F.min("lang").alias("lang"))
    scored = languages.join(scores, "doc_id").join(trusted, "doc_id", "left")
    return apply_quantiles(
        materialize(scored.fillna({"held_out": False})), keep_quantile
    )


def apply_quantiles(scored: DataFrame, keep_quantile: float) -> DataFrame:
    """Add ``bucket``, ``cutoff`` and ``kept`` using quantiles per ``lang``, including null.

    ``bucket`` is the document's perplexity tercile within its language: ``head``, ``middle`` or
    ``tail``. ``cutoff`` is the ``keep_quantile`` quantile of perplexity for unseen trusted text,
    estimated from that language's ``held_out`` documents only. A language with fewer than two falls
    back to the same quantile of all its documents. Ties at a boundary go to the lower-perplexity
    side.
    """
    if not 0 < keep_quantile <= 1:
        raise ValueError("the quantile lies in (0, 1]")
    doc_bin = ceil(log("perplexity") * _BINS_PER_NAT)
    histogram = scored.groupBy("lang", doc_bin.alias("bin")).agg(
        count("*").alias("n"), count_if("held_out").alias("n_held_out")
    )
    lang_window = Window.partitionBy("lang")
    cumulative_window = lang_window.orderBy("bin")
    cdf = histogram.withColumns(
        {
            "share": F.sum("n").over(cumulative_window) / F.sum("n").over(lang_window),
            "rank": F.sum("n_held_out").over(cumulative_window),
            "sample_size": F.sum("n_held_out").over(lang_window),
        }
    )

    def find_first_bin(col_name: str, threshold: float) -> Column:
        return F.min(when(col(col_name) >= threshold, col("bin")))

    max_kept_bin = coalesce(
        _held_out_quantile(keep_quantile), find_first_bin("share", keep_quantile)
    )
    thresholds = cdf.groupBy("lang", "sample_size").agg(
        array(
            find_first_bin("share", 1 / 3), find_first_bin("share", 2 / 3), max_kept_bin
        ).alias("cutoff")
    )
    thresholds = thresholds.drop("sample_size")
    head_max, middle_max, cutoff_bin = (col("cutoff")[i] for i in range(3))
    bucket = (
        when(doc_bin <= head_max, "head")
        .when(doc_bin <= middle_max, "middle")
        .otherwise("tail")
    )
    return lookup_join(
        scored.drop("cutoff"), thresholds, "lang", nulls_match=True
    ).withColumns(
        {
            "cutoff": exp(cutoff_bin / _BINS_PER_NAT),
            "bucket": bucket,
            "kept": (doc_bin <= cutoff_bin) & (col("n_tokens") > 1),
        }
    )


def _held_out_quantile(quantile: float) -> Column:
    """Estimate the bin of a held-out score quantile, as an aggregate over a language's histogram.

    A new score exceeds the k-th of n order statistics with probability 1 - k / (n + 1). The anchor
    is the rank nearest the quantile, excluding outliers. Beyond it, log perplexity is extrapolated
    with an exponential tail fitted through the median and the anchor. The extrapolation term
    vanishes as n grows.
    """
    sample_size = col("sample_size")
    n_outliers = least(floor(sample_size / 10), lit(_MAX_OUTLIERS))
    anchor_rank = least(
        ceil(F.round(quantile * (sample_size + 1), 9)), sample_size - n_outliers
    )
    median_rank = ceil(sample_size / 2)

    def bin_at(rank: Column) -> Column:
        return F.min(when(col("rank") >= rank, col("bin")))

    def neg_log_survival(rank: Column) -> Column:
        return -log1p(-rank / (sample_size + 1))

    tail_distance = F.round(
        -math.log(max(1 - quantile, math.ulp(1))) - neg_log_survival(anchor_rank), 9
    )
    slope = try_divide(
        bin_at(anchor_rank) - bin_at(median_rank),
        neg_log_survival(anchor_rank) - neg_log_survival(median_rank),
    )
    return bin_at(anchor_rank) + when(
        tail_distance > 0, ceil(slope * tail_distance)
    ).otherwise(0)
