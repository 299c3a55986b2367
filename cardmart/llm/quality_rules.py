"""Heuristic quality rules with cutoffs calibrated to bound the false rejection rate.

Calibration applies Learn then Test (Angelopoulos et al., 2021) to each stratum:

1. Fit one candidate cutoff per signal on the documents labelled bad and a subset of the good ones.
2. Scale the cutoffs by each of :data:`CUTOFF_MULTIPLIERS` to get a nested family of rule sets.
3. Run an exact binomial test on the held-out good documents to check that each rule set rejects
   at most ``max_false_rejection`` of them. Select the strictest rule set that passes.

Fixed-sequence testing of a nested family needs no multiple-testing correction, and a Bonferroni
correction is applied across strata. The bound therefore holds in all strata simultaneously at the
given confidence. Only built-in Spark functions are used, and only histograms are shuffled after
the label join.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    ceil,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    exp,
    get,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    log,
    log1p,
    map_from_entries,
    pmod,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    transform_values,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from cardmart.llm.text import WORD_PATTERN, find_all, let, text_or_empty, word_ngrams
from cardmart.operators.joins import lookup_join
from cardmart.sources.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_NGRAM_SIZE = 5

# Each signal is a (numerator, denominator) pair of counts. A higher ratio means lower quality.
SIGNALS = {
    "symbols": ("n_symbols", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "punctuation": ("n_punctuation", "word_chars"),
    "long_words": ("word_chars", "n_words"),
    "short_words": ("n_words", "word_chars"),
}

# Base of the geometric grid for candidate cutoffs and their multipliers (up to 10x).
_GRID_STEP = 1.05
CUTOFF_MULTIPLIERS = tuple(_GRID_STEP**power for power in range(48))
# A rule's gain must reach this fraction of the bad examples. The tolerance avoids tightening a
# cutoff for a marginal gain.
_MIN_GAIN_SHARE = 0.05
_GAIN_TOLERANCE = 0.995


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add the counts used by the quality rules and a ``base_failed`` flag for the two fixed rules.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by a repeated 5-gram. Null or empty text gets zero for every count and fails the
    minimum word count. Each row is processed independently in O(n log n).
    """
    # Strip lowercase letters and spaces first so the other regexes scan less text.
    stripped_text = regexp_replace(text_or_empty(), r"[a-z\x20]+", "")
    lines = F.filter(
        split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    text_parts = struct(
        find_all(text_or_empty()).alias("words"),
        stripped_text.alias("marks"),
        lines.alias("lines"),
    )

    def build_counts_struct(parts: Column) -> Column:
        return struct(
            *(
                count.cast("bigint").alias(name)
                for name, count in _build_count_columns(parts).items()
            )
        )

    # A generator evaluates the counts once, even when a downstream filter uses several of them.
    counts_df = docs.drop(*_build_count_columns(text_parts)).select(
        "*", inline(transform(array(text_parts), build_counts_struct))
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return counts_df.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate_cutoffs(
    counts_df: DataFrame,
    labels: DataFrame,
    *,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.9,
    holdout_fraction: float = 0.75,
    rejection_cost: float = 20.0,
    seed: int = 0,
) -> DataFrame:
    """Calibrate cutoffs on the rows from :func:`with_text_counts` that have a ``quality`` label.

    Returns one row per ``stratum`` value (including null) with a passing rule set, containing its
    ``cutoffs`` by signal and the test results (``n_held_out``, ``n_rejected``, ``p_value``). Strata
    with too few good labels to reach significance are tested as one group and marked ``pooled``.

    The guarantee covers good documents that pass the fixed rules. When fitting candidate cutoffs,
    one false rejection costs as much as ``rejection_cost`` false acceptances. Null labels and IDs
    are ignored, documents with conflicting labels are treated as bad, and rows are deduplicated.
    """
    if not all(
        0 < value < 1 for value in (max_false_rejection, confidence, holdout_fraction)
    ):
        raise ValueError(
            "the risk, the confidence and the holdout share lie between 0 and 1"
        )
    doc_labels = labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    split_score = pmod(xxhash64("doc_id", lit(seed)), lit(1000)) / 1000
    signals_df = counts_df.filter(~col("base_failed")).select(
        "doc_id", col(stratum).alias("stratum"), _compute_signals().alias("signals")
    )
    examples = materialize(
        signals_df.join(doc_labels.dropna(), "doc_id")
        .distinct()
        .withColumn("held_out", col("good") & (split_score < holdout_fraction))
    )

    holdout_sizes = materialize(
        examples.groupBy("stratum").agg(count_if("held_out").alias("n"))
    )
    alpha = (1 - confidence) / max(holdout_sizes.count(), 1)
    is_small = col("n") < math.log(alpha) / math.log1p(-max_false_rejection)
    pool_key = struct(
        is_small.alias("pooled"), when(~is_small, col("stratum")).alias("name")
    )
    pools = holdout_sizes.select("stratum", pool_key.alias("pool"))
    examples = lookup_join(examples, pools, "stratum", "inner", nulls_match=True)

    candidate_cutoffs = materialize(
        _propose_cutoffs(
            examples.filter(~col("held_out")), rejection_cost / (1 - holdout_fraction)
        )
    )
    multipliers = _select_min_valid_multiplier(
        examples.filter("held_out"), candidate_cutoffs, max_false_rejection, alpha
    )
    return lookup_join(
        pools, candidate_cutoffs.join(multipliers, "pool"), "pool", "inner"
    ).select(
        "stratum",
        "pool.pooled",
        transform_values("cutoffs", lambda _, cutoff: cutoff * col("slack")).alias(
            "cutoffs"
        ),
        "n_held_out",
        "n_rejected",
        "p_value",
    )


def apply_cutoffs(
    counts_df: DataFrame, cutoffs: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Add ``failed_rules`` (the signals that exceed their cutoffs) and a ``kept`` flag.

    Only the fixed rules apply to strata without cutoffs. A signal equal to its cutoff passes.
    """
    signals_df = counts_df.select(
        struct("*").alias("row"),
        col(stratum).alias("stratum"),
        _compute_signals().alias("signals"),
    )
    failed_rules = array_compact(
        array(
            *(when(ratio > 1, name) for name, ratio in _signal_cutoff_ratios().items())
        )
    )
    result_row = (
        col("row")
        .withField("failed_rules", failed_rules)
        .withField("kept", ~col("row.base_failed") & (size(failed_rules) == 0))
    )
    joined_df = lookup_join(
        signals_df, cutoffs.select("stratum", "cutoffs"), "stratum", nulls_match=True
    )
    return joined_df.select(result_row.alias("row")).select("row.*")


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the exact binomial CDF, P(X <= successes), by summing terms in log space."""
    log_odds = math.log(probability) - math.log1p(-probability)
    log_prob_zero = trials * math.log1p(-probability)

    def add_term(acc: Column, k: Column) -> Column:
        log_term = acc["term"] + log((trials - k + 1) / k) + log_odds
        log_total = greatest(log_term, acc["total"]) + log1p(
            exp(-F.abs(log_term - acc["total"]))
        )
        return struct(log_term.alias("term"), log_total.alias("total"))

    initial = struct(log_prob_zero.alias("term"), log_prob_zero.alias("total"))
    log_cdf = aggregate(sequence(lit(1), successes), initial, add_term)["total"]
    return exp(when(successes > 0, log_cdf).otherwise(log_prob_zero))


def _build_count_columns(text_parts: Column) -> Mapping[str, Column]:
    words = text_parts["words"]
    stripped_text = text_parts["marks"]
    lines = text_parts["lines"]
    return {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(stripped_text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(
            word_ngrams(words, REPEAT_NGRAM_SIZE), _count_repeated_ngram_words
        ),
        "n_lines": size(lines),
        "n_capitals": regexp_count(stripped_text, lit(r"\p{Lu}")),
        "n_digits": regexp_count(stripped_text, lit(r"\p{Nd}")),
        "n_punctuation": regexp_count(stripped_text, lit(r"[\p{P}\p{S}]")),
    }


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in ``windows``."""

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def start_if_repeated(ngram: Column, index: Column) -> Column:
            prev_ngram = get(sorted_ngrams, index - 1)
            next_ngram = get(sorted_ngrams, index + 1)
            is_repeated = (ngram["words"] == prev_ngram["words"]) | (
                ngram["words"] == next_ngram["words"]
            )
            return when(is_repeated, ngram["start"])

        return sort_array(array_compact(transform(sorted_ngrams, start_if_repeated)))

    def accumulate_coverage(acc: Column, start: Column) -> Column:
        end = start + REPEAT_NGRAM_SIZE
        n_covered = acc["covered"] + end - greatest(start, acc["end"])
        return struct(n_covered.alias("covered"), end.alias("end"))

    indexed_ngrams = transform(
        windows, lambda w, i: struct(w.alias("words"), i.alias("start"))
    )
    initial = struct(lit(0).alias("covered"), lit(0).alias("end"))
    n_covered = aggregate(
        let(sort_array(indexed_ngrams), find_repeat_starts),
        initial,
        accumulate_coverage,
    )["covered"]
    return when(size(array_distinct(windows)) == size(windows), 0).otherwise(n_covered)


def _compute_signals() -> Column:
    return struct(
        *(try_divide(*count_cols).alias(name) for name, count_cols in SIGNALS.items())
    )


def _signal_cutoff_ratios() -> Mapping[str, Column]:
    """Return the ratio of each signal to its cutoff, or null if it has no cutoff."""
    return {
        name: col("signals")[name] / try_element_at("cutoffs", lit(name))
        for name in SIGNALS
    }


def _propose_cutoffs(examples: DataFrame, rejection_cost: float) -> DataFrame:
    """Return the highest near-optimal cutoff per pool and signal, skipping low-gain signals."""
    signal_values = examples.select("pool", "good", "signals.*").unpivot(
        ["pool", "good"], list(SIGNALS), "signal", "value"
    )
    bin_index = ceil(log(_GRID_STEP, "value")) - 1
    cutoff = F.pow(lit(_GRID_STEP), bin_index).alias("cutoff")
    histogram = signal_values.groupBy("pool", "signal", cutoff).agg(
        count_if(~col("good")).alias("n_bad"), count_if("good").alias("n_good")
    )
    signal_window = Window.partitionBy("pool", "signal")
    cumulative_window = signal_window.orderBy(desc("cutoff"))
    gain = F.sum("n_bad").over(cumulative_window) - rejection_cost * F.sum(
        "n_good"
    ).over(cumulative_window)
    min_gain = greatest(
        F.max("gain").over(signal_window) * _GAIN_TOLERANCE,
        F.sum("n_bad").over(signal_window) * _MIN_GAIN_SHARE,
    )
    best_cutoffs = (
        histogram.withColumn("gain", gain)
        .withColumn("enough", min_gain)
        .filter(
            (col("gain") > 0) & (col("gain") >= col("enough")) & isnotnull("cutoff")
        )
        .groupBy("pool", "signal")
        .agg(F.max("cutoff").alias("cutoff"))
    )
    entries = sort_array(collect_list(struct("signal", "cutoff")))
    return best_cutoffs.groupBy("pool").agg(map_from_entries(entries).alias("cutoffs"))


def _select_min_valid_multiplier(
    holdout_df: DataFrame,
    candidate_cutoffs: DataFrame,
    max_false_rejection: float,
    alpha: float,
) -> DataFrame:
    """Select each pool's smallest multiplier with false rejections significantly below the limit."""
    max_ratio = col("worst")
    rejection_counts = [
        struct(
            lit(multiplier).alias("slack"),
            count_if(max_ratio > multiplier).alias("n_rejected"),
        )
        for multiplier in CUTOFF_MULTIPLIERS
    ]
    n_rejected = col("n_rejected")
    n_held_out = col("n_held_out")
    # Rejections never increase with the multiplier, so if a rule set passes, all looser ones do.
    return (
        lookup_join(holdout_df, candidate_cutoffs, "pool", "inner")
        .withColumn("worst", greatest(*_signal_cutoff_ratios().values()))
        .groupBy("pool")
        .agg(F.count("*").alias("n_held_out"), array(*rejection_counts).alias("trials"))
        .select("pool", n_held_out, inline("trials"))
        .filter(n_rejected <= n_held_out * max_false_rejection)
        .withColumn(
            "p_value", binomial_cdf(n_rejected, n_held_out, max_false_rejection)
        )
        .filter(col("p_value") <= alpha)
        .groupBy("pool")
        .agg(F.min(struct("slack", n_held_out, n_rejected, "p_value")).alias("choice"))
        .select("pool", "choice.*")
    )
