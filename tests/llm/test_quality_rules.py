"""Test text counts against a Python reference and the calibrated cutoffs' false rejection bound."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from cardmart.llm.quality_rules import (
    apply_cutoffs,
    binomial_cdf,
    calibrate_cutoffs,
    with_text_counts,
)
from cardmart.llm.queries import quality_filter_results
from cardmart.llm.tables import read_corpus_table
from cardmart.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    runs_python,
    table,
    with_conflicting_columns,
    split_words,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABEL_SCHEMA = "doc_id bigint, quality int"


def expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_text_counts_match_brute_force_reference(spark):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices("aab#   \n", k=rng.randrange(400))) for _ in range(150)
    ]
    texts += [
        " ".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(150)
    ] + EDGE_CASE_TEXTS
    docs_df = with_conflicting_columns(
        documents(spark, list(enumerate(texts))), "n_words", "base_failed", "words"
    )
    counts_by_id = collect_by_id(
        with_text_counts(docs_df).select("doc_id", *COUNT_COLUMNS)
    )
    assert [counts_by_id[n][1:] for n in range(len(texts))] == list(
        map(expected_counts, texts)
    )


def test_binomial_cdf_matches_exact_sum(spark):
    cases = [(0, 1), (0, 90), (3, 200), (10, 200), (200, 200), (40, 1000)]
    cases_df = table(spark, cases, "k bigint, n bigint")
    for k, n, actual in cases_df.select(
        "k", "n", binomial_cdf(col("k"), col("n"), 0.05)
    ).collect():
        expected = sum(
            math.comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1)
        )
        assert actual == pytest.approx(expected, rel=1e-9)


def test_false_rejection_rate_is_bounded_when_classes_overlap(spark):
    rng = random.Random(5)

    def make_text(n_symbols: float) -> str:
        return random_text(rng, 60) + "#" * round(n_symbols)

    # Symbol counts separate low- and high-quality texts in "en", but overlap in "code".
    text_factories = {
        ("en", 1): lambda: make_text(rng.uniform(0, 3)),
        ("en", 0): lambda: make_text(rng.uniform(20, 60)),
        ("code", 1): lambda: make_text(rng.uniform(0, 50)),
        ("code", 0): lambda: make_text(rng.uniform(30, 60)),
        (None, 1): lambda: make_text(rng.uniform(0, 3)),
        (None, 0): lambda: make_text(rng.uniform(20, 60)),
    }
    cases = [case for case in text_factories for _ in range(800)]
    rows = [(n, text_factories[case](), case[0]) for n, case in enumerate(cases)]
    labels = [(n, quality) for n, (_, quality) in enumerate(cases) if n % 2]
    rows += [
        (-1, make_text(99), "rare"),
        (-2, None, "en"),
        (None, make_text(0), "en"),
        rows[1],
    ]
    labels += [(-1, 0), (None, 0), (0, None), labels[0]]

    docs_df = with_conflicting_columns(
        documents(spark, rows), "kept", "cutoffs", "signals", "stratum"
    )
    counts_df = materialize(with_text_counts(docs_df))
    cutoffs_df = calibrate_cutoffs(
        counts_df, table(spark, labels, LABEL_SCHEMA), rejection_cost=1
    )
    classified_df = apply_cutoffs(counts_df, cutoffs_df)
    kept_by_id = {row.doc_id: row.kept for row in classified_df.collect()}
    rejection_counts = Counter(
        case for n, case in enumerate(cases) if n % 2 == 0 and not kept_by_id[n]
    )

    assert classified_df.count() == len(rows) and not runs_python(classified_df)
    assert all(rejection_counts[lang, 1] <= 0.05 * 400 for lang in ("en", "code", None))
    assert (
        min(rejection_counts["en", 0], rejection_counts[None, 0]) > 380
        and rejection_counts["code", 0] > 40
    )
    assert (kept_by_id[-1], kept_by_id[-2], kept_by_id[None]) == (True, False, True)
    cutoffs_by_lang = collect_by_id(cutoffs_df)
    assert set(cutoffs_by_lang) == {"en", "code", None}
    assert all(row.p_value <= 0.1 / 4 for row in cutoffs_by_lang.values())


def test_only_base_rules_apply_without_labels(spark):
    counts_df = with_text_counts(
        documents(spark, [(1, "# a # b # c # d # e # f"), (2, "short")])
    )
    cutoffs_df = calibrate_cutoffs(counts_df, table(spark, [], LABEL_SCHEMA))
    assert {
        row.doc_id: row.kept for row in apply_cutoffs(counts_df, cutoffs_df).collect()
    } == {
        1: True,
        2: False,
    }
    assert apply_cutoffs(counts_df.limit(0), cutoffs_df).isEmpty()


def test_query_rejects_low_quality_and_keeps_high_quality_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    classified_df = quality_filter_results(spark, data_dir).filter("NOT base_failed")
    labeled_df = classified_df.join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05
