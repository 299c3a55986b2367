"""Tests for the sharded language model (checked against a reference) and the perplexity filter."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import chain, product

import numpy as np
import pytest

from cardmart.llm.blocks import pack_blocks, unpack_blocks
from cardmart.llm.kneser_ney import FALLBACK_DISCOUNTS, score_documents, train_model
from cardmart.llm.perplexity_filter import apply_quantiles, classify_by_perplexity
from tests.llm.support import (
    collect_by_id,
    documents,
    random_text,
    table,
    with_conflicting_columns,
)


class ReferenceKneserNeyModel:
    """Recursive, in-memory reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts: list[str], order: int, vocabulary_size: int):
        token_counts = Counter(token for text in texts for token in self.tokens(text))
        frequent_tokens = sorted(
            (t for t in token_counts if token_counts[t] > 1),
            key=lambda t: (-token_counts[t], t),
        )
        self.words = {
            *frequent_tokens[:vocabulary_size],
            "</s>",
            *product(range(256), (False, True)),
        }
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[length] = (0, *self.estimate(Counter(counts.values())))
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def estimate(n: Counter) -> tuple:
        if not all(n[count] for count in (1, 2, 3, 4)):
            return FALLBACK_DISCOUNTS
        discounts = [
            c - (c + 1) * n[1] / (n[1] + 2 * n[2]) * n[c + 1] / n[c] for c in (1, 2, 3)
        ]
        return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS

    @staticmethod
    def tokens(text: str | None) -> list[str]:
        return re.findall(r"[a-zé0-9]+|[^\sa-zé0-9]+", (text or "").lower())

    def ngrams(self, text: str | None) -> list[tuple]:
        def encode_token(token: str) -> list:
            *leading_bytes, last_byte = token.encode()
            return (
                [token]
                if token in self.words
                else [*product(leading_bytes, [False]), (last_byte, True)]
            )

        padded = ["<s>"] * (self.order - 1) + [
            *chain(*map(encode_token, self.tokens(text))),
            "</s>",
        ]
        return [
            tuple(padded[n : n + self.order])
            for n in range(len(padded) - self.order + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / len(self.words)
        lower_order_prob = self.probability(ngram[1:])
        successor_counts = self.followers[ngram[:-1]]
        if not successor_counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = successor_counts.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(c, 3)] for c in successor_counts.values())
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(successor_counts.values())

    def perplexity(self, text: str | None) -> float:
        counts = Counter(self.ngrams(text))
        log_likelihood = sum(
            n * math.log(self.probability(ngram)) for ngram, n in counts.items()
        )
        return math.exp(-log_likelihood / (len(self.tokens(text)) + 1))


def test_pack_and_unpack_blocks_round_trip():
    rng = np.random.default_rng(9)
    columns = rng.integers(-(2**63), 2**63, (3, 1000))
    shards = rng.integers(-1, 5, 1000)
    assert (
        unpack_blocks(pack_blocks(shards, *columns), 3)
        == columns[:, np.argsort(shards, stable=True)]
    ).all()


@pytest.mark.parametrize("order", [2, 3, 5])
def test_perplexities_match_reference_model(spark, order):
    rng = random.Random(order)
    train_texts = [random_text(rng, 60, "ta ne ri so é a. 7") for _ in range(80)] + [
        None,
        "",
        "Ta ta",
    ]
    train_texts += train_texts[:10] * 2 + train_texts[:20]
    texts = (
        [random_text(rng, 40) for _ in range(20)]
        + train_texts[:5]
        + [None, "", "?!", "ta " * 40_000]
    )
    reference_model = ReferenceKneserNeyModel(train_texts, order, 150)
    assert sum(
        reference_model.probability(("ta", word)) for word in reference_model.words
    ) == pytest.approx(1)

    train_df = documents(spark, list(enumerate(train_texts)))
    model = train_model(
        train_df, order=order, vocabulary_size=150, symbols_per_shard=3000
    )
    docs_df = documents(spark, [*enumerate(texts), (0, texts[0]), (None, "no id")])
    scores = collect_by_id(
        score_documents(docs_df, model, waves=2, lookups_per_task=100)
    )
    assert model.keys.n_shards > 2 and 0 < len(model.shortlist) <= 3000
    assert scores[0].n_tokens == 2 * 41
    assert [scores.pop(n).perplexity for n in range(len(texts))] == pytest.approx(
        list(map(reference_model.perplexity, texts)), rel=1e-3
    )
    assert not scores


def test_quantiles_are_computed_per_language(spark):
    rows = [("easy", 10.0 + n, n < 19) for n in range(30)] + [(None, 500.0, False)] * 3
    rows += [("hard", 1000.0 + 10 * n, False) for n in range(30)]
    scored_df = table(spark, rows, "lang string, perplexity double, held_out boolean")
    classified_rows = apply_quantiles(
        scored_df.selectExpr("*", "9 AS n_tokens"), 0.9
    ).collect()
    assert Counter(row.lang for row in classified_rows if row.kept) == {
        "easy": 18,
        "hard": 27,
        None: 3,
    }
    assert Counter(row.bucket for row in classified_rows) == {
        "head": 23,
        "middle": 20,
        "tail": 20,
    }


def cutoffs(spark, rows, quantile: float) -> dict:
    scored_df = table(spark, rows, "lang string, perplexity double, held_out boolean")
    classified_df = apply_quantiles(
        scored_df.selectExpr("*", "9 AS n_tokens"), quantile
    )
    return dict(classified_df.select("lang", "cutoff").distinct().collect())


def test_low_resource_language_cutoff_is_independent_of_other_languages(spark):
    small_lang_rows = [("small", 90.0 + n, True) for n in range(8)] + [
        ("small", 198.0, False)
    ]
    large_lang_rows = [("large", 1000.0 + n, True) for n in range(99)]
    isolated_cutoffs = cutoffs(spark, small_lang_rows, 0.999)
    combined_cutoffs = cutoffs(spark, small_lang_rows + large_lang_rows, 0.999)
    assert 97 < isolated_cutoffs["small"] == combined_cutoffs["small"] < 198
    assert combined_cutoffs["large"] > 1098


def test_cutoff_is_robust_to_single_mislabeled_outlier(spark):
    rows = [(lang, 100.0 + n, True) for lang in ("clean", "noisy") for n in range(60)]
    cutoffs_by_lang = cutoffs(
        spark, [*rows, ("clean", 160.0, True), ("noisy", 1e6, True)], 0.999
    )
    assert cutoffs_by_lang["clean"] == cutoffs_by_lang["noisy"] < 1000


def test_cutoffs_approximate_true_quantile_across_sample_sizes(spark):
    sample_sizes = (2, 20, 998, 999, 12_000)
    rows = [
        (str(n), (1 - k / (n + 1)) ** -0.5, True)
        for n in sample_sizes
        for k in range(1, n + 1)
    ]
    cutoffs_by_lang = cutoffs(
        spark, [*rows, ("lone", 5.0, True), ("lone", 7.0, False)], 0.999
    )
    assert cutoffs_by_lang.pop("lone") == pytest.approx(7, rel=1e-3)
    assert cutoffs_by_lang == pytest.approx(
        {str(n): 0.001**-0.5 for n in sample_sizes}, rel=0.01
    )


def test_keeps_unseen_clean_text_and_rejects_noisy_text(spark):
    rng = random.Random(10)
    clean_rows = [(n, random_text(rng, 80, "ta ne ri so")) for n in range(1500)]
    noisy_rows = [
        (-n, random_text(rng, 80, "ta ne ri so ## | $$ x9")) for n in range(1, 40)
    ] + [(-99, None)]
    docs_df = with_conflicting_columns(
        documents(spark, clean_rows + noisy_rows), "perplexity", "held_out", "shard"
    )
    classified_df = classify_by_perplexity(
        docs_df, docs_df.filter("doc_id >= 300"), keep_quantile=0.99
    )
    kept_ids = {
        doc_id for doc_id, row in collect_by_id(classified_df).items() if row.kept
    }
    assert min(kept_ids) >= 0 and len(kept_ids & set(range(300))) > 285


def test_out_of_vocabulary_text_has_high_perplexity(spark):
    rng = random.Random(11)
    train_df = documents(spark, [(n, random_text(rng, 80)) for n in range(200)])
    oov_text = " ".join("".join(rng.choices("qxzjvw", k=6)) for _ in range(80))
    docs_df = documents(
        spark, [(0, random_text(rng, 80)), (1, oov_text), (2, "qx" * 50_000)]
    )
    scores = collect_by_id(
        score_documents(docs_df, train_model(train_df, vocabulary_size=20), waves=1)
    )
    assert (
        100 * scores[0].perplexity
        < scores[1].perplexity
        < scores[2].perplexity
        < math.inf
    )


def test_empty_training_set_yields_uniform_distribution(spark):
    model = train_model(documents(spark, []))
    docs_df = documents(spark, [(1, "any 2 words"), (2, None)])
    scores = collect_by_id(score_documents(docs_df, model, waves=1))
    assert scores[1].perplexity == pytest.approx(513 ** (10 / 4), rel=1e-3)
    assert scores[2].perplexity == pytest.approx(513, rel=1e-3)
    assert score_documents(documents(spark, []), model, waves=1).isEmpty()
