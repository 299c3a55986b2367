"""Tests for the forward algorithm (against exhaustive segmentation) and held-out accuracy."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cardmart.llm.language_id import (
    LanguageModel,
    Lattice,
    PieceTrie,
    fit_language_model,
    identify_languages,
)
from cardmart.llm.queries import language_predictions
from cardmart.llm.tables import read_corpus_table
from tests.llm.support import (
    collect_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)

PIECES = [
    piece.encode()
    for piece in (" a", " ab", "ab", "ba", "aba", "bab", "é", "aé", "b b")
]
VOCABULARY = sorted({*PIECES, *(bytes([value]) for value in range(256))})
WORDS = ["a", "ababab", "b", "baéab", "z"]


def enumerate_segmentations(data: bytes) -> list[list[int]]:
    if not data:
        return [[]]
    return [
        [piece_id, *rest]
        for piece_id, piece in enumerate(VOCABULARY)
        if data.startswith(piece)
        for rest in enumerate_segmentations(data[len(piece) :])
    ]


@pytest.fixture(scope="module")
def log_probs() -> np.ndarray:
    return np.log(np.random.default_rng(6).dirichlet(np.ones(len(VOCABULARY)), 2).T)


def test_word_likelihood_sums_over_all_segmentations(log_probs):
    model = LanguageModel(["x", "y"], PieceTrie.of(PIECES), log_probs)
    expected = [
        np.log(
            sum(
                np.exp(log_probs[piece_ids].sum(0))
                for piece_ids in enumerate_segmentations(f" {word}".encode())
            )
        )
        for word in WORDS
    ]
    assert model.word_log_likelihoods(pa.array(WORDS)) == pytest.approx(
        np.array(expected)
    )


def test_expected_counts_weight_segmentations_by_posterior(log_probs):
    counts = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(len(VOCABULARY))
    for word, count in zip(WORDS, counts):
        segmentations = enumerate_segmentations(f" {word}".encode())
        weights = [
            math.exp(log_probs[piece_ids, 0].sum()) for piece_ids in segmentations
        ]
        for piece_ids, weight in zip(segmentations, weights):
            np.add.at(expected, piece_ids, count * weight / sum(weights))
    lattice = Lattice(pa.array(WORDS), PieceTrie.of(PIECES))
    assert lattice.expected_uses(log_probs[:, 0], counts) == pytest.approx(expected)


def test_predictions_are_well_defined_for_edge_cases(spark):
    rng = random.Random(7)
    syllables = {"ab": "ab ba aba", "ru": "да не ты", "twin": "ab ba aba"}
    train_rows = [
        (1, random_text(random.Random(8), 200, s), lang)
        for lang, s in syllables.items()
    ]
    train_rows += [(2, "ignored", None), (3, "123 ...", "digits"), (4, None, "null")]
    model = fit_language_model(documents(spark, train_rows), PIECES)
    assert model.languages == ["ab", "ru", "twin"]

    mixed_language_text = f"{random_text(rng, 2000, 'ab ba')} {'да' * 50_000}"
    texts = [None, "", "12 + 3", "ДА НЕ", "abba", mixed_language_text, "日本語"]
    docs = with_conflicting_columns(
        documents(spark, list(enumerate(texts))), "score", "lang_pred"
    )
    predictions = collect_by_id(
        identify_languages(docs, model).select("doc_id", "lang_pred", "score")
    )
    assert [predictions[n].lang_pred for n in range(6)] == [
        "und",
        "und",
        "und",
        "ru",
        "ab",
        "ru",
    ]
    assert [predictions[n].score for n in range(6)] == pytest.approx(
        [0, 0, 0, 1, 0.5, 1], abs=1e-3
    )
    assert predictions[6].lang_pred in model.languages and 0 < predictions[6].score < 1


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(documents(spark, []), PIECES)
    (row,) = identify_languages(documents(spark, [(1, "words")]), model).collect()
    assert (row.lang_pred, row.score) == ("und", 0)
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_query_is_accurate_on_held_out_documents(spark, sample_data, tokenizer_dir):
    sf_dir = str(sample_data / "sf0.01")
    docs = read_corpus_table(spark, sf_dir, "documents")
    held_out = language_predictions(spark, sf_dir, tokenizer_dir).filter("held_out")
    match_counts = Counter(
        row.lang == row.lang_pred for row in held_out.join(docs, "doc_id").collect()
    )
    assert match_counts[True] > 0.98 * match_counts.total() > 250
