"""Detect license notices with a paragraph classifier and confirm them against templates.

A multinomial logistic regression on word unigrams and bigrams predicts a paragraph's license family
or labels it unknown. It is trained on augmented notices from :mod:`cardmart.llm.license_texts` and
background paragraphs from the corpus. Platt scaling on held-out examples calibrates the probability
that a paragraph belongs to any known family. A prediction is confirmed if the paragraph also
contains most of the n-grams of one of that family's templates.

Spark fits the model on a bounded sample. Scanning is a single column expression of built-in
functions, with the sparse weights embedded as a literal, so it requires no shuffle.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    exp,
    explode,
    from_json,
    inline,
    lit,
    log,
    lower,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cardmart.llm import license_texts
from cardmart.llm.text import find_all, let, text_or_empty, word_ngrams
from cardmart.sources.scratch import materialize
from cardmart.sources.tables import create_literal_table

UNKNOWN = "unknown"
LINE_BREAK = "\n"
BLANK_LINE = r"\n\s*\n"

_WORD_PATTERN = "[a-z0-9]+"
# N-grams made up only of these words, single letters and numbers are excluded from the vocabulary.
_STOP_WORDS = frozenset(
    "all and any are as be been by can for has in into is it later may met no not of or part see"
    " shall that the this to via with without you".split()
)
_EXAMPLES_PER_CLASS = 400
_WORD_DROPOUT = 0.03


@dataclass(frozen=True)
class LicenseModel:
    """Linear model of each license family's log odds against the unknown class.

    The log odds are ``intercepts`` plus the ``weights`` of a paragraph's n-grams. ``calibration``
    holds the Platt scaling slope and intercept, which map the combined log odds of all families to
    the probability that the paragraph is a known notice.
    """

    families: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    calibration: tuple[float, float] = (1.0, 0.0)


def train_license_model(
    docs: DataFrame,
    *,
    max_background: int = 4000,
    separator: str = LINE_BREAK,
    seed: int = 0,
) -> LicenseModel:
    """Train the classifier, using up to ``max_background`` paragraphs of ``docs`` as negatives.

    Paragraphs are sampled uniformly across documents by hash. Those that look like notices are
    excluded because they are unlabeled. If the corpus is empty, only the built-in examples are used.
    """
    notices = sorted(set(_iter_notices()))
    families = sorted({family for family, _ in notices} - {UNKNOWN})
    vocabulary = sorted(
        {
            ngram
            for _, text in notices
            for ngram in _extract_ngrams(text)
            if _is_informative(ngram)
        }
    )
    examples = materialize(
        _build_training_examples(docs, notices, max_background, separator, seed)
        .select(
            (array_position(lit([UNKNOWN, *families]), col("family")) - 1).alias(
                "label"
            ),
            let(col("words"), _distinct_ngrams).alias("ngrams"),
            (pmod(xxhash64("words", lit(seed)), lit(5)) == 0).alias("held_out"),
        )
        # The sample is small, so use one sorted partition for a deterministic summation order.
        .repartition(1)
        .sortWithinPartitions("label", "ngrams")
    )

    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "ngrams", "features")
    classifier = LogisticRegression(
        family="multinomial", regParam=1e-5, standardization=False, maxIter=60
    ).fit(vectorizer.transform(examples.filter(~col("held_out"))))
    weights = classifier.coefficientMatrix.toArray()
    intercepts = classifier.interceptVector.toArray()
    model = LicenseModel(
        families,
        (intercepts[1:] - intercepts[0]).tolist(),
        dict(
            zip(vocabulary, (weights[1:] - weights[0]).T.round(3).tolist(), strict=True)
        ),
    )

    held_out_scores = examples.filter("held_out").select(
        (col("label") > 0).cast("int").alias("label"),
        let(_log_odds(col("ngrams"), model), _log_sum_exp).alias("log_odds"),
    )
    assembler = VectorAssembler(inputCols=["log_odds"], outputCol="features")
    calibrator = LogisticRegression(regParam=1e-4, maxIter=20).fit(
        assembler.transform(materialize(held_out_scores))
    )
    return replace(
        model, calibration=(float(calibrator.coefficients[0]), calibrator.intercept)
    )


def with_licenses(
    docs: DataFrame,
    model: LicenseModel,
    *,
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
    separator: str = LINE_BREAK,
) -> DataFrame:
    """Add the columns ``findings`` (detected notices) and ``licenses`` (sorted confirmed families).

    Each finding has the zero-based ``paragraph`` index, the most likely ``family`` (ties broken by
    name), the calibrated ``probability`` that it is a known notice, its ``similarity`` to the
    closest template and a ``confirmed`` flag for reaching ``min_similarity``. Paragraphs below
    ``min_probability`` are treated as unknown and omitted. Null and empty texts have no findings.
    ``separator`` is the regex that splits paragraphs.

    By default, both single lines and multiline blocks are scanned as paragraphs, since notices are
    often hard-wrapped. Blocks are delimited by lines with no words, such as a bare comment marker.
    A block takes the index of its first line. Its finding is dropped as a duplicate if one of its
    lines has a finding for the same family, unless only the block's is confirmed.
    """
    unigram_features = [ngram for ngram in model.weights if " " not in ngram]
    templates = _typed_literal(
        _build_template_ngrams(), "map<string, array<array<string>>>"
    )
    slope, intercept = model.calibration

    def scan_paragraph(paragraph: Column, index: Column) -> Column:
        def classify(ngrams: Column, log_odds: Column) -> Column:
            best_position = array_position(log_odds, array_max(log_odds)).cast("int")
            family = element_at(lit(model.families), best_position)
            probability = 1 / (1 + exp(-slope * _log_sum_exp(log_odds) - intercept))
            similarities = transform(
                templates[family], lambda t: size(array_intersect(ngrams, t)) / size(t)
            )
            finding = struct(
                index.alias("paragraph"),
                family.alias("family"),
                probability.alias("probability"),
                array_max(similarities).alias("similarity"),
            )
            return when(probability >= min_probability, finding)

        def classify_ngrams(ngrams: Column) -> Column:
            return let(
                _log_odds(ngrams, model), lambda log_odds: classify(ngrams, log_odds)
            )

        # Every feature contains a vocabulary unigram, so paragraphs without one can be skipped.
        def classify_words(words: Column) -> Column:
            has_features = exists(words, lambda word: word.isin(unigram_features))
            return when(has_features, let(_distinct_ngrams(words), classify_ngrams))

        return let(find_all(paragraph, _WORD_PATTERN), classify_words)

    def summarize_findings(findings: Column) -> Column:
        confirmed = F.filter(findings, lambda finding: finding["confirmed"])
        families = sort_array(array_distinct(confirmed["family"]))
        return struct(families.alias("licenses"), findings.alias("findings"))

    def flag_confirmed(candidates: Column) -> Column:
        return transform(
            array_compact(candidates),
            lambda finding: finding.withField(
                "confirmed", finding["similarity"] >= min_similarity
            ),
        )

    def add_block_findings(lines: Column, line_findings: Column) -> Column:
        def scan_block(block: Column) -> Column:
            def is_new(finding: Column) -> Column:
                return ~exists(
                    line_findings,
                    lambda existing: existing["paragraph"].between(
                        block["first"], block["last"]
                    )
                    & (existing["family"] == finding["family"])
                    & (
                        existing["confirmed"] | (finding["similarity"] < min_similarity)
                    ),
                )

            block_lines = F.slice(
                lines, block["first"] + 1, block["last"] - block["first"] + 1
            )
            candidate = scan_paragraph(array_join(block_lines, " "), block["first"])
            return let(candidate, lambda finding: when(is_new(finding), finding))

        block_findings = flag_confirmed(transform(_blocks(lines), scan_block))
        return sort_array(concat(line_findings, block_findings))

    def scan_document(paragraphs: Column) -> Column:
        paragraph_findings = flag_confirmed(transform(paragraphs, scan_paragraph))
        if separator != LINE_BREAK:
            return paragraph_findings
        return let(
            paragraph_findings,
            lambda line_findings: add_block_findings(paragraphs, line_findings),
        )

    findings = let(split(lower(text_or_empty()), separator), scan_document)
    result_columns = inline(transform(array(findings), summarize_findings))
    return docs.drop("licenses", "findings").select("*", result_columns)


def _blocks(lines: Column) -> Column:
    """Return the ``first`` and ``last`` index of each run of two or more lines containing words."""
    delimiter_indices = array_compact(
        transform(lines, lambda line, i: when(~line.rlike(_WORD_PATTERN), i))
    )

    def to_ranges(delimiter_indices: Column) -> Column:
        return zip_with(
            concat(array(lit(-1)), delimiter_indices),
            concat(delimiter_indices, array(size(lines))),
            lambda before, after: struct(
                (before + 1).alias("first"), (after - 1).alias("last")
            ),
        )

    return F.filter(
        let(delimiter_indices, to_ranges), lambda block: block["last"] > block["first"]
    )


def _iter_notices() -> Iterator[tuple[str, str]]:
    """Yield ``(family, text)`` for each name and citation pair, fixed notice and hard negative."""
    for family, names in (
        license_texts.NAMES | {UNKNOWN: license_texts.OTHER_NAMES}
    ).items():
        yield from (
            (family, fmt.format(name))
            for name in names
            for fmt in license_texts.CITATIONS
        )
    yield from _iter_fixed_notices()
    yield from ((UNKNOWN, text) for text in license_texts.HARD_NEGATIVES)


def _iter_fixed_notices() -> Iterator[tuple[str, str]]:
    for family, spdx_ids in license_texts.SPDX_IDS.items():
        yield from (
            (family, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in spdx_ids
        )
    for family, sentences in license_texts.STANDARD_SENTENCES.items():
        yield from ((family, sentence) for sentence in sentences)


def _build_template_ngrams() -> dict[str, list[list[str]]]:
    """Map each family to the n-grams of its fixed notices and of minimal citations of its names."""
    citations = [
        (family, f"{prefix} {name}")
        for family, names in license_texts.NAMES.items()
        for name in names
        for prefix in (
            "under",
            "under the",
            "under a",
            "terms of the",
            "governed by the",
        )
    ]
    templates = {}
    for family, text in [*_iter_fixed_notices(), *citations]:
        templates.setdefault(family, []).append(sorted(_extract_ngrams(text)))
    return templates


def _extract_ngrams(text: str) -> set[str]:
    words = re.findall(_WORD_PATTERN, text.lower())
    return {*words, *map(" ".join, pairwise(words))}


def _is_informative(ngram: str) -> bool:
    words = set(ngram.split()) - _STOP_WORDS
    return any(len(word) > 1 and not word.isdigit() for word in words)


def _distinct_ngrams(words: Column) -> Column:
    return array_distinct(concat(words, word_ngrams(words, 2)))


def _typed_literal(value: object, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _log_odds(ngrams: Column, model: LicenseModel) -> Column:
    weights = _typed_literal(model.weights, "map<string, array<double>>")
    return aggregate(
        F.filter(ngrams, lambda ngram: ngram.isin(*model.weights)),
        _typed_literal(model.intercepts, "array<double>"),
        lambda acc, ngram: zip_with(acc, weights[ngram], lambda a, b: a + b),
    )


def _log_sum_exp(values: Column) -> Column:
    def shifted_log_sum_exp(shift: Column) -> Column:
        return shift + log(
            aggregate(values, lit(0.0), lambda acc, x: acc + exp(x - shift))
        )

    return let(array_max(values), shifted_log_sum_exp)


def _build_training_examples(
    docs: DataFrame,
    notices: list[tuple[str, str]],
    max_background: int,
    separator: str,
    seed: int,
) -> DataFrame:
    """Build rows of ``family`` and ``words`` from background paragraphs and augmented notices.

    Notices are oversampled to roughly balance the classes. Word dropout is applied to each
    variation, and about half of them are prefixed with a background paragraph.
    """
    text_hash = xxhash64("text", lit(seed))
    paragraph = let(
        split("text", separator), lambda parts: parts[pmod(text_hash, size(parts))]
    )
    candidates = docs.select(
        text_hash.alias("draw"), paragraph.alias("paragraph")
    ).dropna()
    # Pre-filter so that each partition does not send a full sample to the final top-k task.
    sample_fraction = 1.2 * max_background / max(docs.count(), 1)
    background = materialize(
        candidates.filter(col("draw") / 2.0**64 + 0.5 <= sample_fraction)
        .orderBy("draw")
        .limit(max_background)
        .filter(
            ~lower("paragraph").rlike(
                "licen[cs]|copyright|rights|public domain|permi[st]"
            )
        )
        .select(
            pmod("draw", lit(max_background // 4 + 1)).alias("slot"),
            find_all(lower("paragraph"), _WORD_PATTERN).alias("words"),
        )
    )

    families = [family for family, _ in notices]
    rows = [
        (*notice, 4 + _EXAMPLES_PER_CLASS // families.count(notice[0]))
        for notice in notices
    ]
    schema = {"family": "string", "text": "string", "variations": "int"}
    variation_hash = xxhash64("text", "variation", lit(seed))

    def should_keep_word(_: Column, index: Column) -> Column:
        return pmod(xxhash64(variation_hash, index), lit(1000)) >= 1000 * _WORD_DROPOUT

    augmented = (
        create_literal_table(docs.sparkSession, rows, schema)
        .withColumn("variation", explode(sequence(lit(1), "variations")))
        .select(
            "family",
            pmod(variation_hash, lit(max_background // 2 + 2)).alias("slot"),
            F.filter(find_all(lower("text"), _WORD_PATTERN), should_keep_word).alias(
                "words"
            ),
        )
        .join(
            background.groupBy("slot").agg(F.min("words").alias("context")),
            "slot",
            "left",
        )
        .select("family", concat(coalesce("context", array()), "words").alias("words"))
    )
    return augmented.union(background.select(lit(UNKNOWN), "words"))
