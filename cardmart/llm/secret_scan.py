"""Detect credentials using regexes for known formats and randomness tests for unknown ones.

Every long run of key-like characters is a candidate. It is assigned an encoding and scored by the
tests in :mod:`cardmart.llm.randomness`. Short words and identifiers can pass these tests by chance,
so the detection cutoff is fitted on the corpus with false discovery rate control. Each text also
yields *decoys*: negative samples built by concatenating its words like identifiers. The decoys give
an empirical p-value for a score under the null hypothesis of ordinary text, and the
Benjamini-Hochberg procedure selects a cutoff for each encoding and length class.

Fitting shuffles only a fixed-size histogram, and scanning requires no shuffle.
"""

import math
import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import cycle

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, concat_ws, transform

from cardmart.llm.arrays import get_column_array, limit_arrow_batches, map_chunks
from cardmart.llm.randomness import infer_encoding, randomness_p_value

# Known secret formats: assignments to credential keywords, access key IDs and hex digests.
PATTERNS = {
    "assign": (
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED_LENGTH = 6
RANDOM_KIND = "random"
KINDS = (*PATTERNS, RANDOM_KIND)

# Inclusive lower bound of each candidate length class.
LENGTH_CLASSES = (20, 28, 40, 64)

# A grade is the randomness p-value binned as ceil(-10 * log10(p)), from 0 (1.0) to 30 (0.001).
# At smaller p-values, the tests already reject randomness.
_WORST_GRADE = 30

_CANDIDATE_PATTERN = rf"([A-Za-z0-9+/_-]{{{LENGTH_CLASSES[0]},}})={{0,2}}"
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)
_DECOY_STYLES = (
    ("", str.lower),
    ("", str.title),
    ("", str.upper),
    ("_", str),
    ("/", str.title),
)

Cutoffs = Mapping[tuple[str, int], int]


def fit_cutoffs(docs: DataFrame, false_discovery_rate: float = 0.02) -> Cutoffs:
    """Fit the maximum grade flagged as a secret per encoding and length class, using all texts.

    A class gets no cutoff if its candidates are indistinguishable from ordinary text. This applies
    to every class when the corpus is empty or has only a few dozen texts. Rows are not deduplicated.
    """
    schema = "is_decoy boolean, encoding string, length_class int, grade int, n bigint"
    partial_counts = map_chunks(docs.select("text").dropna(), _count_grades, schema)
    histogram = (
        partial_counts.groupBy("is_decoy", "encoding", "length_class", "grade")
        .sum("n")
        .collect()
    )

    counts = {tuple(row[:4]): row[4] for row in histogram}
    n_decoys, n_candidates = Counter(), Counter()
    for (is_decoy, encoding, length_class, _), count in counts.items():
        n_decoys[length_class] += count * is_decoy
        n_candidates[encoding, length_class] += count * (not is_decoy)

    cutoffs = {}
    for (encoding, length_class), n_tests in n_candidates.items():
        n_discoveries = n_flagged_decoys = 0
        for grade in range(_WORST_GRADE + 1):
            n_discoveries += counts.get((False, encoding, length_class, grade), 0)
            n_flagged_decoys += counts.get((True, encoding, length_class, grade), 0)
            p_value = (n_flagged_decoys + 1) / (n_decoys[length_class] + 1)
            if (
                n_discoveries
                and p_value <= false_discovery_rate * n_discoveries / n_tests
            ):
                cutoffs[encoding, length_class] = grade
    return cutoffs


def with_secrets(docs: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Scan the full text and add ``secrets``: the ``kind``, ``start`` and ``end`` of each finding.

    Offsets are in code points and ``end`` is exclusive. Findings are sorted by start, then in
    :data:`KINDS` order. Different kinds may overlap, but a random string fully covered by pattern
    matches is not reported again. Null or empty text yields an empty array.
    """
    limit_arrow_batches(docs.sparkSession)

    @arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def find_secrets_udf(texts: pa.Array) -> pa.Array:
        return pa.array(find_secrets(texts, cutoffs), pa.list_(_SPAN_TYPE))

    return docs.withColumn("secrets", find_secrets_udf("text"))


def redact_secrets(
    docs: DataFrame, cutoffs: Cutoffs, marker: str = "[SECRET]"
) -> DataFrame:
    """Replace each finding with ``marker``, merging overlapping spans. Null text stays null."""
    limit_arrow_batches(docs.sparkSession)

    def redact_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
        segments, position = [], 0
        for _, start, end in spans:
            if start >= position:
                segments.append(text[position:start])
            position = max(position, end)
        return marker.join([*segments, text[position:]])

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(
            texts.to_pylist(), find_secrets(texts, cutoffs), strict=True
        )
        return pa.array(
            [redact_spans(*row) if row[1] else row[0] for row in texts_with_spans],
            pa.string(),
        )

    return docs.withColumn("text", redact_udf("text"))


def format_spans(secrets: Column) -> Column:
    """Format findings as a comma-separated string of ``kind:start:end`` entries."""
    span_strings = transform(
        secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return concat_ws(",", span_strings)


def find_secrets(texts: pa.Array, cutoffs: Cutoffs) -> list[list[tuple[str, int, int]]]:
    """Return the findings for each text in a batch, as described in :func:`with_secrets`."""
    findings = [[] for _ in range(len(texts))]
    coverage_masks = {}
    for kind, pattern in PATTERNS.items():
        for row_idx, match in _iter_matches(texts, pattern):
            if kind != "assign" or len(match[2]) >= MIN_ASSIGNED_LENGTH:
                findings[row_idx].append((kind, *match.span()))
                if row_idx not in coverage_masks:
                    coverage_masks[row_idx] = bytearray(len(match.string))
                coverage_masks[row_idx][match.start() : match.end()] = b"\1" * len(
                    match[0]
                )
    for row_idx, match in _iter_matches(texts, _CANDIDATE_PATTERN):
        if row_idx not in coverage_masks or not all(
            coverage_masks[row_idx][match.start(1) : match.end(1)]
        ):
            encoding, length_class, grade = _grade_token(match[1])
            if grade <= cutoffs.get((encoding, length_class), -1):
                findings[row_idx].append((RANDOM_KIND, *match.span()))
    return [sorted(spans, key=lambda span: span[1]) for spans in findings]


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    # Prefilter with Arrow's regex engine, which skips non-matching texts much faster than ``re``.
    finditer = re.compile(pattern, re.ASCII).finditer
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, pattern)
    ).to_pylist():
        for match in finditer(texts[row_idx].as_py()):
            yield row_idx, match


def _grade_token(token: str) -> tuple[str | None, int, int]:
    """Return the token's encoding, length class and randomness grade."""
    encoding = infer_encoding(token)
    p_value = randomness_p_value(token, encoding) if encoding else 0.0
    grade = min(math.ceil(-10 * math.log10(max(p_value, 1e-300))), _WORST_GRADE + 1)
    return encoding, bisect_right(LENGTH_CLASSES, len(token)) - 1, grade


def _generate_decoys(text: str) -> list[str]:
    """Generate one minimum-length decoy per length class, starting at a checksum-derived offset."""
    offset, style_idx = divmod(zlib.crc32(text.encode()), len(_DECOY_STYLES))
    separator, convert_case = _DECOY_STYLES[style_idx]
    offset %= max(len(text), 1)
    decoy = ""
    for word in cycle(
        re.finditer(r"\b[A-Za-z0-9]{1,19}\b", text[offset:] + " " + text[:offset])
    ):
        decoy += convert_case(word[0]) + separator
        if len(decoy) >= LENGTH_CLASSES[-1]:
            return [decoy[:length] for length in LENGTH_CLASSES]
    return []


def _count_grades(chunk: pa.Table) -> pa.Table:
    texts = get_column_array(chunk, "text")
    counts = Counter(
        (False, *_grade_token(match[1]))
        for _, match in _iter_matches(texts, _CANDIDATE_PATTERN)
    )
    counts.update(
        (True, *_grade_token(decoy))
        for text in texts.to_pylist()
        for decoy in _generate_decoys(text)
    )
    names = ("is_decoy", "encoding", "length_class", "grade", "n")
    types = (pa.bool_(), pa.string(), pa.int32(), pa.int32(), pa.int64())
    rows = [(*key, count) for key, count in counts.items()]
    return pa.Table.from_struct_array(
        pa.array(rows, pa.struct(zip(names, types, strict=True)))
    )
