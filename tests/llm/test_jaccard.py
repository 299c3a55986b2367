"""Tests for the Jaccard similarity join, checked against all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import duckdb
import pytest

from cardmart.expected import load_expected_sql
from cardmart.llm.jaccard import JaccardJoin, jaccard_join, deduplicate_by_group
from cardmart.llm.queries import near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    find_connected_components,
    with_conflicting_columns,
    split_words,
)
from tests.support import LARGE_DATA_CONF, assert_same_rows, settings, collect_tuples


def shingles(text: str | None, width: int) -> frozenset:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def generate_near_duplicate_texts() -> list[str | None]:
    """Generate edit chains, clusters and templated texts with similarities around any threshold."""
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "ab ab ab ab ab", "àé straße"]
    for length in (3, 8, 25, 60, 150):
        variants = [random_text(rng, length)]
        for _ in range(35):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randint(0, 3))
            )
        texts += variants
    template = random_text(rng, 80)
    texts += [f"{template} {random_text(rng, rng.randint(1, 20))}" for _ in range(40)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "session"), [(4, "0.85", {}), (2, "0.5", LARGE_DATA_CONF)]
)
def test_pairs_and_groups_match_brute_force(spark, width, threshold, session):
    texts = dict(enumerate(generate_near_duplicate_texts(), start=-5))
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    similarity = {
        (a, b): Fraction(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(shingle_sets, 2)
        if shingle_sets[a] & shingle_sets[b]
    }
    edges = [pair for pair, value in similarity.items() if value >= Fraction(threshold)]
    component_ids = find_connected_components(shingle_sets, edges)
    set_ids = find_connected_components(
        shingle_sets, [pair for pair in edges if similarity[pair] == 1]
    )

    with settings(spark, session):
        docs = with_conflicting_columns(
            documents(spark, list(texts.items())), "size", "set_id", "text_hash"
        )
        join = jaccard_join(
            docs, width=width, threshold=float(threshold), fragments=3, tile_size=8
        )
        groups = collect_by_id(join.groups())
        pairs = collect_tuples(join.pairs())
    assert {
        n: (row.n_shingles, row.set_id, row.component_id) for n, row in groups.items()
    } == {n: (len(shingle_sets[n]), set_ids[n], component_ids[n]) for n in shingle_sets}
    distinct_set_pairs = [
        (a, b) for a, b in edges if (set_ids[a], set_ids[b]) == (a, b)
    ]
    assert_same_rows(
        pairs, [(*pair, float(similarity[pair])) for pair in distinct_set_pairs]
    )


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    words = [f"w{n}" for n in range(20)]
    full_text, at_threshold, below_threshold = (
        " ".join(words[:count]) for count in (20, 17, 14)
    )
    rows = [
        (1, full_text),
        (1, full_text),
        (2, at_threshold),
        (3, below_threshold),
        (4, None),
        (5, None),
    ]
    rows += [
        (6, "two texts"),
        (6, "under one id"),
        (None, full_text),
        (None, full_text),
    ]
    docs = documents(spark, rows)
    groups = jaccard_join(docs, width=1, threshold=0.85).groups()
    assert collect_by_id(groups)[1].n_rows == 2
    retained_ids = [row.doc_id for row in deduplicate_by_group(docs, groups).collect()]
    assert sorted(retained_ids, key=str) == [1, 3, 4, 5, 6, None, None]


def test_comparison_count_is_linear_for_near_duplicate_cluster(spark, monkeypatch):
    rng = random.Random(3)
    base_text, pair_counts = random_text(rng, 200), []
    original_links_among = JaccardJoin._links_among

    def spy_links_among(join, pairs):
        pair_counts.append(pairs.count())
        return original_links_among(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_links_among", spy_links_among)
    docs = documents(
        spark, [(n, apply_random_edits(rng, base_text, 2)) for n in range(1000)]
    )
    assert {row.component_id for row in jaccard_join(docs).groups().collect()} == {0}
    assert sum(pair_counts) < 5000


def test_empty_input_returns_no_groups(spark):
    assert jaccard_join(documents(spark, [])).groups().isEmpty()


def test_query_matches_reference_sql(spark, sample_data):
    sf_dir = sample_data / "sf0.01"
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sf_dir}/documents.parquet").create_view("documents")
        expected = connection.sql(load_expected_sql(near_duplicate_groups)).fetchall()
    assert_same_rows(
        collect_tuples(near_duplicate_groups(spark, str(sf_dir))), expected
    )
