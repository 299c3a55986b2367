"""Tests for source mixing: token targets, blocks, shards and output rows."""

import random
import statistics
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count_if, explode, lit, sequence

from cardmart.llm.mixing import mix_sources, permute, assign_cyclic_weights
from tests.llm.support import (
    collect_by_id,
    documents,
    runs_python,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import LARGE_DATA_CONF, settings, collect_tuples

BLOCK_LENGTH = 16


def make_numbered_text(doc_id, n_words: int) -> str:
    return "\n ".join(f"{doc_id}:{position}" for position in range(n_words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    sources = ["hot"] * 80 + ["Zed"] * 20 + [None] * 15 + ["tiny"] + ["é"] * 10
    base_rows = [
        (n, make_numbered_text(n, rng.randint(1, 60)), "en", s)
        for n, s in enumerate(sources)
    ]
    edge_case_rows = [
        (900, None, None, "hot"),
        (901, " ", "en", "blank"),
        (None, "None:0", "en", "hot"),
    ]
    return [
        *base_rows,
        *edge_case_rows,
        (902, make_numbered_text(902, 3000), "en", "hot"),
        base_rows[0],
    ]


def build_mix_plan(docs_df, **options):
    weights_df = assign_cyclic_weights(docs_df)
    return mix_sources(
        docs_df, weights_df, block_length=BLOCK_LENGTH, blocks_per_shard=20, **options
    )


@pytest.fixture(scope="module")
def mixture(spark, rows):
    return build_mix_plan(
        with_conflicting_columns(
            documents(spark, rows), "size", "document", "at", "stream"
        )
    )


@pytest.fixture(scope="module")
def usage(mixture) -> dict:
    return collect_by_id(mixture.usage())


def expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / uncapped_weight
            for source, weight in weights.items()
        } | capped
        newly_capped = {s: 3 * sizes[s] for s in sizes if targets[s] > 3 * sizes[s]}
        if not newly_capped:
            return targets
        capped |= newly_capped


def test_each_source_is_sampled_to_its_capped_target(rows, usage):
    sizes, sampled_counts = Counter(), Counter()
    for doc_id, text, _, source in set(rows):
        assert usage[doc_id].size == len(split_words(text))
        assert usage[doc_id].taken <= 3 * usage[doc_id].size
        sizes[source] += usage[doc_id].size
        sampled_counts[source] += usage[doc_id].taken
    targets = expected_targets(sizes)
    assert targets["tiny"] == 3 * sizes["tiny"] and targets["blank"] == 0
    for row in usage.values():
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_counts[row.source] - row.target) <= 0.5


def test_blocks_contain_sampled_words_in_order(mixture, usage):
    blocks = mixture.blocks().collect()
    tokens_per_doc = Counter(
        token.partition(":")[0] for block in blocks for token in block.tokens
    )
    assert tokens_per_doc == {
        str(doc_id): row.taken for doc_id, row in usage.items() if row.taken
    }
    assert sorted(20 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    partial_block_counts = Counter(
        block.source for block in blocks if len(block.tokens) != BLOCK_LENGTH
    )
    assert max(partial_block_counts.values()) <= 3
    for block in blocks:
        for current_token, next_token in zip(block.tokens, block.tokens[1:]):
            doc_id, position = current_token.split(":")
            assert next_token == f"{doc_id}:{int(position) + 1}" or next_token.endswith(
                ":0"
            )


def test_documents_match_sampled_word_counts_and_preserve_whitespace(
    rows, mixture, usage
):
    texts = {doc_id: text for doc_id, text, _, _ in rows}
    mixed_rows = mixture.documents().collect()
    sampled_counts = Counter()
    for row in mixed_rows:
        sampled_counts[row.doc_id] += len(split_words(row.text))
        assert (
            row.text == texts[row.doc_id]
            or len(split_words(row.text)) < usage[row.doc_id].size
        )
    assert sampled_counts == {
        doc_id: row.taken for doc_id, row in usage.items() if row.taken
    }
    assert {row.stream for row in mixed_rows} == {"clash"}


def test_token_ids_are_packed_into_one_ordered_file_per_shard(spark, tmp_path):
    rows = [(n, "ab"[n % 2], list(range(100 * n, 100 * n + n))) for n in range(50)]
    docs_df = table(
        spark, [*rows, (50, "a", None)], "doc_id bigint, source string, ids array<int>"
    )
    mix_plan = build_mix_plan(docs_df, content="ids")
    sampled_counts = {
        row.doc_id: row.taken for row in mix_plan.usage().collect() if row.taken
    }
    assert sum(sampled_counts.values()) == sum(range(50))

    mix_plan.write_shards(str(tmp_path / "mix"))
    written_tokens = Counter()
    for shard_dir in (tmp_path / "mix").glob("shard=*"):
        (shard_file,) = shard_dir.glob("*.parquet")
        blocks = pq.read_table(shard_file).to_pylist()
        assert [block["slot"] for block in blocks] == list(range(len(blocks)))
        written_tokens.update(token for block in blocks for token in block["tokens"])
    assert (
        Counter(token // 100 for token in written_tokens.elements()) == sampled_counts
    )
    assert (
        Counter(token for row in mix_plan.documents().collect() for token in row.ids)
        == written_tokens
    )


def test_blocks_are_sampled_without_replacement_within_each_epoch(mixture):
    slots = (
        mixture.slots.filter("stream.source = 'Zed'").orderBy("shard", "slot").collect()
    )
    assert [slot.epoch for slot in slots] == sorted(slot.epoch for slot in slots)
    assert len({(slot.epoch, slot.block) for slot in slots}) == len(slots)
    first_epoch_blocks = [slot.block for slot in slots if slot.epoch == 0]
    assert (
        first_epoch_blocks
        != sorted(first_epoch_blocks)
        == list(range(len(first_epoch_blocks)))
    )


def test_mix_is_independent_of_partitioning_and_has_no_python_udf(spark, rows, mixture):
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "5"}):
        repartitioned_mix = build_mix_plan(documents(spark, rows[::-1]).repartition(7))
        assert Counter(repartitioned_mix.pieces.collect()) == Counter(
            mixture.pieces.collect()
        )
    assert not any(
        map(
            runs_python,
            (
                repartitioned_mix.usage(),
                repartitioned_mix.blocks(),
                repartitioned_mix.documents(),
            ),
        )
    )


def test_per_shard_source_counts_match_multinomial_mean_and_variance(spark):
    docs_df = documents(
        spark, [(n, "w " * 4000, "en", source) for n, source in enumerate("abc")]
    )
    weights_df = table(
        spark, [("a", 1), ("b", 3), ("c", None)], "source string, weight int"
    )
    slots_df = mix_sources(
        docs_df, weights_df, block_length=1, blocks_per_shard=40
    ).slots
    shard_counts_df = slots_df.groupBy("shard").agg(
        count_if(col("stream.source") == "a")
    )
    counts = [count for _, count in collect_tuples(shard_counts_df)]
    assert statistics.mean(counts) == 10
    assert statistics.variance(counts) == pytest.approx(40 * 0.25 * 0.75, rel=0.25)


def test_permute_is_bijective_for_any_size(spark):
    indexes_df = spark.range(1, 70).select(
        "id", explode(sequence(lit(0), col("id") - 1))
    )
    permuted_df = indexes_df.select("id", permute(col("col"), col("id"), lit(7)))
    assert sorted(collect_tuples(permuted_df)) == [
        (size, n) for size in range(1, 70) for n in range(size)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    empty_mix = build_mix_plan(documents(spark, rows))
    assert [(row.target, row.taken) for row in empty_mix.usage().collect()] == [
        (0, 0)
    ] * len(rows)
    assert empty_mix.documents().isEmpty()
