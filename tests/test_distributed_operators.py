"""Test operators that avoid single-task bottlenecks against simple reference implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collate,
    dense_rank,
    desc_nulls_first,
    desc_nulls_last,
    explode,
    lit,
    raise_error,
    rand,
    rank,
    spark_partition_id,
    when,
    xxhash64,
)

from cardmart.operators import compare
from cardmart.operators.compare import (
    diff_by_key,
    compute_group_fingerprints,
    multiset_difference,
)
from cardmart.operators.components import connected_components
from cardmart.operators.joins import (
    preview_join,
    find_skewed_keys,
    join_in_blocks,
    lookup_join,
    lookup_dimension_key,
)
from cardmart.operators.ranking import assign_surrogate_keys, add_rank_columns
from cardmart.operators.sampling import number_duplicates, stratified_sample
from cardmart.operators.similarity import find_similar_pairs
from tests.support import (
    LARGE_DATA_CONF,
    edit_distance,
    make_df,
    count_row_occurrences,
    get_physical_plan,
    settings,
    collect_tuples,
)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


def max_partition_size(df) -> int:
    return max(
        size for _, size in collect_tuples(df.groupBy(spark_partition_id()).count())
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a third have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 500)
    return spark.range(6000, numPartitions=24).select(
        key.alias("key"), lit("x").alias("own")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_standard_join(spark, skewed, how):
    rows = [(0, "hot"), (0, "twice"), (7, "cold"), (999, "unused"), (None, "null")]
    lookup_df = make_df(spark, rows, {"key": "bigint", "label": "string"})
    assert count_row_occurrences(
        lookup_join(skewed, lookup_df, "key", how)
    ) == count_row_occurrences(skewed.join(lookup_df, "key", how))


def test_salted_lookup_spreads_hot_and_null_keys(spark, skewed):
    lookup_df = spark.range(500).select(
        col("id").alias("key"), col("id").alias("label")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert {
            key for key, _ in collect_tuples(find_skewed_keys(skewed, ["key"]))
        } == {0, None}
        assert max_partition_size(skewed.join(lookup_df, "key", "left")) >= 2000
        assert max_partition_size(lookup_join(skewed, lookup_df, "key")) < 1000


def test_lookup_can_match_null_keys(spark, skewed):
    lookup_df = make_df(spark, [(None, "null")], {"key": "bigint", "label": "string"})
    matched_df = lookup_join(skewed, lookup_df, "key", "inner", nulls_match=True)
    assert count_row_occurrences(matched_df) == {(None, "x", "null"): 2000}


def test_dimension_key_lookup_preserves_row_count(spark):
    df = make_df(spark, [("a",), ("a",), ("A",), (None,)], {"name": "string"})
    dimension_df = make_df(
        spark, [("a", 5), ("a", 2), (None, 9)], {"name": "string", "id": "int"}
    )
    assert count_row_occurrences(
        lookup_dimension_key(df, dimension_df, "name", "id")
    ) == {(2,): 2, (None,): 2}


@pytest.mark.parametrize("within", [[], ["group"]])
@pytest.mark.parametrize(
    "direction", [asc_nulls_last, desc_nulls_first, desc_nulls_last]
)
def test_rank_columns_match_window_functions(spark, within, direction):
    rng = random.Random(3)
    rows = [
        (n, rng.choice([None, 1, 1, 1, 1, n]), rng.choice([None, 5, 5, 5, n % 40]))
        for n in range(600)
    ]
    df = make_df(
        spark, rows, {"id": "int", "group": "int", "value": "int"}
    ).repartition(7)
    rank_window = Window.partitionBy(*within).orderBy(direction("value"))
    row_window = Window.partitionBy(*within).orderBy(direction("value"), "id")
    expected_df = df.select(
        "*",
        F.row_number().over(row_window),
        rank().over(rank_window),
        dense_rank().over(rank_window),
        F.sum("id").over(row_window),
    )
    actual_df = add_rank_columns(
        df,
        col("value"),
        within=within,
        direction=direction,
        then_by=["id"],
        accumulate="id",
    )
    assert count_row_occurrences(actual_df) == count_row_occurrences(expected_df)


def test_ranking_spreads_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(4000, numPartitions=16).select(lit(1).alias("value"))
    ranked_df = add_rank_columns(duplicates_df, col("value"))
    assert count_row_occurrences(ranked_df) == {
        (1, row_number, 1, 1): 1 for row_number in range(1, 4001)
    }
    assert max_partition_size(ranked_df) <= 2000


def test_ranking_uses_one_partition_per_range(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        ranked_df = add_rank_columns(spark.range(64_000), xxhash64("id"))
    assert max_partition_size(ranked_df) < 1500


def test_block_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(600).select((col("id") > 2).alias("key"), "id")
    left_df = df.toDF("key", "one")
    right_df = df.toDF("key", "other")
    pairs_df = join_in_blocks(left_df, right_df, "key", block_size=16)
    assert pairs_df.distinct().count() == pairs_df.count() == 597**2 + 3**2
    assert max_partition_size(pairs_df) < 597**2 / 3


@pytest.mark.parametrize(("first_listed", "rows_read"), [(0, 1000), (150_000, 200_000)])
def test_preview_join_stops_scanning_after_enough_matches(
    spark, first_listed, rows_read
):
    scan_guard = when(col("id") > 2 * rows_read, raise_error("read too far"))
    df = spark.range(200_000, numPartitions=1).select(
        scan_guard.otherwise(col("id")).alias("id")
    )
    matches = collect_tuples(
        preview_join(df, {"id": spark.range(first_listed, 300_000)}, 10)
    )
    assert len(set(matches)) == 10 and min(matches) >= (first_listed,)


def test_surrogate_keys_follow_code_point_order_regardless_of_partitioning(spark):
    names = ["Falso", "a", "Éxito", "～", "\U0001f3e6", None]
    df = make_df(spark, [(name,) for name in reversed(names * 3)], {"name": "string"})
    expected = {name: key for key, name in enumerate(names, start=10)}
    for num_partitions in (1, 5):
        keyed_df = assign_surrogate_keys(
            df.repartition(num_partitions), "name", "id", start=10
        )
        assert dict(collect_tuples(keyed_df)) == expected


def test_surrogate_keys_respect_collation(spark):
    df = make_df(spark, [("Falso",), ("Éxito",)], {"name": "string"})
    collated_df = df.select(collate("name", "es").alias("name"))
    assert dict(assign_surrogate_keys(collated_df, "name", "id").collect()) == {
        "Éxito": 1,
        "Falso": 2,
    }


def test_connected_components_on_chain_hub_and_random_edges(spark):
    rng = random.Random(5)
    chain = rng.sample(range(200), 200)
    edges = (
        list(zip(chain, chain[1:]))
        + [(999, leaf) for leaf in range(300, 500)]
        + [(7, 7)]
    )
    edges += [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(60)]

    component_ids = {node: node for edge in edges for node in edge}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )

    actual_df = connected_components(
        make_df(spark, edges, {"a": "int", "b": "int"}), "a", "b"
    )
    assert sorted(collect_tuples(actual_df)) == sorted(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize(
    ("max_edits", "bucket_size"), [(2, 1000), (2, 3), (1, 3), (3, 8)]
)
def test_similar_pairs_match_brute_force_comparison(spark, max_edits, bucket_size):
    rng = random.Random(max_edits)
    texts = {
        prefix + "".join(rng.choices("abñ\U0001f3e6", k=rng.randrange(7))) + suffix
        for prefix, suffix in [("", ""), ("banco ", " sa"), ("banca ", "")]
        for _ in range(70)
    }
    expected = [
        (a, b, distance)
        for a, b in combinations(sorted(texts), 2)
        if (distance := edit_distance(a, b)) <= max_edits
    ]
    df = make_df(
        spark, [(text,) for text in [*texts, *texts, None]], {"name": "string"}
    )
    assert (
        sorted(collect_tuples(find_similar_pairs(df, "name", max_edits, bucket_size)))
        == expected
    )


def test_duplicates_are_numbered_across_blocks(spark):
    duplicate_counts = {"a": 25, None: 10, "b": 1}
    expected = [
        (text, n, i + 1) for text, n in duplicate_counts.items() for i in range(n)
    ]
    df = make_df(spark, [(text,) for text, *_ in expected], {"text": "string"})
    assert count_row_occurrences(number_duplicates(df, block=10)) == Counter(expected)


def test_stratified_sample_is_exact_unbiased_and_independent_of_partitioning(spark):
    stratum_col = (
        when(col("id") < 60_000, 1).when(col("id") < 60_101, 2).alias("stratum")
    )
    value_col = when(col("id") >= 20_000, col("id")).alias("value")
    df = spark.range(60_102).select(stratum_col, value_col)

    sample = collect_tuples(stratified_sample(df, ["stratum"], one_in=100, seed=1))
    sample_sizes = Counter((stratum, size) for stratum, _, size in sample)
    assert sample_sizes == {(1, 60_000): 600, (2, 101): 2, (None, 1): 1}
    # In the large stratum, a third of the rows are identical and a third have values above 40,000.
    bucket_counts = Counter(
        (value or 0) // 20_000 for stratum, value, _ in sample if stratum == 1
    )
    assert all(150 < count < 250 for count in bucket_counts.values())

    shuffled_df = df.orderBy(rand(1)).repartition(3)
    assert count_row_occurrences(
        stratified_sample(shuffled_df, ["stratum"], 100, seed=1)
    ) == Counter(sample)
    assert count_row_occurrences(
        stratified_sample(df, ["stratum"], 100, seed=2)
    ) != Counter(sample)


def test_duplicates_are_sampled_uniformly_in_small_strata(spark):
    # Each of 4,000 strata has three distinct rows occurring 1, 3 and 6 times; one row is sampled.
    value_col = explode(lit([1] + [3] * 3 + [6] * 6)).alias("value")
    sample_df = stratified_sample(
        spark.range(4000).select("id", value_col), ["id"], one_in=100, seed=1
    )
    value_counts = Counter(value for _, value, _ in collect_tuples(sample_df))
    assert value_counts.total() == 4000
    assert value_counts == pytest.approx({1: 400, 3: 1200, 6: 2400}, abs=100)


COLUMNS = {"a": "int", "b": "int"}


def test_multiset_difference_counts_duplicates_in_both_directions(spark):
    left_df = make_df(spark, [(1, None)] * 3 + [(2, 2)], COLUMNS)
    right_df = make_df(spark, [(1, None), (2, 2), (None, 1)], COLUMNS)
    diff_df = multiset_difference(left_df, right_df)
    assert set(collect_tuples(diff_df)) == {("left", 2, 1, None), ("right", 1, None, 1)}


def test_multiset_difference_repartitions_input_splits_before_aggregating(spark):
    left_df = spark.range(600_000, numPartitions=2)
    right_df = spark.range(600_000, 900_000, numPartitions=2)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        diff_df = multiset_difference(left_df, right_df)
        pre_shuffle_plan = get_physical_plan(diff_df).partition("Exchange ")[2]
        assert "Range" in pre_shuffle_plan and "Aggregate" not in pre_shuffle_plan
        assert max_partition_size(diff_df) < 250_000
        assert diff_df.count() == 900_000


def test_multiset_difference_spreads_duplicate_rows_across_partitions(skewed):
    repartitioned_df = compare._repartition_signed_rows(
        skewed.withColumn("_sign", lit(1)), skewed.columns
    )
    assert max_partition_size(repartitioned_df) < 500


def test_multiset_difference_matches_counter_subtraction_on_skewed_data(skewed):
    modified_df = skewed.withColumn("key", when(col("key") != 7, col("key") * 2))
    left_counts = count_row_occurrences(skewed)
    right_counts = count_row_occurrences(modified_df)
    expected = Counter(
        (side, surplus, *row)
        for side, counts in (
            ("left", left_counts - right_counts),
            ("right", right_counts - left_counts),
        )
        for row, surplus in counts.items()
    )
    assert count_row_occurrences(multiset_difference(skewed, modified_df)) == expected
    assert multiset_difference(skewed, skewed).isEmpty()
    assert multiset_difference(skewed.limit(0), modified_df.limit(0)).isEmpty()


@pytest.mark.parametrize("row_count", [0, 10**6, 10**8, 10**10, 10**12])
def test_multiset_difference_bounds_rows_per_partition(row_count):
    assert row_count / compare._partition_count(row_count, configured=8) <= 2_000_000


def test_diff_by_key_is_null_safe_for_keys_and_values(spark):
    old_df = make_df(spark, [(None, None), (1, None), (2, 2)], COLUMNS)
    new_df = make_df(spark, [(None, None), (1, 0), (3, None)], COLUMNS)
    change_kinds = dict(
        collect_tuples(diff_by_key(old_df, new_df, ["a"]).select("a", "change_kind"))
    )
    assert change_kinds == {
        None: "unchanged",
        1: "updated",
        2: "deleted",
        3: "inserted",
    }


def test_fingerprints_ignore_row_order_but_reflect_nulls_and_duplicates(spark):
    groups = {
        "base": [(1, None), (1, None), (2, 3)],
        "reordered": [(2, 3), (1, None), (1, None)],
        "null moved": [(None, 1), (None, 1), (2, 3)],
        "other repeat": [(1, None), (2, 3), (2, 3)],
    }
    fingerprints = {
        name: compute_group_fingerprints(
            make_df(spark, rows, COLUMNS).withColumn("g", lit(0)), "g"
        ).first()
        for name, rows in groups.items()
    }
    assert fingerprints["base"] == fingerprints["reordered"]
    assert len(set(fingerprints.values())) == 3
