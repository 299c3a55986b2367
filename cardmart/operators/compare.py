"""Table comparison operators. Comparisons are null-safe and account for duplicate rows."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, pmod, struct, when, xxhash64

from cardmart.operators.joins import fits_broadcast
from cardmart.operators.selection import union_with_source_label
from cardmart.session import get_shuffle_partitions

_HASH_BUCKETS = 4096
_ROWS_PER_TASK = 250_000
_MAX_ROWS_PER_TASK = 2_000_000

# Spark's default bypass merge threshold. With more partitions, shuffle writes buffer and sort.
_STREAMED_PARTITIONS = 200


def multiset_difference(
    left: DataFrame, right: DataFrame, sides: tuple[str, str] = ("left", "right")
) -> DataFrame:
    """Return the rows whose occurrence counts differ between two tables.

    ``side`` names the table with more occurrences, and ``surplus`` is the difference. A single
    aggregation covers both directions. If either table exceeds the broadcast threshold, both are
    scanned eagerly once to size the partitions.
    """
    signed_df = left.withColumn("_sign", lit(1)).unionByName(
        right.withColumn("_sign", lit(-1))
    )
    if not (fits_broadcast(left) and fits_broadcast(right)):
        signed_df = _repartition_signed_rows(signed_df, left.columns)
    count_diff = col("_balance")
    return (
        signed_df.groupBy(*left.columns)
        .agg(F.sum("_sign").alias("_balance"))
        .filter(count_diff != 0)
        .select(
            when(count_diff > 0, sides[0]).otherwise(sides[1]).alias("side"),
            F.abs(count_diff).alias("surplus"),
            *left.columns,
        )
    )


def _repartition_signed_rows(signed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Co-locate identical rows in partitions of bounded size, preserving the sum of ``_sign``.

    Aggregating before the shuffle would hold every distinct row of an input split in memory, at
    many times its size on disk. Only skewed hash buckets are pre-aggregated: the few that exceed
    the average by a full partition, which is where heavily duplicated rows end up.
    """
    bucket = pmod(xxhash64(*columns), lit(_HASH_BUCKETS))
    bucket_sizes = dict(signed_df.groupBy(bucket).count().collect())
    row_count = sum(bucket_sizes.values())
    num_partitions = _partition_count(
        row_count, get_shuffle_partitions(signed_df.sparkSession)
    )
    skew_threshold = row_count / _HASH_BUCKETS + row_count / num_partitions
    if skewed_buckets := [
        index for index, size in bucket_sizes.items() if size > skew_threshold
    ]:
        is_skewed = bucket.isin(skewed_buckets)
        summed_df = (
            signed_df.filter(is_skewed)
            .groupBy(*columns)
            .agg(F.sum("_sign").alias("_sign"))
        )
        signed_df = signed_df.filter(~is_skewed).unionByName(summed_df)
    return signed_df.repartition(num_partitions, *columns)


def _partition_count(row_count: int, configured: int) -> int:
    target_count = max(configured, math.ceil(row_count / _ROWS_PER_TASK))
    return max(
        min(target_count, _STREAMED_PARTITIONS),
        math.ceil(row_count / _MAX_ROWS_PER_TASK),
    )


def diff_by_key(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Diff two tables, each unique on ``keys``, using a null-safe full outer join.

    Non-key columns are returned in the structs ``old`` and ``new``, which are null when the key is
    missing from that table. ``change_kind`` is inserted, deleted, updated or unchanged.
    """
    value_struct = struct(*(name for name in new_df.columns if name not in keys))
    join_key = struct(*keys).alias("_key")
    joined_df = old_df.select(join_key, value_struct.alias("old")).join(
        new_df.select(join_key, value_struct.alias("new")), "_key", "full"
    )
    change_kind = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .when(col("old") != col("new"), "updated")
        .otherwise("unchanged")
    )
    return joined_df.select("_key.*", "old", "new", change_kind.alias("change_kind"))


def row_hash(columns: Sequence[str], seed: int) -> Column:
    """Return a 64-bit hash of the columns. Unlike plain ``xxhash64``, it encodes null positions."""
    return xxhash64(
        lit(seed), *(part for name in columns for part in (isnull(name), name))
    )


def compute_group_fingerprints(df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the ``row_count`` and an order-independent 128-bit ``fingerprint`` of each group.

    Use these to compare two versions of a group without shuffling their rows.
    """
    hash_sums = [
        F.sum(row_hash(sorted(df.columns), seed).cast("decimal(28,0)")).alias(name)
        for seed, name in enumerate(("low", "high"))
    ]
    return df.groupBy(*group_cols).agg(
        count("*").alias("row_count"), struct(*hash_sums).alias("fingerprint")
    )


def row_counts(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return one row per table, with its name in ``label_col`` and its ``row_count``."""
    counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_source_label(counts, label_col)
