"""Join operators that handle skewed keys."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from cardmart.session import get_shuffle_partitions
from cardmart.sources.scratch import checkpoint, materialize

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

_SALT = "_salt"
_SALT_COUNT = "_salt_count"

# Row limits that a preview tries in order before falling back to joining the whole table.
_PREVIEW_SCAN_LIMITS = (1000, 100_000)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: JoinType = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join ``rows`` to ``lookup_df`` without letting skewed keys overload a task.

    ``lookup_df`` is broadcast if its size is within ``spark.sql.autoBroadcastJoinThreshold``.
    Otherwise both tables are shuffled, and the keys that are skewed in ``rows`` are salted. Null
    keys never match unless ``nulls_match`` is set.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if nulls_match:
        # Wrap the keys in a struct, because struct fields are compared null-safely.
        join_key = struct(*keys).alias("_key")
        joined_df = lookup_join(
            rows.select("*", join_key),
            lookup_df.select("*", join_key).drop(*keys),
            "_key",
            how,
        )
        return joined_df.drop("_key")
    return _join(rows, lookup_df, keys, how, skewed_like=rows)


def lookup_join_all(
    rows: DataFrame, lookups: Mapping[str, DataFrame], how: JoinType = "left"
) -> DataFrame:
    """Apply :func:`lookup_join` for each table in ``lookups``, which is keyed by join column.

    Skew is measured on the original input, so detecting it never recomputes an earlier join.
    """
    joined_df = rows
    for key, lookup_df in lookups.items():
        joined_df = _join(joined_df, lookup_df, [key], how, skewed_like=rows)
    return joined_df


def preview_join(
    rows: DataFrame, lookups: Mapping[str, DataFrame], limit: int
) -> DataFrame:
    """Return up to ``limit`` arbitrary rows of an inner :func:`lookup_join_all`.

    When all lookups are broadcast, Spark stops scanning early on its own. Otherwise only the keys
    of the first rows are looked up, and the whole table is joined only if too few of those match.
    """
    for scan_limit in (
        () if all(map(fits_broadcast, lookups.values())) else _PREVIEW_SCAN_LIMITS
    ):
        sample_df = materialize(rows.limit(scan_limit))
        filtered_lookups = {
            key: lookup_df.join(broadcast(sample_df.select(key)), key, "left_semi")
            for key, lookup_df in lookups.items()
        }
        matched_df = materialize(
            lookup_join_all(sample_df, filtered_lookups, "inner").limit(limit)
        )
        if matched_df.count() == limit or sample_df.count() < scan_limit:
            return matched_df
    return lookup_join_all(rows, lookups, "inner").limit(limit)


def join_in_blocks(
    left: DataFrame, right: DataFrame, key: str, block_size: int = 64
) -> DataFrame:
    """Inner-join on a key that may have many distinct rows on both sides.

    For each skewed key, the right rows are hashed into blocks and the left rows are replicated to
    every block, which distributes the key's output across tasks.
    """
    required_blocks = ceil(count("*") / block_size).alias("_blocks")
    skewed_df = materialize(
        right.groupBy(key).agg(required_blocks).filter(col("_blocks") > 1)
    )
    if skewed_df.isEmpty():
        return left.join(right, key)
    num_blocks = coalesce("_blocks", lit(1))

    def repartition_by_block(rows: DataFrame, block_id: Column) -> DataFrame:
        # Fix the partition count: coalescing by input size would reintroduce the skew.
        blocks_df = lookup_join(rows, skewed_df, key).select(
            *rows.columns, block_id.alias("_block")
        )
        return blocks_df.repartition(
            get_shuffle_partitions(rows.sparkSession), key, "_block"
        )

    replicated_df = repartition_by_block(
        left, explode(sequence(lit(0), num_blocks - 1))
    )
    hashed_df = repartition_by_block(right, pmod(xxhash64(*right.columns), num_blocks))
    return replicated_df.join(hashed_df, [key, "_block"]).drop("_block")


def _join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: JoinType,
    skewed_like: DataFrame,
) -> DataFrame:
    if not (fits_broadcast(lookup_df) or _is_file_scan(lookup_df)):
        # Spark greatly overestimates a derived table's size; materialize it to get the real size.
        lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), keys, how)
    return _salted_join(rows, lookup_df, keys, how, find_skewed_keys(skewed_like, keys))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(str(_optimized_plan(rows).stats().sizeInBytes())) <= threshold


def _is_file_scan(rows: DataFrame) -> bool:
    return _optimized_plan(rows).nodeName() == "LogicalRelation"


def _optimized_plan(rows: DataFrame):
    return rows._jdf.queryExecution().optimizedPlan()


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the skewed keys, including null, and the number of salt values each one needs.

    A key is skewed if it has more rows than the average shuffle partition, so there are always
    fewer skewed keys than partitions.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    counts_df = rows.groupBy(*keys).agg(count("*").alias("_rows"))
    avg_partition_rows = counts_df.agg(F.sum("_rows") / num_partitions).scalar()
    salt_count = ceil(col("_rows") / avg_partition_rows).cast("int")
    return counts_df.select(*keys, salt_count.alias(_SALT_COUNT)).filter(
        col(_SALT_COUNT) > 1
    )


def _salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: JoinType,
    skewed_df: DataFrame,
) -> DataFrame:
    # Match skewed keys as structs so that null keys are salted too.
    skewed_df = checkpoint(skewed_df.select(struct(*keys).alias("_hot"), _SALT_COUNT))
    salt_count = coalesce(_SALT_COUNT, lit(1))

    def add_salt_count(df: DataFrame) -> DataFrame:
        return df.withColumn("_hot", struct(*keys)).join(
            broadcast(skewed_df), "_hot", "left"
        )

    # Salting by source partition separates even identical rows and is stable across task retries.
    salted_df = add_salt_count(rows).select(
        *rows.columns, (spark_partition_id() % salt_count).alias(_SALT)
    )
    replicated_df = add_salt_count(lookup_df).select(
        *lookup_df.columns, explode(sequence(lit(0), salt_count - 1)).alias(_SALT)
    )
    return salted_df.join(replicated_df, [*keys, _SALT], how).drop(_SALT)


def lookup_dimension_key(
    rows: DataFrame, dim_df: DataFrame, label_col: str, key: str
) -> DataFrame:
    """Replace ``label_col`` with the dimension's ``key``, without adding or dropping rows.

    Null and unmatched labels get a null key. Duplicate dimension labels use their smallest key.
    """
    dim_keys_df = dim_df.groupBy(label_col).agg(F.min(key).alias(key))
    return lookup_join(rows, dim_keys_df, label_col).drop(label_col)


def find_unmatched_keys(rows: DataFrame, dim_df: DataFrame, key: str) -> DataFrame:
    """Return the keys missing from the dimension, including null, with their ``row_count``."""
    key_counts_df = rows.groupBy(key).agg(count("*").alias("row_count"))
    return key_counts_df.join(dim_df, key, "left_anti")
