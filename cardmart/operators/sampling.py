"""Exact-size random sampling that is independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expm1,
    least,
    lit,
    log1p,
    sequence,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

from cardmart.operators.compare import row_hash
from cardmart.operators.joins import lookup_join
from cardmart.operators.ranking import add_rank_columns

# Duplicates of a row are numbered in blocks of this size to distribute the work across tasks.
DUPLICATE_BLOCK_SIZE = 100_000

# Rows with at most this many copies do not need to be identified in advance.
SMALL_DUPLICATE_COUNT = 4


def stratified_sample(
    df: DataFrame, strata: Sequence[str], one_in: int, seed: int
) -> DataFrame:
    """Sample one in ``one_in`` rows from each stratum, rounded up, and add ``stratum_rows``.

    Every row, duplicates included, gets a uniform score derived from its content hash, and the
    lowest scores in each stratum are selected. Most rows are filtered out before any shuffle: a
    row's minimum score is at least its normalised hash divided by its number of copies, and the few
    heavily duplicated rows are identified by hash alone.
    """
    stratum_sizes_df = df.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    hashed_df = df.withColumn("_hash", row_hash(df.columns, seed))
    hashed_df = lookup_join(hashed_df, stratum_sizes_df, strata, nulls_match=True)

    # Reject scores above this threshold (Meng, ICML 2013). By the Chernoff bound, the probability
    # that the margin leaves too few candidates is below 1e-23.
    sample_size = ceil(col("stratum_rows") / one_in)
    score_threshold = (sample_size + 12 * sqrt(sample_size) + 100) / col("stratum_rows")
    min_copies = _hash_to_unit_interval(col("_hash")) / score_threshold
    frequent_hashes_df = (
        hashed_df.filter(min_copies > SMALL_DUPLICATE_COUNT)
        .groupBy("_hash", "stratum_rows")
        .agg(count("*").alias("_many"))
        .filter(col("_many") >= min_copies)
    )
    candidates_df = (
        lookup_join(hashed_df, frequent_hashes_df, ["_hash", "stratum_rows"])
        .filter(coalesce("_many", lit(SMALL_DUPLICATE_COUNT)) >= min_copies)
        .drop("_many")
    )

    # The first of n copies gets the minimum of n uniform scores; the other copies score above it.
    min_score = -expm1(log1p(-_hash_to_unit_interval(col("_hash"))) / col("copies"))
    other_score = min_score + (1 - min_score) * _hash_to_unit_interval(
        xxhash64("_hash", "copy_no")
    )
    score = when(col("copy_no") == 1, min_score).otherwise(other_score)
    eligible_df = number_duplicates(candidates_df).filter(score <= score_threshold)
    ranked_df = add_rank_columns(eligible_df, score, within=strata, then_by=df.columns)
    return ranked_df.filter(col("row_number") <= sample_size).select(
        *df.columns, "stratum_rows"
    )


def _hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to the interval [0, 1)."""
    return shiftrightunsigned(hash_col, 11) / 2.0**53


def number_duplicates(df: DataFrame, block: int = DUPLICATE_BLOCK_SIZE) -> DataFrame:
    """Add ``copies``, each row's occurrence count, and ``copy_no``, its 1-based duplicate index."""
    counts_df = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    copies = col("copies")
    block_start = col("_first")
    single_block_df = counts_df.filter(copies <= block).withColumn("_first", lit(1))
    multi_block_df = (
        counts_df.filter(copies > block).withColumn(
            "_first", explode(sequence(lit(1), copies, lit(block)))
        )
        # Fix the partition count so these few rows are not coalesced back into one partition.
        .repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    )
    copy_numbers = sequence(block_start, least(block_start + (block - 1), copies))
    return single_block_df.unionByName(multi_block_df).select(
        *counts_df.columns, explode(copy_numbers).alias("copy_no")
    )
