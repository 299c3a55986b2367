"""Edit-distance similarity join that avoids comparing all pairs of strings.

If a string is split into k + 1 segments, k edits leave at least one segment intact and near its
original position (Li et al., "Pass-Join", VLDB 2012), so only strings that share a segment need
comparing. However, millions of names can share a segment such as "banco de". Oversized buckets are
therefore split recursively: the shared segment is removed and the remainders are segmented again,
until the buckets are small or the remainders are too short to split. No matching pair is missed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from cardmart.operators.joins import join_in_blocks, lookup_join
from cardmart.operators.selection import union_all
from cardmart.sources.scratch import materialize

# A bucket with more strings than this on either side is split further before comparison.
BUCKET_SIZE = 64


def find_similar_pairs(
    df: DataFrame, column: str, max_edits: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return distinct pairs ``text_a < text_b`` within ``max_edits``, with distance ``edits``."""
    texts_df = df.select(col(column).alias("text")).filter(isnotnull("text")).distinct()
    entries_df = _bucket_by_length(texts_df, max_edits)
    candidate_dfs = []
    while True:
        entries_df = _split_buckets(entries_df, max_edits)
        oversized_df = materialize(
            _find_oversized_buckets(entries_df, max_edits, bucket_size)
        )
        if oversized_df.isEmpty():
            return _compare_candidates(
                union_all([*candidate_dfs, entries_df]), max_edits
            )
        flagged_df = materialize(
            lookup_join(entries_df.distinct(), oversized_df, "bucket")
        )
        candidate_dfs.append(
            flagged_df.filter(isnull("has_both_sides")).drop("has_both_sides")
        )
        entries_df = flagged_df.filter("has_both_sides").drop("has_both_sides")


def _bucket_by_length(texts_df: DataFrame, max_edits: int) -> DataFrame:
    """Bucket each string once as a pair's shorter side, and as its longer side per possible length.

    ``rest`` is the part of the string that its bucket has not matched yet, and ``span`` is the
    length of that part on the bucket's shorter side.
    """
    sides = [(False, 0), *((True, len_diff) for len_diff in range(max_edits + 1))]
    entry_structs = [
        struct(
            lit(is_longer).alias("is_longer"),
            (F.length("text") - len_diff).alias("span"),
        )
        for is_longer, len_diff in sides
    ]
    return (
        texts_df.select(
            "text", col("text").alias("rest"), inline(array(*entry_structs))
        )
        .filter(col("span") >= 0)
        .withColumn("bucket", xxhash64("span"))
    )


def _split_buckets(entries_df: DataFrame, max_edits: int) -> DataFrame:
    """Explode each entry into one new bucket per segment it could share with a matching string."""
    span, segment_idx = col("span"), col("piece")

    def get_segment_offset(index: Column) -> Column:
        return (span * index / (max_edits + 1)).cast("int")

    # Some intact segment i has at most i edits before it and max_edits - i after it.
    len_diff = F.length("rest") - span
    max_shift = when(col("is_longer"), segment_idx).otherwise(0)
    shifts = sequence(
        greatest(-max_shift, len_diff - (max_edits - segment_idx)),
        least(max_shift, len_diff + (max_edits - segment_idx)),
    )
    start = get_segment_offset(segment_idx) + col("shift") + 1
    length = get_segment_offset(segment_idx + 1) - get_segment_offset(segment_idx)
    return (
        entries_df.withColumn("piece", explode(sequence(lit(0), lit(max_edits))))
        .withColumn("shift", explode(shifts))
        .select(
            "text",
            "is_longer",
            xxhash64("bucket", segment_idx, substring("rest", start, length)).alias(
                "bucket"
            ),
            overlay("rest", lit(""), start, length).alias("rest"),
            (span - length).alias("span"),
        )
    )


def _find_oversized_buckets(
    entries_df: DataFrame, max_edits: int, bucket_size: int
) -> DataFrame:
    sizes_df = entries_df.groupBy("bucket").agg(
        count_if("is_longer").alias("longer"),
        count_if(~col("is_longer")).alias("shorter"),
        F.min("span").alias("span"),
    )
    is_oversized = (greatest("longer", "shorter") > bucket_size) & (
        col("span") > max_edits
    )
    return sizes_df.filter(is_oversized).select(
        "bucket", (least("longer", "shorter") > 0).alias("has_both_sides")
    )


def _compare_candidates(entries_df: DataFrame, max_edits: int) -> DataFrame:
    shorter_df = entries_df.filter(~col("is_longer")).select(
        "bucket", col("text").alias("shorter")
    )
    longer_df = entries_df.filter("is_longer").select(
        "bucket", col("text").alias("longer")
    )
    return (
        join_in_blocks(shorter_df, longer_df, "bucket")
        .filter(col("shorter") != col("longer"))
        .select(
            least("shorter", "longer").alias("text_a"),
            greatest("shorter", "longer").alias("text_b"),
            levenshtein("shorter", "longer", max_edits).alias("edits"),
        )
        .filter(col("edits") >= 0)
        .distinct()
    )
