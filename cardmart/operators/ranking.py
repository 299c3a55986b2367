"""Row numbers, ranks and running totals over groups of any size.

A window function processes each group in a single task, and groups such as "all institutions" or
"all institutions at a date" grow with the data. These operators range-partition the rows by sort
order, rank each partition independently, and add offsets from the preceding partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count_if,
    dense_rank,
    equal_null,
    first,
    isnotnull,
    lag,
    lead,
    lit,
    rank,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from cardmart.session import get_shuffle_partitions
from cardmart.sources.scratch import checkpoint


def add_rank_columns(
    df: DataFrame,
    sort_key: Column,
    *,
    within: Sequence[str] = (),
    direction: Callable[[str], Column] = asc_nulls_last,
    then_by: Sequence[str] = (),
    accumulate: str | None = None,
) -> DataFrame:
    """Add ``row_number``, ``rank`` and ``dense_rank`` by ``sort_key`` for each ``within`` group.

    The results match the window functions of the same names, as bigints. ``then_by`` breaks ties
    for row numbers and does not affect ranks. If ``accumulate`` is set, it must name a column
    without nulls, and ``running_total`` holds its cumulative sum including the current row.
    """
    ranked_df = checkpoint(
        _rank_within_range_partitions(
            df, sort_key, within, direction, then_by, accumulate
        )
    )
    # Only a range's first group can start in an earlier range, so each has at most one offset row.
    offsets_df = broadcast(_compute_range_offsets(ranked_df))

    row_offset = coalesce("_rows_before", lit(0))
    continued_rank = when(col("_rank") == 1, col("_continued_rank"))
    rank_cols = [
        (row_offset + col("_row")).alias("row_number"),
        coalesce(continued_rank, row_offset + col("_rank")).alias("rank"),
        (coalesce("_values_before", lit(0)) + col("_dense_rank")).alias("dense_rank"),
    ]
    if accumulate:
        running_total = coalesce("_total_before", lit(0)) + col("_total")
        rank_cols.append(running_total.alias("running_total"))
    return ranked_df.join(offsets_df, ["_range", "_group"], "left").select(
        *df.columns, *rank_cols
    )


def _rank_within_range_partitions(
    df: DataFrame,
    sort_key: Column,
    within: Sequence[str],
    direction: Callable[[str], Column],
    then_by: Sequence[str],
    accumulate: str | None,
) -> DataFrame:
    group_key = struct(*within) if within else lit(0)
    sort_order = [direction("_value"), *then_by]
    # Using the source partition as the last key lets a long run of ties span several ranges.
    partitioned_df = (
        df.withColumns(
            {"_group": group_key, "_value": sort_key, "_source": spark_partition_id()}
        )
        .repartitionByRange(*within, *sort_order, "_source")
        .withColumn("_range", spark_partition_id())
        # The window would otherwise hash-partition the ranges, assigning several to some tasks.
        .repartitionById(get_shuffle_partitions(df.sparkSession), "_range")
    )
    range_window = Window.partitionBy("_range", *within)
    row_window = range_window.orderBy(*sort_order)
    rank_window = range_window.orderBy(sort_order[0])
    running_window = row_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_last = lead(lit(False), default=True).over(row_window)
    return partitioned_df.withColumns(
        {
            "_row": row_number().over(row_window),
            "_total": F.sum(accumulate or lit(0)).over(running_window),
            "_is_last": is_last,
            "_first_value": when(is_last, first("_value").over(running_window)),
            "_rank": rank().over(rank_window),
            "_dense_rank": dense_rank().over(rank_window),
        }
    )


def _compute_range_offsets(ranked_df: DataFrame) -> DataFrame:
    """Compute each range's offsets within its group from the last row of every range."""
    group_window = Window.partitionBy("_group").orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    last_rows_df = ranked_df.filter("_is_last").withColumns(
        {
            "_rows_before": coalesce(F.sum("_row").over(preceding_window), lit(0)),
            "_total_before": F.sum("_total").over(preceding_window),
            "_value_before": lag("_value").over(group_window),
        }
    )
    has_preceding_range = col("_rows_before") > 0
    continues_tie = has_preceding_range & equal_null("_value_before", "_first_value")
    last_value_is_new = ~continues_tie | (col("_rank") > 1)
    last_rank = when(last_value_is_new, col("_rows_before") + col("_rank"))
    dense_rank_offset = F.sum("_dense_rank").over(preceding_window) - count_if(
        continues_tie
    ).over(running_window)
    return last_rows_df.select(
        "_range",
        "_group",
        "_rows_before",
        "_total_before",
        dense_rank_offset.alias("_values_before"),
        when(continues_tie, F.max(last_rank).over(preceding_window)).alias(
            "_continued_rank"
        ),
    ).filter(has_preceding_range)


def assign_surrogate_keys(
    df: DataFrame, label_col: str, key: str, start: int = 1
) -> DataFrame:
    """Assign consecutive surrogate keys to the distinct values of ``label_col``.

    Values are sorted by code point with nulls last, so the keys depend only on the set of values.
    Apply ``collate`` to the column for a different order.
    """
    ranked_df = add_rank_columns(df.select(label_col).distinct(), col(label_col))
    return ranked_df.select(label_col, (col("row_number") + (start - 1)).alias(key))


def assign_new_member_keys(
    df: DataFrame, dim_df: DataFrame, label_col: str, key: str
) -> DataFrame:
    """Assign keys to non-null labels missing from the dimension, starting after its maximum key."""
    (max_key,) = dim_df.agg(zeroifnull(F.max(key))).first()
    labels_df = df.select(label_col).filter(isnotnull(label_col)).distinct()
    return assign_surrogate_keys(
        labels_df.join(dim_df, label_col, "left_anti"), label_col, key, max_key + 1
    )
