"""Database-style integrity constraints, implemented as checks that report every violation."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from cardmart.errors import IntegrityError
from cardmart.operators.selection import union_with_source_label, filter_not_null
from cardmart.sources.tables import create_literal_table

_MAX_ERROR_EXAMPLES = 5


def require_empty(violations_df: DataFrame, message: str) -> None:
    """Raise ``IntegrityError`` with a few example rows if there are any violations."""
    # An unordered limit would scan the partitions in successive jobs, and usually needs them all.
    examples = violations_df.orderBy(*violations_df.columns).take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise IntegrityError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def key_violations(candidates: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Return the null and duplicate values of each ``candidate`` key, given as (table, column)."""
    key_dfs = {
        name: df.select(key).toDF("key_value") for name, (df, key) in candidates.items()
    }
    is_null = isnull("key_value")
    return (
        union_with_source_label(key_dfs, "candidate")
        .groupBy("candidate", "key_value")
        .agg(count("*").alias("row_count"))
        .filter(is_null | (col("row_count") > 1))
        .withColumn("problem", when(is_null, "null_key").otherwise("repeated_key"))
    )


def count_column_violations(
    df: DataFrame, not_null: Sequence[str], max_length: Mapping[str, int]
) -> DataFrame:
    """Count the rows that violate each not-null and maximum-length constraint in a single scan."""
    rules = [(name, "not_null", isnull(name)) for name in not_null]
    rules += [
        (name, "max_length", length(name) > limit) for name, limit in max_length.items()
    ]
    results = [
        struct(
            lit(name).alias("column_name"),
            lit(rule).alias("rule_name"),
            count_if(is_violation).alias("violations"),
        )
        for name, rule, is_violation in rules
    ]
    counts_df = df.agg(
        array(*results).alias("results"), count("*").alias("checked_rows")
    )
    return counts_df.select(inline("results"), "checked_rows")


def count_foreign_key_violations(
    df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    validators: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Count the orphan rows and distinct orphan keys for each foreign key column.

    ``validators`` holds predicates for additional key columns that have no dimension table. Null
    keys never match a dimension. The table is scanned once and aggregated to its distinct keys,
    and only those are validated.
    """
    validators = validators or {}
    keys = [*dimensions, *validators]
    key_counts_df = (
        df.unpivot([], keys, "key_column", "key_value")
        .groupBy("key_column", "key_value")
        .agg(count("*").alias("rows"))
    )
    dim_keys_df = union_with_source_label(
        {
            key: dim_df.select(dim_df[key].alias("key_value"))
            for key, dim_df in dimensions.items()
        },
        "key_column",
    )
    joined_df = key_counts_df.join(
        dim_keys_df.distinct().withColumn("listed", lit(True)),
        ["key_column", "key_value"],
        "left",
    )
    valid_flags = [
        when((col("key_column") == key) & is_valid(col("key_value")), True)
        for key, is_valid in validators.items()
    ]
    is_orphan = isnull(coalesce("listed", *valid_flags))
    counts_df = joined_df.groupBy("key_column").agg(
        F.sum("rows").alias("fact_rows"),
        F.sum(when(is_orphan, col("rows"))).alias("orphan_rows"),
        F.sum(when(isnull("key_value"), col("rows"))).alias("null_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    )
    return fill_missing_counts(counts_df, ["key_column"], [(key,) for key in keys])


def check_functional_dependencies(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Check whether the first column of each pair determines the second, ignoring nulls."""

    def to_struct(determinant: str, dependent: str) -> Column:
        return struct(
            lit(determinant).alias("determinant"),
            lit(dependent).alias("dependent"),
            col(determinant).cast("string").alias("given"),
            col(dependent).cast("string").alias("found"),
        )

    distinct_df = df.select(
        *sorted({name for pair in pairs for name in pair})
    ).distinct()
    value_pairs_df = distinct_df.select(
        inline(array(*(to_struct(*pair) for pair in pairs)))
    )
    counts_df = (
        filter_not_null(value_pairs_df, "given", "found")
        .groupBy("determinant", "dependent", "given")
        .agg(count_distinct("found").alias("dependents"))
        .groupBy("determinant", "dependent")
        .agg(
            count("*").alias("determinant_values"),
            count_if(col("dependents") > 1).alias("violating_values"),
            F.max("dependents").alias("most_dependents"),
        )
    )
    report_df = fill_missing_counts(counts_df, ["determinant", "dependent"], pairs)
    return report_df.withColumn("holds", col("violating_values") == 0)


def fill_missing_counts(
    counts_df: DataFrame, keys: Sequence[str], expected: Sequence[tuple]
) -> DataFrame:
    """Return a row for each expected key combination, filling missing counts with 0."""
    expected_df = create_literal_table(
        counts_df.sparkSession, expected, dict.fromkeys(keys, "string")
    )
    return expected_df.join(counts_df, list(keys), "left").fillna(0)
