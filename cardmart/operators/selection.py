"""Filter, sort and union operators."""

from collections.abc import Collection, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    isnotnull,
    lit,
    row_number,
    spark_partition_id,
)


def filter_by_values(rows: DataFrame, **filters: object) -> DataFrame:
    """Return the rows where each named column equals the given value. Nulls never match."""
    for name, value in filters.items():
        rows = rows.filter(col(name) == value)
    return rows


def filter_isin(rows: DataFrame, column: str, values: Collection) -> DataFrame:
    """Return the rows where ``column`` is one of ``values``."""
    return rows.filter(col(column).isin(list(values)))


def filter_by_pattern(rows: DataFrame, column: str, pattern: str) -> DataFrame:
    """Return the rows where ``column`` matches a case-sensitive SQL ``LIKE`` pattern."""
    return rows.filter(col(column).like(pattern))


def sort_rows(rows: DataFrame, *columns: str, descending: bool = False) -> DataFrame:
    """Sort globally, treating null as the largest value (the opposite of Spark's default)."""
    direction = desc_nulls_first if descending else asc_nulls_last
    # Break ties by source partition so that a long run of equal keys is not sorted by one task.
    tagged_df = rows.withColumn("_source", spark_partition_id())
    return tagged_df.orderBy(*map(direction, columns), "_source").drop("_source")


def top_rows(rows: DataFrame, column: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` rows by ``column``, numbered in ``place``. Nulls are excluded.

    Ties are broken by the other columns, so the result does not depend on partitioning.
    Each task retains only its local top ``n`` rows.
    """
    order = [
        desc(column),
        *(asc_nulls_last(name) for name in rows.columns if name != column),
    ]
    top_df = rows.filter(isnotnull(column)).orderBy(*order).limit(n)
    return top_df.select(row_number().over(Window.orderBy(*order)).alias("place"), "*")


def top_rows_from_parquet(rows: DataFrame, column: str, n: int = 10) -> DataFrame:
    """Return :func:`top_rows` for a Parquet table, minimising reads of the other columns.

    A single-column scan finds the smallest of the top ``n`` values. Filtering on that threshold
    lets Parquet use its statistics to skip the pages of rows below it.
    """
    values_df = rows.select(column).orderBy(desc_nulls_last(column)).limit(n)
    return top_rows(
        rows.filter(col(column) >= values_df.agg(F.min(column)).scalar()), column, n
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more tables by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)


def union_with_source_label(
    tables: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Union tables, prepending ``label_col`` with the name of each row's source table."""
    return union_all(
        rows.select(lit(name).alias(label_col), "*") for name, rows in tables.items()
    )


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, the filter is pushed down."""
    return rows.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
