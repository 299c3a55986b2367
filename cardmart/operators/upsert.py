"""Copy-on-write upserts that rewrite only the affected files of a table."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, substring_index

from cardmart.operators.joins import lookup_join
from cardmart.sources.files import list_names
from cardmart.sources.scratch import materialize
from cardmart.sources.warehouse import Version


def get_partition_values(df: DataFrame, partition_col: str) -> list:
    """Collect the distinct values of a partition column, one per partition directory."""
    return [row[0] for row in df.select(partition_col).distinct().collect()]


def in_partitions(partition_col: str, values: Sequence) -> Column:
    """Build a predicate matching the given partitions. ``None`` matches the null partition."""
    predicate = col(partition_col).isin(
        [value for value in values if value is not None]
    )
    return predicate | isnull(partition_col) if None in values else predicate


def ensure_partitioned(draft: Version, table: str, partition_col: str) -> None:
    """Rewrite a table partitioned by ``partition_col``, unless it already is."""
    if draft.table(table).partition_by != partition_col:
        draft.save(table, draft.read(table), partition_col)


def upsert(
    draft: Version,
    table: str,
    source_df: DataFrame,
    keys: Sequence[str],
    is_delete: Column | None = None,
) -> list:
    """Replace all target rows for each key in ``source_df`` with the source rows for that key.

    Key matching is null-safe. Source rows that satisfy ``is_delete`` remove their key and are not
    inserted. ``source_df`` is read three times, so it should be materialized or cheap to compute.
    Returns the values of the affected partitions.
    """
    affected_partitions, target_df = _read_affected_partitions(
        draft, table, source_df, keys
    )
    if affected_partitions:
        inserts_df = source_df if is_delete is None else source_df.filter(~is_delete)
        source_keys_df = materialize(source_df.select(*keys).distinct())
        file_path = substring_index(col("_metadata.file_path"), "/", -3).alias("_file")
        key_files_df = target_df.select(*keys, file_path).distinct()
        matched_df = lookup_join(
            key_files_df, source_keys_df, keys, "left_semi", nulls_match=True
        )
        rewrite_df = _pop_files(
            draft, table, set(get_partition_values(matched_df, "_file"))
        )
        unchanged_df = lookup_join(
            rewrite_df, source_keys_df, keys, "left_anti", nulls_match=True
        )
        merged_df = unchanged_df.unionByName(inserts_df, allowMissingColumns=True)
        draft.insert(table, merged_df.select(*target_df.columns))
    return affected_partitions


def upsert_totals(
    draft: Version, table: str, increments_df: DataFrame, keys: Sequence[str]
) -> list:
    """Add increments to each key's stored totals and return the rewritten partition values."""
    affected_partitions, target_df = _read_affected_partitions(
        draft, table, increments_df, keys
    )
    if affected_partitions:
        sum_exprs = [
            F.sum(name).alias(name) for name in target_df.columns if name not in keys
        ]
        totals_df = target_df.unionByName(increments_df).groupBy(*keys).agg(*sum_exprs)
        draft.insert(table, totals_df, replacing=affected_partitions)
    return affected_partitions


def _pop_files(draft: Version, table: str, files: set[str]) -> DataFrame:
    """Remove the given files from the table's metadata and return their rows."""
    metadata = draft.table(table)
    affected_folders = {file.rpartition("/")[0] for file in files}
    entries = []
    for folder, path in zip(metadata.folders, draft.paths(table), strict=True):
        file_names = list_names(draft.spark, path) if folder in affected_folders else []
        entries += [f"{folder}/{name}" for name in file_names] or [folder]
    draft.tables[table] = replace(metadata, folders=sorted(files))
    removed_df = draft.read(table)
    draft.tables[table] = replace(
        metadata, folders=[name for name in entries if name not in files]
    )
    return removed_df


def _read_affected_partitions(
    draft: Version, table: str, source_df: DataFrame, keys: Sequence[str]
) -> tuple[list, DataFrame]:
    """Return the partition values in ``source_df`` and the existing rows in those partitions."""
    partition_col = draft.table(table).partition_by
    if partition_col not in keys:
        raise ValueError(f"{table} is not partitioned by one of the keys {list(keys)}")
    partition_values = get_partition_values(source_df, partition_col)
    return partition_values, draft.read(table).filter(
        in_partitions(partition_col, partition_values)
    )
