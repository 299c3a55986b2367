"""Versioned Parquet tables with atomic multi-table commits.

Spark's overwrite mode deletes a table before its replacement exists and cannot swap multiple
tables atomically. Instead, every write goes to a new directory, and a small numbered JSON manifest
lists the directories that make up the current tables. Data is never deleted: readers keep the
snapshot they opened, and output from failed jobs never appears in a manifest.

    <root>/data/write=<table>-<id>/[<column>=<value>/]*.parquet
    <root>/versions/<number>.json
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from cardmart import model
from cardmart.errors import UnknownTableError
from cardmart.operators.columns import conform_to_schema
from cardmart.session import run_concurrently
from cardmart.sources import catalog, files
from cardmart.sources.layout import NULL_PARTITION, rebalance_for_write
from cardmart.sources.scratch import new_scratch_path

_PARTITION_TYPES = ("date", "int", "bigint")
_VERSIONS_DIR = "versions"


@dataclass(frozen=True)
class StoredTable:
    """A table's schema, layout and paths relative to the warehouse's data directory.

    Files are sorted by ``sort_by`` to enable data skipping on that column. For a partially
    rewritten partition, ``folders`` lists the remaining files instead of the directory.
    """

    columns: dict[str, str]
    partition_by: str | None = None
    sort_by: str | None = None
    folders: Sequence[str] = ()

    def __post_init__(self) -> None:
        # Partitions are matched by directory name, and Spark escapes values of other types.
        if (
            self.partition_by
            and self.columns.get(self.partition_by) not in _PARTITION_TYPES
        ):
            raise ValueError(
                f"{self.partition_by} is no column of type {_PARTITION_TYPES}"
            )


class Version:
    """A snapshot of a warehouse's tables. Changes are isolated until they are committed.

    ``notes`` holds job metadata committed with the tables, such as completed stages.
    """

    def __init__(self, spark: SparkSession, data_dir: str, number: int, manifest: dict):
        self.spark = spark
        self.data_dir = data_dir
        self.number = number
        self.notes = manifest.get("notes", {})
        self.tables = {
            name: StoredTable(**table)
            for name, table in manifest.get("tables", {}).items()
        }

    def table(self, name: str) -> StoredTable:
        """Return the storage metadata for the named table."""
        if name not in self.tables:
            raise UnknownTableError(f"no table {name!r} among {sorted(self.tables)}")
        return self.tables[name]

    def paths(self, name: str) -> list[str]:
        """Return the full paths to the table's data."""
        return [f"{self.data_dir}/{folder}" for folder in self.table(name).folders]

    def read(self, name: str) -> DataFrame:
        """Read a table. Filters on its partition column benefit from partition pruning."""
        table = self.table(name)
        reader = self.spark.read.schema(model.to_ddl(table.columns))
        if not (table.partition_by and table.folders):
            return reader.parquet(*self.paths(name))
        df = reader.option("basePath", self.data_dir).parquet(*self.paths(name))
        return df.select(*table.columns)

    def declare(
        self,
        name: str,
        columns: dict[str, str],
        partition_by: str | None = None,
        sort_by: str | None = None,
        *,
        if_absent: bool = False,
    ) -> None:
        """Create an empty table, replacing any existing one unless ``if_absent`` is set."""
        if not (if_absent and name in self.tables):
            self.tables[name] = StoredTable(columns, partition_by, sort_by)

    def insert(self, name: str, df: DataFrame, replacing: Collection = ()) -> None:
        """Append rows by column name, after dropping the partitions with the ``replacing`` values.

        Declared columns missing from ``df`` are filled with nulls.
        """
        table = self.table(name)
        if replacing and not table.partition_by:
            raise ValueError(f"{name} has no partitions to replace")
        dropped_partitions = {
            f"{table.partition_by}={NULL_PARTITION if value is None else value}"
            for value in replacing
        }
        retained_paths = [
            path
            for path in table.folders
            if dropped_partitions.isdisjoint(path.split("/"))
        ]
        df = conform_to_schema(df, table.columns)
        if table.partition_by:
            df = rebalance_for_write(df, table.partition_by)
        if table.sort_by:
            df = df.sortWithinPartitions(
                *filter(None, (table.partition_by, table.sort_by))
            )
        new_paths = self._write(name, df, table.partition_by)
        self.tables[name] = replace(table, folders=retained_paths + new_paths)

    def insert_routed(self, df: DataFrame, table_name: Column) -> None:
        """Append each row to the declared, unpartitioned table in ``table_name``, in one pass."""
        for folder in self._write(
            "routed", df.withColumn("target", table_name), "target"
        ):
            name = folder.rpartition("=")[2]
            table = self.table(name)
            self.tables[name] = replace(table, folders=[*table.folders, folder])

    def save(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        sort_by: str | None = None,
    ) -> None:
        """Create or replace a table from a DataFrame."""
        self.declare(name, dict(df.dtypes), partition_by, sort_by)
        self.insert(name, df)

    def save_all(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> None:
        """Save tables concurrently. Pass a callable if building a DataFrame also triggers jobs."""

        def save_table(name: str) -> None:
            source = tables[name]
            self.save(name, source() if callable(source) else source)

        run_concurrently(self.spark, [partial(save_table, name) for name in tables])

    def compact(self, name: str) -> None:
        """Rewrite a table to compact the small files left by repeated appends."""
        df, table = self.read(name), self.table(name)
        self.tables[name] = replace(table, folders=())
        self.insert(name, df if table.partition_by else df.hint("rebalance"))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a table without moving its files."""
        if new_name in self.tables:
            raise ValueError(f"table {new_name!r} already exists")
        self.tables[new_name] = self.table(name)
        self.drop(name)

    def drop(self, name: str) -> None:
        """Remove a table from the manifest without deleting its files."""
        self.table(name)
        del self.tables[name]

    def _write(self, name: str, df: DataFrame, partition_by: str | None) -> list[str]:
        write_dir = f"write={name}-{uuid.uuid4().hex}"
        path = f"{self.data_dir}/{write_dir}"
        df.write.parquet(path, partitionBy=partition_by)
        if not partition_by:
            return [write_dir]
        return [
            f"{write_dir}/{partition}"
            for partition in files.list_names(self.spark, path)
        ]


class Warehouse:
    """A directory of versioned tables that supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, history: str = _VERSIONS_DIR):
        self.spark = spark
        self.root = root
        self._history = f"{root}/{history}"

    def current(self) -> Version:
        """Return the latest committed version, or an empty one before the first commit."""
        manifest_files = files.list_names(self.spark, self._history)
        number, manifest = 0, {}
        if manifest_files:
            number = int(manifest_files[-1].removesuffix(".json"))
            manifest = json.loads(
                files.read_text(self.spark, f"{self._history}/{manifest_files[-1]}")
            )
        return Version(self.spark, f"{self.root}/data", number, manifest)

    @contextmanager
    def change(self) -> Iterator[Version]:
        """Open a transaction that yields a draft version and commits it if the block succeeds.

        Raises ``FileExistsError`` if a concurrent writer committed first.
        """
        draft = self.current()
        old_manifest = _serialize_manifest(draft)
        yield draft
        new_manifest = _serialize_manifest(draft)
        if new_manifest != old_manifest:
            files.create_text(
                self.spark,
                f"{self._history}/{draft.number + 1:010d}.json",
                new_manifest,
            )
            draft.number += 1
            if self._history == f"{self.root}/{_VERSIONS_DIR}":
                catalog.refresh_views(draft)

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.current().read(name)

    def save(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Create or replace a table from a DataFrame and return the saved table."""
        with self.change() as draft:
            draft.save(name, df, partition_by)
        return draft.read(name)

    def unused_folders(self) -> list[str]:
        """List data directories that no current table references, for retention cleanup.

        Readers of older versions and in-progress builds may still be using some of them.
        """
        version = self.current()
        manifest_paths = (
            folder for table in version.tables.values() for folder in table.folders
        )
        referenced = {"/".join(folder.split("/")[:2]) for folder in manifest_paths}
        partly_referenced = {
            folder.partition("/")[0] for folder in referenced
        } - referenced
        folders = []
        for write_dir in files.list_names(self.spark, version.data_dir):
            if write_dir in partly_referenced:
                partitions = files.list_names(
                    self.spark, f"{version.data_dir}/{write_dir}"
                )
                folders += [f"{write_dir}/{partition}" for partition in partitions]
            else:
                folders.append(write_dir)
        return [
            f"{version.data_dir}/{folder}"
            for folder in folders
            if folder not in referenced
        ]

    def staging(self, name: str) -> "Warehouse":
        """Return a durable staging area, hidden from readers, for tables to publish here later."""
        return Warehouse(self.spark, self.root, history=f"staging/{name}")


def _serialize_manifest(version: Version) -> str:
    tables = {name: asdict(table) for name, table in sorted(version.tables.items())}
    return json.dumps({"notes": version.notes, "tables": tables}, indent=1)


class Layers:
    """The raw, curated and report warehouses of a mart.

    If no location is given, they use scratch storage and are deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = location or new_scratch_path(spark, "mart")
        self.raw = Warehouse(spark, f"{self.location}/{model.RAW_LAYER}")
        self.curated = Warehouse(spark, f"{self.location}/{model.CURATED_LAYER}")
        self.reports = Warehouse(spark, f"{self.location}/{model.REPORT_LAYER}")
