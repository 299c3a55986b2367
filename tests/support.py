"""Helpers for building small tables and comparing results."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import hypothesis
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cardmart import model
from cardmart.expected import load_expected_sql
from cardmart.sources.tables import INPUT_COLUMNS

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(24,2)": pa.decimal128(24, 2),
}

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}

_UNSCALABLE_OPERATOR_PATTERN = re.compile("CartesianProduct|NestedLoopJoin|EvalPython")

# Disable automatic broadcasts and partition coalescing so small tables are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Each example runs a Spark job, so property-based tests use a few large batches.
hypothesis_settings = hypothesis.settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def raw_row(**values) -> dict:
    """Build a sample raw row with the given column overrides."""
    return {
        "tipoentidad": 1,
        "codigoentidad": 7,
        "nombreentidad": "Banco Uno",
        "fechacorte": date(2025, 1, 31),
        "cod_uca": 1,
        "nombre_uca": "Sello A",
        "subcuenta": 85,
        "descripcion": "Saldo de cartera",
        "persona_natural": "60,00",
        "persona_juridica": 40,
        "total_tarjetas": 100,
        **values,
    }


def feed_row(line_id: int, delivery_id: int, **values) -> dict:
    """Build a sample feed row with the given column overrides."""
    sent_at = datetime(2025, 2, 10, 12, tzinfo=UTC)
    return {
        "line_id": line_id,
        "delivery_id": delivery_id,
        "sent_at": sent_at,
        **raw_row(**values),
    }


def fact_row(**values) -> dict:
    """Build a sample fact row with the given column overrides."""
    return {
        "id_tipo_entidad": 1,
        "cod_uca": 1,
        "persona_natural": 60,
        "persona_juridica": 40,
        "valor": 100,
        "id_nombre_identidad": 1,
        "id_descripcion": model.PORTFOLIO,
        "id_tipo_metrica": model.MONEY,
        "id_fecha": 20250131,
        **values,
    }


def make_arrow_table(rows: list, schema: dict[str, str]) -> pa.Table:
    """Build a typed Arrow table from dicts or tuples. Decimals may be integers or strings."""
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]

    def build_column(name: str, dtype: str) -> pa.Array:
        values = [record[name] for record in records]
        if dtype.startswith("decimal"):
            values = [None if value is None else Decimal(value) for value in values]
        return pa.array(values, _ARROW_TYPES[dtype])

    return pa.table({name: build_column(name, dtype) for name, dtype in schema.items()})


def make_df(spark: SparkSession, rows: list, schema: dict[str, str]) -> DataFrame:
    """Build a DataFrame from dicts or tuples."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_input_tables(data_dir: Path, **tables: list) -> str:
    """Write every input table to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_COLUMNS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples. Row order is not guaranteed."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def count_row_occurrences(df: DataFrame) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(collect_tuples(df))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(spark: SparkSession, query, data_dir: str) -> None:
    """Assert that the query's schema and rows match its reference SQL run in DuckDB.

    The physical plan must also be free of Cartesian products, nested loop joins and Python UDFs.
    """
    actual_df = query(spark, data_dir)
    assert not _UNSCALABLE_OPERATOR_PATTERN.search(get_physical_plan(actual_df))
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(load_expected_sql(query))
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(collect_tuples(actual_df), expected.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, comparing doubles to nine significant digits."""

    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return repr(non_float_values), repr(row)

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return type(left) is type(right) and left == right

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string, without truncating scan metadata."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings, measured in code points."""
    previous = list(range(len(right) + 1))
    for row_index, left_char in enumerate(left, start=1):
        current = [row_index]
        for diagonal, above, right_char in zip(previous, previous[1:], right):
            current.append(
                min(above + 1, current[-1] + 1, diagonal + (left_char != right_char))
            )
        previous = current
    return previous[-1]


def get_file_mtimes(root_dir: str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under `root_dir`."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root_dir).rglob("*")
        if path.is_file()
    }


def simulate_executor_loss(spark: SparkSession) -> int:
    """Drop all shuffle outputs and cached blocks, as Spark does when an executor is lost.

    Returns the number of map outputs dropped.
    """
    jsc = spark.sparkContext._jsc
    tracker = jsc.sc().env().mapOutputTracker()
    shuffle_ids = [
        int(key) for key in tracker.shuffleStatuses().keys().mkString(" ").split()
    ]
    n_lost_outputs = sum(
        tracker.getNumAvailableOutputs(shuffle_id) for shuffle_id in shuffle_ids
    )
    tracker.removeOutputsOnExecutor(jsc.sc().env().executorId())
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    return n_lost_outputs
