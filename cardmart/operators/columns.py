"""Column-level DataFrame transformations with column name validation.

Spark ignores renames and drops of missing columns, and creates a new column when an update
misspells its name. This can silently lose data during a load, so these operators raise on unknown
column names.
"""

from collections.abc import Iterable, Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import DecimalType

from cardmart.errors import UnknownColumnError
from cardmart.functions.numbers import parse_locale_number
from cardmart.model import MEASURE_TYPE


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``UnknownColumnError`` if any of the given columns is missing."""
    unknown = sorted(set(names) - set(df.columns))
    if unknown:
        raise UnknownColumnError(
            f"unknown columns {unknown}; the table has {df.columns}"
        )


def _require_unique_names(names: list[str]) -> None:
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise ValueError(f"columns {duplicates} would appear twice")


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so two columns can swap names."""
    require_columns(df, new_names)
    names = [new_names.get(name, name) for name in df.columns]
    _require_unique_names(names)
    return df.toDF(*names)


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop the given columns, raising if any is missing."""
    require_columns(df, names)
    return df.drop(*names)


def add_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add null-filled columns of the given types."""
    _require_unique_names([*df.columns, *column_types])
    return df.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in column_types.items()}
    )


def cast_columns(
    df: DataFrame,
    column_types: Mapping[str, str],
    using: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Cast columns to the given types. ``using`` overrides the source expression per column."""
    require_columns(df, column_types)
    using = using or {}
    return df.withColumns(
        {
            name: using.get(name, col(name)).cast(dtype)
            for name, dtype in column_types.items()
        }
    )


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, object]
) -> DataFrame:
    """Update matching rows, evaluating the condition and all values against the original row."""
    require_columns(df, values)
    return df.withColumns(
        {
            name: when(condition, lit(value).cast(df.schema[name].dataType)).otherwise(
                df[name]
            )
            for name, value in values.items()
        }
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill nulls with per-column defaults, preserving each column's type."""
    require_columns(df, defaults)
    return df.withColumns(
        {
            name: coalesce(name, lit(default).cast(df.schema[name].dataType))
            for name, default in defaults.items()
        }
    )


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Cast and reorder columns to match ``schema``, filling missing columns with nulls."""
    if df.dtypes == list(schema.items()):
        return df
    undeclared = sorted(set(df.columns) - set(schema))
    if undeclared:
        raise UnknownColumnError(
            f"unknown columns {undeclared}; declared are {list(schema)}"
        )
    missing = {name: dtype for name, dtype in schema.items() if name not in df.columns}
    return cast_columns(add_columns(df, missing), schema).select(*schema)


def convert_locale_numbers(
    df: DataFrame,
    *names: str,
    thousands: str = ".",
    decimal: str = ",",
    dtype: DecimalType = MEASURE_TYPE,
    on_error: Literal["fail", "null"] = "fail",
) -> DataFrame:
    """Parse locale-formatted string columns, such as ``1.234,56``, into exact decimals.

    Numeric columns are left unchanged, which makes the operation idempotent. Otherwise a rerun
    would strip the decimal point as a thousands separator and multiply the value by 100.
    """
    if on_error not in ("fail", "null"):
        raise ValueError(f"on_error must be 'fail' or 'null', not {on_error!r}")
    require_columns(df, names)

    def parse_column(name: str) -> Column:
        number = parse_locale_number(name, thousands, decimal, dtype)
        if on_error == "null":
            return number
        error = raise_error(concat(lit(f"{name} is not a number: "), name))
        return coalesce(number, when(isnotnull(name), error))

    column_types = dict(df.dtypes)
    return df.withColumns(
        {name: parse_column(name) for name in names if column_types[name] == "string"}
    )
