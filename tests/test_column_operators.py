"""Tests for column transformations, row selection and constraint checks."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from cardmart.errors import IntegrityError, UnknownColumnError
from cardmart.operators import columns, constraints, selection
from tests.support import make_df, collect_tuples


@pytest.fixture
def rows(spark):
    values = [(1, 10, "1.000,5"), (2, 20, None), (None, 30, "N/A")]
    return make_df(spark, values, {"a": "int", "b": "int", "text": "string"})


@pytest.mark.parametrize(
    "operation",
    [
        lambda df: columns.rename_columns(df, {"typo": "c"}),
        lambda df: columns.drop_columns(df, "a", "typo"),
        lambda df: columns.cast_columns(df, {"typo": "int"}),
        lambda df: columns.update_where(df, lit(True), {"typo": 1}),
        lambda df: columns.fill_defaults(df, {"typo": 1}),
        lambda df: columns.convert_locale_numbers(df, "typo"),
        lambda df: columns.conform_to_schema(
            df.toDF("a", "b", "typo"), {"a": "int", "b": "int"}
        ),
    ],
)
def test_rejects_unknown_columns(rows, operation):
    with pytest.raises(UnknownColumnError, match="typo"):
        operation(rows)


def test_rejects_duplicate_column_names(rows):
    with pytest.raises(ValueError, match="twice"):
        columns.rename_columns(rows, {"a": "b"})
    with pytest.raises(ValueError, match="twice"):
        columns.add_columns(rows, {"a": "int"})


def test_rename_supports_swapping_column_names(rows):
    assert columns.rename_columns(rows, {"a": "b", "b": "a"}).columns == [
        "b",
        "a",
        "text",
    ]


def test_update_where_uses_original_values_and_skips_null_conditions(rows):
    swapped_df = columns.update_where(
        rows, col("a") < 2, {"a": col("b"), "b": col("a")}
    )
    assert collect_tuples(swapped_df.select("a", "b")) == [(10, 1), (2, 20), (None, 30)]


def test_conform_to_schema_reorders_casts_and_adds_missing_columns(rows):
    schema = {"c": "date", "b": "bigint"}
    conformed_df = columns.conform_to_schema(rows.select("b"), schema)
    assert conformed_df.dtypes == list(schema.items())
    assert collect_tuples(conformed_df)[0] == (None, 10)


def test_convert_locale_numbers_is_idempotent(rows):
    converted_df = columns.convert_locale_numbers(rows, "text", on_error="null")
    reconverted_df = columns.convert_locale_numbers(converted_df, "text")
    assert [row[2] for row in collect_tuples(reconverted_df)] == [
        Decimal("1000.50"),
        None,
        None,
    ]


def test_convert_locale_numbers_rejects_non_numeric_text_but_allows_nulls(rows):
    assert (
        len(
            collect_tuples(
                columns.convert_locale_numbers(rows.filter("b < 30"), "text")
            )
        )
        == 2
    )
    with pytest.raises(PySparkException, match="text is not a number: N/A"):
        columns.convert_locale_numbers(rows, "text").collect()


def test_null_sorts_as_largest_value(rows):
    assert [row.a for row in selection.sort_rows(rows, "a").collect()] == [1, 2, None]
    descending_df = selection.sort_rows(rows, "a", descending=True)
    assert [row.a for row in descending_df.collect()] == [None, 2, 1]


def test_like_is_case_sensitive(rows):
    assert selection.filter_by_pattern(rows, "text", "%/A").count() == 1
    assert selection.filter_by_pattern(rows, "text", "%/a").count() == 0


def test_key_violations_raise_with_sample_rows(rows):
    constraints.require_empty(
        constraints.key_violations({"sound": (rows, "b")}), "bad key"
    )
    with pytest.raises(IntegrityError, match="bad key.*null_key"):
        constraints.require_empty(
            constraints.key_violations({"unsound": (rows, "a")}), "bad key"
        )
