"""Test column expressions against hand-computed values and pure Python implementations."""

import calendar
import math
import re
import struct
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cardmart.functions import dates, numbers, risk, text
from tests.support import hypothesis_settings, make_df, collect_tuples

VALUE_COLUMN = "value"


def evaluate_column_function(spark, column_fn, values, data_type) -> dict:
    df = make_df(spark, [(value,) for value in values], {VALUE_COLUMN: data_type})
    return dict(
        collect_tuples(
            df.select(VALUE_COLUMN, column_fn(col(VALUE_COLUMN)).alias("result"))
        )
    )


def test_parse_locale_number(spark):
    expected = {
        "1.234.567,89": Decimal("1234567.89"),
        "-1.000,5": Decimal("-1000.50"),
        "  12,5 ": Decimal("12.50"),
        "1,239": Decimal("1.24"),
        "-0,005": Decimal("-0.01"),
        "0,004" + "9" * 50: Decimal("0.00"),
        "0" * 50 + "1": Decimal("1.00"),
        "1234.56": Decimal("123456.00"),
        "9" * 22 + ",99": Decimal("9" * 22 + ".99"),
        **dict.fromkeys(
            [None, "", "N/A", "1,2,3", "1e3", "1 000", "1\n", "9" * 22 + ",995"]
        ),
    }
    assert (
        evaluate_column_function(spark, numbers.parse_locale_number, expected, "string")
        == expected
    )


@hypothesis_settings
@given(st.lists(st.text("0123459 .,,-+e", max_size=30), min_size=40, max_size=80))
def test_parse_locale_number_matches_python_decimal(spark, raw_values):
    def parse(raw_value: str) -> Decimal | None:
        normalised = raw_value.strip(" ").replace(".", "").replace(",", ".")
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", normalised):
            return None
        number = Decimal(normalised).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=60)
        )
        return number if number.copy_abs() < 10**22 else None

    expected = {raw_value: parse(raw_value) for raw_value in raw_values}
    assert (
        evaluate_column_function(
            spark, numbers.parse_locale_number, raw_values, "string"
        )
        == expected
    )


def test_parse_locale_number_with_custom_separators(spark):
    def parse(column):
        return numbers.parse_locale_number(column, thousands=",", decimal=".")

    assert evaluate_column_function(spark, parse, ["1,234.56"], "string") == {
        "1,234.56": Decimal("1234.56")
    }


def test_float32_check_is_exact_around_powers_of_two(spark):
    def is_exact_in_float32(number: int) -> bool:
        return int(struct.unpack("f", struct.pack("f", number))[0]) == number

    values = [
        sign * (2**exponent + offset)
        for exponent in range(24, 73)
        for offset in (
            -1,
            0,
            1,
            2 ** (exponent - 24),
            -(2 ** (exponent - 24)),
            2 ** (exponent - 23),
        )
        for sign in (1, -1)
    ]
    expected = {Decimal(value): is_exact_in_float32(value) for value in values}
    expected[Decimal("4294967296.50")] = False
    assert (
        evaluate_column_function(
            spark, numbers.is_whole_float32, expected, "decimal(24,2)"
        )
        == expected
    )


def test_date_from_key_accepts_only_valid_calendar_dates(spark):
    def parse_date_key(key: int) -> date | None:
        try:
            return (
                date(key // 10000, key // 100 % 100, key % 100)
                if key >= 10**7
                else None
            )
        except ValueError:
            return None

    keys = [
        year * 10000 + month_day
        for year in (999, 1900, 2000, 2025, 9999)
        for month_day in range(1400)
    ]
    keys += [0, -20250131, 2**31 - 1, -(2**31), 100000101]
    assert evaluate_column_function(spark, dates.date_from_key, keys, "int") == {
        key: parse_date_key(key) for key in keys
    }


def test_dates_are_parsed_strictly(spark):
    invalid_dates = [
        "31/02/2024",
        "12/31/2024",
        "1/1/2024",
        "31/12/24",
        " 31/12/2024",
        "01/01/0000",
    ]
    expected = {
        "31/12/2024": date(2024, 12, 31),
        **dict.fromkeys([*invalid_dates, "01/01/+12345"]),
    }
    parsed = evaluate_column_function(
        spark, lambda column: dates.parse_date(column, "dd/MM/yyyy"), expected, "string"
    )
    assert parsed == expected


def test_month_name_accepts_only_valid_months(spark):
    expected = {1: "enero", 12: "diciembre", **dict.fromkeys([0, 13, -1, None])}
    assert (
        evaluate_column_function(spark, dates.month_name, expected, "int") == expected
    )


def test_recovers_only_month_ends_parsed_with_day_and_month_swapped(spark):
    expected = dict.fromkeys(
        date(2025, 1, 1) + timedelta(days=offset) for offset in range(730)
    )
    for year in (2023, 2024):
        for month in range(1, 13):
            last_day = calendar.monthrange(year, month)[1]
            overflow_years, misparsed_month = divmod(last_day - 1, 12)
            expected[date(year + overflow_years, misparsed_month + 1, month)] = date(
                year, month, last_day
            )
    assert (
        evaluate_column_function(
            spark, dates.month_end_before_misreading, expected, "date"
        )
        == expected
    )


def test_text_normalisation_and_tokenisation(spark):
    raw_text = "  BANCO   de Ñandú,  S.A. "
    assert (
        evaluate_column_function(spark, text.plain_form, [raw_text], "string")[raw_text]
        == "banco de ñandú, s.a."
    )
    assert (
        evaluate_column_function(spark, text.bare_form, [raw_text], "string")[raw_text]
        == "banco de nandu s a"
    )
    decomposed = "Pla\u0301sticos de la banda"
    tokens = evaluate_column_function(spark, text.content_words, [decomposed], "string")
    assert tokens[decomposed] == ["plasticos", "banda"]


def test_risk_index_with_null_or_zero_portfolio(spark):
    schema = {
        "case": "string",
        "impairment": "decimal(24,2)",
        "portfolio": "decimal(24,2)",
    }
    cases = [
        ("a", 30, 100),
        ("b", None, 100),
        ("c", 5, None),
        ("d", -5, 0),
        ("e", 0, 0),
    ]
    df = make_df(spark, cases, schema)
    default_results = dict(collect_tuples(df.select("case", risk.risk_index())))
    ieee_results = dict(collect_tuples(df.select("case", risk.risk_index("ieee"))))
    assert default_results == {"a": 0.3, "b": None, "c": None, "d": None, "e": None}
    assert math.isnan(ieee_results.pop("e"))
    assert ieee_results == {"a": 0.3, "b": None, "c": math.inf, "d": -math.inf}
    with pytest.raises(ValueError, match="on_zero"):
        risk.risk_index("zero")
