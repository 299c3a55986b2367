"""Exact numeric parsing and arithmetic helpers shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    get,
    greatest,
    lit,
    log2,
    replace,
    size,
    sort_array,
    trim,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from cardmart.model import MEASURE_TYPE, TOTAL_TYPE

# A plain cast is too lenient: it trims whitespace and accepts exponents and non-ASCII digits.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_PLAIN_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"

_FLOAT32_FRACTION_BITS = 23


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed string of digits as a 64-bit integer."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_plain_number(text: Column, kind: DecimalType = MEASURE_TYPE) -> Column:
    """Parse a string like ``-1234.56`` as a decimal, rounding half away from zero."""
    return when(text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast(kind))


def parse_locale_number(
    text: Column | str,
    thousands: str = ".",
    decimal: str = ",",
    kind: DecimalType = MEASURE_TYPE,
) -> Column:
    """Parse a locale-formatted string like ``1.234,56`` as a decimal.

    The thousands separator is removed at any position, so by default ``1234.56`` parses as 123456.
    """
    ungrouped_text = replace(trim(text), lit(thousands))
    return parse_plain_number(replace(ungrouped_text, lit(decimal), lit(".")), kind)


def total(figure: Column | str, where: Column | None = None) -> Column:
    """Return the exact sum over rows matching ``where``, or null if there are no values."""
    figure = col(figure) if isinstance(figure, str) else figure
    return F.sum(figure if where is None else when(where, figure)).cast(TOTAL_TYPE)


def sum_or_zero(figure: Column | str, where: Column | None = None) -> Column:
    """Sum like :func:`total`, but return 0 if there are no values."""
    return coalesce(total(figure, where), lit(0).cast(TOTAL_TYPE))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide two columns, returning null on division by zero.

    Both operands are cast to double because high-precision decimal division keeps only six
    decimal places.
    """
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def is_whole_number(figure: Column) -> Column:
    """Check whether the value has no fractional part."""
    return figure == floor(figure)


def is_whole_float32(figure: Column) -> Column:
    """Check whether the value is an integer that is exactly representable as a 32-bit float.

    This holds if it is a multiple of the float spacing at its magnitude. The modulo uses decimal
    arithmetic, so values beyond double precision are also classified correctly.
    """
    exponent = floor(log2(F.abs(figure))) - _FLOAT32_FRACTION_BITS
    spacing = F.pow(lit(2), greatest(exponent, lit(0))).cast("bigint")
    return figure % spacing == 0


def doubled_median(values: Column) -> Column:
    """Return twice the median of a non-empty array. Skipping the division keeps decimals exact."""
    sorted_values = sort_array(values)
    upper_mid = (size(values) / 2).cast("int")
    return get(sorted_values, upper_mid) + get(
        sorted_values, size(values) - 1 - upper_mid
    )
