"""Date keys, date arithmetic and Spanish calendar names, independent of locale and time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    dayofmonth,
    floor,
    get,
    last_day,
    lit,
    make_date,
    substring,
    unix_seconds,
    weekday,
    when,
)

# Spanish weekday names (starting with Monday) and month names.
WEEKDAY_NAMES = (
    "lunes",
    "martes",
    "miércoles",
    "jueves",
    "viernes",
    "sábado",
    "domingo",
)
MONTH_NAMES = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)

_DATE_FIELDS = ("yyyy", "MM", "dd")
_SECONDS_PER_DAY = 86_400


def date_key(day: Column | str) -> Column:
    """Convert a date to an integer YYYYMMDD key."""
    return F.year(day) * 10_000 + F.month(day) * 100 + dayofmonth(day)


def year_from_key(key: Column) -> Column:
    """Extract YYYY from a YYYYMMDD key."""
    return (key / 10_000).cast("int")


def month_from_key(key: Column) -> Column:
    """Extract YYYYMM from a YYYYMMDD key."""
    return (key / 100).cast("int")


def is_date_key(key: Column) -> Column:
    """Check whether the key is a valid eight-digit YYYYMMDD date.

    Uses arithmetic instead of parsing because it filters entire fact tables.
    """
    month = month_from_key(key) % 100
    days_in_month = dayofmonth(last_day(make_date(year_from_key(key), month, lit(1))))
    has_valid_month = key.between(1000_01_01, 9999_12_31) & month.between(1, 12)
    return when(has_valid_month, (key % 100).between(1, days_in_month)).otherwise(False)


def date_from_key(key: Column) -> Column:
    """Convert a YYYYMMDD key to a date, or null if the key is invalid."""
    day = make_date(year_from_key(key), month_from_key(key) % 100, key % 100)
    return when(is_date_key(key), day)


def month_serial(key: Column) -> Column:
    """Convert a YYYYMMDD key to a month index in which consecutive months differ by one."""
    return year_from_key(key) * 12 + month_from_key(key) % 100 - 1


def month_from_serial(month_index: Column) -> Column:
    """Convert a month index from :func:`month_serial` to YYYYMM."""
    return (month_index / 12).cast("int") * 100 + month_index % 12 + 1


def weekday_name(day: Column | str, names: Sequence[str] = WEEKDAY_NAMES) -> Column:
    """Return the weekday name of a date. ``names`` must start with Monday."""
    return get(lit(list(names)), weekday(day))


def month_name(month: Column, names: Sequence[str] = MONTH_NAMES) -> Column:
    """Return the name for a month number from 1 to 12, or null if it is out of range."""
    return get(lit(list(names)), month - 1)


def parse_date(text: Column, pattern: str) -> Column:
    """Strictly parse a date using a ``pattern`` made of yyyy, MM, dd and separators.

    Input is never trimmed and invalid dates never roll over, regardless of the session's parser
    policy.
    """
    if not all(field in pattern for field in _DATE_FIELDS):
        raise ValueError(f"the date pattern {pattern!r} lacks one of {_DATE_FIELDS}")
    date_regex = re.sub("[yMd]", "[0-9]", re.escape(pattern))
    year, month, day = (
        substring(text, pattern.index(field) + 1, len(field)) for field in _DATE_FIELDS
    )
    is_well_formed = text.rlike(rf"\A{date_regex}\z") & (year != "0000")
    return when(is_well_formed, concat_ws("-", year, month, day).try_cast("date"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_end_before_misreading(day: Column | str) -> Column:
    """Recover a month-end date that was misparsed as month-first, or null if none matches.

    A lenient parser reads 31/03/2025 as day 3 of month 31 and rolls the 24 excess months into
    the year, producing 2027-07-03.
    """
    month = dayofmonth(day)
    month_end = when(month <= 12, last_day(make_date(F.year(day) - 2, month, lit(1))))
    return when(dayofmonth(month_end) == F.month(day) + 24, month_end)
