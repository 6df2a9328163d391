"""Conversions from raw strings to numbers, dates and normalised text.

Unparseable values become null, regardless of the session's ANSI mode. Each cast is guarded by a
regex because Spark also accepts Java literals such as ``1.5d`` or ``0x1p3``, and incurs the cost of
an exception for every failed cast. The full patterns are more expensive than the casts, so values
in the common format take a cheaper fast path.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    instr,
    lit,
    lower,
    raise_error,
    regexp_extract_all,
    trim,
    when,
)

_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
_GENERAL_NUMBER_PATTERN = (
    r"\s*+(?:[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|Infinity)|NaN)\s*+"
)
_NUMBER_PATTERN = rf"\A(?:[0-9.]++|{_GENERAL_NUMBER_PATTERN})\z"
_DATE_PATTERN = r"(?s)\A\s*+(?!0000)(\d{4}(?:-\d\d?){0,2})(?:[ T]|\s*+\z)"


def to_double(cell: Column) -> Column:
    """Parse a decimal string with an optional sign and exponent, ``Infinity`` or ``NaN``."""
    text = cell.cast("string")
    return when(text.rlike(_NUMBER_PATTERN), text).try_cast("double")


def to_int(cell: Column) -> Column:
    """Parse a number and truncate it toward zero. Values that overflow 32 bits become null."""
    return to_double(cell).try_cast("int")


def to_long(cell: Column) -> Column:
    """Parse a 64-bit integer. Leading zeros are allowed, fractions are not."""
    text = cell.cast("string")
    return when(text.rlike(_INTEGER_PATTERN), text).try_cast("bigint")


def to_date(cell: Column) -> Column:
    """Parse year-month-day, ignoring any trailing time. A missing month or day defaults to 1."""
    text = cell.cast("string")
    fast_path = when((text >= "1") & (instr(text, "-") == 5), text)
    fallback = get(regexp_extract_all(text, lit(_DATE_PATTERN)), 0)
    return coalesce(fast_path.try_cast("date"), fallback.try_cast("date"))


def trim_text(cell: Column) -> Column:
    """Strip leading and trailing spaces. Tabs and non-breaking spaces are preserved."""
    return trim(cell.cast("string"))


def fold_text(cell: Column) -> Column:
    """Trim and lowercase text, to normalise emails and inconsistently formatted labels."""
    return lower(trim_text(cell))


def is_unparseable(cell: Column, converted: Column) -> Column:
    """Return whether a conversion turned a non-null value into null."""
    return cell.isNotNull() & converted.isNull()


def fail_if_unparseable(cell: Column, converted: Column, name: str) -> Column:
    """Return ``converted``, failing the job on the first unparseable value."""
    message = concat(lit(f"Unreadable value in {name}: "), cell.cast("string"))
    return when(is_unparseable(cell, converted), raise_error(message)).otherwise(
        converted
    )
