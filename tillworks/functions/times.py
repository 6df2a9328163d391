"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

Spark's ``date_trunc``, ``date_format`` and ``unix_timestamp`` first convert their argument to the
session time zone, which shifts times in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_date,
    date_add,
    expr,
    floor,
    lit,
    replace,
    substring_index,
    timestamp_seconds,
    translate,
    unix_seconds,
)

MINUTE, HOUR, DAY = 60, 3600, 86_400

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def seconds_interval(seconds: int) -> Column:
    """Return an interval literal of the given number of seconds."""
    return expr(f"INTERVAL '{seconds:d}' SECOND")


def time_bucket(time: Column, width: int) -> Column:
    """Return the index of a timestamp's ``width``-second bucket, counted from 0001-01-01."""
    return floor((time - expr(_ORIGIN)).cast("bigint") / width)


def time_bucket_start(time: Column, width: int) -> Column:
    """Truncate a timestamp to the start of its bucket, e.g. to the hour for a width of 3600."""
    return expr(_ORIGIN) + time_bucket(time, width) * seconds_interval(width)


def to_instant(time: Column) -> Column:
    """Interpret a ``TIMESTAMP_NTZ`` as a UTC instant. Watermarks only support instants."""
    return timestamp_seconds((time - expr(_EPOCH)).cast("decimal(18, 6)"))


def from_instant(instant: Column) -> Column:
    """Invert `to_instant`, truncating to whole seconds."""
    return expr(_EPOCH) + unix_seconds(instant) * seconds_interval(1)


def in_date_range(
    time: Column, start: date | None = None, end: date | None = None
) -> Column:
    """Return whether a timestamp is in an inclusive date range. Each bound defaults to today.

    The column is compared with two constants, which allows predicate pushdown to the file scan.
    """
    start_date, end_date = (lit(day) if day else current_date() for day in (start, end))
    end_exclusive = date_add(end_date, 1)
    return (time >= start_date.cast("timestamp_ntz")) & (
        time < end_exclusive.cast("timestamp_ntz")
    )


def iso_text(time: Column, *, whole_seconds: bool = False) -> Column:
    """Format a timestamp like ``2025-11-03T14:05:09``, with fractional seconds only if non-zero."""
    text = replace(time.cast("string"), lit(" "), lit("T"))
    return substring_index(text, ".", 1) if whole_seconds else text


def snapshot_label(time: Column) -> Column:
    """Write a timestamp like ``20251203_140509``, which sorts by time and is safe in a path."""
    return translate(iso_text(time, whole_seconds=True), "T-:", "_")
