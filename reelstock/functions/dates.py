"""Parsing for dates with two-digit years, and arithmetic on timezone-naive timestamps."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat_ws,
    expr,
    floor,
    lit,
    lpad,
    nullif,
    octet_length,
    substring,
    substring_index,
    transform,
    try_add,
    unix_micros,
    when,
)

# M/D/YY. Two-digit years below the pivot are 20xx, the others 19xx.
SHORT_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z"
YEAR_PIVOT = 25

_LONGEST_SHORT_DATE = len("12/31/99")
_CALENDAR_SECONDS = 10_000 * 366 * 86_400
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def is_short_date(text: Column) -> Column:
    """Return whether ``text`` fully matches M/D/YY. The length check skips the regex for long strings."""
    return (octet_length(text) <= _LONGEST_SHORT_DATE) & text.rlike(SHORT_DATE_PATTERN)


def first_short_date(fields: Iterable[Column]) -> Column:
    """Return the first of ``fields`` that fully matches M/D/YY, or null."""
    return coalesce(*(when(is_short_date(field), field) for field in fields))


def short_date_position(fields: Column) -> Column:
    """Return the 1-based index of the first M/D/YY element in the array ``fields``, or null."""
    position = array_position(transform(fields, is_short_date), True)
    return nullif(position, lit(0)).cast("int")


def _full_year(short_date: Column, pivot: int) -> Column:
    year = substring(short_date, -2, 2).try_cast("int")
    return year + when(year < pivot, 2000).otherwise(1900)


def year_of(text: Column, pivot: int = YEAR_PIVOT) -> Column:
    """Return the four-digit year of an M/D/YY string; null for other input."""
    return when(is_short_date(text), _full_year(text, pivot))


def date_key(text: Column, pivot: int = YEAR_PIVOT) -> Column:
    """Convert M/D/YY to a YYYY-MM-DD sort key; null for other input.

    The month and day are not validated, so an invalid date still sorts within its year.
    """
    month = substring_index(text, "/", 1)
    day = substring_index(substring_index(text, "/", 2), "/", -1)
    year = _full_year(text, pivot).cast("string")
    key = concat_ws("-", year, lpad(month, 2, "0"), lpad(day, 2, "0"))
    return when(is_short_date(text), key)


def calendar_date(key: Column) -> Column:
    """Cast a date key to a date; null if the date is invalid."""
    return key.try_cast("date")


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, as used in all logs."""
    return datetime.now(UTC).replace(tzinfo=None)


def to_utc(timestamp: Column) -> Column:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC, as used in the tables."""
    return expr(_EPOCH) + unix_micros(timestamp) * expr("INTERVAL '0.000001' SECOND")


def seconds_between(start: Column, end: Column, decimals: int = 2) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal, rounded half away from zero."""
    return (end - start).cast("decimal(18,6)").cast(f"decimal(18,{decimals})")


def subtract_milliseconds(timestamp: Column, milliseconds: Column) -> Column:
    """Subtract ``milliseconds`` from ``timestamp``."""
    return timestamp - milliseconds * expr("INTERVAL '0.001' SECOND")


def add_seconds(timestamp: Column, seconds: Column) -> Column:
    """Add ``seconds``, rounded half up to milliseconds; null if the result is outside years 1 to 9999."""
    milliseconds = when(F.abs(seconds) < _CALENDAR_SECONDS, floor(1000 * seconds + 0.5))
    result = try_add(timestamp, milliseconds * expr("INTERVAL '0.001' SECOND"))
    return when(F.year(result).between(1, 9999), result)


def interval_number(timestamp: Column, seconds: int) -> Column:
    """Return the index of the tumbling window containing ``timestamp``, regardless of session time zone."""
    return floor(seconds_between(expr(_EPOCH), timestamp, 6) / seconds).cast("long")


def interval_start(timestamp: Column, seconds: int) -> Column:
    """Return the start of the tumbling window of length ``seconds`` containing ``timestamp``."""
    window_duration = expr(f"INTERVAL '{seconds}' SECOND")
    return expr(_EPOCH) + interval_number(timestamp, seconds) * window_duration
