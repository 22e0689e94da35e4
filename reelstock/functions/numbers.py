"""Parsing and arithmetic for numbers and monetary amounts stored as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, rint, when

# A decimal number with optional sign, decimal point, exponent and surrounding spaces. A plain cast
# would also accept "NaN", "Infinity" and "8d", and NaN compares greater than every threshold.
NUMBER_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
NUMBER_LIMIT = 1e15


def number(text: Column) -> Column:
    """Parse ``text`` as a double; null unless it is a decimal number with magnitude below 1e15."""
    value = text.try_cast("double")
    return when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < NUMBER_LIMIT), value)


def positive_number(text: Column) -> Column:
    """Parse like ``number``, but return null for zero and negative values, which denote unknown amounts."""
    value = text.try_cast("double")
    return when(
        text.rlike(NUMBER_PATTERN) & (value > 0) & (value < NUMBER_LIMIT), value
    )


def whole(value: Column) -> Column:
    """Round to the nearest integer using half-even rounding."""
    return bround(value).cast("long")


def profit(revenue: Column, budget: Column) -> Column:
    """Return revenue minus budget, rounded to an integer; null unless both parse as positive numbers."""
    return rint(positive_number(revenue) - positive_number(budget)).cast("long")


def to_decimal(value: Column, decimals: int = 6) -> Column:
    """Cast ``value`` to a decimal so that sums do not depend on row order."""
    return value.cast(f"decimal(38,{decimals})")


def sum_or_zero(value: Column) -> Column:
    """Sum ``value``, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))
