"""Splitting and normalization for delimited lists of names."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    trim,
)

from reelstock.functions.delimited import separator_pattern


def split_names(cell: Column, separator: str = "|") -> Column:
    """Split ``cell`` into names, dropping leading spaces and empty items; never null.

    Trailing spaces, case and duplicates are preserved.
    """
    delimiter = separator_pattern(separator)
    return regexp_extract_all(
        coalesce(cell, lit("")), lit(f"[^{delimiter} ][^{delimiter}]*"), 0
    )


def distinct_names(cell: Column) -> Column:
    """Return the distinct names in ``cell``, in order of first appearance."""
    return array_distinct(split_names(cell))


def person_key(name: Column) -> Column:
    """Normalize a name into a matching key: trim and collapse spaces, apply Unicode NFC and lowercase.

    Spark has no Unicode normalization, so this uses a pandas UDF. Apply it to distinct names only.
    """

    @pandas_udf("string")
    def normalize_names(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower()

    return normalize_names(regexp_replace(trim(name), " {2,}", " "))
