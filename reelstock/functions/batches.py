"""Sizing, numbering and file naming for product batches."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    format_string,
    lit,
    pmod,
    regexp_extract,
    when,
)

from reelstock.functions.ids import parse_id

# Products per batch, and the batch file name format: products_NNN.json.
BATCH_SIZE = 1000
BATCH_FILE_PREFIX = "products_"
BATCH_FILE_SUFFIX = ".json"


def batch_file_name(batch: Column) -> Column:
    """Return a batch's file name, with its number zero-padded to at least three digits."""
    name = format_string(f"{BATCH_FILE_PREFIX}%03d{BATCH_FILE_SUFFIX}", batch)
    return when(batch.isNotNull(), name)


def is_batch_file(file_name: Column) -> Column:
    """Return whether a file name has the batch prefix and suffix, with or without a number."""
    return file_name.startswith(BATCH_FILE_PREFIX) & file_name.endswith(
        BATCH_FILE_SUFFIX
    )


def batch_number(file_name: Column) -> Column:
    """Extract the batch number from a file name; null if the name does not match."""
    pattern = (
        rf"^{re.escape(BATCH_FILE_PREFIX)}([0-9]+){re.escape(BATCH_FILE_SUFFIX)}\z"
    )
    return parse_id(regexp_extract(file_name, pattern, 1))


def get_batch_number(
    position: Column, first_batch: Column, batch_size: int = BATCH_SIZE
) -> Column:
    """Return the batch number for a 1-based row ``position``, counted from the start of ``first_batch``."""
    return first_batch + call_function(
        "div", position - get_batch_slot(position, batch_size), lit(batch_size)
    )


def get_batch_slot(position: Column, batch_size: int = BATCH_SIZE) -> Column:
    """Convert a 1-based row ``position`` to a 1-based index within its batch."""
    return (pmod(position - 1, lit(batch_size)) + 1).cast("int")


def resume_point(
    last_batch: Column, row_count: Column, batch_size: int = BATCH_SIZE
) -> list[Column]:
    """Return ``next_batch`` and ``carried_rows``, given the last batch (null if none) and its row count."""
    is_partial = row_count < batch_size
    next_batch = coalesce(last_batch + when(is_partial, 0).otherwise(1), lit(1))
    carried_rows = when(is_partial, row_count.cast("int")).otherwise(0)
    return [next_batch.alias("next_batch"), carried_rows.alias("carried_rows")]
