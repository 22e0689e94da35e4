"""Derive responses, lookups and outcomes from the request log.

A lookup is one row with its attempts in an array. The array has at most one element per attempt
number, so it stays small however often a key occurs in the log, and the rest is computed per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    element_at,
    get,
    min_by,
    posexplode,
    struct,
    when,
)

from reelstock.functions.attempts import (
    FAILED,
    MAX_ATTEMPTS,
    NOT_FOUND,
    OK,
    attempt_class,
    get_request_exception,
    is_final,
    outcome_status,
    truncate_after_final_attempt,
)
from reelstock.functions.products import PRODUCT_FIELDS, product_of
from reelstock.operators.selection import with_non_null_column

LOOKUP_KEY = ("run_id", "pid")
RESPONSE_ORDER = ("fetched_at", "log_id")


def has_http_status(http_status: int) -> Column:
    """Return whether a log row has the given status and no transport error; never null."""
    return col("error_type").isNull() & col("http_status").eqNullSafe(http_status)


def classify_requests(log: DataFrame) -> DataFrame:
    """Add ``exception``, ``attempt_class`` and ``is_final`` to every request."""
    status = col("http_status")
    exception = col("exception")
    return log.withColumn(
        "exception", get_request_exception(status, col("error_type"), col("body"))
    ).withColumns(
        {
            "attempt_class": attempt_class(status, exception),
            "is_final": is_final(status, exception),
        }
    )


def parse_successful_responses(
    log: DataFrame, fields: Sequence[str] = PRODUCT_FIELDS
) -> DataFrame:
    """Keep the responses that contain a product and parse the body into the given ``fields``."""
    products = with_non_null_column(
        log.filter(has_http_status(200)), "product", product_of(col("body"), fields)
    )
    return products.select("log_id", "pid", "fetched_at", "product.*")


def collect_attempts(
    log: DataFrame, extra_columns: Sequence[str] = (), max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Aggregate a batch or streaming log into one row per run and ID, with ordered ``attempts``.

    Each attempt holds its number, ``http_status``, ``exception``, ``is_final`` and any
    ``extra_columns``. Duplicate attempt numbers are resolved by keeping the earliest log record.
    """
    entry = struct("attempt", "http_status", "exception", "is_final", *extra_columns)
    earliest_entries = [
        min_by("entry", when(col("attempt") == attempt_number, col("log_id")))
        for attempt_number in range(1, max_attempts + 1)
    ]
    return (
        classify_requests(log.filter(col("attempt").between(1, max_attempts)))
        .withColumn("entry", entry)
        .groupBy(*LOOKUP_KEY)
        .agg(array_compact(array(*earliest_entries)).alias("attempts"))
    )


def resolve_lookup_status(lookups: DataFrame) -> DataFrame:
    """Drop the attempts after each lookup's first final response and add its ``status``."""
    truncated_df = lookups.withColumn(
        "attempts", truncate_after_final_attempt(col("attempts"))
    )
    return truncated_df.withColumn("status", outcome_status(col("attempts")))


def last_attempt(field: str) -> Column:
    """Return a field of the last attempt, which determines a resolved lookup's outcome."""
    return element_at(f"attempts.{field}", -1)


def retries(lookups: DataFrame) -> DataFrame:
    """Return one row per non-final attempt that is followed by the next attempt number.

    ``tried`` is that attempt, ``retry`` the next one, and ``history`` all attempts before the retry.
    """
    attempts = col("attempts")
    index = col("place")
    previous_attempt = col("tried")
    retry = col("retry")
    return (
        lookups.select(
            *LOOKUP_KEY, attempts, posexplode(attempts).alias("place", "tried")
        )
        .select(
            *LOOKUP_KEY,
            previous_attempt,
            get(attempts, index + 1).alias("retry"),
            F.slice(attempts, 1, index + 1).alias("history"),
        )
        .filter(
            ~previous_attempt["is_final"]
            & (retry["attempt"] == previous_attempt["attempt"] + 1)
        )
    )


def outcome_counts() -> list[Column]:
    """Return count aggregates over ``status``, where processed = ok + not_found + failed."""
    status = col("status")
    return [
        count(status).alias("processed"),
        count_if(status == OK).alias("ok"),
        count_if(status == NOT_FOUND).alias("not_found"),
        count_if(status.startswith(FAILED)).alias("failed"),
    ]


def route(lookups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split resolved lookups into fetched products and failures. A 404 counts as a failure."""
    is_success = col("status") == OK
    fetched_at = last_attempt("fetched_at").alias("fetched_at")
    return (
        lookups.filter(is_success).select("pid", fetched_at, "product.*"),
        lookups.filter(~is_success).select("pid", "status"),
    )
