"""Retry policy: response classification, backoff delays and lookup outcomes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    coalesce,
    concat,
    element_at,
    floor,
    lit,
    try_element_at,
    when,
)

from reelstock.functions.numbers import number
from reelstock.functions.strict_json import is_json, is_json_object

# Retry and rate-limit settings: attempts per ID, exponential backoff base, cluster-wide concurrent
# requests, per-request timeout, and the (min, max) delay before each ID.
MAX_ATTEMPTS = 7
BACKOFF_BASE = 2.0
CONCURRENCY = 50
TIMEOUT_SECONDS = 10.0
PAUSE_SECONDS = (0.01, 0.05)

# Lookup outcomes. A failure is formatted as "FAIL (<exception>)".
OK = "OK"
NOT_FOUND = "404"
FAILED = "FAIL"

# Retry queue schema. ``reason`` is the classification of the last attempt.
QUEUE_SCHEMA = (
    "pid bigint, run_id bigint, next_attempt int, reason string, due_at timestamp_ntz"
)


def get_request_exception(
    http_status: Column, error_type: Column, body: Column
) -> Column:
    """Return the transport error, or the parse error for a 200 whose body is not a JSON object."""
    parse_error = when(is_json(body), "AttributeError").otherwise("JSONDecodeError")
    is_malformed = (http_status == 200) & ~is_json_object(body)
    return coalesce(error_type, when(is_malformed, parse_error))


def attempt_class(http_status: Column, exception: Column) -> Column:
    """Classify an attempt as exception, ok, not_found, throttled or http_error."""
    return (
        when(exception.isNotNull(), "exception")
        .when(http_status == 200, "ok")
        .when(http_status == 404, "not_found")
        .when(http_status == 429, "throttled")
        .otherwise("http_error")
    )


def is_final(http_status: Column, exception: Column) -> Column:
    """Return whether a response is terminal (a 200 or 404 with no exception); never null."""
    return exception.isNull() & coalesce(http_status.isin(200, 404), lit(False))


def backoff_seconds(
    response_class: Column,
    attempt: Column,
    retry_after: Column,
    jitter: Column,
    max_attempts: int = MAX_ATTEMPTS,
    base: float = BACKOFF_BASE,
) -> Column:
    """Return the delay before the next attempt, or null if there is no retry.

    Throttled requests honor a numeric Retry-After, rounded down to whole seconds. Otherwise the backoff
    is exponential, multiplied by ``jitter`` for every class except ``http_error``.
    """
    exponential_delay = F.pow(lit(base), attempt)
    jittered_delay = exponential_delay * coalesce(jitter, lit(1.0))
    requested_delay = number(retry_after)
    retry_after_delay = when(requested_delay < 0, 0.0).otherwise(
        floor(requested_delay).cast("double")
    )
    delay = (
        when(response_class == "throttled", coalesce(retry_after_delay, jittered_delay))
        .when(response_class == "exception", jittered_delay)
        .when(response_class == "http_error", exponential_delay)
    )
    return when(attempt.between(1, max_attempts - 1), delay)


def truncate_after_final_attempt(attempts: Column) -> Column:
    """Truncate an ordered array of attempts after the first terminal response."""
    final_position = array_position(attempts["is_final"], True).cast("int")
    return when(final_position > 0, F.slice(attempts, 1, final_position)).otherwise(
        attempts
    )


def outcome_status(attempts: Column) -> Column:
    """Return the lookup outcome for attempts produced by ``truncate_after_final_attempt``.

    A failure reports the last exception, even if plain HTTP errors followed it.
    """
    last_attempt = element_at(attempts, -1)
    last_exception = try_element_at(array_compact(attempts["exception"]), lit(-1))
    cause = coalesce(last_exception, lit("Unknown"))
    return (
        when(~last_attempt["is_final"], concat(lit(f"{FAILED} ("), cause, lit(")")))
        .when(last_attempt["http_status"] == 200, OK)
        .otherwise(NOT_FOUND)
    )
