"""Analyze retry outcomes and backoff compliance in a fetch log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    when,
)

from reelstock.functions.attempts import MAX_ATTEMPTS, NOT_FOUND, OK, backoff_seconds
from reelstock.functions.dates import seconds_between
from reelstock.functions.numbers import sum_or_zero
from reelstock.operators.lookups import (
    LOOKUP_KEY,
    classify_requests,
    resolve_lookup_status,
    collect_attempts,
    last_attempt,
    retries,
)
from reelstock.sources.tables import load_table

# A retry may be sent up to this long before it is due without being flagged as early.
CLOCK_TOLERANCE_MS = 50


def classify_with_backoff(fetch_log: DataFrame) -> DataFrame:
    """Return the attempt class and required backoff for each distinct request."""
    backoff = backoff_seconds(
        *map(col, ("attempt_class", "attempt", "retry_after", "jitter"))
    )
    return (
        classify_requests(fetch_log)
        .select("log_id", "attempt_class", backoff.alias("wait_seconds"))
        .distinct()
    )


def outcomes(fetch_log: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Return each lookup's ``status`` with the number and timestamp of its final attempt."""
    return resolve_lookup_status(
        collect_attempts(fetch_log, ["fetched_at"], max_attempts)
    ).select(
        *LOOKUP_KEY,
        "status",
        last_attempt("attempt").alias("last_attempt"),
        last_attempt("fetched_at").alias("finished_at"),
    )


def simulate_attempt_limits(
    fetch_log: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Simulate outcome and request counts for each attempt limit up to ``max_attempts``.

    Lookups are pre-aggregated by status and attempt numbers, so the limits apply to a few hundred
    patterns rather than to every lookup.
    """
    limit = col("max_attempts")
    attempt_numbers = col("numbers")
    lookup_count = col("count")
    patterns = (
        resolve_lookup_status(collect_attempts(fetch_log, max_attempts=max_attempts))
        .groupBy("status", col("attempts.attempt").alias("numbers"))
        .count()
    )
    zero_count_row = fetch_log.sparkSession.range(1).select(lit(0).alias("count"))
    ok_count, not_found_count = (
        sum_or_zero(
            when(
                (col("status") == status) & (array_max(attempt_numbers) <= limit),
                lookup_count,
            )
        )
        for status in (OK, NOT_FOUND)
    )
    requests_per_lookup = array_size(
        F.filter(attempt_numbers, lambda attempt: attempt <= limit)
    )
    return (
        patterns.unionByName(zero_count_row, allowMissingColumns=True)
        .withColumn("max_attempts", explode(sequence(lit(1), lit(max_attempts))))
        .groupBy(limit)
        .agg(
            ok_count.alias("ok"),
            not_found_count.alias("not_found"),
            (F.sum(lookup_count) - ok_count - not_found_count).alias("failed"),
            sum_or_zero(lookup_count * requests_per_lookup).alias("requests"),
        )
    )


def early_retries(
    fetch_log: DataFrame, tolerance_ms: int = CLOCK_TOLERANCE_MS
) -> DataFrame:
    """Count early retries and find the largest backoff shortfall for each run that retried."""
    previous = col("tried")
    retry = col("retry")
    shortfall_ms = col("shortfall_ms")
    required_backoff_ms = 1000 * backoff_seconds(
        previous["attempt_class"],
        previous["attempt"],
        previous["retry_after"],
        previous["jitter"],
    )
    interval_ms = 1000 * seconds_between(
        previous["fetched_at"], retry["fetched_at"], decimals=6
    )
    actual_backoff_ms = interval_ms - retry["elapsed_ms"]
    is_early = shortfall_ms > tolerance_ms
    attempt_fields = [
        "attempt_class",
        "retry_after",
        "jitter",
        "fetched_at",
        "elapsed_ms",
    ]
    return (
        retries(collect_attempts(fetch_log, attempt_fields))
        .filter(retry["elapsed_ms"].isNotNull())
        .withColumn(
            "shortfall_ms",
            F.round(required_backoff_ms - actual_backoff_ms).cast("long"),
        )
        .groupBy("run_id")
        .agg(
            count("*").alias("retries"),
            count_if(is_early).alias("early_retries"),
            count_if(is_early & (previous["http_status"] == 429)).alias(
                "early_after_429"
            ),
            F.max(when(is_early, shortfall_ms)).alias("worst_shortfall_ms"),
        )
    )


def attempt_class_and_backoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every request and compute the backoff required before the next attempt."""
    return classify_with_backoff(load_table(spark, data_dir, "fetch_log"))


def retry_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the fetch log to one outcome per lookup."""
    return outcomes(load_table(spark, data_dir, "fetch_log"))


def retry_limit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the simulated outcome and request counts for each attempt limit."""
    return simulate_attempt_limits(load_table(spark, data_dir, "fetch_log"))


def backoff_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report backoff violations by run."""
    return early_retries(load_table(spark, data_dir, "fetch_log"))
