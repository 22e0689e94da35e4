"""Crawl traffic metrics: request concurrency, latency and ID coverage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    stack,
    struct,
    to_date,
    unix_date,
)

from reelstock.functions.attempts import CONCURRENCY
from reelstock.functions.dates import subtract_milliseconds
from reelstock.functions.sketches import distinct_sketch, quantiles
from reelstock.operators.ordering import running_sum, scan_in_order
from reelstock.sources.tables import load_table
from reelstock.workspace import materialize

LATENCY_PERCENTILES = (50, 95, 99)


def concurrency_peaks(fetch_log: DataFrame, limit: int = CONCURRENCY) -> DataFrame:
    """Return each run's peak number of concurrent requests and when it was first reached.

    Uses a sweep line over request start and end events. Events are range-partitioned by run and time,
    so a run that dominates the log is still spread across many tasks.
    """
    end_time = col("fetched_at")
    peak = F.max("open")
    start_time = subtract_milliseconds(end_time, col("elapsed_ms"))
    deltas = (
        fetch_log.filter(col("elapsed_ms") > 0)
        .select("log_id", "run_id", end_time, "elapsed_ms")
        .distinct()
        .select(
            "run_id",
            stack(lit(2), start_time, lit(1), end_time, lit(-1)).alias("at", "step"),
        )
        .groupBy("run_id", "at")
        .agg(F.sum("step").alias("change"), count_if(col("step") > 0).alias("starts"))
    )
    return (
        scan_in_order(deltas, ["at"], ["run_id"], open=running_sum(col("change")))
        .groupBy("run_id")
        .agg(
            F.sum("starts").alias("requests"),
            peak.alias("peak"),
            min_by("at", struct(-col("open"), "at")).alias("peak_at"),
            (peak > limit).alias("over_limit"),
        )
    )


def latency_percentiles(fetch_log: DataFrame) -> DataFrame:
    """Estimate latency percentiles per day and HTTP status, reporting a null status as 0."""
    estimates = quantiles(
        col("elapsed_ms"), [percentile / 100 for percentile in LATENCY_PERCENTILES]
    )
    return (
        fetch_log.filter(col("elapsed_ms").isNotNull())
        .select(
            "log_id",
            to_date("fetched_at").alias("fetch_date"),
            coalesce("http_status", lit(0)).alias("status_code"),
            "elapsed_ms",
        )
        .distinct()
        .groupBy("fetch_date", "status_code")
        .agg(
            count("*").alias("requests"),
            *(
                estimates[i].alias(f"p{percentile}_ms")
                for i, percentile in enumerate(LATENCY_PERCENTILES)
            ),
        )
    )


def daily_id_sketches(fetch_log: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog sketch of the requested IDs per day."""
    by_day = fetch_log.groupBy(to_date("fetched_at").alias("fetch_date"))
    return by_day.agg(distinct_sketch(col("pid")).alias("sketch"))


def estimate_id_coverage(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct ID counts.

    The input has one row per day, so unpartitioned windows are safe.
    """
    date_window = Window.orderBy(unix_date("fetch_date"))
    merged_sketch = hll_union_agg("sketch")
    return daily_sketches.select(
        "fetch_date",
        hll_sketch_estimate("sketch").alias("ids_day"),
        hll_sketch_estimate(merged_sketch.over(date_window.rangeBetween(-6, 0))).alias(
            "ids_week"
        ),
        hll_sketch_estimate(merged_sketch.over(date_window)).alias("ids_total"),
    )


def estimate_distinct_ids_between(
    daily_sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the distinct ID count for an inclusive date range without rescanning the log."""
    sketches_in_range = daily_sketches.filter(
        col("fetch_date").between(start_date, end_date)
    )
    return sketches_in_range.agg(hll_sketch_estimate(hll_union_agg("sketch"))).first()[
        0
    ]


def request_concurrency_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every run against the request concurrency limit."""
    return concurrency_peaks(load_table(spark, data_dir, "fetch_log"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency percentiles by HTTP status."""
    return latency_percentiles(load_table(spark, data_dir, "fetch_log"))


def approx_ids_reached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily ID sketches and use them to estimate crawl coverage."""
    sketches = daily_id_sketches(load_table(spark, data_dir, "fetch_log"))
    return estimate_id_coverage(materialize(sketches, "daily-id-sketches"))
