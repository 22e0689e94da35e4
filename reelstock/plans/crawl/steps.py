"""Individual crawl steps as standalone jobs, for inspecting what a run would request, receive and store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when

from reelstock.functions.attempts import OK
from reelstock.functions.batches import batch_file_name, batch_number, resume_point
from reelstock.functions.ids import request_url
from reelstock.functions.products import product_of
from reelstock.operators.batching import assign_batches
from reelstock.operators.lookups import (
    LOOKUP_KEY,
    has_http_status,
    classify_requests,
    resolve_lookup_status,
    collect_attempts,
    parse_successful_responses,
    last_attempt,
    outcome_counts,
)
from reelstock.plans.crawl.history import batch_summaries
from reelstock.plans.crawl.retries import classify_with_backoff, outcomes
from reelstock.plans.crawl.worklist import get_id_block
from reelstock.sources.batch_files import read_batches, write_batches
from reelstock.sources.failure_log import (
    append_failures,
    parse_failed_ids,
    read_failure_log,
)
from reelstock.sources.id_list import listed_ids, parse_id_lines
from reelstock.sources.tables import load_table
from reelstock.workspace import scratch_path


def _load_fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "fetch_log")


def _load_id_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "id_lines")


def _load_batch_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_summaries(
        load_table(spark, data_dir, "crawl_runs"), _load_fetch_log(spark, data_dir)
    )


def line_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ID, if any, from each line of the ID list."""
    return parse_id_lines(_load_id_lines(spark, data_dir)).select("line_no", "pid")


def first_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first block of IDs that a new crawl would process."""
    return get_id_block(_load_id_lines(spark, data_dir))


def request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request URL for each listed ID."""
    return listed_ids(_load_id_lines(spark, data_dir)).withColumn(
        "url", request_url(col("pid"))
    )


def planned_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listed ID to a batch, assuming every lookup succeeds."""
    return assign_batches(listed_ids(_load_id_lines(spark, data_dir)), ["pid"])


def request_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's attempt class, its exception and whether the result is terminal."""
    classified = classify_requests(_load_fetch_log(spark, data_dir))
    return classified.select(
        "log_id", "attempt_class", "exception", "is_final"
    ).distinct()


def waits_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backoff delay for each request that requires one."""
    return (
        classify_with_backoff(_load_fetch_log(spark, data_dir))
        .drop("attempt_class")
        .dropna()
    )


def answer_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the image URLs from each successful response."""
    responses = parse_successful_responses(
        _load_fetch_log(spark, data_dir), ["images_url"]
    )
    return responses.select("log_id", "images_url").distinct()


def answer_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the description from each successful response: empty if missing, null if explicitly null."""
    responses = parse_successful_responses(
        _load_fetch_log(spark, data_dir), ["description"]
    )
    return responses.select("log_id", "description").distinct()


def routed_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each logged lookup with its destination: the product store or the failure log."""
    fetch_log = _load_fetch_log(spark, data_dir).withColumn(
        "product", when(has_http_status(200), product_of(col("body")))
    )
    destination = when(col("status") == OK, "store").otherwise("failure_log")
    return (
        resolve_lookup_status(collect_attempts(fetch_log, ["product"]))
        .withColumn("product", last_attempt("product"))
        .select(*LOOKUP_KEY, destination.alias("route"), "status", "product.*")
    )


def outcomes_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the outcomes of every run in the fetch log, including runs missing from ``crawl_runs``."""
    return (
        outcomes(_load_fetch_log(spark, data_dir))
        .groupBy("run_id")
        .agg(*outcome_counts())
    )


def batch_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and new rows in each batch that a run wrote to."""
    return _load_batch_summaries(spark, data_dir).drop("seconds")


def batch_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of each batch that a run wrote to."""
    return _load_batch_summaries(spark, data_dir).drop("ok_total", "ok_new")


def store_resume_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product store's next batch to write and its existing row count."""
    batch_sizes = (
        load_table(spark, data_dir, "stored_products").groupBy("batch").count()
    )
    return batch_sizes.agg(*resume_point(F.max("batch"), max_by("count", "batch")))


def standard_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the batch number from each file name and build the canonical file name."""
    batch = batch_number(col("file_name"))
    return load_table(spark, data_dir, "batch_files").select(
        "file_id", batch.alias("batch"), batch_file_name(batch).alias("standard_name")
    )


def store_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored products as JSON batches and read them back."""
    path = scratch_path(spark, "store-export")
    write_batches(load_table(spark, data_dir, "stored_products"), path)
    return read_batches(spark, path).drop("pid")


def failure_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the unsuccessful lookups to a new failure log and read it back."""
    path = scratch_path(spark, "failure-export")
    failures = outcomes(_load_fetch_log(spark, data_dir)).filter(col("status") != OK)
    append_failures(failures.select("pid", "status"), path, run_id=1)
    return parse_failed_ids(read_failure_log(spark, path)).select("pid", "status")
