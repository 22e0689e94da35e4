"""Freshness of stored products: withdrawn product detection and recrawl prioritization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from reelstock.operators.batching import assign_batches
from reelstock.operators.lookups import has_http_status, classify_requests
from reelstock.operators.skew import salted_join
from reelstock.plans.crawl.worklist import BLOCK_SIZE
from reelstock.sources.tables import load_table


def _get_product_freshness(
    stored_products: DataFrame, fetch_log: DataFrame
) -> DataFrame:
    """Return each stored ID with ``last_seen_at`` and ``is_gone``, which flags a subsequent 404."""
    last_seen_at, last_not_found_at = (
        F.max(when(col("attempt_class") == kind, col("fetched_at")))
        for kind in ("ok", "not_found")
    )
    is_gone = coalesce(last_not_found_at > last_seen_at, last_not_found_at.isNotNull())
    freshness = (
        classify_requests(fetch_log)
        .groupBy("pid")
        .agg(last_seen_at.alias("last_seen_at"), is_gone.alias("is_gone"))
    )
    stored_ids = stored_products.select(col("id").alias("pid")).dropna().distinct()
    return stored_ids.join(freshness, "pid", "left").fillna({"is_gone": False})


def find_withdrawn_products(
    stored_products: DataFrame, fetch_log: DataFrame
) -> DataFrame:
    """Find stored IDs with 404s since their last successful fetch, with the 404 count and earliest time."""
    withdrawn = _get_product_freshness(stored_products, fetch_log).filter("is_gone")
    not_found_requests = (
        fetch_log.filter(has_http_status(404))
        .select("pid", "log_id", "fetched_at")
        .distinct()
    )
    return (
        salted_join(not_found_requests, withdrawn, "pid")
        .filter(
            col("last_seen_at").isNull() | (col("fetched_at") > col("last_seen_at"))
        )
        .groupBy("pid", "last_seen_at")
        .agg(F.min("fetched_at").alias("gone_since"), count("*").alias("confirmations"))
    )


def prioritize_recrawl(
    stored_products: DataFrame, fetch_log: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Assign non-withdrawn stored IDs to blocks, ordered by ``last_seen_at`` ascending, nulls first."""
    active_products = (
        _get_product_freshness(stored_products, fetch_log)
        .filter(~col("is_gone"))
        .drop("is_gone")
    )
    batched = assign_batches(active_products, ["last_seen_at", "pid"], size=block_size)
    return batched.withColumnsRenamed({"batch": "block", "slot": "block_pos"})


def _load_products_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "stored_products"), load_table(
        spark, data_dir, "fetch_log"
    )


def vanished_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored products that are no longer available from the service."""
    return find_withdrawn_products(*_load_products_and_log(spark, data_dir))


def recrawl_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order the stored products for a refresh, stalest first."""
    return prioritize_recrawl(*_load_products_and_log(spark, data_dir))
