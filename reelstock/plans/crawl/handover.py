"""Export a crawl to a single flat folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelstock.functions.products import PRODUCT_FIELDS
from reelstock.plans.crawl.ingest import create_resumable_folder
from reelstock.sources.batch_files import explode_batch_items, read_flat_files
from reelstock.sources.failure_log import (
    FAILURE_FILE,
    parse_failed_ids,
    read_failure_log,
)
from reelstock.sources.flat_export import export_flat_files
from reelstock.workspace import scratch_path


def read_flat_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read all items and failures in a flat folder, each with its source ``file_name``."""
    items = explode_batch_items(
        read_flat_files(spark, path).drop("file_id", "folder"), PRODUCT_FIELDS
    )
    failures = parse_failed_ids(
        read_failure_log(spark, f"{path}/{FAILURE_FILE}")
    ).select(lit(FAILURE_FILE).alias("file_name"), col("pid").alias("id"), "status")
    return items.unionByName(failures, allowMissingColumns=True).select(
        "file_name", col("slot").alias("item_no"), "id", "status", *PRODUCT_FIELDS[1:]
    )


def crawl_folder_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the previous crawl as flat files that another crawl can resume from, and read them back."""
    output_path = scratch_path(spark, "exported-crawl")
    export_flat_files(create_resumable_folder(spark, data_dir), output_path)
    return read_flat_folder(spark, output_path)
