"""Read, audit, compact and merge stored product batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when

from reelstock.concurrency import run_concurrently
from reelstock.functions.batches import (
    BATCH_SIZE,
    batch_file_name,
    batch_number,
    resume_point,
)
from reelstock.functions.products import PRODUCT_FIELDS
from reelstock.functions.strict_json import array_length
from reelstock.operators.batching import assign_batches
from reelstock.operators.ordering import lead_scan, lag_scan, scan_in_order
from reelstock.operators.selection import latest_per_key
from reelstock.sources.batch_files import (
    item_offset,
    explode_batch_items,
    filter_batch_files,
    read_batches,
    unreadable_batches,
    write_batches,
)
from reelstock.sources.tables import load_table
from reelstock.workspace import scratch_path, store_table, temporary_tables


def parse_batch_products(raw_files: DataFrame) -> DataFrame:
    """Return the items with a non-null ID from all readable batch files, with their file and slot."""
    items = explode_batch_items(filter_batch_files(raw_files)).filter(
        col("id").isNotNull()
    )
    return items.select("file_id", "slot", "folder", "batch", *PRODUCT_FIELDS)


def find_resume_points(raw_files: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Return each folder's crawl resume point, based on its highest readable batch."""
    batch = col("batch")
    length = col("length")
    last_file = col("last")
    return (
        raw_files.withColumn("batch", batch_number(col("file_name")))
        .withColumn(
            "length",
            when(batch > 0, item_offset(raw_files) + array_length(col("content"))),
        )
        .groupBy("folder")
        .agg(
            F.max(when(length.isNotNull(), struct(batch, "file_id", length))).alias(
                "last"
            )
        )
        .select(
            "folder",
            last_file["batch"].alias("last_batch"),
            *resume_point(last_file["batch"], last_file["length"], batch_size),
        )
        .withColumn("next_file", batch_file_name(col("next_batch")))
    )


def audit_batches(
    stored_products: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Report each batch's size, null IDs, duplicate IDs and the number of batches missing before it.

    Duplicates are counted as a batch's IDs minus those first seen in it, which avoids a join on ID.
    """
    batch = col("batch")
    row_count = col("row_count")
    id_count = col("ids")
    new_id_counts = (
        stored_products.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(batch).alias("batch"))
        .groupBy(batch)
        .agg(count("*").alias("new_ids"))
    )
    batch_stats = (
        stored_products.groupBy(batch)
        .agg(count("*").alias("row_count"), count("id").alias("ids"))
        .join(new_id_counts, "batch", "left")
    )
    size_state = (
        when(row_count == batch_size, "full")
        .when(row_count > batch_size, "oversize")
        .when(col("higher").isNull(), "open")
        .otherwise("short")
    )
    return (
        scan_in_order(
            batch_stats, [batch], lower=lag_scan(batch), higher=lead_scan(batch)
        )
        .fillna(0, ["lower", "new_ids"])
        .select(
            batch,
            row_count,
            (row_count - id_count).alias("null_ids"),
            (id_count - col("new_ids")).alias("repeated_ids"),
            (batch - col("lower") - 1).alias("missing_before"),
            size_state.alias("size_state"),
        )
    )


def compact_store(
    stored_products: DataFrame, path: str, batch_size: int = BATCH_SIZE
) -> None:
    """Write the latest row for each ID to ``path`` in full batches, preserving the original order."""
    order_by = ["batch", "slot"]
    deduplicated = latest_per_key(
        stored_products.filter(col("id").isNotNull()), ["id"], order_by
    )
    with temporary_tables(deduplicated.sparkSession):
        write_batches(assign_batches(deduplicated, order_by, size=batch_size), path)


def merge_folders(raw_files: DataFrame) -> DataFrame:
    """Deduplicate products across crawl folders, returning each one's latest record and copy count."""
    details = struct(*PRODUCT_FIELDS[1:])
    return (
        parse_batch_products(raw_files)
        .groupBy("id", "folder")
        .agg(
            max_by(details, struct("batch", "file_id", "slot")).alias("latest"),
            count("*").alias("copies"),
        )
        .groupBy("id")
        .agg(
            F.max("folder").alias("folder"),
            max_by("latest", "folder").alias("latest"),
            F.sum("copies").alias("copies"),
            count("*").alias("folder_count"),
        )
        .select("id", "folder", "latest.*", "copies", "folder_count")
    )


def batch_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the products from the raw batch files and write a list of the unreadable files."""
    raw_files = load_table(spark, data_dir, "batch_files")
    store_table(
        unreadable_batches(raw_files), scratch_path(spark, "unreadable-batches")
    )
    return parse_batch_products(raw_files)


def folder_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the batch at which each folder's crawl should resume."""
    return find_resume_points(load_table(spark, data_dir, "batch_files"))


def batch_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored batches for incorrect sizes, gaps, null IDs and duplicates."""
    return audit_batches(load_table(spark, data_dir, "stored_products"))


def store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the store into a new folder without duplicates or gaps, and read it back."""
    path = scratch_path(spark, "compacted-store")
    compact_store(load_table(spark, data_dir, "stored_products"), path)
    return read_batches(spark, path).select(
        "id",
        col("batch").alias("new_batch"),
        col("slot").alias("new_slot"),
        batch_file_name(col("batch")).alias("file_name"),
        "name",
        "price",
        "images_url",
    )


def crawl_folder_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a single catalog merged from all folders, and a list of the unreadable files."""
    raw_files = load_table(spark, data_dir, "batch_files")
    output_path = scratch_path(spark, "merged-folders")
    merged, _ = run_concurrently(
        spark,
        lambda: store_table(merge_folders(raw_files), f"{output_path}/products"),
        lambda: store_table(unreadable_batches(raw_files), f"{output_path}/unreadable"),
    )
    return merged
