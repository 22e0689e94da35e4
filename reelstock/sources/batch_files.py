"""Read and write product batch files, each containing one JSON array.

Batches are written to ``<path>/batch=N/``, one file per partition directory, and can be read recursively.
Flat directories of ``products_NNN.json`` files can also be read. Files are loaded as a DataFrame with a
``content`` column. A file too large for one task is split into several rows, with item offsets in ``earlier``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    lag,
    lead,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring_index,
    to_json,
    url_decode,
    when,
    xxhash64,
)

from reelstock.functions.batches import (
    BATCH_FILE_PREFIX,
    BATCH_FILE_SUFFIX,
    batch_number,
    is_batch_file,
)
from reelstock.functions.products import ITEM_FIELDS, parse_batch_items
from reelstock.functions.strict_json import array_length
from reelstock.sources import files
from reelstock.sources.json_arrays import read_arrays

FLAT_FILE_GLOB = f"{BATCH_FILE_PREFIX}*{BATCH_FILE_SUFFIX}"


def write_batches(items: DataFrame, path: str) -> None:
    """Overwrite ``path`` with each ``batch`` of ``items`` as a UTF-8 JSON array in ``slot`` order.

    Each item is written as a line with its own bracket or comma, so no batch is ever collected in
    memory. Files are renamed at task commit (output committer v2) rather than all at job commit.
    Task retries are idempotent: they write the same files.
    """
    batch_window = Window.partitionBy("batch").orderBy("slot")
    fields = [name for name in items.columns if name not in ("batch", "slot")]
    line = concat(
        when(lag("slot").over(batch_window).isNull(), "[\n").otherwise(""),
        to_json(struct(*fields), {"ignoreNullFields": "false"}),
        when(lead("slot").over(batch_window).isNull(), "\n]").otherwise(","),
    )
    (
        items.withColumn("value", line)
        .sortWithinPartitions("batch", "slot")
        .select("batch", "value")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        .partitionBy("batch")
        .text(path)
    )


def item_offset(raw_files: DataFrame) -> Column:
    """Return the number of items that precede each row's ``content`` in its file."""
    return col("earlier") if "earlier" in raw_files.columns else lit(0)


def explode_batch_items(
    batches: DataFrame, fields: Sequence[str] = ITEM_FIELDS
) -> DataFrame:
    """Explode each parseable ``content`` into one row per item with its ``slot``, keeping empty items."""
    metadata_cols = [
        name for name in batches.columns if name not in ("content", "earlier")
    ]
    exploded = posexplode(parse_batch_items(col("content"), fields)).alias(
        "place", "item"
    )
    slot = (item_offset(batches) + col("place") + 1).alias("slot")
    return batches.select("*", exploded).select(*metadata_cols, slot, "item.*")


def extract_batch_number(file_path: Column) -> Column:
    """Extract the batch number from a file's partition directory, or null if there is none."""
    return regexp_extract(file_path, r"/batch=(-?[0-9]+)/[^/]+\z", 1).try_cast("long")


def read_batch_texts(spark: SparkSession, *paths: str) -> DataFrame:
    """Read ``write_batches`` output under ``paths`` with ``read_arrays``, adding each file's ``batch``."""
    arrays = read_arrays(spark, [path for path in paths if files.exists(spark, path)])
    return arrays.withColumn("batch", extract_batch_number(col("file_path"))).filter(
        col("batch").isNotNull()
    )


def read_batches(
    spark: SparkSession, path: str, fields: Sequence[str] = ITEM_FIELDS
) -> DataFrame:
    """Read the items of all batches under ``path``, parsing only ``fields``."""
    return explode_batch_items(
        read_batch_texts(spark, path).select("batch", "earlier", "content"), fields
    )


def read_flat_files(spark: SparkSession, path: str) -> DataFrame:
    """The ``products_*.json`` files in the folders that ``path`` matches, as a table of files."""
    pattern = f"{path}/{FLAT_FILE_GLOB}"
    file_path = col("file_path")
    file_name = url_decode(
        replace(substring_index(file_path, "/", -1), lit("+"), lit("%2B"))
    )
    return read_arrays(
        spark, [pattern] if files.glob_exists(spark, pattern) else []
    ).select(
        xxhash64(file_path).alias("file_id"),
        regexp_replace(file_path, r"/[^/]*\z", "").alias("folder"),
        file_name.alias("file_name"),
        "content",
        "earlier",
    )


def filter_batch_files(raw_files: DataFrame) -> DataFrame:
    """Keep files that match the batch naming pattern and add their ``batch`` number, if any."""
    file_name = col("file_name")
    return raw_files.filter(is_batch_file(file_name)).withColumn(
        "batch", batch_number(file_name)
    )


def unreadable_batches(raw_files: DataFrame) -> DataFrame:
    """Return files that match the batch naming pattern but are not a single valid JSON array."""
    return (
        filter_batch_files(raw_files)
        .filter(array_length(col("content")).isNull())
        .drop("content")
    )
