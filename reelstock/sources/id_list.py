"""Read and parse the list of product IDs to crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from reelstock.functions.ids import line_id
from reelstock.operators.ordering import number_rows
from reelstock.sources.files import is_parquet
from reelstock.sources.tables import read_table


def _read_data_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines, skipping each file's header. ``file``, ``split`` and ``place`` form the sort key."""
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
    )
    headers = (
        lines.filter(col("split") == 0)
        .groupBy("file")
        .agg(F.min("place").alias("place"))
    )
    return lines.join(headers, ["file", "place"], "left_anti")


def read_id_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(line_no, line)`` from a Parquet table, or from text files that each begin with a header.

    Lines are numbered in file name order. A missing list raises an error rather than giving an empty crawl.
    """
    if is_parquet(spark, path):
        return read_table(spark, path, "id_lines")
    numbered_lines = number_rows(
        _read_data_lines(spark, path), ["file", "split", "place"], "line_no"
    )
    return numbered_lines.select("line_no", "line")


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct IDs of an ID list as ``pid``, without sorting its lines."""
    return listed_ids(
        read_id_lines(spark, path)
        if is_parquet(spark, path)
        else _read_data_lines(spark, path)
    )


def stream_id_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream text files arriving in ``input_dir`` as a ``line`` column, skipping their headers."""
    # With no quote character and an unused separator, the CSV reader keeps lines intact and can skip headers.
    options = {"header": "true", "quote": "", "sep": "\x1f\x1e\x1d"}
    return spark.readStream.schema("line string").options(**options).csv(input_dir)


def parse_id_lines(id_lines: DataFrame) -> DataFrame:
    """Add a ``pid`` column with the ID parsed from each line, or null if there is none."""
    return id_lines.withColumn("pid", line_id(col("line")))


def listed_ids(id_lines: DataFrame) -> DataFrame:
    """Return the distinct non-null IDs in ``id_lines`` as ``pid``."""
    return (
        parse_id_lines(id_lines).select("pid").filter(col("pid").isNotNull()).distinct()
    )
