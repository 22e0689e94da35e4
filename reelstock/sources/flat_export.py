"""A crawl as flat ``products_NNN.json`` files and one ``fail_ids.csv``, for those who expect these names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelstock.concurrency import run_concurrently
from reelstock.functions.batches import batch_file_name
from reelstock.functions.strict_json import array_length
from reelstock.sources import files
from reelstock.sources.batch_files import FLAT_FILE_GLOB, read_batch_texts
from reelstock.sources.crawl_folder import UNFINISHED_EXPORT_MARKER, CrawlFolder
from reelstock.sources.delimited import write_csv_file
from reelstock.sources.failure_log import FAILURE_FILE, FAILURE_HEADER, parse_failed_ids
from reelstock.sources.named_files import write_named_files


def _find_duplicate_batch(raw_batches: DataFrame) -> int | None:
    duplicate = (
        raw_batches.filter(col("earlier") == 0)
        .groupBy("batch")
        .count()
        .filter(col("count") > 1)
        .first()
    )
    return duplicate and duplicate["batch"]


def _export_batches(folder: CrawlFolder, output: str) -> None:
    raw_batches = read_batch_texts(folder.spark, folder.products_path)
    readable_df = raw_batches.filter(col("earlier") + array_length(col("content")) > 0)
    # A batch number is reused when its file is unreadable, and that file may since have been repaired.
    if (
        _find_duplicate_batch(raw_batches) is not None
        and (batch := _find_duplicate_batch(readable_df)) is not None
    ):
        raise ValueError(f"Batch {batch} of {folder.path} has two readable files.")
    file_name = batch_file_name(col("batch")).alias("name")
    write_named_files(
        readable_df.select(file_name, "earlier", col("text").alias("content")),
        output,
        ["earlier"],
    )


def _export_failures(folder: CrawlFolder, output: str) -> None:
    failures = parse_failed_ids(folder.failure_log()).select("pid", "status")
    if not failures.isEmpty():
        write_csv_file(failures.toDF(*FAILURE_HEADER), f"{output}/{FAILURE_FILE}")


def export_flat_files(folder: CrawlFolder, output: str) -> None:
    """Export each readable batch to its own file in ``output``, and failures with a valid ID to one CSV file.

    The CSV file is omitted if there are no failures. To avoid mixing exports, raises ``FileExistsError``
    if ``output`` already contains exported files, unless they come from an unfinished export of this
    crawl. Until the export completes, a marker file prevents crawls from resuming in ``output``.
    """
    spark = folder.spark
    marker = f"{output}/{UNFINISHED_EXPORT_MARKER}"
    is_retry = (
        files.exists(spark, marker) and files.read_text(spark, marker) == folder.path
    )
    if not is_retry and files.glob_exists(
        spark, f"{output}/{{{FLAT_FILE_GLOB},{FAILURE_FILE}}}"
    ):
        raise FileExistsError(f"{output} already holds an exported crawl.")
    with files.marked_unfinished(spark, marker, folder.path):
        run_concurrently(
            spark,
            lambda: _export_batches(folder, output),
            lambda: _export_failures(folder, output),
        )
