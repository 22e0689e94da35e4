"""Streaming jobs that enqueue and crawl incoming product IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col
from pyspark.sql.streaming import DataStreamWriter

from reelstock.functions.ids import EXAMPLE_URL_TEMPLATE, request_url
from reelstock.plans.crawl.ingest import (
    Crawl,
    load_recorded_service,
    create_resumable_folder,
)
from reelstock.plans.crawl.worklist import union_completed_ids
from reelstock.sources.crawl_folder import CrawlFolder
from reelstock.sources.id_list import listed_ids
from reelstock.sources.tables import load_table
from reelstock.streaming.ledger import DeduplicatingTable
from reelstock.streaming.runner import foreach_micro_batch, replay
from reelstock.workspace import materialize, scratch_path


class WorkQueue:
    """Appends each incoming ID to ``queue`` exactly once, skipping IDs that are already completed."""

    def __init__(
        self,
        completed_ids: DataFrame,
        output: str,
        url_template: str = EXAMPLE_URL_TEMPLATE,
    ):
        self.completed = materialize(
            completed_ids.select("pid").distinct(), "completed-ids"
        )
        self.output = output
        self.url_template = url_template
        self.queue = DeduplicatingTable(
            completed_ids.sparkSession,
            f"{output}/queue",
            "pid bigint, url string",
            "pid",
        )

    def job(self, id_lines: DataFrame) -> DataStreamWriter:
        """Build the stream writer for ID lines."""
        return foreach_micro_batch(id_lines, self.output, self._enqueue)

    def _enqueue(self, id_lines: DataFrame, batch_id: int) -> None:
        pending_ids = listed_ids(id_lines).join(self.completed, "pid", "left_anti")
        url = request_url(col("pid"), self.url_template)
        self.queue.admit(pending_ids.withColumn("url", url), batch_id)


def crawl_job(id_lines: DataFrame, crawl: Crawl) -> DataStreamWriter:
    """Build a stream writer that crawls each micro-batch's new IDs in one run.

    Reopen the crawl each time the query starts. The crawl folder tracks completed IDs, so a replayed
    micro-batch has no pending work.
    """

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        crawl.ingest(listed_ids(batch_df), keep_history=True)

    return foreach_micro_batch(id_lines, crawl.folder.path, ingest_batch)


def stream_pending_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ID list and return the queue of pending IDs."""
    completed_ids = union_completed_ids(
        load_table(spark, data_dir, "stored_products"),
        load_table(spark, data_dir, "failure_log"),
    )
    work_queue = WorkQueue(completed_ids, scratch_path(spark, "work-queue"))
    replay(load_table(spark, data_dir, "id_lines"), col("line_no"), work_queue.job)
    return work_queue.queue.read()


def _run_streaming_crawl(folder: CrawlFolder, data_dir: str) -> DataFrame:
    service = load_recorded_service(folder.spark, data_dir)
    id_lines = load_table(folder.spark, data_dir, "id_lines")
    replay(
        id_lines,
        col("line_no"),
        lambda stream: crawl_job(stream, Crawl(folder, service)),
    )
    return folder.outcomes()


def product_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ID list into an empty crawl folder and return all outcomes."""
    outcomes = _run_streaming_crawl(
        CrawlFolder(spark, scratch_path(spark, "crawl")), data_dir
    )
    image_count = array_size("images_url").alias("image_count")
    return outcomes.select("pid", "status", "batch", "id", "name", "price", image_count)


def resumed_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ID list into the previous crawl's folder and return the newly added outcomes."""
    outcomes = _run_streaming_crawl(create_resumable_folder(spark, data_dir), data_dir)
    return outcomes.select("pid", "status", "id", "name", "price")
