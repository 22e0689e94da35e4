"""Crawl an ID list into a folder: from scratch, from a resume point, in blocks, or for failed IDs only."""

from __future__ import annotations

import logging
import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline, lit, when

from reelstock.concurrency import run_concurrently
from reelstock.functions.attempts import FAILED, MAX_ATTEMPTS, NOT_FOUND, QUEUE_SCHEMA
from reelstock.functions.batches import BATCH_SIZE, batch_file_name
from reelstock.functions.dates import utc_now
from reelstock.functions.ids import parse_id
from reelstock.functions.products import PRODUCT_FIELDS
from reelstock.operators.batching import ResumePoint, iter_id_blocks
from reelstock.operators.skew import salted_join
from reelstock.plans.crawl.run import APPEND, OVERWRITE, Run, RunHeader
from reelstock.plans.crawl.turns import plan_rounds
from reelstock.sources import files
from reelstock.sources.crawl_folder import INHERITED_RUN_ID, CrawlFolder
from reelstock.sources.crawl_index import PRODUCTS
from reelstock.sources.failure_log import FAILURE_FILE, parse_failed_ids
from reelstock.sources.id_list import listed_ids
from reelstock.sources.service import (
    CHUNK_SIZE,
    ProductService,
    RecordedService,
    fetch_products,
)
from reelstock.sources.tables import empty_table, load_table
from reelstock.workspace import (
    materialize,
    materialize_with_count,
    scratch_path,
    temporary_tables,
)

_RUNS_PER_CHECKPOINT = 16

_log = logging.getLogger(__name__)


class Crawl:
    """Manages crawl runs that write to a crawl folder.

    Initialization completes any interrupted run, then refreshes the folder's index to determine the
    completed IDs and the resume point. The folder may be a copy or restored from a backup. Unreadable
    batch files are treated as missing: their IDs become pending again, and writing resumes from the
    highest readable batch. With ``reread``, all files are read again even if they are already indexed.
    """

    def __init__(
        self,
        folder: CrawlFolder,
        service: ProductService,
        batch_size: int = BATCH_SIZE,
        max_attempts: int = MAX_ATTEMPTS,
        reread: bool = False,
    ):
        if batch_size < 1 or max_attempts < 1:
            raise ValueError(
                "A batch must hold at least one product, and a lookup needs an attempt."
            )
        self.folder = folder
        self.service = service
        self.batch_size = batch_size
        self.max_attempts = max_attempts

        run_ids = files.list_partition_numbers(folder.spark, folder.journal_path, "run")
        self.last_run_id = max(run_ids, default=INHERITED_RUN_ID)
        if self.last_run_id != INHERITED_RUN_ID and not self._last_run():
            self.last_run_id -= 1
        if not run_ids and not folder.last_published_run():
            folder.inherit_flat_files()
        elif (run := self._last_run()) and not run.is_finished():
            run.ask(service, max_attempts)
            run.publish()
        # Avoid reusing a run ID if the folder was restored without its journal.
        self.last_run_id = max(self.last_run_id, folder.last_published_run())

        self.index = folder.index()
        self.index.refresh(reread)
        self.completed_count = 0
        self.resume_point = ResumePoint()
        self._last_batch = None
        if self.index.table.exists():
            self._take_stock()

    def _last_run(self) -> Run | None:
        return Run.journaled(self.folder, self.last_run_id)

    def _take_stock(self) -> None:
        self.completed_count, (last_batch, unreadable_count) = run_concurrently(
            self.folder.spark, self.index.completed_count, self.index.survey_batches
        )
        if last_batch:
            self.resume_point = ResumePoint.after(
                last_batch.batch, last_batch.items, self.batch_size
            )
            self._last_batch = last_batch.folder
        if unreadable_count:
            sample_files = ", ".join(
                row["file"]
                for row in self.unreadable_batches().orderBy("batch").take(10)
            )
            _log.warning(
                "%d batch files are unreadable and count as absent, first of all %s",
                unreadable_count,
                sample_files,
            )

    def unreadable_batches(self) -> DataFrame:
        """Return the ``batch`` number and folder-relative ``file`` path of each unreadable batch."""
        return self.index.batch_files().filter(col("items") == 0).drop("items")

    def pending(self, ids: DataFrame) -> tuple[DataFrame, int]:
        """Given distinct ``ids``, return those not yet completed, along with their count."""
        return materialize_with_count(self.index.unfinished(ids), "pending-ids")

    def fetch(
        self,
        block: DataFrame,
        keep_history: bool = False,
        kept_failures: DataFrame | None = None,
        more_blocks_follow: bool = False,
        queue: DataFrame | None = None,
    ) -> Run:
        """Fetch a block of IDs and journal the responses. The caller must publish the run.

        A run that starts at batch 1 overwrites the report history, unless ``keep_history`` is set
        or the previous run set ``more_blocks_follow``. If ``kept_failures`` is given, the failure
        log is rewritten from those rows instead of appended to.
        """
        last_run = self._last_run()
        if last_run and not last_run.is_finished():
            raise RuntimeError(
                f"Run {self.last_run_id} must be published before the next begins."
            )
        if last_run and self.last_run_id % _RUNS_PER_CHECKPOINT == 0:
            self.index.compact(self.completed_count)
        resume_point = self.resume_point
        chunk_size = self.service.chunk_size
        if queue is not None:
            block, queue = block.join(queue, "pid", "left_anti"), queue.join(
                block, "pid", "left_semi"
            )
            chunk_size = chunk_size or CHUNK_SIZE
        chunks, span = 0, 1
        if chunk_size is not None:
            spark = self.folder.spark
            journal_path = self.folder.journal_path
            chunks, span = plan_rounds(
                spark, journal_path, self.service, block.count(), chunk_size
            )
        should_append = resume_point.batch > 1 or (
            last_run and (keep_history or last_run.header.more_blocks_follow)
        )
        header = RunHeader(
            run_id=self.last_run_id + 1,
            started_at=utc_now().isoformat(),
            completed_on_start=self.completed_count,
            start_batch=resume_point.batch,
            carried_rows=resume_point.carried_rows,
            batch_size=self.batch_size,
            write_mode=APPEND if should_append else OVERWRITE,
            rewrites_failure_log=kept_failures is not None,
            chunks=chunks,
            span=span,
            more_blocks_follow=more_blocks_follow,
            short_batch=self._last_batch if resume_point.carried_rows else None,
        )
        run = Run(self.folder, header)
        run.begin(block, chunk_size, kept_failures)
        run.ask(self.service, self.max_attempts, block, queue)
        self._account_for(run)
        return run

    def _account_for(self, run: Run) -> None:
        header = run.header
        self.last_run_id = header.run_id
        self.resume_point = self.resume_point.advanced(
            run.totals["ok"], self.batch_size
        )
        if not header.short_batch or self.resume_point.batch > header.start_batch:
            self._last_batch = (
                f"{PRODUCTS}/run={header.run_id}/batch={self.resume_point.batch}"
            )
        if not header.rewrites_failure_log:
            self.completed_count += run.totals["processed"]

    def ingest(
        self,
        ids: DataFrame,
        block_size: int | None = None,
        keep_history: bool = False,
        queue: DataFrame | None = None,
    ) -> list[int]:
        """Fetch all pending ``ids``, at most ``block_size`` per run, and return the run IDs.

        Nothing is written if no IDs are pending. Earlier failures are not retried. An ID in the retry
        ``queue`` resumes from its ``next_attempt``, no earlier than its ``due_at``; if ``due_at`` is
        null, the ID stays pending.
        """
        if queue is not None:
            ids = ids.join(queue.filter(col("due_at").isNull()), "pid", "left_anti")
        run_ids = []
        with temporary_tables(self.folder.spark):
            for block, has_more_blocks in iter_id_blocks(
                *self.pending(ids), block_size
            ):
                self.fetch(
                    block, keep_history, more_blocks_follow=has_more_blocks, queue=queue
                ).publish()
                run_ids.append(self.last_run_id)
        return run_ids

    def finish(self, ids: DataFrame) -> DataFrame:
        """Fetch all pending ``ids`` in a single run and read back the new outcomes."""
        resume_point = self.resume_point
        last_run_id = self.last_run_id
        self.ingest(ids)
        return self.folder.outcomes(resume_point, last_run_id)

    def retry_failures(self) -> DataFrame:
        """Retry failed IDs, excluding those that have a logged 404 or are already stored.

        Each retried ID ends up exactly once in either the product store or the failure log. Returns
        the retried IDs with their previous failure log row count as ``old_entries``.
        """
        failure_log = self.folder.failure_log()
        status = col("status")
        failed_ids = (
            parse_failed_ids(failure_log)
            .groupBy("pid")
            .agg(
                count("*").alias("old_entries"),
                count_if(status.startswith(FAILED)).alias("failures"),
                count_if(status == NOT_FOUND).alias("not_founds"),
            )
            .filter((col("failures") > 0) & (col("not_founds") == 0))
            .select("pid", "old_entries")
        )
        retried_ids, retried_count = materialize_with_count(
            self.index.unstored(failed_ids), "retried-ids"
        )
        if retried_count:
            ids = retried_ids.select("pid")
            log_entries = failure_log.withColumn("pid", parse_id(col("pid_text")))
            retained_failures = salted_join(log_entries, ids, "pid", "left_anti").drop(
                "pid"
            )
            self.fetch(
                ids, keep_history=True, kept_failures=retained_failures
            ).publish()
        return retried_ids


def read_retry_queue(folder: CrawlFolder) -> DataFrame:
    """Read the latest retry queue saved by a running or stopped crawl, without modifying the folder."""
    run_id = max(
        files.list_partition_numbers(folder.spark, folder.journal_path, "run"),
        default=INHERITED_RUN_ID,
    )
    run = Run.journaled(folder, run_id)
    return run.queue() if run else empty_table(folder.spark, QUEUE_SCHEMA)


def load_recorded_service(spark: SparkSession, data_dir: str) -> RecordedService:
    """Create a stub service that replays responses from the request log in ``data_dir``."""
    return RecordedService(load_table(spark, data_dir, "fetch_log"))


def _load_listed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return listed_ids(load_table(spark, data_dir, "id_lines"))


def create_resumable_folder(spark: SparkSession, data_dir: str) -> CrawlFolder:
    """Create a crawl folder seeded with the previous crawl's products and failures."""
    folder = CrawlFolder(spark, scratch_path(spark, "crawl"))
    folder.inherit(
        load_table(spark, data_dir, "stored_products"),
        load_table(spark, data_dir, "failure_log"),
    )
    return folder


def folder_inventory(folder: CrawlFolder) -> DataFrame:
    """Summarize each batch and the failure log: total rows, and the count and range of non-inherited IDs."""
    new_pid = when(col("run") != INHERITED_RUN_ID, col("pid"))
    failures = parse_failed_ids(folder.failure_log()).withColumn("pid", new_pid)
    agg_exprs = [
        count("*").alias("row_count"),
        count("pid").alias("new_count"),
        F.min("pid").alias("first_new_pid"),
        F.max("pid").alias("last_new_pid"),
    ]
    batch_stats = folder.products(["pid"]).groupBy("batch").agg(*agg_exprs)
    return (
        batch_stats.withColumn("batch", batch_file_name(col("batch")))
        .withColumnRenamed("batch", "file_name")
        .union(failures.agg(lit(FAILURE_FILE), *agg_exprs))
    )


def product_lookup_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every listed ID with retries, materialize the responses and return one row per attempt."""
    ids = materialize(_load_listed_ids(spark, data_dir), "listed-ids")
    lookups = materialize(
        fetch_products(ids, load_recorded_service(spark, data_dir)), "lookups"
    )
    return lookups.select("pid", "url", inline("attempts")).select(
        "pid", "attempt", "url", "http_status", "error_type", "retry_after", "is_final"
    )


def product_ingest_fresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the full ID list into an empty folder and read back all outcomes."""
    folder = CrawlFolder(spark, scratch_path(spark, "crawl"))
    Crawl(folder, load_recorded_service(spark, data_dir)).ingest(
        _load_listed_ids(spark, data_dir)
    )
    return folder.outcomes().select("pid", "status", "batch", *PRODUCT_FIELDS)


def product_ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the previous crawl to completion and read back the new outcomes."""
    crawl = Crawl(
        create_resumable_folder(spark, data_dir), load_recorded_service(spark, data_dir)
    )
    new_outcomes = crawl.finish(_load_listed_ids(spark, data_dir))
    return new_outcomes.select("pid", "status", "batch", "slot", "id", "name", "price")


def product_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: resume the previous crawl in two blocks, interrupting the first.

    The first run saves its responses in two chunks and publishes its products, but not its failures
    or report. A new ``Crawl`` then recovers from the folder alone and completes the work. Returns
    the folder's inventory.
    """
    folder = create_resumable_folder(spark, data_dir)
    service = load_recorded_service(spark, data_dir)
    ids = _load_listed_ids(spark, data_dir)
    interrupted_crawl = Crawl(folder, service)
    pending_ids, pending_count = interrupted_crawl.pending(ids)
    if pending_count:
        block_size = math.ceil(pending_count / 2)
        interrupted_crawl.service = service = replace(
            service, chunk_size=math.ceil(block_size / 2)
        )
        with temporary_tables(spark):
            first_block, has_more_blocks = next(
                iter_id_blocks(pending_ids, pending_count, block_size)
            )
            interrupted_crawl.fetch(
                first_block, more_blocks_follow=has_more_blocks
            ).publish_products()
        Crawl(folder, service).ingest(ids, block_size)
    return folder_inventory(folder)


def failed_id_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the previous crawl's failed IDs and read back their outcomes."""
    folder = create_resumable_folder(spark, data_dir)
    crawl = Crawl(folder, load_recorded_service(spark, data_dir))
    resume_point = crawl.resume_point
    retried_ids = crawl.retry_failures()
    return retried_ids.join(folder.outcomes(resume_point), "pid").select(
        "pid", "old_entries", "status", "name", "price"
    )
