"""A single crawl run: fetch a block of IDs, then publish products, failures and a report.

A run first journals its starting position and the rows it will rewrite, then its responses, in rounds if
the service uses chunking. All outputs are derived from the journal alone, and every write is idempotent.
An interrupted run can therefore resume from any point without losing or duplicating rows, and refetches
at most the round that was in progress.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, element_at, lit, size, transform, when

from reelstock.concurrency import run_concurrently
from reelstock.functions.attempts import attempt_class, get_request_exception
from reelstock.functions.dates import utc_now
from reelstock.functions.products import ITEM_FIELDS
from reelstock.operators.batching import ResumePoint, assign_batches, batch_statistics
from reelstock.operators.lookups import outcome_counts, route
from reelstock.plans.crawl.turns import CrawlRounds
from reelstock.sources import files
from reelstock.sources.crawl_folder import CrawlFolder
from reelstock.sources.crawl_index import FAILURES, PRODUCTS
from reelstock.sources.failure_log import append_failures, replace_failures
from reelstock.sources.service import ProductService, resolve_outcomes, fetch_products
from reelstock.workspace import temporary_tables

# Write modes for adding a run's report to the history.
APPEND = "APPEND"
OVERWRITE = "OVERWRITE"


@dataclass(frozen=True)
class RunHeader:
    """The initial state that a run's outputs depend on.

    ``chunks`` and ``span`` configure its ``CrawlRounds``; ``chunks`` is 0 if all IDs are fetched at once.
    ``short_batch`` is the folder of the partial batch whose rows are carried over.
    """

    run_id: int
    started_at: str
    completed_on_start: int
    start_batch: int
    carried_rows: int
    batch_size: int
    write_mode: str
    rewrites_failure_log: bool
    chunks: int = 0
    more_blocks_follow: bool = False
    short_batch: str | None = None
    span: int = 1


class Run:
    """The steps of a crawl run, in execution order."""

    def __init__(self, folder: CrawlFolder, header: RunHeader):
        self.folder = folder
        self.header = header
        self.spark = folder.spark
        self.journal = f"{folder.journal_path}/run={header.run_id}"
        self.turns = CrawlRounds(self.spark, self.journal, header.chunks, header.span)

    @classmethod
    def journaled(cls, folder: CrawlFolder, run_id: int) -> Run | None:
        """Load a run from its journal, or return ``None`` if it has not saved any responses."""
        spark = folder.spark
        journal_path = f"{folder.journal_path}/run={run_id}"
        if not (
            files.is_committed(spark, f"{journal_path}/answers")
            or CrawlRounds(spark, journal_path).has_begun()
        ):
            return None
        return cls(
            folder,
            RunHeader(
                **json.loads(files.read_text(spark, f"{journal_path}/header.json"))
            ),
        )

    def is_finished(self) -> bool:
        """Return whether the run has been fully published."""
        return files.exists(self.spark, f"{self.journal}/finished")

    def begin(
        self,
        ids: DataFrame,
        chunk_size: int | None,
        retained_failures: DataFrame | None,
    ) -> None:
        """Journal everything needed to finish the run except its responses."""
        files.write_text(
            self.spark, f"{self.journal}/header.json", json.dumps(asdict(self.header))
        )
        if self.header.short_batch:
            carryover = self.folder.products(within=self.header.short_batch)
            files.writer_with_commit_marker(carryover).parquet(
                f"{self.journal}/carried"
            )
        if retained_failures is not None:
            files.writer_with_commit_marker(retained_failures).parquet(
                f"{self.journal}/kept_failures"
            )
        self.turns.deal(ids, chunk_size)

    def ask(
        self,
        service: ProductService,
        max_attempts: int,
        ids: DataFrame | None = None,
        retry_queue: DataFrame | None = None,
    ) -> None:
        """Fetch any results not yet saved. ``ids`` and ``retry_queue`` are optional once any are saved."""
        if files.is_committed(self.spark, path := f"{self.journal}/answers"):
            return
        if self.header.chunks:
            lookups = resolve_outcomes(
                self.turns.take_all(service, max_attempts, ids, retry_queue)
            )
            lookups = lookups.withColumn(
                "attempts",
                transform("attempts", lambda attempt: attempt.dropFields("body")),
            )
        else:
            lookups = fetch_products(ids, service, max_attempts)
        files.writer_with_commit_marker(lookups).parquet(path)

    def queue(self) -> DataFrame:
        """Return the saved retry queue, with schema ``QUEUE_SCHEMA``."""
        last_response = element_at("answers", -1)
        exception = get_request_exception(
            last_response["http_status"],
            last_response["error_type"],
            last_response["body"],
        )
        return self.turns.waiting().select(
            "pid",
            lit(self.header.run_id).cast("long").alias("run_id"),
            (size("answers") + 1).alias("next_attempt"),
            when(
                last_response["fetched_at"].isNotNull(),
                attempt_class(last_response["http_status"], exception),
            ).alias("reason"),
            "due_at",
        )

    @cached_property
    def answers(self) -> DataFrame:
        """The journaled lookups with all attempts. Chunked runs store bodies with their rounds instead."""
        return self.spark.read.parquet(f"{self.journal}/answers")

    @cached_property
    def totals(self) -> dict[str, int]:
        """Counts of processed IDs, in total and by outcome."""
        return self.answers.agg(*outcome_counts()).first().asDict()

    def publish_products(self) -> None:
        """Write the batches and a report row for each. Sorting by ID makes assignment deterministic."""
        products, _ = route(self.answers)
        resume_point = ResumePoint(self.header.start_batch, self.header.carried_rows)
        with temporary_tables(self.spark):
            assignments = assign_batches(
                products.select("pid", "fetched_at"),
                ["pid"],
                resume_point,
                self.header.batch_size,
            )
            run_concurrently(
                self.spark,
                lambda: self._write_batches(products.join(assignments, "pid")),
                lambda: self._write_report("batches", self._batch_lines(assignments)),
            )

    def publish_failures(self) -> None:
        """Write the run's 404s and failures to the failure log."""
        _, failures = route(self.answers)
        if self.header.rewrites_failure_log:
            retained_failures = self.spark.read.parquet(f"{self.journal}/kept_failures")
            new_failures = failures.select(
                col("pid").cast("string"), "status", lit(self.header.run_id)
            )
            replace_failures(
                retained_failures.union(new_failures), self.folder.failures_path
            )
        else:
            append_failures(failures, self.folder.failures_path, self.header.run_id)

    def publish(self) -> None:
        """Write all outputs, then the totals and the index, and mark the run as finished. Idempotent."""
        run_concurrently(self.spark, self.publish_products, self.publish_failures)
        run_concurrently(
            self.spark,
            self._index_outputs,
            lambda: self._write_report("runs", self._summary()),
        )
        files.write_text(self.spark, f"{self.journal}/finished", "")

    def _index_outputs(self) -> None:
        header = self.header
        partition = f"run={self.header.run_id}"
        paths = [
            f"{PRODUCTS}/{partition}",
            FAILURES if header.rewrites_failure_log else f"{FAILURES}/{partition}",
        ]
        self.folder.index().add(
            [*paths, header.short_batch] if header.short_batch else paths
        )

    def _write_batches(self, batched_products: DataFrame) -> None:
        """Fill the partial batch, existing rows first, and write the subsequent batches."""
        if not self.totals["ok"]:
            return
        items = batched_products.select("batch", "slot", *ITEM_FIELDS)
        if self.header.carried_rows:
            carryover = self.spark.read.schema(items.schema).parquet(
                f"{self.journal}/carried"
            )
            items = items.union(carryover)
        self.folder.store(items, self.header.run_id, self.header.short_batch)

    def _write_report(self, report_type: str, report: DataFrame) -> None:
        self.folder.write_report(
            report_type, report, replace_history=self.header.write_mode == OVERWRITE
        )

    def _summary(self) -> DataFrame:
        header = self.header
        counts = {
            "run_id": header.run_id,
            "completed_on_start": header.completed_on_start,
            **self.totals,
        }
        elapsed = utc_now() - datetime.fromisoformat(header.started_at)
        return self.spark.range(1, numPartitions=1).select(
            lit(header.write_mode).alias("write_mode"),
            *(lit(count).cast("long").alias(name) for name, count in counts.items()),
            lit(elapsed.total_seconds()).cast("decimal(18,2)").alias("seconds"),
        )

    def _batch_lines(self, assignments: DataFrame) -> DataFrame:
        header = self.header
        assignments = assignments.withColumns(
            {
                "run_id": lit(header.run_id),
                "started_at": lit(header.started_at).cast("timestamp_ntz"),
                "start_batch": lit(header.start_batch),
                "carried_rows": lit(header.carried_rows),
            }
        )
        return batch_statistics(assignments, close_in_order=True)
