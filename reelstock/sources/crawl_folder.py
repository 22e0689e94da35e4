"""The output folder of a crawl.

::

    products/run=K/batch=N/    one JSON array per batch started by the run
    failures/run=K/            the failure log
    index/                     index of the IDs in the product and failure files
    reports/runs/run_id=K/     run totals
    reports/batches/run_id=K/  one row per batch filled by the run
    journal/run=K/             the run's resume point, received responses and retry queue
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelstock.concurrency import run_concurrently
from reelstock.functions.attempts import OK
from reelstock.functions.products import ITEM_FIELDS
from reelstock.functions.strict_json import array_length
from reelstock.operators.batching import ResumePoint
from reelstock.operators.ordering import row_number, scan_in_order
from reelstock.sources import files
from reelstock.sources.batch_files import (
    FLAT_FILE_GLOB,
    explode_batch_items,
    filter_batch_files,
    read_batch_texts,
    read_batches,
    read_flat_files,
    write_batches,
)
from reelstock.sources.crawl_index import FAILURES, PRODUCTS, CrawlIndex
from reelstock.sources.failure_log import (
    FAILURE_FILE,
    append_failures,
    parse_failed_ids,
    read_failure_log,
)
from reelstock.sources.tables import empty_table
from reelstock.workspace import temporary_tables

_REPORT_SCHEMAS = {
    "runs": (
        "run_id bigint, write_mode string, completed_on_start bigint, processed bigint, "
        "ok bigint, not_found bigint, failed bigint, seconds decimal(18,2)"
    ),
    "batches": "run_id bigint, batch bigint, ok_total bigint, ok_new bigint, seconds decimal(18,2)",
}
INHERITED_RUN_ID = 0
UNFINISHED_EXPORT_MARKER = "_UNFINISHED_EXPORT"
_UNNUMBERED_BATCH = 0


@dataclass(frozen=True)
class CrawlFolder:
    """Reads and writes the outputs of one crawl. Supports only one writer process at a time."""

    spark: SparkSession
    path: str

    @property
    def products_path(self) -> str:
        return f"{self.path}/{PRODUCTS}"

    @property
    def failures_path(self) -> str:
        return f"{self.path}/{FAILURES}"

    @property
    def journal_path(self) -> str:
        return f"{self.path}/journal"

    def last_published_run(self) -> int:
        """Return the highest run ID that has a products or failures partition."""
        paths = self.products_path, self.failures_path
        runs = (
            run
            for path in paths
            for run in files.list_partition_numbers(self.spark, path, "run")
        )
        return max(runs, default=INHERITED_RUN_ID)

    def index(self) -> CrawlIndex:
        """Return the index. It may be stale, so refresh it before querying."""
        return CrawlIndex(self.spark, self.path)

    def products(
        self, fields: Sequence[str] = ITEM_FIELDS, within: str = PRODUCTS
    ) -> DataFrame:
        """Read the items of all readable batches, with ``batch`` and ``slot``.

        ``pid`` is null for items imported from another crawl.
        """
        return read_batches(self.spark, f"{self.path}/{within}", fields)

    def unreadable_batches(self) -> DataFrame:
        """Return the ``batch``, ``file_path`` and ``length`` of files that are not valid JSON arrays.

        This parses every batch file.
        """
        raw_batches = read_batch_texts(self.spark, self.products_path)
        return raw_batches.filter(array_length(col("content")).isNull()).select(
            "batch", "file_path", "length"
        )

    def store(
        self, items: DataFrame, run_id: int, resumed_batch_dir: str | None = None
    ) -> None:
        """Write whole batches of items to the run's partition.

        The only existing file modified is the one in ``resumed_batch_dir``. The new version replaces it in
        a single rename, then is renamed back to its own file name so that no two versions share an identity.
        """
        write_batches(items, run_dir := f"{self.products_path}/run={run_id}")
        if resumed_batch_dir:
            (new_file,) = files.list_data_files(
                self.spark, f"{run_dir}/{basename(resumed_batch_dir)}"
            )
            old_files = files.list_data_files(
                self.spark, batch_dir := f"{self.path}/{resumed_batch_dir}"
            )
            for source, target in pairwise(
                [new_file, *old_files[:1], f"{batch_dir}/{basename(new_file)}"]
            ):
                files.replace_file(self.spark, source, target)

    def failure_log(self) -> DataFrame:
        """Read the raw rows of the failure log."""
        return read_failure_log(self.spark, self.failures_path)

    def outcomes(
        self, start: ResumePoint | None = None, after_run: int = INHERITED_RUN_ID
    ) -> DataFrame:
        """Return each ``pid`` requested by this crawl's runs, with its ``status`` and any stored product.

        To include only later runs, pass ``after_run`` and the resume point they started from as ``start``.
        Earlier batches are then not read.
        """
        fetched_df = (
            self.products().filter(col("pid").isNotNull()).withColumn("status", lit(OK))
        )
        if start:
            is_carried_over = (col("batch") == start.batch) & (
                col("slot") <= start.carried_rows
            )
            fetched_df = fetched_df.filter(
                (col("batch") >= start.batch) & ~is_carried_over
            )
        failed_df = (
            parse_failed_ids(self.failure_log())
            .filter(col("run") > after_run)
            .drop("run")
        )
        return fetched_df.unionByName(failed_df, allowMissingColumns=True)

    def report(self, kind: str) -> DataFrame:
        """Read the full history of the ``runs`` or ``batches`` report."""
        path = f"{self.path}/reports/{kind}"
        schema = _REPORT_SCHEMAS[kind]
        empty_df = empty_table(self.spark, schema)
        if not files.exists(self.spark, path):
            return empty_df
        return self.spark.read.schema(schema).parquet(path).select(empty_df.columns)

    def write_report(
        self, kind: str, report_df: DataFrame, replace_history: bool
    ) -> None:
        """Write a run's report, overwriting its own partition, or all partitions if ``replace_history``."""
        overwrite_mode = "static" if replace_history else "dynamic"
        writer = report_df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy("run_id").parquet(f"{self.path}/reports/{kind}")

    def inherit(self, stored_products: DataFrame, failure_log: DataFrame) -> None:
        """Initialize the folder with another crawl's products and failures so that it can be resumed."""
        fields = [name for name in ITEM_FIELDS if name in stored_products.columns]
        items = stored_products.select("batch", "slot", *fields)
        failures = failure_log.select("pid_text", "status")
        run_concurrently(
            self.spark,
            lambda: self.store(items, INHERITED_RUN_ID),
            lambda: append_failures(failures, self.failures_path, INHERITED_RUN_ID),
        )

    def inherit_flat_files(self) -> None:
        """Take over any ``products_*.json`` and ``fail_ids.csv`` that lie in the folder itself.

        They are left in place, and the journal notes that they were taken. Items of files without
        a batch number go to batch 0.
        """
        if files.exists(self.spark, f"{self.path}/{UNFINISHED_EXPORT_MARKER}"):
            raise ValueError(
                f"The export to {self.path} did not finish. Run it again first."
            )
        batch_glob = f"{self.path}/{FLAT_FILE_GLOB}"
        failure_file = f"{self.path}/{FAILURE_FILE}"
        if not (
            files.glob_exists(self.spark, batch_glob)
            or files.exists(self.spark, failure_file)
        ):
            return
        with temporary_tables(self.spark):
            items = (
                explode_batch_items(
                    filter_batch_files(read_flat_files(self.spark, self.path))
                )
                .fillna({"batch": _UNNUMBERED_BATCH})
                .withColumnRenamed("slot", "place")
            )
            items = scan_in_order(
                items, ["file_name", "place"], ["batch"], slot=row_number()
            )
            self.inherit(items, read_failure_log(self.spark, failure_file))
        files.write_text(
            self.spark, f"{self.journal_path}/run={INHERITED_RUN_ID}/finished", ""
        )
