"""Path-based entry points. ``cli`` prints any DataFrame that a command returns."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.streaming import DataStreamWriter

from reelstock.concurrency import run_concurrently
from reelstock.functions.attempts import MAX_ATTEMPTS
from reelstock.functions.batches import BATCH_SIZE
from reelstock.functions.dates import YEAR_PIVOT
from reelstock.jobs import all_jobs
from reelstock.plans.catalog import exports, reports
from reelstock.plans.catalog.deliveries import consolidate_records, merge_deliveries
from reelstock.plans.catalog.terms import HIGH_RATING, TOP_PROFIT_LIMIT
from reelstock.plans.crawl.ingest import Crawl, read_retry_queue
from reelstock.plans.crawl.store import compact_store
from reelstock.plans.crawl.worklist import BLOCK_SIZE, get_id_block, summarize_failures
from reelstock.sources import delimited, files, records
from reelstock.sources.catalog import (
    Layout,
    parse_catalog_rows,
    check_field_counts,
    load_valid_records,
    read_raw_records,
    read_catalog,
    read_deliveries,
    read_merged_catalog,
    stream_file_paths,
)
from reelstock.sources.crawl_folder import CrawlFolder
from reelstock.sources.failure_log import read_failure_log
from reelstock.sources.flat_export import export_flat_files
from reelstock.sources.id_list import read_id_lines, read_ids, stream_id_lines
from reelstock.sources.service import ProductService
from reelstock.sources.tables import MOVIE_COLUMNS, SCHEMAS
from reelstock.streaming.catalog import HighRatedFeed
from reelstock.streaming.id_feed import crawl_job
from reelstock.streaming.request_log import RetryQueue
from reelstock.streaming.runner import run_available_now, start
from reelstock.workspace import store_table, temporary_tables

Transform = Callable[[DataFrame], DataFrame]


def _run_stream(
    spark: SparkSession, job: DataStreamWriter, keep_watching: bool
) -> None:
    if keep_watching:
        start(spark, job).awaitTermination()
    else:
        run_available_now(spark, job)


def _export(
    spark: SparkSession,
    source: str,
    output: str,
    layout: Layout,
    one_file: bool,
    parquet_transform: Transform,
    csv_transform: Transform,
) -> None:
    files.validate_output_path(spark, source, output)
    with temporary_tables(spark):
        if files.is_parquet(spark, source):
            write = delimited.write_csv_file if one_file else delimited.write_csv
            write(
                parquet_transform(read_catalog(spark, source)), output, layout.separator
            )
        else:
            write = exports.write_export_file if one_file else exports.write_export
            raw_df = read_raw_records(spark, source, layout)
            write(raw_df, csv_transform(raw_df), output, layout.separator)


def _build_report(
    spark: SparkSession,
    source: str,
    layout: Layout,
    transform: Transform,
    *columns: str,
) -> DataFrame:
    """Build a report. CSV input is evaluated eagerly while its field counts are validated concurrently."""
    if files.is_parquet(spark, source):
        return transform(read_catalog(spark, source))
    with temporary_tables(spark):
        raw_df = records.read_record_texts(spark, source, layout.separator)
        arrow_table, _ = run_concurrently(
            spark,
            lambda: transform(parse_catalog_rows(raw_df, layout, columns)).toArrow(),
            lambda: check_field_counts(raw_df, layout),
        )
    return spark.createDataFrame(arrow_table)


def sort_movies(
    spark: SparkSession,
    source: str,
    output: str,
    pivot: int = YEAR_PIVOT,
    layout: Layout = Layout(),
    one_file: bool = False,
) -> None:
    """Write the catalog as CSV, newest release first."""
    parquet_transform, csv_transform = (
        partial(sort, pivot=pivot)
        for sort in (reports.sort_by_release, exports.newest_first)
    )
    _export(spark, source, output, layout, one_file, parquet_transform, csv_transform)


def high_rated(
    spark: SparkSession,
    source: str,
    output: str,
    threshold: float = HIGH_RATING,
    layout: Layout = Layout(),
    one_file: bool = False,
) -> None:
    """Write the records rated above a threshold as CSV."""
    csv_transform = partial(exports.high_rated, threshold=threshold, layout=layout)
    _export(
        spark,
        source,
        output,
        layout,
        one_file,
        partial(reports.rated_above, threshold=threshold),
        csv_transform,
    )


def revenue_extremes(
    spark: SparkSession,
    source: str,
    output: str,
    layout: Layout = Layout(),
    one_file: bool = False,
) -> None:
    """Write the records with the lowest and the highest revenue as CSV."""
    parquet_transform, _ = reports.REPORTS["revenue_extremes"]
    _export(
        spark,
        source,
        output,
        layout,
        one_file,
        parquet_transform,
        partial(exports.lowest_and_highest, layout=layout),
    )


def total_revenue(
    spark: SparkSession, source: str, layout: Layout = Layout()
) -> DataFrame:
    """Report the total revenue."""
    return _build_report(spark, source, layout, reports.total_revenue, "revenue")


def top_profit(
    spark: SparkSession,
    source: str,
    places: int = TOP_PROFIT_LIMIT,
    layout: Layout = Layout(),
) -> DataFrame:
    """Report the most profitable movies."""
    return _build_report(
        spark,
        source,
        layout,
        partial(reports.top_profit, places=places),
        "title",
        "budget",
        "revenue",
    )


def top_people(
    spark: SparkSession, source: str, layout: Layout = Layout()
) -> DataFrame:
    """Report the most credited director and actor."""
    return _build_report(
        spark, source, layout, reports.top_people, "director", "cast_list"
    ).orderBy(desc("role"))


def genre_counts(
    spark: SparkSession, source: str, layout: Layout = Layout()
) -> DataFrame:
    """Report all genres, most frequent first."""
    return _build_report(spark, source, layout, reports.genre_counts, "genres").orderBy(
        "rank_no"
    )


def all_reports(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write all seven reports from CSV files, quarantine invalid records, and report a summary."""
    for subdir in ("records", *reports.REPORTS):
        files.validate_output_path(spark, source, f"{output}/{subdir}")
    reports.write_reports(
        load_valid_records(spark, source, f"{output}/records"), output
    )
    return reports.summarize_reports(spark, output).orderBy("section", "rank_no")


def merge(spark: SparkSession, source: str, deliveries: str, output: str) -> None:
    """Merge CSV deliveries into a catalog, write the result, and quarantine invalid records from both."""
    for path in (source, deliveries):
        files.validate_output_path(spark, path, output)
    if files.is_parquet(spark, source):
        catalog_df = read_merged_catalog(spark, source)
    else:
        catalog_df = load_valid_records(
            spark, source, f"{output}/source_records"
        ).select(*MOVIE_COLUMNS)
    updates_df = load_valid_records(spark, deliveries, f"{output}/records")
    store_table(merge_deliveries(catalog_df, updates_df), f"{output}/catalog")


def consolidate(spark: SparkSession, deliveries: str, output: str) -> None:
    """Concatenate CSV deliveries into one file with a single header, and quarantine invalid records next to it."""
    quarantine_path = f"{output}.quarantine"
    for path in (output, quarantine_path):
        files.validate_output_path(spark, deliveries, path)
    consolidate_records(read_deliveries(spark, deliveries), output, quarantine_path)


def transcode(
    spark: SparkSession,
    source: str,
    output: str,
    from_separator: str = ",",
    to_separator: str = "\t",
    one_file: bool = False,
) -> None:
    """Rewrite delimited files with another separator."""
    files.validate_output_path(spark, source, output)
    records.transcode(spark, source, output, from_separator, to_separator, one_file)


def feed(
    spark: SparkSession,
    inbox: str,
    output: str,
    threshold: float = HIGH_RATING,
    keep_watching: bool = False,
) -> None:
    """Append high-rated records from new CSV files to a feed."""
    file_stream = stream_file_paths(spark, inbox)
    _run_stream(
        spark,
        HighRatedFeed(spark, output, threshold).job_for_files(file_stream),
        keep_watching,
    )


def crawl(
    spark: SparkSession,
    id_list: str,
    folder: str,
    service: ProductService,
    batch_size: int = BATCH_SIZE,
    max_attempts: int = MAX_ATTEMPTS,
    block_size: int = BLOCK_SIZE,
    queue: str = "",
    reread: bool = False,
) -> DataFrame:
    """Crawl an ID list block by block until nothing is pending. Run it again to resume."""
    ids_df = read_ids(spark, id_list)
    retries_df = RetryQueue(spark, queue).table.read() if queue else None
    crawler = Crawl(
        CrawlFolder(spark, folder), service, batch_size, max_attempts, reread
    )
    crawler.ingest(ids_df, block_size, queue=retries_df)
    return crawl_report(spark, folder)


def crawl_arrivals(
    spark: SparkSession,
    inbox: str,
    folder: str,
    service: ProductService,
    batch_size: int = BATCH_SIZE,
    max_attempts: int = MAX_ATTEMPTS,
    keep_watching: bool = False,
) -> DataFrame:
    """Crawl the IDs in newly arrived files."""
    line_stream = stream_id_lines(spark, inbox)
    crawler = Crawl(CrawlFolder(spark, folder), service, batch_size, max_attempts)
    _run_stream(spark, crawl_job(line_stream, crawler), keep_watching)
    return crawl_report(spark, folder)


def retry_failed(
    spark: SparkSession,
    folder: str,
    service: ProductService,
    batch_size: int = BATCH_SIZE,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Retry a crawl's failed IDs."""
    Crawl(
        CrawlFolder(spark, folder), service, batch_size, max_attempts
    ).retry_failures()
    return crawl_report(spark, folder)


def crawl_report(spark: SparkSession, folder: str, by_batch: bool = False) -> DataFrame:
    """Report crawl statistics per run or per batch."""
    if by_batch:
        return CrawlFolder(spark, folder).report("batches").orderBy("run_id", "batch")
    return CrawlFolder(spark, folder).report("runs").orderBy("run_id")


def waiting(spark: SparkSession, folder: str) -> DataFrame:
    """Report the pending retries of a running or stopped crawl."""
    return read_retry_queue(CrawlFolder(spark, folder)).orderBy("due_at", "pid")


def queue_retries(
    spark: SparkSession,
    inbox: str,
    output: str,
    max_attempts: int = MAX_ATTEMPTS,
    keep_watching: bool = False,
) -> None:
    """Update a retry queue from new Parquet request log files."""
    log_stream = spark.readStream.schema(SCHEMAS["fetch_log"]).parquet(inbox)
    _run_stream(
        spark, RetryQueue(spark, output, max_attempts).job(log_stream), keep_watching
    )


def unreadable(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all of a crawl's batch files and report the corrupt ones."""
    return CrawlFolder(spark, folder).unreadable_batches().orderBy("batch", "file_path")


def export(spark: SparkSession, folder: str, output: str) -> None:
    """Write a crawl as flat files, products_NNN.json and fail_ids.csv, from which it can be continued."""
    export_flat_files(CrawlFolder(spark, folder), output)


def compact(
    spark: SparkSession, folder: str, output: str, batch_size: int = BATCH_SIZE
) -> None:
    """Deduplicate a crawl's products and compact them into full batches at a new location."""
    store = CrawlFolder(spark, folder)
    files.validate_output_path(spark, store.products_path, output)
    compact_store(store.products(), output, batch_size)


def page(
    spark: SparkSession,
    id_list: str,
    output: str,
    offset: int = 0,
    block_size: int = BLOCK_SIZE,
) -> None:
    """Write one block of an ID list as a table."""
    files.validate_output_path(spark, id_list, output)
    store_table(get_id_block(read_id_lines(spark, id_list), offset, block_size), output)


def failures(spark: SparkSession, source: str, output: str) -> None:
    """Write a failure log as a table with one row per ID."""
    files.validate_output_path(spark, source, output)
    store_table(summarize_failures(read_failure_log(spark, source)), output)


def run(spark: SparkSession, job: str, data_dir: str, output: str) -> None:
    """Run a registered job on a directory of tables and write its result as a table."""
    files.validate_output_path(spark, data_dir, output)
    store_table(all_jobs()[job](spark, data_dir), output)
