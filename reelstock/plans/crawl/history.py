"""Reports on past runs, rebuilt from the ``crawl_runs`` and ``fetch_log`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    to_date,
    when,
)

from reelstock.functions.attempts import OK
from reelstock.functions.batches import BATCH_SIZE, get_batch_number
from reelstock.functions.dates import seconds_between
from reelstock.operators.batching import batch_statistics
from reelstock.operators.lookups import outcome_counts
from reelstock.operators.ordering import (
    number_rows,
    row_number,
    running_sum,
    scan_in_order,
)
from reelstock.operators.skew import find_hot_keys, salted_join
from reelstock.plans.crawl.retries import outcomes
from reelstock.plans.crawl.run import APPEND, OVERWRITE
from reelstock.sources import files
from reelstock.sources.tables import load_table
from reelstock.workspace import materialize, materialize_with_count, scratch_path

RUN_ORDER = ("started_at", "run_id")
MIN_CRASH_LOOP_RUNS = 3


def _with_outcome_counts(runs: DataFrame, lookups: DataFrame) -> DataFrame:
    counts = lookups.groupBy("run_id").agg(*outcome_counts())
    return runs.join(counts, "run_id", "left").fillna(0, counts.columns[1:])


def run_summaries(runs: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Compute each run's totals, its duration and the number of IDs completed before it.

    Each ID is attributed to the first run that looked it up, which turns the distinct count over all
    earlier runs into a running sum.
    """
    lookups, lookup_count = materialize_with_count(
        outcomes(fetch_log).select("run_id", "pid", "status"), "outcomes"
    )
    hot_keys = find_hot_keys(lookups, "run_id", lookup_count)
    new_id_counts = (
        salted_join(
            lookups.drop("status"), runs.select(*RUN_ORDER), "run_id", hot=hot_keys
        )
        .groupBy("pid")
        .agg(F.min(struct(*RUN_ORDER))["run_id"].alias("run_id"))
        .groupBy("run_id")
        .agg(count("*").alias("new_ids"))
    )
    new_ids = coalesce("new_ids", lit(0))
    totals = _with_outcome_counts(runs, lookups).join(new_id_counts, "run_id", "left")
    return scan_in_order(totals, RUN_ORDER, ids_so_far=running_sum(new_ids)).select(
        "run_id",
        (col("ids_so_far") - new_ids).alias("completed_on_start"),
        "processed",
        "ok",
        "not_found",
        "failed",
        seconds_between(col("started_at"), col("ended_at")).alias("seconds"),
    )


def batch_summaries(
    runs: DataFrame, fetch_log: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Assign each run's products to batches in response order and compute per-batch statistics."""
    products, product_count = materialize_with_count(
        outcomes(fetch_log)
        .filter(col("status") == OK)
        .select("run_id", "pid", col("finished_at").alias("fetched_at")),
        "answered-products",
    )
    numbered = scan_in_order(
        products, ["fetched_at", "pid"], ["run_id"], place=row_number()
    )
    batch = get_batch_number(
        col("carried_rows") + col("place"), col("start_batch"), batch_size
    )
    products_with_runs = salted_join(
        numbered, runs, "run_id", hot=find_hot_keys(products, "run_id", product_count)
    )
    return batch_statistics(products_with_runs.withColumn("batch", batch))


def build_successful_run_reports(runs: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Build a report for each successful run, with the ``write_mode`` used to save it to the history."""
    write_mode = when(col("start_batch") > 1, APPEND).otherwise(OVERWRITE)
    successful_runs = runs.filter(col("exit_code") == 0).select(
        *RUN_ORDER, write_mode.alias("write_mode")
    )
    return _with_outcome_counts(successful_runs, outcomes(fetch_log))


def update_run_history(reports: DataFrame, path: str) -> DataFrame:
    """Merge ``reports`` into the history at ``path`` and return the history with ``entry_no``.

    Equivalent to writing the runs sequentially, but needs a single write because only runs from
    the last OVERWRITE onward are retained. Runs that are already stored are not duplicated.
    """
    spark = reports.sparkSession
    run_sort_key = struct(*RUN_ORDER)

    def read_history() -> DataFrame:
        if files.exists(spark, path):
            return spark.read.schema(reports.schema).parquet(path)
        return reports.limit(0)

    new_reports = reports.join(read_history(), "run_id", "left_anti").withColumn(
        "is_new", lit(True)
    )
    all_reports = materialize(
        new_reports.unionByName(read_history().withColumn("is_new", lit(False))),
        "reports",
    )
    overwrite_reports = all_reports.filter(col("write_mode") == OVERWRITE)
    should_overwrite = overwrite_reports.agg(max_by("is_new", run_sort_key)).first()[0]
    retained_reports = all_reports.filter(
        coalesce(
            run_sort_key >= overwrite_reports.agg(F.max(run_sort_key)).scalar(),
            lit(True),
        )
    )
    reports_to_write = (
        retained_reports if should_overwrite else retained_reports.filter("is_new")
    )
    reports_to_write.drop("is_new").write.mode(
        "overwrite" if should_overwrite else "append"
    ).parquet(path)
    return number_rows(read_history(), RUN_ORDER, "entry_no")


def find_crash_loops(
    runs: DataFrame, fetch_log: DataFrame, min_runs: int = MIN_CRASH_LOOP_RUNS
) -> DataFrame:
    """Find streaks of at least ``min_runs`` consecutive crashes on a node, with their request counts.

    Uses gaps-and-islands grouping: runs with the same number of earlier successes on their node
    share a ``stretch``, made up of consecutive crashes and the success that follows them, if any.
    """
    succeeded = col("succeeded")
    streak_keys = ["node", "stretch"]
    run_statuses = runs.select(
        "node", *RUN_ORDER, col("exit_code").eqNullSafe(0).alias("succeeded")
    )
    with_success_count = scan_in_order(
        run_statuses, RUN_ORDER, ["node"], stretch=running_sum(succeeded.cast("int"))
    )
    streaks = materialize(
        with_success_count.withColumn(
            "stretch", col("stretch") - succeeded.cast("int")
        ),
        "run-stretches",
    )
    loops = (
        streaks.groupBy(streak_keys)
        .agg(
            min_by("run_id", struct(*RUN_ORDER)).alias("first_run_id"),
            F.min("started_at").alias("started_at"),
            count_if(~succeeded).alias("run_count"),
            F.max(when(succeeded, col("started_at"))).alias("recovered_at"),
        )
        .filter(col("run_count") >= min_runs)
    )
    crashed_runs = streaks.filter(~succeeded).select("run_id", *streak_keys)
    request_counts = (
        salted_join(fetch_log.select("run_id", "pid", "log_id"), crashed_runs, "run_id")
        .groupBy(streak_keys)
        .agg(
            count_distinct("log_id").alias("requests"),
            count_distinct("pid").alias("distinct_pids"),
        )
    )
    return (
        loops.join(request_counts, streak_keys, "left")
        .fillna(0, ["requests", "distinct_pids"])
        .select(
            "first_run_id",
            "node",
            "started_at",
            "run_count",
            "recovered_at",
            "requests",
            "distinct_pids",
        )
    )


def daily_throughput(runs: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Compute IDs processed per second by node and start date, for runs with a positive duration."""
    duration = seconds_between(col("started_at"), col("ended_at"), decimals=6)
    total_seconds = F.sum(duration).cast("double")
    return (
        _with_outcome_counts(runs.filter(duration > 0), outcomes(fetch_log))
        .groupBy("node", to_date("started_at").alias("run_date"))
        .agg(
            count("*").alias("runs"),
            F.sum("processed").alias("processed"),
            F.sum("ok").alias("ok"),
            total_seconds.alias("seconds"),
            (F.sum("processed") / total_seconds).alias("ids_per_second"),
        )
    )


def _load_runs_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "crawl_runs"), load_table(
        spark, data_dir, "fetch_log"
    )


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the totals for every run."""
    return materialize(
        run_summaries(*_load_runs_and_log(spark, data_dir)), "run-summaries"
    )


def ingest_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the batch statistics for every run."""
    return materialize(
        batch_summaries(*_load_runs_and_log(spark, data_dir)), "batch-summaries"
    )


def full_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the run history as of the latest run and read it back with all outcome counts."""
    reports = build_successful_run_reports(*_load_runs_and_log(spark, data_dir))
    history = update_run_history(reports, scratch_path(spark, "run-history"))
    count_cols = ("processed", "ok", "not_found", "failed")
    return history.select("run_id", "entry_no", "write_mode", *count_cols)


def ingest_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the run history and return each entry with its ``processed`` and ``ok`` counts."""
    return full_run_history(spark, data_dir).drop("not_found", "failed")


def crash_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which the crawler repeatedly restarted and crashed."""
    return find_crash_loops(*_load_runs_and_log(spark, data_dir))


def crawl_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily throughput per node, to identify slow nodes and days with degraded performance."""
    return daily_throughput(*_load_runs_and_log(spark, data_dir))
