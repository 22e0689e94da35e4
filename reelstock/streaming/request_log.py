"""Tables maintained incrementally from a crawl's request log.

Log rows can be duplicated, out of order and days late, and none may be dropped, so these jobs use no
watermark. Each micro-batch writes only the rows that it changes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    bitwise_not,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    expr,
    inline,
    lag,
    lit,
    size,
    struct,
    try_divide,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from reelstock.functions.attempts import MAX_ATTEMPTS, QUEUE_SCHEMA, backoff_seconds
from reelstock.functions.dates import (
    interval_number,
    interval_start,
    add_seconds,
    seconds_between,
)
from reelstock.functions.products import PRODUCT_SCHEMA
from reelstock.operators.lookups import (
    RESPONSE_ORDER,
    LOOKUP_KEY,
    has_http_status,
    classify_requests,
    resolve_lookup_status,
    collect_attempts,
    parse_successful_responses,
    last_attempt,
)
from reelstock.operators.selection import latest_per_key
from reelstock.operators.skew import salted_join
from reelstock.sources.keyed_table import DELETED_COLUMN, KeyedTable
from reelstock.sources.tables import load_table
from reelstock.streaming.ledger import DeduplicatingTable
from reelstock.streaming.runner import foreach_micro_batch, replay
from reelstock.workspace import materialize, materialize_with_metrics, scratch_path

HEALTH_WINDOW_SECONDS = 300
LATE_AFTER_SECONDS = 600
EPISODE_GAP_SECONDS = 30


class LookupOutcomes:
    """Maintains each lookup's outcome in ``table``. State holds at most seven attempts per lookup."""

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        schema = (
            "run_id bigint, pid bigint, status string, last_attempt int, throttled int"
        )
        self.table = KeyedTable(spark, f"{output}/outcomes", schema, key=LOOKUP_KEY)

    def job(self, log: DataFrame) -> DataStreamWriter:
        """Build the stream writer for request log rows."""
        throttled = F.filter(
            "attempts.attempt_class", lambda attempt_class: attempt_class == "throttled"
        )
        outcomes = resolve_lookup_status(
            collect_attempts(log, ["attempt_class"])
        ).select(
            *LOOKUP_KEY,
            "status",
            last_attempt("attempt").alias("last_attempt"),
            size(throttled).alias("throttled"),
        )
        return foreach_micro_batch(outcomes, self.output, self.table.upsert)


class RetryQueue:
    """Maintains the IDs awaiting a retry, and their due times, in ``table``.

    Only an ID's lookup with the highest ``run_id`` counts. It is queued if no attempt got a final response
    and its highest attempt is below the limit. Overdue entries never expire. ``due_at`` is null if the
    backoff ends outside the supported date range. State holds one small entry per ID and attempt number,
    so a lookup stays complete when earlier attempts arrive late. ``Crawl.ingest`` can consume the queue.
    """

    def __init__(
        self, spark: SparkSession, output: str, max_attempts: int = MAX_ATTEMPTS
    ):
        self.output = output
        self.max_attempts = max_attempts
        self.table = KeyedTable(spark, f"{output}/queue", QUEUE_SCHEMA, key=["pid"])

    def job(self, log: DataFrame) -> DataStreamWriter:
        """Build the stream writer for request log rows."""
        attempt = col("attempt")
        reason = col("attempt_class")
        entries = col("entries")
        backoff = backoff_seconds(
            reason, attempt, col("retry_after"), col("jitter"), self.max_attempts
        )
        # For each attempt number, the maximum struct is the earliest record of the latest run.
        entry = struct(
            "run_id",
            (attempt + 1).alias("next_attempt"),
            bitwise_not("log_id").alias("earliness"),
            "is_final",
            reason.alias("reason"),
            add_seconds(col("fetched_at"), col("wait")).alias("due_at"),
        )
        max_entries = (
            F.max(when(attempt == n, col("entry")))
            for n in range(1, self.max_attempts + 1)
        )
        latest_entry = array_max(entries)
        has_final_response = exists(
            entries, lambda x: x["is_final"] & (x["run_id"] == latest_entry["run_id"])
        )
        is_complete = has_final_response | (
            latest_entry["next_attempt"] > self.max_attempts
        )
        lookups = (
            classify_requests(log.filter(attempt.between(1, self.max_attempts)))
            .withColumn("wait", backoff)
            .withColumn("entry", entry)
            .groupBy("pid")
            .agg(array_compact(array(*max_entries)).alias("entries"))
            .select(
                "pid", inline(array(latest_entry)), is_complete.alias(DELETED_COLUMN)
            )
            .drop("earliness", "is_final")
        )
        return foreach_micro_batch(lookups, self.output, self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert changes, writing tombstones only for queued IDs, since most lookups are never queued."""
        queued = self.table.read(before=batch_id).select(
            "pid", lit(True).alias("was_queued")
        )
        changes = batch_df.join(queued, "pid", "left").filter(
            ~col(DELETED_COLUMN) | col("was_queued")
        )
        self.table.upsert(changes.drop("was_queued"), batch_id)


class LatestProducts:
    """Maintains each ID's latest product in ``table``; a 404 deletes it.

    The table orders versions by response timestamp and retains tombstones, so the streaming query
    is stateless.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        schema = (
            f"pid bigint, fetched_at timestamp_ntz, log_id bigint, {PRODUCT_SCHEMA}"
        )
        self.table = KeyedTable(
            spark, f"{output}/products", schema, ["pid"], RESPONSE_ORDER
        )

    def job(self, log: DataFrame) -> DataStreamWriter:
        """Build the stream writer for request log rows."""
        return foreach_micro_batch(log, self.output, self._apply)

    def _apply(self, log: DataFrame, batch_id: int) -> None:
        products = parse_successful_responses(log).withColumn(
            DELETED_COLUMN, lit(False)
        )
        tombstones = log.filter(has_http_status(404)).select(
            "pid", *RESPONSE_ORDER, lit(True).alias(DELETED_COLUMN)
        )
        changes = products.unionByName(tombstones, allowMissingColumns=True)
        self.table.upsert(latest_per_key(changes, ["pid"], RESPONSE_ORDER), batch_id)


class RequestHealth:
    """Maintains request, outcome, late-row and latency metrics per five-minute window."""

    _SUMS = (
        "requests",
        "ok",
        "not_found",
        "throttled",
        "errors",
        "late_rows",
        "timed",
        "total_ms",
    )

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.seen = DeduplicatingTable(
            spark, f"{output}/seen", "log_id bigint", key="log_id"
        )
        schema = ", ".join(
            ["window_start timestamp_ntz", *(f"{name} bigint" for name in self._SUMS)]
        )
        self.sums = KeyedTable(spark, f"{output}/windows", schema, key=["window_start"])

    def job(self, log: DataFrame) -> DataStreamWriter:
        """Build the stream writer for request log rows."""
        return foreach_micro_batch(log, self.output, self._apply)

    def read(self) -> DataFrame:
        """Return the current metrics for every window."""
        avg_elapsed_ms = try_divide("total_ms", "timed")
        return (
            self.sums.read()
            .withColumn("avg_elapsed_ms", avg_elapsed_ms)
            .drop("total_ms", "timed")
        )

    def _apply(self, log: DataFrame, batch_id: int) -> None:
        fetched_at = col("fetched_at")
        attempt_class = col("attempt_class")
        delay = seconds_between(fetched_at, col("logged_at"), decimals=6)
        requests = classify_requests(log).select(
            "log_id",
            interval_start(fetched_at, HEALTH_WINDOW_SECONDS).alias("window_start"),
            attempt_class,
            (delay > LATE_AFTER_SECONDS).alias("is_late"),
            "elapsed_ms",
        )
        batch_totals = (
            self.seen.admit(requests, batch_id)
            .groupBy("window_start")
            .agg(
                count("*").alias("requests"),
                *(
                    count_if(attempt_class == name).alias(name)
                    for name in ("ok", "not_found", "throttled")
                ),
                count_if(attempt_class.isin("exception", "http_error")).alias("errors"),
                count_if("is_late").alias("late_rows"),
                count("elapsed_ms").alias("timed"),
                F.sum("elapsed_ms").alias("total_ms"),
                lit(True).alias("changed"),
            )
        )
        running_totals = (
            batch_totals.unionByName(
                self.sums.read(before=batch_id), allowMissingColumns=True
            )
            .groupBy("window_start")
            .agg(
                *(F.sum(name).alias(name) for name in self._SUMS),
                F.max("changed").alias("changed"),
            )
        )
        self.sums.upsert(running_totals.filter("changed").drop("changed"), batch_id)


def throttle_episodes(
    throttled: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Sessionize distinct throttled requests into episodes per run, split at gaps over ``gap_seconds``.

    Requests in the same time bucket of ``gap_seconds`` always share an episode. They are pre-aggregated by
    bucket, so with the default gap the window processes two rows per minute of a run, regardless of volume.
    """
    requests = throttled.withColumn(
        "cell", interval_number(col("fetched_at"), gap_seconds)
    )
    time_bounds = [
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    ]
    run_window = Window.partitionBy("run_id").orderBy("cell")
    gap = seconds_between(lag("last_at").over(run_window), col("first_at"), decimals=6)
    buckets = (
        requests.groupBy("run_id", "cell")
        .agg(*time_bounds)
        .withColumn("starts_episode", gap > gap_seconds)
        .select(
            "run_id",
            "cell",
            count_if("starts_episode").over(run_window).alias("episode"),
        )
    )
    return (
        salted_join(requests, buckets, ["run_id", "cell"])
        .groupBy("run_id", "episode")
        .agg(
            *time_bounds,
            count("*").alias("throttled"),
            count_distinct("pid").alias("distinct_pids"),
        )
        .drop("episode")
    )


class ThrottleEpisodes:
    """Maintains each run's throttling episodes in ``table``.

    A late row can move an episode's start earlier or merge two episodes, so episodes within one gap of
    a run's new rows are recomputed, and the superseded ones are deleted.
    """

    _KEY = ("run_id", "first_at")

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        request_schema = (
            "log_id bigint, run_id bigint, pid bigint, fetched_at timestamp_ntz"
        )
        self.throttled = DeduplicatingTable(
            spark, f"{output}/throttled", request_schema, key="log_id"
        )
        episode_schema = (
            "run_id bigint, first_at timestamp_ntz, last_at timestamp_ntz, throttled bigint, "
            "distinct_pids bigint"
        )
        self.table = KeyedTable(
            spark, f"{output}/episodes", episode_schema, key=self._KEY
        )

    def job(self, log: DataFrame) -> DataStreamWriter:
        """Build the stream writer for request log rows."""
        throttled = log.filter(has_http_status(429)).select(
            "log_id", "run_id", "pid", "fetched_at"
        )
        return foreach_micro_batch(throttled, self.output, self._apply)

    def _apply(self, throttled: DataFrame, batch_id: int) -> None:
        fetched_at = col("fetched_at")
        gap = expr(f"INTERVAL '{EPISODE_GAP_SECONDS}' SECOND")
        new_rows = self.throttled.admit(throttled, batch_id)
        batch_ranges = new_rows.groupBy("run_id").agg(
            F.min(fetched_at).alias("since"), F.max(fetched_at).alias("until")
        )
        affected_episodes = (
            self.table.read(before=batch_id)
            .join(batch_ranges, "run_id")
            .filter(
                (col("last_at") >= col("since") - gap)
                & (col("first_at") <= col("until") + gap)
            )
            .drop("since", "until")
        )
        recompute_ranges, metrics = materialize_with_metrics(
            batch_ranges.union(
                affected_episodes.select("run_id", "first_at", "last_at")
            )
            .groupBy("run_id")
            .agg(F.min("since").alias("since"), F.max("until").alias("until")),
            "episode-reach",
            since=F.min("since").cast("string"),
        )
        recent = self.throttled.read(before=batch_id + 1).filter(
            fetched_at >= lit(metrics["since"]).cast("timestamp_ntz")
        )
        requests = salted_join(recent, recompute_ranges, "run_id").filter(
            fetched_at.between(col("since"), col("until"))
        )
        recomputed_episodes = materialize(throttle_episodes(requests), "episodes")
        superseded = affected_episodes.join(
            recomputed_episodes, list(self._KEY), "left_anti"
        )
        changes = recomputed_episodes.withColumn(DELETED_COLUMN, lit(False))
        self.table.upsert(
            changes.unionByName(superseded.withColumn(DELETED_COLUMN, lit(True))),
            batch_id,
        )


def _replay_log(
    spark: SparkSession,
    data_dir: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
) -> None:
    """Replay the request log through a streaming job in ``logged_at`` order."""
    replay(
        load_table(spark, data_dir, "fetch_log"),
        interval_number(col("logged_at"), 1),
        build_writer,
    )


def stream_lookup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request log and return the lookup outcomes."""
    outcomes = LookupOutcomes(spark, scratch_path(spark, "lookup-outcomes"))
    _replay_log(spark, data_dir, outcomes.job)
    return outcomes.table.read()


def stream_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request log and return the queue of pending retries."""
    queue = RetryQueue(spark, scratch_path(spark, "retry-queue"))
    _replay_log(spark, data_dir, queue.job)
    return queue.table.read()


def stream_latest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request log and return the current product table."""
    products = LatestProducts(spark, scratch_path(spark, "latest-products"))
    _replay_log(spark, data_dir, products.job)
    return products.table.read().select(
        "pid", "fetched_at", "id", "name", "price", "images_url"
    )


def stream_request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request log and return the health metrics per five-minute window."""
    health = RequestHealth(spark, scratch_path(spark, "request-health"))
    _replay_log(spark, data_dir, health.job)
    return health.read()


def stream_throttle_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request log and return the throttling episodes."""
    episodes = ThrottleEpisodes(spark, scratch_path(spark, "throttle-episodes"))
    _replay_log(spark, data_dir, episodes.job)
    return episodes.table.read()
