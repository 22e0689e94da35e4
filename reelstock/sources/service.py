"""Product service interfaces used by the crawl, and an offline implementation backed by a request log."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import Protocol, runtime_checkable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_set,
    current_timestamp,
    get,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from reelstock.functions.attempts import (
    MAX_ATTEMPTS,
    get_request_exception,
    outcome_status,
)
from reelstock.functions.dates import to_utc
from reelstock.functions.ids import EXAMPLE_URL_TEMPLATE, request_url
from reelstock.functions.products import product_of
from reelstock.session import get_shuffle_partitions
from reelstock.workspace import scratch_path, store_table

CHUNK_SIZE = 1000
RESPONSE_TYPE = "struct<http_status:int,error_type:string,retry_after:string,body:string,fetched_at:timestamp_ntz>"
RESPONSES_SCHEMA = f"pid bigint, url string, answers array<{RESPONSE_TYPE}>"
LOOKUP_STATE_SCHEMA = f"{RESPONSES_SCHEMA}, due_at timestamp_ntz"
_RESPONSE_TEXT_FIELDS = ("error_type", "retry_after", "body")
_MIN_IDS_PER_TASK = 2000
_MAX_BROADCAST_IDS = 500_000


class ProductService(Protocol):
    """Interface for fetching responses for a DataFrame of product IDs.

    A crawl saves the responses after every ``chunk_size`` IDs, or once per run if it is ``None``.
    """

    chunk_size: int | None

    def request(self, ids: DataFrame, max_attempts: int) -> DataFrame:
        """Return one ``RESPONSES_SCHEMA`` row per row of ``ids``, whose ``pid`` values must be distinct.

        ``answers`` extends at least to the first final response, or has ``max_attempts`` entries if
        none is final.
        """


@runtime_checkable
class DeferredRetryService(ProductService, Protocol):
    """A service that can return pending retries to the caller instead of blocking during backoff."""

    def take_turn(
        self, lookups: DataFrame, max_attempts: int, wait_for_retries: bool
    ) -> DataFrame:
        """Advance lookups given as ``pid``, ``answers`` and ``due_at``; the last two are null for new IDs.

        Every row is returned in ``LOOKUP_STATE_SCHEMA``, with a null ``due_at`` if its lookup is complete.
        No retry is sent before it is due, and the call blocks until then only if ``wait_for_retries`` is set.
        """


@dataclass(frozen=True)
class JournalConfig:
    """Settings for task-level checkpointing and backpressure, otherwise handled by the crawl between chunks.

    Tasks resume from the journal under the ``notes`` folder and record each response in its ``own_notes``
    subfolder. They request no new IDs while more than ``max_waiting`` lookups are deferred.
    """

    notes: str
    own_notes: str
    max_waiting: int


@runtime_checkable
class JournalingService(DeferredRetryService, Protocol):
    """A rate-limited service whose tasks can journal each response, so one job can span many chunks."""

    def take_long_turn(
        self,
        lookups: DataFrame,
        max_attempts: int,
        wait_for_retries: bool,
        journal_config: JournalConfig,
    ) -> DataFrame:
        """Return the same rows as ``take_turn``, skipping requests whose responses are already journaled."""


def _has_http_status(response: Column, http_status: int) -> Column:
    return response["error_type"].isNull() & response["http_status"].eqNullSafe(
        http_status
    )


def fetch_products(
    ids: DataFrame, service: ProductService, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return each distinct ``pid`` with its ``url``, classified ``attempts``, ``product`` and ``status``.

    Every evaluation calls the service again, so materialize the result before using it.
    """
    if max_attempts < 1:
        raise ValueError("A lookup needs at least one attempt.")
    return resolve_outcomes(service.request(ids, max_attempts))


def resolve_outcomes(lookups: DataFrame) -> DataFrame:
    """Build the output of ``fetch_products`` from rows that already have ``answers``.

    Each successful response body is parsed once, both to validate it and to extract the product.
    """
    responses = col("answers")
    final_attempt = col("decided_at")

    def parse_response(response: Column) -> Column:
        return when(_has_http_status(response, 200), product_of(response["body"]))

    def is_final_response(response: Column, product: Column) -> Column:
        return product.isNotNull() | _has_http_status(response, 404)

    def build_attempt(response: Column, index: Column) -> Column:
        is_final = index + 1 == final_attempt
        exception = get_request_exception(
            response["http_status"], response["error_type"], response["body"]
        )
        return (
            response.withField("attempt", index + 1)
            .withField("exception", when(~is_final, exception))
            .withField("is_final", is_final)
        )

    first_final_position = array_position(
        zip_with(responses, "products", is_final_response), True
    )
    received = when(final_attempt > 0, F.slice(responses, 1, final_attempt)).otherwise(
        responses
    )
    return (
        lookups.withColumn("products", transform(responses, parse_response))
        .withColumn("decided_at", first_final_position.cast("int"))
        .select(
            "pid",
            "url",
            transform(received, build_attempt).alias("attempts"),
            get("products", final_attempt - 1).alias("product"),
        )
        .withColumn("status", outcome_status(col("attempts")))
    )


@dataclass(frozen=True)
class RecordedService:
    """Replays responses from a request log, to dry-run or rebuild a crawl offline.

    Request n for an ID returns attempt n of the latest run that looked it up. An attempt missing from the
    log returns 503, and a missing ID returns 404. This is implemented as a join, with no retry delays.
    """

    fetch_log: DataFrame
    url_template: str = EXAMPLE_URL_TEMPLATE
    chunk_size: int | None = None

    @cached_property
    def _standing_records(self) -> DataFrame:
        """The ``log_id`` of each attempt in each ``pid``'s latest lookup, computed once without bodies."""
        run_id = col("latest.run_id")
        latest_records = (
            self.fetch_log.filter(col("attempt").between(1, MAX_ATTEMPTS))
            .groupBy("pid", "attempt")
            .agg(
                F.max(struct("run_id", bitwise_not("log_id").alias("earliness"))).alias(
                    "latest"
                )
            )
            .withColumn("last_run", F.max(run_id).over(Window.partitionBy("pid")))
            .filter(run_id == col("last_run"))
            .select("pid", bitwise_not("latest.earliness").alias("log_id"))
        )
        # Write to an explicit path: this must outlive the temporary tables of the run that first needs it.
        return store_table(
            latest_records,
            scratch_path(latest_records.sparkSession, "standing-records"),
        )

    def _recordings(self, ids: DataFrame, id_count: int, now: Column) -> DataFrame:
        """Return a map of attempt number to recorded response for each of ``ids`` found in the log.

        Up to a size limit, the required log IDs are broadcast to avoid shuffling unneeded response bodies.
        """
        log_ids = self._standing_records.join(ids, "pid", "left_semi").select("log_id")
        if id_count <= _MAX_BROADCAST_IDS:
            log_ids = broadcast(log_ids)
        response = struct("http_status", *_RESPONSE_TEXT_FIELDS, now)
        return (
            self.fetch_log.join(log_ids, "log_id", "left_semi")
            .groupBy("pid")
            .agg(
                map_from_entries(collect_set(struct("attempt", response))).alias(
                    "recordings"
                )
            )
        )

    def request(self, ids: DataFrame, max_attempts: int) -> DataFrame:
        recordings = col("recordings")
        now = to_utc(current_timestamp()).alias("fetched_at")

        def build_empty_response(http_status: int) -> Column:
            null_fields = (
                lit(None).cast("string").alias(name) for name in _RESPONSE_TEXT_FIELDS
            )
            return struct(lit(http_status).alias("http_status"), *null_fields, now)

        def get_response(index: Column) -> Column:
            return when(recordings.isNull(), build_empty_response(404)).otherwise(
                coalesce(
                    try_element_at(recordings, index + 1), build_empty_response(503)
                )
            )

        # Response bodies dominate the cost, so size partitions by ID count rather than input bytes.
        id_count = ids.count()
        num_partitions = min(
            1 + id_count // _MIN_IDS_PER_TASK, get_shuffle_partitions(ids.sparkSession)
        )
        return (
            ids.repartition(num_partitions, "pid")
            .join(self._recordings(ids, id_count, now), "pid", "left")
            .select(
                "pid",
                request_url(col("pid"), self.url_template).alias("url"),
                transform(lit(list(range(max_attempts))), get_response).alias(
                    "answers"
                ),
            )
        )
