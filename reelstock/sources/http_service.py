"""HTTP client for the product service, run on the executors."""

from __future__ import annotations

import json
import math
import random
import threading
import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import (
    FIRST_COMPLETED,
    Future,
    ThreadPoolExecutor,
    as_completed,
    wait,
)
from dataclasses import dataclass, field
from datetime import timedelta
from functools import partial
from heapq import heappop, heappush
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import reelstock
from reelstock.functions.attempts import (
    BACKOFF_BASE,
    CONCURRENCY,
    PAUSE_SECONDS,
    TIMEOUT_SECONDS,
)
from reelstock.functions.dates import utc_now
from reelstock.functions.ids import request_url
from reelstock.sources.service import (
    RESPONSES_SCHEMA,
    CHUNK_SIZE,
    LOOKUP_STATE_SCHEMA,
    JournalConfig,
)
from reelstock.sources.turn_notes import replay_journal, noting

_LOOKUPS_PER_ARROW_BATCH = 256
# A crawl round is short and network-bound, so a few tasks with many threads minimize startup time.
_THREADS_PER_TURN_TASK = 25
# Cap delays at about thirty years so that the due time cannot overflow the datetime range.
_MAX_WAIT_SECONDS = 1e9

# Sends one GET for (url, headers, timeout) and returns (status, Retry-After header, body).
Transport = Callable[
    [str, Mapping[str, str], float], tuple[int, str | None, str | None]
]

# Pickle the package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(reelstock)


def open_transport(session: Any = None) -> Transport:
    """Create a transport backed by a ``requests`` session, which keeps its connection alive."""
    if session is None:
        try:
            import requests
        except ImportError as error:
            raise RuntimeError(
                "Crawling over HTTP needs the 'requests' package."
            ) from error
        session = requests.Session()

    def get(url: str, headers: Mapping[str, str], timeout: float):
        deadline = time.monotonic() + timeout
        with session.get(
            url, headers=headers, timeout=timeout, stream=True
        ) as response:
            body = bytearray()
            for chunk in response.iter_content(8192):
                # The session's timeout applies per read, so a slowly streamed response could exceed it.
                if time.monotonic() > deadline:
                    raise TimeoutError(url)
                body += chunk
            text = body.decode(errors="replace")
            return response.status_code, response.headers.get("Retry-After"), text

    return get


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _is_json_object(body: str | None) -> bool:
    try:
        return isinstance(json.loads(body or "", parse_constant=_reject_constant), dict)
    except (ValueError, RecursionError):
        return False


def get_retry_delay(
    response: Mapping[str, Any], attempt: int, jitter: float
) -> float | None:
    """Return the seconds to wait before retrying, or None if the response is final.

    This is the Python equivalent of ``functions.attempts.backoff_seconds``, for in-flight requests.
    """
    status = response["http_status"]
    backoff = BACKOFF_BASE**attempt
    if response["error_type"] is None:
        if status == 404 or (status == 200 and _is_json_object(response["body"])):
            return None
        if status == 429:
            try:
                return max(0, math.trunc(float(response["retry_after"])))
            except (TypeError, ValueError, OverflowError):
                return backoff * jitter
        if status != 200:
            return backoff
    return backoff * jitter


def _map_unordered(func: Callable, items: Iterable, num_threads: int) -> Iterator:
    """Yield the results of ``func`` in completion order, so that a long backoff does not block other IDs."""
    with ThreadPoolExecutor(num_threads) as pool:
        pending: set[Future] = set()
        for item in items:
            if len(pending) >= 2 * num_threads:
                done, pending = wait(pending, return_when=FIRST_COMPLETED)
                yield from (future.result() for future in done)
            pending.add(pool.submit(func, item))
        yield from (future.result() for future in as_completed(pending))


class _LookupScheduler:
    """Schedules one task's lookups for a crawl round: new IDs in ascending order, retries by due time."""

    def __init__(
        self,
        lookups: Iterable[dict],
        retries: float,
        wait_for_retries: bool,
        max_waiting: float = math.inf,
    ):
        self.new = deque()
        self.waiting = []
        self.retries = retries
        self.patient = wait_for_retries
        self.max_waiting = max_waiting
        for lookup in lookups:
            self.add(lookup)

    def add(self, lookup: dict) -> None:
        if lookup["due_at"]:
            heappush(self.waiting, (lookup["due_at"], lookup["pid"], lookup))
        else:
            self.new.append(lookup)

    def next(self) -> dict | None:
        """Return a due retry, else a new ID, else the earliest retry if the round may wait for it."""
        may_wait = (self.patient and not self.new) or len(
            self.waiting
        ) > self.max_waiting
        if (
            self.waiting
            and self.retries
            and (may_wait or self.waiting[0][0] <= utc_now())
        ):
            self.retries -= 1
            return heappop(self.waiting)[-1]
        return self.new.popleft() if self.new else None

    def work_off(
        self,
        attempt: Callable[[dict], dict],
        num_threads: int,
        max_buffered: int,
        checkpoint: Callable | None = None,
    ) -> Iterator[dict]:
        """Yield lookups as they complete, followed by those still awaiting a retry.

        ``checkpoint`` receives the lookups attempted since its last call. Worker threads pull lookups from
        the scheduler, but block while ``max_buffered`` results are waiting to be checkpointed.
        """
        condition, buffer, active_workers, stopped = (
            threading.Condition(),
            [],
            num_threads,
            False,
        )

        def dequeue_lookup() -> dict | None:
            with condition:
                condition.wait_for(lambda: stopped or len(buffer) < max_buffered)
                return None if stopped else self.next()

        def run_worker() -> None:
            while lookup := dequeue_lookup():
                lookup = attempt(lookup)
                with condition:
                    buffer.append(lookup)
                    if lookup["due_at"]:
                        self.add(lookup)
                    if len(buffer) == 1:
                        condition.notify_all()

        def on_worker_done(worker: Future) -> None:
            nonlocal active_workers, stopped
            with condition:
                active_workers, stopped = (
                    active_workers - 1,
                    stopped or worker.exception() is not None,
                )
                condition.notify_all()

        with ThreadPoolExecutor(num_threads) as pool:
            try:
                workers = [pool.submit(run_worker) for _ in range(num_threads)]
                for worker in workers:
                    worker.add_done_callback(on_worker_done)
                while True:
                    with condition:
                        condition.wait_for(lambda: buffer or not active_workers)
                        batch = buffer.copy()
                    if not batch:
                        break
                    if checkpoint:
                        checkpoint(batch)
                    with condition:
                        del buffer[: len(batch)]
                        condition.notify_all()
                    yield from (lookup for lookup in batch if not lookup["due_at"])
            finally:
                with condition:
                    stopped = True
                    condition.notify_all()
        for worker in workers:
            worker.result()
        yield from (entry[-1] for entry in self.waiting)


@dataclass(frozen=True)
class HttpService:
    """Sends one GET per attempt, with backoff and a limit on concurrent requests.

    The limit is divided among a fixed number of tasks, so it holds on a cluster of any size.
    A retried task requests its IDs again. Retry-After is honoured in full. A crawl checkpoints responses
    after every ``chunk_size`` new IDs, and sends at most roughly that many retries between checkpoints.
    In a long round, tasks journal responses as they arrive, lagging by at most one chunk, and a retried
    task resumes from the journal.
    ``connect`` is called once per thread and is the place to add authentication or a proxy. Set
    ``attempt_header`` to send the attempt number in a request header of that name.
    """

    url_template: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    concurrency: int = CONCURRENCY
    timeout: float = TIMEOUT_SECONDS
    chunk_size: int | None = CHUNK_SIZE
    connect: Callable[[], Transport] = open_transport
    sleep: Callable[[float], None] = time.sleep
    attempt_header: str | None = None

    def _attempt(
        self, thread_local: threading.local, lookup: dict, delay: float | None
    ) -> float | None:
        """Send a request after ``delay`` or a short pause, record the response and return the retry delay."""
        if not hasattr(thread_local, "transport"):
            thread_local.transport = self.connect()
        responses = lookup["answers"] = lookup.get("answers") or []
        attempt_headers = (
            {self.attempt_header: str(len(responses) + 1)}
            if self.attempt_header
            else {}
        )
        self.sleep(random.uniform(*PAUSE_SECONDS) if delay is None else delay)
        status = retry_after = body = error_type = None
        try:
            status, retry_after, body = thread_local.transport(
                lookup["url"], {**self.headers, **attempt_headers}, self.timeout
            )
        except Exception as error:
            error_type = type(error).__name__
        response = {
            "http_status": status,
            "error_type": error_type,
            "retry_after": retry_after,
            "body": body,
        }
        responses.append(response | {"fetched_at": utc_now()})
        return get_retry_delay(response, len(responses), jitter=1 + random.random())

    def _in_tasks(
        self,
        lookups: DataFrame,
        schema: str,
        func: Callable[[Iterator, int], Iterator],
        threads_per_task: int = 1,
    ) -> DataFrame:
        """Repartition lookups and run ``func`` per partition with roughly ``threads_per_task`` threads or more."""
        spark = lookups.sparkSession
        if self.concurrency < 1:
            raise ValueError("The concurrency must be at least 1.")
        if spark.conf.get("spark.speculation", "false").lower() == "true":
            raise RuntimeError(
                "Turn spark.speculation off: copies of tasks would exceed the limit."
            )
        num_tasks = min(
            math.ceil(self.concurrency / threads_per_task),
            spark.sparkContext.defaultParallelism,
        )
        spark_schema = StructType.fromDDL(schema)
        arrow_schema = to_arrow_schema(spark_schema)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            num_threads = len(
                range(TaskContext.get().partitionId(), self.concurrency, num_tasks)
            )
            task_lookups = (lookup for batch in batches for lookup in batch.to_pylist())
            for rows in batched(
                func(task_lookups, num_threads), _LOOKUPS_PER_ARROW_BATCH
            ):
                yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

        # Batches are filled in ID order, so requesting IDs in that order completes them sequentially.
        sorted_lookups = lookups.repartition(num_tasks, "pid").sortWithinPartitions(
            "pid"
        )
        url = request_url(col("pid"), self.url_template)
        return sorted_lookups.withColumn("url", url).mapInArrow(
            process_partition, spark_schema
        )

    def request(self, ids: DataFrame, max_attempts: int) -> DataFrame:
        def fetch_partition(
            task_lookups: Iterator[dict], num_threads: int
        ) -> Iterator[dict]:
            thread_local = threading.local()

            def fetch_with_retries(lookup: dict) -> dict:
                delay = self._attempt(thread_local, lookup, None)
                while delay is not None and len(lookup["answers"]) < max_attempts:
                    delay = self._attempt(thread_local, lookup, delay)
                return lookup

            return _map_unordered(fetch_with_retries, task_lookups, num_threads)

        return self._in_tasks(ids.select("pid"), RESPONSES_SCHEMA, fetch_partition)

    def _advance(
        self, thread_local: threading.local, max_attempts: int, lookup: dict
    ) -> dict:
        """Make the next attempt once it is due and return the updated lookup."""
        lookup = lookup | {"answers": list(lookup["answers"] or ())}
        delay = None
        if len(lookup["answers"]) < max_attempts:
            remaining_delay = lookup["due_at"] and max(
                0.0, (lookup["due_at"] - utc_now()).total_seconds()
            )
            delay = self._attempt(thread_local, lookup, remaining_delay)
        if delay is None or len(lookup["answers"]) >= max_attempts:
            return lookup | {"due_at": None}
        return lookup | {
            "due_at": utc_now() + timedelta(seconds=min(delay, _MAX_WAIT_SECONDS))
        }

    def _chunk_share(self, num_threads: int) -> int:
        return math.ceil(
            (self.chunk_size or CHUNK_SIZE) * num_threads / self.concurrency
        )

    def take_turn(
        self, lookups: DataFrame, max_attempts: int, wait_for_retries: bool
    ) -> DataFrame:
        def fetch_partition(
            task_lookups: Iterator[dict], num_threads: int
        ) -> Iterator[dict]:
            attempt = partial(self._advance, threading.local(), max_attempts)
            quota = self._chunk_share(num_threads)
            return _LookupScheduler(task_lookups, quota, wait_for_retries).work_off(
                attempt, num_threads, quota
            )

        return self._in_tasks(
            lookups, LOOKUP_STATE_SCHEMA, fetch_partition, _THREADS_PER_TURN_TASK
        )

    def take_long_turn(
        self,
        lookups: DataFrame,
        max_attempts: int,
        wait_for_retries: bool,
        journal_config: JournalConfig,
    ) -> DataFrame:
        def fetch_partition(
            task_lookups: Iterator[dict], num_threads: int
        ) -> Iterator[dict]:
            pending = {lookup["pid"]: lookup for lookup in task_lookups}
            yield from replay_journal(pending, journal_config.notes)
            attempt = partial(self._advance, threading.local(), max_attempts)
            max_waiting = journal_config.max_waiting * num_threads / self.concurrency
            scheduler = _LookupScheduler(
                pending.values(), math.inf, wait_for_retries, max_waiting
            )
            # Drop these references so that completed lookups and their response bodies can be freed.
            pending.clear()
            with noting(journal_config.own_notes) as checkpoint:
                yield from scheduler.work_off(
                    attempt, num_threads, self._chunk_share(num_threads), checkpoint
                )

        return self._in_tasks(lookups, LOOKUP_STATE_SCHEMA, fetch_partition)
