"""Tests for the live crawl retry queue, using a fake transport with no network access."""

import json
import time
from dataclasses import replace
from datetime import UTC, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from reelstock import commands
from reelstock.functions.attempts import QUEUE_SCHEMA
from reelstock.functions.dates import utc_now
from reelstock.plans.crawl import turns
from reelstock.plans.crawl.ingest import Crawl
from reelstock.sources.crawl_folder import CrawlFolder
from reelstock.sources.http_service import HttpService
from tests.support import make_df, collect_tuples


def shop(
    journal: Path,
    error_responses: dict[int, list],
    waits: bool = False,
    chunk_size: int = 4,
) -> HttpService:
    """Build a fake service that returns each ID's ``error_responses`` before succeeding.

    Every request is logged to ``journal``. Unless ``waits`` is set, sleeps are skipped and
    those longer than 60 seconds are logged.
    """

    def log_entry(*entry) -> None:
        with open(journal, "a") as file:
            file.write(json.dumps(entry) + "\n")

    def transport(url, headers, timeout):
        pid, attempt = int(url), int(headers["Attempt"])
        log_entry(pid, attempt, time.time())
        return [*error_responses.get(pid, [])[attempt - 1 :], (200, None, "{}")][0]

    def sleep(seconds: float) -> None:
        if waits:
            time.sleep(seconds)
        elif seconds > 60:
            log_entry("wait", seconds)

    options = {
        "connect": lambda: transport,
        "sleep": sleep,
        "attempt_header": "Attempt",
    }
    return HttpService("{}", concurrency=1, chunk_size=chunk_size, **options)


def read_journal_entries(journal: Path) -> list[list]:
    return [json.loads(line) for line in journal.read_text().splitlines()]


def ids_below(spark, end: int):
    return spark.range(1, end).select(col("id").alias("pid"))


def test_backoff_does_not_block_other_ids_and_due_time_survives_crash(
    spark, tmp_path, monkeypatch
):
    folder = CrawlFolder(spark, f"{tmp_path}/crawl")
    journal = tmp_path / "requests"
    service = shop(
        journal,
        {2: [(429, "3600", None)], 3: [(200, None, "["), *[(429, "0", None)] * 9]},
    )

    def fail_on_third_chunk(spark, path, number, read_piece=turns.read_piece):
        if number == 3:
            raise ConnectionError
        return read_piece(spark, path, number)

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(turns, "read_piece", fail_on_third_chunk)
        Crawl(folder, service, batch_size=5).ingest(ids_below(spark, 13))
    *entry, due_at = collect_tuples(commands.waiting(spark, folder.path))[-1]
    assert (
        entry == [2, 1, 2, "throttled"]
        and 3400 < (due_at - utc_now()).total_seconds() < 3600
    )

    assert Crawl(folder, service, batch_size=5).ingest(ids_below(spark, 13)) == []
    events = [entry[0] for entry in read_journal_entries(journal)]
    assert [event for event in events if event != 3] == [
        1,
        2,
        *range(4, 13),
        "wait",
        2,
    ] and events.count(3) == 7
    outcomes = {
        pid: rest
        for pid, *rest in collect_tuples(
            folder.outcomes().select("pid", "status", "batch", "slot")
        )
    }
    assert (
        outcomes[2] == ["OK", 1, 2]
        and outcomes[3][0] == "FAIL (JSONDecodeError)"
        and len(outcomes) == 12
    )
    assert commands.waiting(spark, folder.path).isEmpty()


def test_crawl_resumes_from_queue_without_retrying_early(spark, tmp_path):
    folder = CrawlFolder(spark, f"{tmp_path}/crawl")
    journal = tmp_path / "requests"
    due_soon = utc_now() + timedelta(seconds=8)
    overdue = utc_now() - timedelta(days=9)
    entries = {1: (3, due_soon), 2: (7, overdue), 3: (2, None), 99: (2, overdue)}
    queue_df = make_df(
        spark,
        [
            (pid, 1, attempt, "throttled", due_at)
            for pid, (attempt, due_at) in entries.items()
        ],
        QUEUE_SCHEMA,
    )
    Crawl(folder, shop(journal, {2: [(500, None, None)] * 7}, waits=True)).ingest(
        ids_below(spark, 6), queue=queue_df
    )
    sent_at = {
        (pid, attempt): timestamp
        for pid, attempt, timestamp in read_journal_entries(journal)
    }
    assert (
        sorted(sent_at) == [(1, 3), (2, 7), (4, 1), (5, 1)]
        and len(read_journal_entries(journal)) == 4
    )
    assert sent_at[1, 3] >= due_soon.replace(tzinfo=UTC).timestamp()
    assert dict(collect_tuples(folder.outcomes().select("pid", "status"))) == {
        1: "OK",
        2: "FAIL (Unknown)",
        4: "OK",
        5: "OK",
    }


def test_new_ids_are_paused_while_retry_backlog_exceeds_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(turns, "MAX_WAITING", 1)
    monkeypatch.setattr(turns, "_CHUNKS_PER_COUNT", 1)
    service = shop(
        journal := tmp_path / "requests",
        dict.fromkeys((1, 2), [(429, "900", None)]),
        chunk_size=2,
    )
    Crawl(CrawlFolder(spark, f"{tmp_path}/crawl"), service).fetch(ids_below(spark, 4))
    assert [entry[0] for entry in read_journal_entries(journal)] == [
        1,
        2,
        "wait",
        1,
        "wait",
        2,
        3,
    ]


def test_multi_chunk_job_does_not_repeat_completed_requests_after_crash(
    spark, tmp_path
):
    folder = CrawlFolder(spark, f"{tmp_path}/a crawl")
    journal = tmp_path / "requests"
    error_responses = {
        2: [(429, "3600", None)],
        9: [(429, "7200", None)],
        11: [(429, "0", None)] * 9,
    }
    service = shop(journal, error_responses)

    def fail_mid_job(seconds: float) -> None:
        if journal.exists() and "[30," in journal.read_text():
            raise ConnectionError

    with pytest.raises(Exception, match="ConnectionError"):
        Crawl(folder, replace(service, sleep=fail_mid_job)).ingest(ids_below(spark, 61))
    (response_log,) = tmp_path.glob("a crawl/journal/run=1/notes/*/*/*.json")
    with open(response_log, "a") as file:
        # Simulate a line truncated by the crash.
        file.write('{"pid":9,"answers":[{"http_status":429},{"http_status":200}]')
    queue = commands.waiting(spark, folder.path).orderBy("pid").collect()
    assert [(row.pid, row.next_attempt) for row in queue] == [(2, 2), (9, 2)]
    assert 7000 < (queue[1].due_at - utc_now()).total_seconds() < 7200

    assert Crawl(folder, service).ingest(ids_below(spark, 61)) == []
    events = [entry[0] for entry in read_journal_entries(journal)]
    assert events == [*range(1, 11), *[11] * 7, *range(12, 61), "wait", 2, "wait", 9]
    statuses = sorted(collect_tuples(folder.outcomes().select("pid", "status")))
    assert statuses == [
        (pid, "FAIL (Unknown)" if pid == 11 else "OK") for pid in range(1, 61)
    ]
    assert len(list(tmp_path.glob("a crawl/journal/run=1/chunk=*/turn=*"))) == 2
    assert commands.waiting(spark, folder.path).isEmpty()


def test_multi_chunk_job_pauses_new_ids_while_retry_backlog_exceeds_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(turns, "MAX_WAITING", 1)
    service = shop(
        journal := tmp_path / "requests", dict.fromkeys((6, 7), [(429, "900", None)])
    )
    Crawl(CrawlFolder(spark, f"{tmp_path}/crawl"), service).fetch(ids_below(spark, 30))
    assert [entry[0] for entry in read_journal_entries(journal)] == [
        *range(1, 8),
        "wait",
        6,
        *range(8, 30),
        "wait",
        7,
    ]
    assert not list(tmp_path.glob("crawl/journal/run=1/notes/*/*"))
