"""Tests for crawl folder state after resumes, crashes and retries, using synthetic responses."""

import json
import os
import shutil
import time
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col, concat, lit, raise_error

from reelstock import commands
from reelstock.operators.batching import ResumePoint
from reelstock.plans.crawl.ingest import Crawl
from reelstock.sources.crawl_folder import CrawlFolder
from reelstock.sources.http_service import HttpService
from reelstock.sources.service import RecordedService
from tests.support import (
    answer,
    read_csv_rows,
    make_df,
    get_physical_plan,
    read_stored_batches,
    collect_tuples,
)

BATCH_SIZE = 3
REQUEST_LOG = [
    *(answer(pid) for pid in (1, 2, 3, 4, 5, 6, 7, 9, 12)),
    answer(8, http_status=429),
    answer(8, attempt=2, body='{"id":9}'),
    answer(10, http_status=None, error_type="TimeoutError"),
]
EXPECTED_BATCHES = {1: [1, 2, 3], 2: [5, 6, 7], 3: [8, 9, 12]}
EXPECTED_FAILURES = [
    ("10", "FAIL (TimeoutError)"),
    ("11", "404"),
    ("4", "FAIL (Unknown)"),
]


class SpyService:
    """A ``RecordedService`` wrapper that tracks the requested IDs."""

    chunk_size = None

    def __init__(self, spark):
        self.recorded = RecordedService(make_df(spark, REQUEST_LOG, "fetch_log"))
        self.asked = []

    def request(self, ids_df, max_attempts):
        self.asked += sorted(pid for (pid,) in ids_df.collect())
        return self.recorded.request(ids_df, max_attempts)


@pytest.fixture
def service(spark):
    return SpyService(spark)


@pytest.fixture
def folder(spark, tmp_path):
    """Create an incomplete crawl as flat files: a full batch, a partial batch and one failure."""
    (tmp_path / "products_001.json").write_text(
        json.dumps([{"id": n} for n in (1, 2, 3)], indent=2)
    )
    (tmp_path / "products_002.json").write_text('[{"id": 5}]')
    (tmp_path / "fail_ids.csv").write_bytes(b"pid,status/error\r\n4,FAIL (Unknown)\r\n")
    return CrawlFolder(spark, str(tmp_path))


def ids_up_to(spark, max_id: int):
    return spark.range(1, max_id + 1).select(col("id").alias("pid"))


def read_crawl_output(folder: CrawlFolder) -> tuple[dict, list]:
    batches = read_stored_batches(Path(folder.products_path))
    return (
        {
            batch: [item.get("pid") or item["id"] for item in items]
            for batch, items in batches.items()
        },
        sorted(read_csv_rows(Path(folder.failures_path), ["pid", "status/error"])),
    )


def batch_file(folder: CrawlFolder, batch: int) -> Path:
    (part,) = Path(folder.products_path).glob(f"*/batch={batch}/part-*")
    return part


def overwrite_preserving_mtime(file: Path, content: bytes) -> None:
    mtime_ns = file.stat().st_mtime_ns
    file.write_bytes(content)
    os.utime(file, ns=(mtime_ns, mtime_ns))


def modified_times(path: str | Path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in Path(path).rglob("*")}


def test_resume_requests_only_pending_ids_and_is_idempotent(spark, folder, service):
    crawl = Crawl(folder, service, BATCH_SIZE)
    full_batch_mtimes = modified_times(batch_file(folder, 1).parent)
    assert crawl.ingest(ids_up_to(spark, 12)) == [1]
    assert service.asked == [6, 7, 8, 9, 10, 11, 12]
    assert read_crawl_output(folder) == (EXPECTED_BATCHES, EXPECTED_FAILURES)
    assert modified_times(batch_file(folder, 1).parent) == full_batch_mtimes
    assert collect_tuples(folder.report("runs").drop("seconds")) == [
        (1, "APPEND", 5, 7, 5, 1, 1)
    ]
    assert sorted(collect_tuples(folder.report("batches").drop("seconds"))) == [
        (1, 2, 3, 2),
        (1, 3, 3, 3),
    ]

    mtimes_after_ingest = modified_times(folder.path)
    assert Crawl(folder, service, BATCH_SIZE).ingest(ids_up_to(spark, 12)) == []
    assert modified_times(folder.path) == mtimes_after_ingest


@pytest.mark.parametrize("missing", ["products_*.json", "fail_ids.csv"])
def test_flat_files_are_imported_once(folder, service, missing):
    for file in Path(folder.path).glob(missing):
        file.unlink()
    completed_count = Crawl(folder, service, BATCH_SIZE).completed_count
    mtimes_after_import = modified_times(folder.path)
    assert Crawl(folder, service, BATCH_SIZE).completed_count == completed_count
    assert completed_count == (4 if missing == "fail_ids.csv" else 1)
    assert modified_times(folder.path) == mtimes_after_import


def lose_the_short_batch(run):
    """Empty the partial batch's file to simulate a crash while overwriting it."""
    batch_file(run.folder, 2).write_text("")


@pytest.mark.parametrize(
    "steps",
    [
        [],
        [lose_the_short_batch],
        [lambda run: run.publish_failures()],
        [lambda run: run.publish(), lambda run: run.publish()],
    ],
    ids=[
        "nothing published",
        "batch half replaced",
        "only failures",
        "published twice",
    ],
)
def test_recovers_from_crash_without_data_loss_or_duplicates(
    spark, folder, service, steps
):
    first_block_df = make_df(spark, [(6,), (7,), (8,), (10,)], "pid bigint")
    run = Crawl(folder, service, BATCH_SIZE).fetch(first_block_df, keep_history=True)
    for step in steps:
        step(run)
    Crawl(folder, service, BATCH_SIZE).ingest(ids_up_to(spark, 12), block_size=4)
    assert sorted(service.asked) == [6, 7, 8, 9, 10, 11, 12]
    assert read_crawl_output(folder) == (EXPECTED_BATCHES, EXPECTED_FAILURES)
    runs_df = folder.report("runs").select("run_id", "completed_on_start", "processed")
    assert sorted(collect_tuples(runs_df)) == [(1, 5, 4), (2, 9, 3)]


def test_fetch_raises_if_previous_run_is_unpublished(spark, tmp_path, service):
    crawl = Crawl(CrawlFolder(spark, f"{tmp_path}/crawl"), service)
    crawl.fetch(ids_up_to(spark, 1), keep_history=True)
    with pytest.raises(RuntimeError, match="must be published"):
        crawl.fetch(ids_up_to(spark, 2), keep_history=True)


def test_crash_during_fetch_leaves_ids_pending(spark, folder, service):
    class FailingService:
        chunk_size = None

        def request(self, ids_df, max_attempts):
            error_col = raise_error(concat(lit("lost "), "url")).cast("string")
            return service.recorded.request(ids_df, max_attempts).withColumn(
                "url", error_col
            )

    with pytest.raises(Exception, match="lost"):
        Crawl(folder, FailingService(), BATCH_SIZE).ingest(ids_up_to(spark, 12))
    assert (
        len(
            Crawl(folder, service, BATCH_SIZE).ingest(
                ids_up_to(spark, 12), block_size=3
            )
        )
        == 3
    )
    assert read_crawl_output(folder) == (EXPECTED_BATCHES, EXPECTED_FAILURES)


def test_run_starting_at_first_batch_overwrites_history(
    spark, tmp_path, service, monkeypatch
):
    monkeypatch.setattr("reelstock.plans.crawl.ingest._RUNS_PER_CHECKPOINT", 2)
    folder = CrawlFolder(spark, f"{tmp_path}/crawl")
    crawl = Crawl(folder, service, BATCH_SIZE)
    for max_id in (2, 4, 5):
        crawl.ingest(ids_up_to(spark, max_id))
    history_df = folder.report("runs").select("run_id", "write_mode")
    assert sorted(collect_tuples(history_df)) == [(2, "OVERWRITE"), (3, "APPEND")]
    assert service.asked == [1, 2, 3, 4, 5] and not Path(folder.failures_path).exists()


def test_refetches_ids_in_corrupt_batch(spark, folder, service):
    Path(folder.path, "products_002.json").write_text('[{"id": 5}, {"id"')
    Crawl(folder, service, BATCH_SIZE).ingest(ids_up_to(spark, 12))
    assert read_crawl_output(folder) == (EXPECTED_BATCHES, EXPECTED_FAILURES)


def id_list(folder: Path, ids) -> str:
    (folder / "ids.csv").write_text("\n".join(map(str, ["id", *ids])))
    return f"{folder}/ids.csv"


def test_resume_after_crash_retries_only_failed_chunk_and_preserves_history(
    spark, tmp_path, service
):
    class FailingService(SpyService):
        chunk_size = 2

        def request(self, ids_df, max_attempts):
            if not ids_df.filter("pid = 7").isEmpty():
                raise ConnectionError
            return super().request(ids_df, max_attempts)

    ids_path = id_list(tmp_path, range(9, 0, -1))
    path = f"{tmp_path}/crawl"
    failing = FailingService(spark)
    with pytest.raises(ConnectionError):
        commands.crawl(spark, ids_path, path, failing, block_size=4)
    history_df = commands.crawl(spark, ids_path, path, service, block_size=4).select(
        "write_mode", "processed"
    )
    assert (failing.asked, service.asked) == ([1, 2, 3, 4, 5, 6], [7, 8, 9])
    assert collect_tuples(history_df) == [
        ("OVERWRITE", 4),
        ("APPEND", 4),
        ("APPEND", 1),
    ]
    assert read_crawl_output(CrawlFolder(spark, path)) == ({1: list(range(1, 10))}, [])
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/blocks-*"))

    history_df = commands.crawl(spark, id_list(tmp_path, [12]), path, service)
    assert collect_tuples(history_df.select("run_id", "write_mode")) == [
        (4, "OVERWRITE")
    ]


def test_unsorted_ids_produce_even_batch_durations(spark, tmp_path):
    def transport(url, headers, timeout):
        time.sleep(0.02)
        return 200, None, "{}"

    service = HttpService(
        "https://shop.invalid/{}", concurrency=1, connect=lambda: transport, sleep=abs
    )
    ids_path = id_list(tmp_path, Random(0).sample(range(100), 100))
    commands.crawl(spark, ids_path, f"{tmp_path}/crawl", service, batch_size=20)
    durations = [
        row.seconds
        for row in commands.crawl_report(
            spark, f"{tmp_path}/crawl", by_batch=True
        ).collect()
    ]
    assert len(durations) == 5 and min(durations) >= 0.39


def test_reopening_parses_only_changed_batches(spark, folder, service):
    Crawl(folder, service, BATCH_SIZE).ingest(ids_up_to(spark, 12))
    part = batch_file(folder, 3)
    # Corruption that preserves the file size goes undetected only if the file is not read.
    part.write_bytes(b"?" * part.stat().st_size)
    assert Crawl(folder, service, BATCH_SIZE).completed_count == 12
    assert [row.batch for row in commands.unreadable(spark, folder.path).collect()] == [
        3
    ]
    assert Crawl(folder, service, BATCH_SIZE, reread=True).completed_count == 9

    overwrite_preserving_mtime(part, b"[{")
    service.asked.clear()
    Crawl(folder, service, BATCH_SIZE).ingest(ids_up_to(spark, 12))
    part.unlink()
    assert service.asked == [8, 9, 12] and read_crawl_output(folder) == (
        EXPECTED_BATCHES,
        EXPECTED_FAILURES,
    )


def test_copied_folder_resumes_regardless_of_mtimes(spark, tmp_path, service):
    original = CrawlFolder(spark, f"{tmp_path}/original")
    Crawl(original, service, batch_size=10).ingest(ids_up_to(spark, 6), block_size=3)
    original_mtimes = modified_times(original.path)
    copy = CrawlFolder(
        spark, str(shutil.copytree(original.path, tmp_path / "it's a copy"))
    )
    for file in Path(copy.path).rglob("*"):
        os.utime(file, (0, Random(str(file)).randrange(10**9)))
    crawl = Crawl(copy, service, batch_size=10)
    assert (crawl.resume_point, crawl.completed_count) == (ResumePoint(1, 6), 6)
    crawl.ingest(ids_up_to(spark, 12))
    assert service.asked == [*range(1, 13)] and read_crawl_output(copy)[0] == {
        1: [*range(1, 10), 12]
    }
    assert max(collect_tuples(copy.report("batches").drop("seconds"))) == (3, 1, 10, 4)
    assert modified_times(original.path) == original_mtimes


def test_partial_restore_refetches_missing_ids_and_preserves_intact_batches(
    spark, folder, service, caplog
):
    Crawl(folder, service, BATCH_SIZE).ingest(ids_up_to(spark, 9))
    excluded = shutil.ignore_patterns(
        "journal", "part-00003-*.parquet", "part-00005-*.parquet"
    )
    copy = CrawlFolder(
        spark,
        str(shutil.copytree(folder.path, f"{folder.path}-restored", ignore=excluded)),
    )
    truncated_file = batch_file(copy, 1)
    intact_mtimes = modified_times(batch_file(copy, 2).parent)
    overwrite_preserving_mtime(truncated_file, truncated_file.read_bytes()[:100])

    service.asked.clear()
    crawl = Crawl(copy, service, BATCH_SIZE)
    assert collect_tuples(crawl.unreadable_batches()) == [
        (1, str(truncated_file.relative_to(copy.path)))
    ]
    assert truncated_file.name in caplog.text
    added_df = crawl.finish(ids_up_to(spark, 9)).select("pid", "batch", "slot")
    assert service.asked == [1, 2, 3] and sorted(collect_tuples(added_df)) == [
        (1, 3, 3),
        (2, 4, 1),
        (3, 4, 2),
    ]
    assert modified_times(batch_file(copy, 2).parent) == intact_mtimes
    assert [batch_file(copy, batch).parents[1].name for batch in (2, 3, 4)] == [
        "run=0",
        "run=1",
        "run=2",
    ]
    assert Crawl(copy, service, BATCH_SIZE).ingest(ids_up_to(spark, 9)) == []


def test_pending_id_lookup_shuffles_only_incoming_ids(many_tasks, folder, service):
    incoming_df = ids_up_to(many_tasks, 7).repartition(50, "pid")
    pending_df = Crawl(folder, service, BATCH_SIZE).index.unfinished(incoming_df)
    join_plan, _, index_plan = get_physical_plan(pending_df).partition("Range")
    assert (
        "SortMergeJoin" in join_plan
        and "Bucketed: true" in index_plan
        and "Exchange" not in index_plan
    )
    assert sorted(collect_tuples(pending_df)) == [(6,), (7,)]


def test_enforces_max_attempts(spark, tmp_path, service):
    folder = CrawlFolder(spark, str(tmp_path))
    Crawl(folder, service, max_attempts=1).ingest(make_df(spark, [(8,)], "pid bigint"))
    assert read_crawl_output(folder) == ({}, [("8", "FAIL (Unknown)")])


def test_retry_moves_recovered_ids_and_preserves_other_rows(folder, service):
    unchanged = [
        ("1", "FAIL (X)"),
        ("6", "404"),
        ("6", "FAIL (X)"),
        ("7", None),
        ("pid", "status/error"),
    ]
    retried = [("04", "FAIL (X)"), ("10", "FAIL (X)"), ("10", None)]
    with open(Path(folder.path, "fail_ids.csv"), "a") as log:
        log.writelines(f"{pid},{status or ''}\n" for pid, status in unchanged + retried)
    assert sorted(
        collect_tuples(Crawl(folder, service, BATCH_SIZE).retry_failures())
    ) == [(4, 2), (10, 2)]
    failures = sorted([*unchanged, ("10", "FAIL (TimeoutError)")])
    assert read_crawl_output(folder) == ({1: [1, 2, 3], 2: [5, 4]}, failures)
