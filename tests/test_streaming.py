"""Tests for streaming jobs with late data, out-of-order data and replayed micro-batches."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from reelstock.plans.crawl.ingest_sql import FRESH_CRAWL_CTES
from reelstock.sources.tables import SCHEMAS, load_table
from reelstock.streaming import catalog, id_feed, request_log
from reelstock.streaming.ledger import DeduplicatingTable
from reelstock.streaming.request_log_sql import LOOKUP_OUTCOMES_SQL
from reelstock.streaming.runner import replay, run_available_now
from tests.support import answer, assert_matches_sql, make_df, collect_tuples


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that processes one micro-batch, then replays it to simulate a crash before commit."""

    def process_and_replay(stream, table: str, *rows) -> None:
        make_df(spark, rows, table).write.mode("append").parquet(f"{tmp_path}/inbox")
        source_df = spark.readStream.schema(SCHEMAS[table]).parquet(f"{tmp_path}/inbox")
        run_available_now(spark, stream.job(source_df))
        commits_dir = Path(stream.output, "checkpoint", "commits")
        last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
        run_available_now(spark, stream.job(source_df))

    return process_and_replay


def test_late_row_merges_two_throttle_episodes(spark, tmp_path, deliver):
    stream = request_log.ThrottleEpisodes(spark, f"{tmp_path}/out")

    def process_batch(*seconds: int) -> list[tuple]:
        deliver(
            stream,
            "fetch_log",
            *(answer(1, second=s, http_status=429) for s in seconds),
        )
        return sorted(
            collect_tuples(stream.table.read().select("throttled", "distinct_pids"))
        )

    assert process_batch(10, 70, 101) == [(1, 1)] * 3
    assert process_batch(40, 10) == [(1, 1), (3, 1)]


def test_stale_response_does_not_restore_deleted_product(spark, tmp_path, deliver):
    stream = request_log.LatestProducts(spark, f"{tmp_path}/out")

    def process_batch(*responses: dict) -> list[tuple]:
        deliver(stream, "fetch_log", *responses)
        return sorted(collect_tuples(stream.table.read().select("pid", "price")))

    assert process_batch(answer(1, second=5, http_status=404), answer(2, second=5)) == [
        (2, 5)
    ]
    assert process_batch(answer(1, second=4), answer(2, second=4, http_status=404)) == [
        (2, 5)
    ]
    assert process_batch(answer(1, second=6), answer(2, second=6, http_status=503)) == [
        (1, 6),
        (2, 5),
    ]


def test_retry_queue_handles_late_rows_and_newer_runs(spark, tmp_path, deliver):
    stream = request_log.RetryQueue(spark, f"{tmp_path}/out")

    def process_batch(*responses: dict) -> dict:
        deliver(stream, "fetch_log", *responses)
        return {
            pid: (*entry, due and f"{due:%S.%f}")
            for pid, *entry, due in collect_tuples(stream.table.read())
        }

    assert process_batch(
        answer(1, http_status=500),
        answer(2, attempt=3),
        answer(3, attempt=7, http_status=500),
        answer(4, error_type="TimeoutError", jitter=1.03125),
        answer(5, http_status=429, retry_after="3e11"),
    ) == {
        1: (1, 2, "http_error", "02.000000"),
        4: (1, 2, "exception", "02.063000"),
        5: (1, 2, "throttled", None),
    }
    assert process_batch(
        answer(1, attempt=4, second=9, http_status=429, retry_after="2.9"),
        answer(2, attempt=4, http_status=500),
        answer(3, http_status=500),
        answer(4, attempt=2, http_status=404),
        answer(5, run_id=0),
        answer(6, run_id=1),
        answer(6, second=1, run_id=2, http_status=503),
    ) == {
        1: (1, 5, "throttled", "11.000000"),
        5: (1, 2, "throttled", None),
        6: (2, 2, "http_error", "03.000000"),
    }


def test_request_health_counts_duplicate_rows_once(spark, tmp_path, deliver):
    stream = request_log.RequestHealth(spark, f"{tmp_path}/out")
    deliver(stream, "fetch_log", answer(1, elapsed_ms=10), answer(2, second=300))
    deliver(
        stream,
        "fetch_log",
        answer(1, elapsed_ms=10),
        answer(3, second=299, elapsed_ms=30),
    )
    metrics_df = (
        stream.read().orderBy("window_start").select("requests", "avg_elapsed_ms")
    )
    assert collect_tuples(metrics_df) == [(2, 20.0), (1, None)]


def test_genre_totals_count_replayed_micro_batch_once(spark, tmp_path, deliver):
    stream = catalog.GenreTotals(spark, f"{tmp_path}/out")
    deliver(stream, "movies", {"movie_id": 1, "genres": "War|Drama", "revenue": "5"})
    deliver(stream, "movies", {"movie_id": 2, "genres": "War|War", "vote_average": "8"})
    assert sorted(collect_tuples(stream.table.read())) == [
        ("Drama", 1, 0, 5.0),
        ("War", 3, 2, 5.0),
    ]


def test_work_queue_deduplicates_normalized_ids(spark, tmp_path, deliver):
    stream = id_feed.WorkQueue(
        make_df(spark, [(2,)], "pid bigint"), f"{tmp_path}/out", "x/{}"
    )
    deliver(stream, "id_lines", (1, "1"), (2, "2"), (3, "1"))
    deliver(stream, "id_lines", (4, " 001,x"), (5, "3"))
    assert sorted(collect_tuples(stream.queue.read())) == [(1, "x/1"), (3, "x/3")]


def test_correction_restores_displaced_movie_to_top_profit_ranking(
    spark, tmp_path, deliver
):
    stream = catalog.TopProfit(spark, f"{tmp_path}/out", places=2)

    def process_batch(day: int, revenues: dict[int, int]) -> list[int]:
        records = [
            f"{movie_id}{',' * 19}1,{revenue}" for movie_id, revenue in revenues.items()
        ]
        deliver(
            stream,
            "movie_files",
            (day, datetime(2025, 3, day), "\n".join(["header", *records])),
        )
        return [row.movie_id for row in stream.read().orderBy("rank_no").collect()]

    assert process_batch(2, {1: 100, 2: 90}) == [1, 2]
    assert process_batch(3, {3: 95}) == [1, 3]
    assert process_batch(4, {1: 0}) == [3, 2]
    assert process_batch(1, {1: 999}) == [3, 2]


def test_lookup_outcomes_handle_out_of_order_attempts(spark, awkward_dir, tmp_path):
    stream = request_log.LookupOutcomes(spark, str(tmp_path))
    replay(load_table(spark, awkward_dir, "fetch_log"), -col("attempt"), stream.job)
    assert stream.table.next_version() == 3
    assert_matches_sql(stream.table.read(), LOOKUP_OUTCOMES_SQL, awkward_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "empty_dir"])
def test_streaming_crawl_stores_each_id_once_in_full_batches(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = id_feed.product_ingest_stream(spark, data_dir)
    columns = "pid, status, id, name, price, len(images_url) AS image_count"
    assert_matches_sql(
        result_df.drop("batch"),
        f"WITH {FRESH_CRAWL_CTES} SELECT {columns} FROM crawled",
        data_dir,
    )
    batch_sizes = Counter(
        row.batch for row in result_df.collect() if row.status == "OK"
    )
    assert batch_sizes == Counter(
        index // 1000 + 1 for index in range(batch_sizes.total())
    )


def test_deduplicating_table_compaction_limits_directories_read(spark, tmp_path):
    table = DeduplicatingTable(spark, str(tmp_path), "id bigint", "id", compact_every=3)
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6, 7):
        assert collect_tuples(table.admit(spark.range(batch_id + 1), batch_id)) == [
            (batch_id,)
        ]
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
    assert sorted(collect_tuples(table.read())) == [(n,) for n in range(8)]
    assert table.read(before=4).count() == 4
