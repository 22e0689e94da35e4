"""Tests for jobs that maintain a table: quarantining of invalid records and idempotent reruns."""

from datetime import datetime

from reelstock.plans.catalog.deliveries import merge_deliveries
from reelstock.plans.crawl import history, products, store, worklist
from reelstock.sources.batch_files import read_batches
from reelstock.sources.catalog import parse_deliveries, select_valid_movies
from reelstock.sources.tables import load_table
from reelstock.workspace import materialize
from tests.support import (
    answer,
    assert_same_rows,
    make_df,
    read_stored_batches,
    collect_tuples,
)


def test_delivery_merge_is_order_independent_and_idempotent(spark, awkward_dir):
    catalog_df = load_table(spark, awkward_dir, "movies")
    deliveries_df = select_valid_movies(
        parse_deliveries(load_table(spark, awkward_dir, "movie_files"))
    )
    expected_df = merge_deliveries(catalog_df, deliveries_df)
    for predicate in ("file_id >= 8", "file_id < 8", "file_id >= 4"):
        catalog_df = materialize(
            merge_deliveries(catalog_df, deliveries_df.filter(predicate)), "catalog"
        )
    assert_same_rows(
        collect_tuples(catalog_df.drop("action")),
        collect_tuples(expected_df.drop("action")),
    )


def test_catalog_upsert_ignores_duplicate_and_stale_responses(spark, tmp_path):
    catalog = products.product_catalog(spark, str(tmp_path))

    def upsert(*responses: dict) -> list[tuple]:
        result = products.refresh_catalog(
            catalog, make_df(spark, responses, "fetch_log")
        )
        assert_same_rows(
            collect_tuples(result.select("id", "price")),
            collect_tuples(catalog.read().select("id", "price")),
        )
        return sorted(collect_tuples(result.select("id", "action", "price")))

    assert upsert(answer(1, second=5), answer(2, second=5)) == [
        (1, "inserted", 5),
        (2, "inserted", 5),
    ]
    assert upsert(answer(1, second=5), answer(2, second=4)) == [
        (1, "unchanged", 5),
        (2, "unchanged", 5),
    ]
    assert upsert(answer(1, second=6)) == [(1, "updated", 6), (2, "kept", 5)]


def test_run_history_appends_overwrites_and_ignores_duplicates(spark, tmp_path):
    start_batches = {1: 4, 2: 5, 3: 1, 4: 2}

    def store_runs(*run_ids: int) -> list[int]:
        runs = [
            {
                "run_id": n,
                "started_at": datetime(2025, 3, n),
                "exit_code": 0,
                "start_batch": start_batches[n],
            }
            for n in run_ids
        ]
        log_df = make_df(spark, [answer(1)], "fetch_log")
        reports_df = history.build_successful_run_reports(
            make_df(spark, runs, "crawl_runs"), log_df
        )
        history_df = history.update_run_history(reports_df, f"{tmp_path}/history")
        return [row.run_id for row in history_df.orderBy("entry_no").collect()]

    assert store_runs(1) == [1]
    assert store_runs(1, 2) == [1, 2]
    assert store_runs(3, 4) == [3, 4]
    assert store_runs(1, 2, 3, 4) == [3, 4]


def test_compaction_is_idempotent(spark, awkward_dir, tmp_path):
    store.compact_store(
        load_table(spark, awkward_dir, "stored_products"), f"{tmp_path}/once", 7
    )
    store.compact_store(
        read_batches(spark, f"{tmp_path}/once").drop("pid"), f"{tmp_path}/twice", 7
    )
    batches = read_stored_batches(tmp_path / "once")
    assert batches == read_stored_batches(tmp_path / "twice")
    assert [len(batches[batch_no]) for batch_no in range(1, len(batches))] == [7] * (
        len(batches) - 1
    )


def test_non_object_json_bodies_are_quarantined(spark, tmp_path):
    log_df = make_df(
        spark,
        [answer(1), answer(2, body="[]"), answer(3, http_status=503)],
        "fetch_log",
    )
    assert [
        row.pid for row in products.extract_products(log_df, str(tmp_path)).collect()
    ] == [1]
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/readable=false").select("pid", "body")
    ) == [(2, "[]")]


def test_invalid_lines_are_quarantined_unchanged(spark, tmp_path):
    worklist.validate_id_list(
        make_df(spark, [(1, "7"), (2, " -7 ")], "id_lines"), str(tmp_path)
    )
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/verdict=invalid")) == [
        (2, " -7 ", None)
    ]
