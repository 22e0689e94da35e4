"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from reelstock.plans.catalog import markets, people, reports
from reelstock.plans.catalog.reports_sql import RELEASE_ORDER_SQL
from reelstock.plans.crawl import retries, steps, worklist
from reelstock.sources.delimited import write_csv
from reelstock.sources.service import RecordedService, fetch_products
from reelstock.sources.tables import MOVIE_COLUMNS, load_table
from tests.support import read_csv_rows, get_physical_plan, query


def scanned_columns(plan: str) -> list[set[str]]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in scans]


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (reports.movies_total_revenue, {"revenue"}),
        (reports.movies_top_profit, {"title", "budget", "revenue"}),
        (reports.movies_top_director_and_actor, {"cast_list", "director"}),
        (
            markets.genre_year_rollup,
            {"genres", "release_date", "vote_average", "revenue"},
        ),
        (people.actor_careers, {"movie_id", "cast_list", "release_date"}),
    ],
)
def test_single_scan_with_column_pruning(spark, sample_dir, job, columns):
    assert scanned_columns(get_physical_plan(job(spark, sample_dir))) == [columns]


@pytest.mark.parametrize("job", [retries.retry_resolve, worklist.ingest_reconciliation])
def test_single_shuffle_after_partial_aggregation(spark, sample_dir, job):
    plan = get_physical_plan(job(spark, sample_dir))
    assert plan.count("Exchange") == 1 and "partial_" in plan.partition("Exchange")[2]


def test_top_profit_avoids_global_sort_and_shuffle(spark, sample_dir):
    plan = get_physical_plan(reports.movies_top_profit(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "job", [markets.top_profit_per_genre, people.top_people_per_genre_decade]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, job):
    pre_shuffle_plan = get_physical_plan(job(spark, sample_dir)).partition("Exchange")[
        2
    ]
    assert re.search(r"WindowGroupLimit.*Partial", pre_shuffle_plan)


def test_status_filter_is_pushed_down_and_json_is_parsed_in_one_operator(
    spark, sample_dir
):
    plan = get_physical_plan(steps.answer_images(spark, sample_dir))
    assert re.search(r"PushedFilters: \[.*http_status,200", plan)
    assert sum("from_json" in operator for operator in plan.split("+- ")) == 1


def test_part_file_name_order_matches_sort_order(many_tasks, sample_dir, tmp_path):
    write_csv(
        reports.sort_by_release(load_table(many_tasks, sample_dir, "movies")),
        str(tmp_path),
    )
    assert len(list(tmp_path.glob("part-*"))) > 1
    expected = query(
        sample_dir, f"SELECT movie_id FROM ({RELEASE_ORDER_SQL}) ORDER BY sort_no"
    )
    assert [
        (int(row[0]),) for row in read_csv_rows(tmp_path, MOVIE_COLUMNS)
    ] == expected.fetchall()


def test_broadcast_join_filters_bodies_to_requested_ids_before_shuffle(
    many_tasks, sample_dir
):
    service = RecordedService(load_table(many_tasks, sample_dir, "fetch_log"))
    plan = get_physical_plan(fetch_products(many_tasks.range(100).toDF("pid"), service))
    (scan,) = re.finditer(r"FileScan parquet \[[^]]*body#", plan)
    downstream_operators = re.findall(
        r"Exchange|Sort|Aggregate|\w+Join.*LeftSemi", plan[: scan.start()]
    )
    assert downstream_operators[-1].startswith("BroadcastHashJoin [log_id")


def test_routing_scans_and_shuffles_the_log_once(spark, sample_dir):
    plan = get_physical_plan(steps.routed_outcomes(spark, sample_dir))
    assert len(scanned_columns(plan)) == plan.count("Exchange") == 1
