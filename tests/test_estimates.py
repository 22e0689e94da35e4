"""Check that approximate results are within their stated error bounds of the exact values."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import avg, col

from reelstock.operators.bloom import build_filter, probe_filter
from reelstock.plans.catalog import estimates
from reelstock.plans.crawl import traffic, worklist
from reelstock.plans.terms_sql import COMPLETED_IDS_CTE, FACTS_CTE, LISTED_IDS_CTE
from reelstock.workspace import store_table
from tests.support import answer, make_df, names, query, read_table_rows, collect_tuples

GENRES_CTE = f"WITH {FACTS_CTE}, filed AS (SELECT *, unnest(list_distinct(genre_list)) AS genre FROM facts)"


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_within_rank_tolerance(
    value: int, sorted_values: list[int], quantile: float
) -> bool:
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    lower = (quantile - 0.005) * len(sorted_values)
    upper = (quantile + 0.005) * len(sorted_values)
    return (
        min_rank <= max_rank
        and min_rank <= math.ceil(upper)
        and max_rank >= math.floor(lower)
    )


def test_approx_people_per_genre(spark, data_dir):
    sql = f"""{GENRES_CTE} SELECT genre, count(*), list_unique(flatten(list(actors))),
        list_unique(flatten(list(directors))) FROM filed GROUP BY genre ORDER BY genre"""
    actual = sorted(collect_tuples(estimates.approx_people_per_genre(spark, data_dir)))
    for row, expected in zip(actual, query(data_dir, sql).fetchall(), strict=True):
        assert row[:2] == expected[:2] and row[2:] == pytest.approx(
            expected[2:], rel=0.05, abs=2
        )


def test_approx_frequent_actors(spark, data_dir):
    movies = read_table_rows(data_dir, "movies")
    credits = Counter(actor for movie in movies for actor in names(movie["cast_list"]))
    total = credits.total()
    expected = [
        (actor, count, total)
        for actor, count in credits.items()
        if count * 1000 >= total
    ]
    assert sorted(
        collect_tuples(estimates.approx_frequent_actors(spark, data_dir))
    ) == sorted(expected)


def test_approx_profit_quantiles(spark, data_dir):
    sql = f"{GENRES_CTE} SELECT genre, list_sort(list(profit)) FROM filed WHERE profit NOTNULL GROUP BY 1"
    profits = dict(query(data_dir, sql).fetchall())
    actual = collect_tuples(estimates.approx_profit_quantiles(spark, data_dir))
    assert len(set(actual)) == 4 * len(profits)
    for genre, percent, count, profit in actual:
        assert count == len(profits[genre]) and is_within_rank_tolerance(
            profit, profits[genre], percent / 100
        )


def test_approx_latency_percentiles(spark, data_dir):
    sql = """SELECT fetched_at::DATE, coalesce(http_status, 0), list_sort(list(elapsed_ms))
        FROM (SELECT DISTINCT * FROM fetch_log WHERE elapsed_ms NOTNULL) GROUP BY ALL ORDER BY 1, 2"""
    actual = sorted(collect_tuples(traffic.approx_latency_percentiles(spark, data_dir)))
    for row, (day, status, latencies) in zip(
        actual, query(data_dir, sql).fetchall(), strict=True
    ):
        assert row[:3] == (day, status, len(latencies))
        assert all(
            is_within_rank_tolerance(ms, latencies, q)
            for ms, q in zip(row[3:], (0.5, 0.95, 0.99))
        )


def test_approx_ids_reached(spark, data_dir):
    ids_by_day = defaultdict(set)
    for day, pid in query(
        data_dir, "SELECT fetched_at::DATE, pid FROM fetch_log"
    ).fetchall():
        ids_by_day[day].add(pid)

    def count_distinct(end_date, days: int) -> int:
        return len(
            set().union(
                *(
                    ids_by_day.get(end_date - timedelta(offset), ())
                    for offset in range(days)
                )
            )
        )

    actual = collect_tuples(traffic.approx_ids_reached(spark, data_dir))
    assert sorted(day for day, *_ in actual) == sorted(ids_by_day)
    for day, *counts in actual:
        assert counts == pytest.approx(
            [count_distinct(day, days) for days in (1, 7, 400)], rel=0.03, abs=2
        )


def test_daily_sketches_support_arbitrary_date_ranges(spark):
    log = [answer(pid, second=86_400 * day) for day in range(4) for pid in (0, day + 1)]
    sketches_df = traffic.daily_id_sketches(make_df(spark, log, "fetch_log"))
    assert (
        traffic.estimate_distinct_ids_between(
            sketches_df, date(2025, 3, 2), date(2025, 3, 3)
        )
        == 3
    )
    assert (
        traffic.estimate_distinct_ids_between(
            sketches_df, date(2024, 1, 1), date(2024, 1, 2)
        )
        == 0
    )


def test_approx_completed_filter(spark, data_dir):
    sql = f"WITH {LISTED_IDS_CTE}, {COMPLETED_IDS_CTE} SELECT pid, pid IN (SELECT pid FROM completed) FROM listed"
    is_completed = dict(query(data_dir, sql).fetchall())
    actual = collect_tuples(worklist.approx_completed_filter(spark, data_dir))
    assert sorted(pid for pid, _ in actual) == sorted(is_completed)
    outcomes = Counter((is_completed[pid], predicted) for pid, predicted in actual)
    assert (
        outcomes[True, False] == 0
        and outcomes[False, True] <= 0.02 * outcomes[False, False] + 5
    )


def test_stored_bloom_filter_uses_under_three_bytes_per_key(spark, tmp_path):
    filter_df = store_table(build_filter(spark.range(500_000), "id"), str(tmp_path))
    assert sum(part.stat().st_size for part in Path(tmp_path).iterdir()) < 3 * 500_000
    probed_df = probe_filter(spark.range(1_000_000), "id", filter_df, "maybe")
    hit_rates_df = probed_df.groupBy(col("id") < 500_000).agg(
        avg(col("maybe").cast("int"))
    )
    hit_rates = dict(hit_rates_df.collect())
    assert hit_rates[True] == 1 and hit_rates[False] < 0.01
