"""Tests that compare job output on small synthetic inputs with hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from reelstock.jobs import all_jobs
from reelstock.plans.crawl.worklist import get_id_block
from tests.support import (
    answer,
    assert_same_rows,
    make_df,
    collect_tuples,
    write_tables,
)

SECONDS_PER_DAY = 86_400


def at(offset_seconds: float) -> datetime:
    return datetime(2025, 3, 1) + timedelta(seconds=offset_seconds)


def make_crawl_run(run_id: int, start_second: int, **overrides) -> dict:
    return {
        "run_id": run_id,
        "node": "a",
        "started_at": at(start_second),
        "start_batch": 1,
        "carried_rows": 0,
    } | overrides


def stored(*ids: int | None, batch: int = 1, **overrides) -> list[dict]:
    return [
        {"batch": batch, "slot": slot, "id": pid, **overrides}
        for slot, pid in enumerate(ids, 1)
    ]


def record(*fields: str) -> str:
    return ",".join([*fields, *[""] * (21 - len(fields))])


# Product 1 is still available, 2 was removed, 3 was removed and restored, and 4 was never requested.
PRODUCT_CHURN_TABLES = {
    "stored_products": stored(1, 2, 3, 4),
    "fetch_log": [
        *(answer(pid, second=second) for pid, second in ((1, 50), (2, 10), (3, 30))),
        *(
            answer(pid, second=s, http_status=404)
            for pid, s in ((2, 5), (2, 20), (2, 20), (2, 40), (3, 20))
        ),
    ],
}
EXAMPLES = {
    "completed_ids": (
        {
            "stored_products": stored(1, 2, None) + stored(2, 3, batch=2),
            "failure_log": [("03", "404"), ("4", None), (" 5", "404")],
        },
        [
            (1, True, False, False),
            (2, True, False, True),
            (3, True, True, False),
            (4, False, True, False),
        ],
    ),
    "pending_ids": (
        {
            "id_lines": [
                (10, "7"),
                (20, "x"),
                (30, "1"),
                (40, " 7,a"),
                (50, "4"),
                (60, "8"),
            ],
            "stored_products": stored(1, 1, 2),
            "failure_log": [("4", "404")],
        },
        [(10, 7, True), (40, 7, False), (60, 8, False)],
    ),
    "crash_loops": (
        {
            "crawl_runs": [
                make_crawl_run(n, 10 * n, exit_code=code)
                for n, code in enumerate((1, 0, 1, None, 2, 0, 1, 1))
            ],
            "fetch_log": [answer(5, second=n, run_id=n) for n in (0, 2, 2, 4)]
            + [answer(6, run_id=3)],
        },
        [(2, "a", at(20), 3, at(50), 3, 2)],
    ),
    "backoff_compliance": (
        {
            "fetch_log": [
                answer(1, 1, 0, http_status=429, retry_after="10"),
                answer(1, 2, 8, http_status=503, elapsed_ms=500),
                answer(1, 3, 12, elapsed_ms=50),
                answer(2, 1, 0, http_status=503),
                answer(2, 2, 2, elapsed_ms=51),
            ]
        },
        [(1, 3, 2, 1, 2500)],
    ),
    "request_concurrency_peaks": (
        {
            "fetch_log": [
                answer(pid, second=end, elapsed_ms=1000 * duration)
                for pid, end, duration in (
                    (1, 4, 4),
                    (1, 4, 4),
                    (2, 6, 2),
                    (3, 9, 4),
                    (4, 9, 1),
                    (5, 5, 0),
                )
            ]
        },
        [(1, 4, 2, at(5), False)],
    ),
    "product_price_history": (
        {
            "fetch_log": [
                answer(1, second=n, body=f'{{"price":{price}}}')
                for n, price in enumerate((5, "null", 5.0, 7, 5))
            ]
        },
        [
            (1, 1, 5.0, None, at(0), at(3), 2),
            (1, 2, 7.0, 5.0, at(3), at(4), 1),
            (1, 3, 5.0, 7.0, at(4), None, 1),
        ],
    ),
    "ingest_batch_report": (
        {
            "crawl_runs": [make_crawl_run(1, 1, start_batch=4, carried_rows=998)],
            "fetch_log": [
                answer(9, second=3),
                answer(8, second=6),
                answer(7, second=20),
                answer(6, http_status=404),
            ],
        },
        [(1, 4, 1000, 2, Decimal(5)), (1, 5, 1, 1, Decimal(14))],
    ),
    "crawl_throughput": (
        {
            "crawl_runs": [
                make_crawl_run(1, 0, ended_at=at(4)),
                make_crawl_run(2, 10, ended_at=at(12)),
                make_crawl_run(3, 20),
            ],
            "fetch_log": [
                answer(1),
                answer(2, http_status=404),
                answer(3, run_id=2),
                answer(4, run_id=3),
            ],
        },
        [("a", date(2025, 3, 1), 2, 3, 2, 6.0, 0.5)],
    ),
    "vanished_products": (PRODUCT_CHURN_TABLES, [(2, at(10), at(20), 2)]),
    "recrawl_plan": (
        PRODUCT_CHURN_TABLES,
        [(4, None, 1, 1), (3, at(30), 1, 2), (1, at(50), 1, 3)],
    ),
    "movie_delivery_preview": (
        {
            "movies": [
                {"movie_id": movie_id, "ext_ref": ref, "title": ""}
                for movie_id, ref in ((1, "old"), (1, "new"), (2, "same"))
            ],
            "movie_files": [
                (
                    7,
                    at(0),
                    "\n".join(
                        ["header", record("1", "new"), record("2", "same"), record("3")]
                    ),
                )
            ],
        },
        [(1, 7, 2, ["ext_ref"])],
    ),
    "routed_outcomes": (
        {
            "fetch_log": [
                answer(1, 1, 3, http_status=503),
                answer(1, 2, 4),
                answer(1, run_id=2, http_status=404),
            ]
        },
        [
            (1, 1, "store", "OK", 1, None, None, 4.0, "", []),
            (2, 1, "failure_log", "404", *[None] * 6),
        ],
    ),
    "shop_price_index": (
        {
            "stored_products": stored(1, 2, price=10.0),
            "fetch_log": [
                answer(9),
                answer(1, second=SECONDS_PER_DAY, body='{"price":40}'),
                answer(2, second=2 * SECONDS_PER_DAY, body='{"price":2.5}'),
                answer(1, second=2 * SECONDS_PER_DAY, body='{"price":'),
                answer(1, second=4 * SECONDS_PER_DAY, http_status=404),
            ],
        },
        [
            (date(2025, 3, 1), 0, 0, 0, None),
            (date(2025, 3, 2), 1, 0, 1, 400.0),
            (date(2025, 3, 3), 2, 1, 1, 100.0),
            (date(2025, 3, 5), 1, 1, 0, 25.0),
        ],
    ),
    "movie_exports_as_delivered": (
        {
            "movie_files": [
                (5, at(0), '\ufeffa,a\nx,1/2/99,\n""'),
                (6, at(0), "a,a\r\nx,1/2/99\r\n3/4/05"),
                (7, at(0), ""),
            ]
        },
        [
            *(
                (5, name, 0, ["a", "a"])
                for name in ("sorted", "high_rated", "extremes")
            ),
            (5, "sorted", 1, ["3/4/05"]),
            (5, "sorted", 2, ["x", "1/2/99"]),
            (5, "sorted", 3, ["x", "1/2/99", None]),
        ],
    ),
}


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(spark, tmp_path, job):
    tables, expected = EXAMPLES[job]
    assert_same_rows(
        collect_tuples(all_jobs()[job](spark, write_tables(tmp_path, **tables))),
        expected,
    )


@pytest.mark.parametrize(
    ("offset", "size", "expected"),
    [
        (0, 2, [(3, 11, 1), (9, 12, 2)]),
        (2, 3, [(9, 12, 1), (40, 12, 2), (41, 13, 3)]),
        (6, 3, [(9000, 14, 1)]),
        (7, 3, []),
    ],
)
def test_id_block_offset_counts_all_lines_and_size_counts_only_valid_ids(
    many_tasks, offset, size, expected
):
    lines = [
        (3, "11"),
        (4, "x"),
        (9, "12"),
        (10, None),
        (40, "12"),
        (41, "13,a"),
        (9000, "14"),
    ]
    assert (
        sorted(
            collect_tuples(
                get_id_block(make_df(many_tasks, lines, "id_lines"), offset, size)
            )
        )
        == expected
    )
