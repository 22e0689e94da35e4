"""Tests for HTTP product lookups, using stub transports that make no network calls."""

import io
import json
import time
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from reelstock.plans.crawl.retries import classify_with_backoff
from reelstock.sources.http_service import HttpService, open_transport, get_retry_delay
from reelstock.sources.service import fetch_products
from reelstock.sources.tables import load_table
from tests.support import make_df, read_table_rows

URL_TEMPLATE = "https://shop.invalid/{}"


def test_retry_counts_backoff_delays_and_final_statuses(spark, tmp_path):
    ok_response = (200, None, '{"id":1,"name":"Bút"}')
    responses_by_pid = {
        1: [ok_response],
        2: [(404, None, None)],
        3: [(429, "2.9", None), (500, "60", None), ok_response],
        4: [(500, None, None)] * 7 + [ok_response],
        5: [TimeoutError, *[(503, None, None)] * 6],
        6: [(200, None, '{"id":'), (200, None, "[]"), (404, None, None)],
        7: [(429, "7200", None), (404, None, None)],
    }
    call_log_path = str(tmp_path / "journal")

    def record_call(entry) -> None:
        with open(call_log_path, "a") as file:
            print(json.dumps(entry), file=file)

    def transport(url, headers, timeout):
        assert (headers, timeout) == ({"Accept": "application/json"}, 10)
        record_call(url)
        response = responses_by_pid[int(url.rpartition("/")[2])].pop(0)
        if response is TimeoutError:
            raise TimeoutError
        return response

    service = HttpService(
        URL_TEMPLATE,
        {"Accept": "application/json"},
        concurrency=1,
        connect=lambda: transport,
        sleep=record_call,
    )
    lookups = fetch_products(
        make_df(spark, [(pid,) for pid in responses_by_pid], "pid bigint"), service
    ).collect()
    assert {row.pid: (row.status, len(row.attempts)) for row in lookups} == {
        1: ("OK", 1),
        2: ("404", 1),
        3: ("OK", 3),
        4: ("FAIL (Unknown)", 7),
        5: ("FAIL (TimeoutError)", 7),
        6: ("404", 3),
        7: ("404", 2),
    }
    assert {row.pid: row.product.name for row in lookups if row.product} == {
        1: "Bút",
        3: "Bút",
    }

    entries = [
        json.loads(line) for line in Path(call_log_path).read_text().splitlines()
    ]
    delays = {}
    for seconds, url in zip(entries[::2], entries[1::2], strict=True):
        delays.setdefault(int(url[-1]), []).append(seconds)
    assert all(0.01 <= initial_delay <= 0.05 for initial_delay, *_ in delays.values())
    assert delays[3][1:] == [2, 4] and delays[4][1:] == [2, 4, 8, 16, 32, 64]
    assert 2 <= delays[6][1] <= 4 <= delays[6][2] <= 8
    assert delays[7][1:] == [7200]


@pytest.mark.parametrize("limit", [3, 11])
def test_concurrency_limit_is_enforced_across_tasks(spark, limit):
    def transport(url, headers, timeout):
        start_time = time.time()
        time.sleep(0.05)
        return 200, None, json.dumps({"opened": start_time, "closed": time.time()})

    service = HttpService(
        URL_TEMPLATE, concurrency=limit, connect=lambda: transport, sleep=abs
    )
    ids_df = spark.range(0, 20 * limit, numPartitions=30).select(col("id").alias("pid"))
    spans = [
        json.loads(row.attempts[0].body)
        for row in fetch_products(ids_df, service).collect()
    ]
    peak_concurrency = max(
        sum(s["opened"] <= span["opened"] < s["closed"] for s in spans)
        for span in spans
    )
    assert len(spans) == 20 * limit and 1 < peak_concurrency <= limit


def test_client_retry_delay_matches_log_analysis_backoff(spark, awkward_dir):
    classified_df = classify_with_backoff(load_table(spark, awkward_dir, "fetch_log"))
    expected = {row.log_id: row.wait_seconds for row in classified_df.collect()}
    for request in read_table_rows(awkward_dir, "fetch_log"):
        if 1 <= request["attempt"] <= 6:
            assert (
                get_retry_delay(request, request["attempt"], request["jitter"] or 1)
                == expected[request["log_id"]]
            )


def test_default_transport_parses_response_and_enforces_timeout():
    requests = pytest.importorskip("requests")

    class StubAdapter(requests.adapters.BaseAdapter):
        def send(self, request, timeout, **_):
            response = requests.Response()
            response.status_code = 429
            response.headers["retry-after"] = "7"
            response.raw = io.BytesIO(
                f"{request.headers['Accept']} {timeout} ư".encode()
            )
            return response

    session = requests.Session()
    session.mount("https://", StubAdapter())
    transport = open_transport(session)
    assert transport(URL_TEMPLATE.format(1), {"Accept": "json"}, 10) == (
        429,
        "7",
        "json 10 ư",
    )
    with pytest.raises(TimeoutError):
        transport(URL_TEMPLATE.format(1), {"Accept": "json"}, 1e-9)
