"""Test column functions on edge cases and against Python's standard library parsers."""

import csv
import io
import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from reelstock.functions import (
    attempts,
    batches,
    dates,
    delimited,
    ids,
    numbers,
    strict_json,
)
from reelstock.functions.names import person_key, split_names
from reelstock.functions.products import parse_batch_items, product_of
from tests.support import make_df

few_examples = settings(max_examples=12, deadline=None, derandomize=True, database=None)


@pytest.fixture(scope="module")
def check(spark):
    """Return a helper that checks a column function against an ``{input: expected}`` dict."""

    def assert_cases(column_fn, cases, data_type="string"):
        df = make_df(spark, [(value,) for value in cases], f"given {data_type}")
        assert dict(df.select("given", column_fn(col("given"))).collect()) == cases

    return assert_cases


def test_number(check):
    valid = {
        " 7.6 ": 7.6,
        "+8": 8.0,
        "2.5e9": 2.5e9,
        ".5": 0.5,
        "5.": 5.0,
        "-9.9E14": -9.9e14,
    }
    invalid = [
        None,
        "",
        "N/A",
        "NaN",
        "Infinity",
        "8d",
        "7,9",
        "1e15",
        "8\n",
        "\t8",
        "８",
        ".",
        "0x1p3",
    ]
    check(numbers.number, valid | dict.fromkeys(invalid))
    check(numbers.positive_number, {"1e-9": 1e-9, "0": None, "-5": None, "1e400": None})


def test_whole_rounds_half_to_even(check):
    cases = {
        200.5: 200,
        201.5: 202,
        -0.5: 0,
        -1.5: -2,
        0.49999999999999994: 0,
        2.5e9: 2_500_000_000,
    }
    check(numbers.whole, cases, "double")


def test_split_names(check):
    cases = {
        "Ann| Cy": ["Ann", "Cy"],
        "Bob ||Bob | ": ["Bob ", "Bob "],
        "\tA\n": ["\tA\n"],
        None: [],
    }
    check(split_names, cases)
    check(lambda text: split_names(text, "]"), {"a] b|c": ["a", "b|c"]})


def test_person_key_ignores_case_spacing_and_unicode_form_but_not_accents(check):
    check(
        person_key,
        {" ZOË  Lee ": "zoë lee", "Zoë Lee": "zoë lee", "Zoe Lee": "zoe lee"},
    )


def test_date_key(check):
    valid = {"12/25/24": "2024-12-25", "1/1/25": "1925-01-01", "13/45/99": "1999-13-45"}
    invalid = [None, "6/9/2015", " 6/9/15", "6/9/15\n", "6/9/5", "６/9/15"]
    check(dates.date_key, valid | dict.fromkeys(invalid))
    check(
        lambda text: dates.date_key(text, pivot=30),
        {"1/1/29": "2029-01-01", "1/1/30": "1930-01-01"},
    )
    check(dates.calendar_date, {"2000-02-29": date(2000, 2, 29), "2001-02-29": None})


def test_durations_and_intervals_ignore_daylight_saving(check):
    dst_gap_time = datetime(2025, 3, 9, 2, 34, 59, 5000)
    start_time = lit("2025-03-09 01:00:00").cast("timestamp_ntz")
    duration_cases = {dst_gap_time: Decimal("5699.01")}
    check(
        lambda end_time: dates.seconds_between(start_time, end_time),
        duration_cases,
        "timestamp_ntz",
    )
    interval_cases = {
        dst_gap_time: datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999_999): datetime(1969, 12, 31, 23, 55),
    }
    check(
        lambda timestamp: dates.interval_start(timestamp, 300),
        interval_cases,
        "timestamp_ntz",
    )


def test_line_id(check):
    valid = {
        " 102,x ": 102,
        "007": 7,
        "\t5\r": 5,
        "0" * 30 + "1": 1,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = [None, "", "103 ,x", '"104"', "-5", "+5", "1.5", "１２", ",5", str(2**63)]
    check(ids.line_id, valid | dict.fromkeys(invalid))


def test_request_url_requires_id_placeholder(check):
    check(lambda pid: ids.request_url(pid, "x/{}?a=%s"), {7: "x/7?a=%s"}, "bigint")
    with pytest.raises(ValueError):
        ids.request_url(lit(1), "x/")


def test_batch_file_names(check):
    check(
        batches.batch_file_name,
        {7: "products_007.json", 1000: "products_1000.json", None: None},
        "int",
    )
    invalid = [
        "products_old.json",
        "Products_1.json",
        "products_1.json.tmp",
        "products_.json",
    ]
    check(batches.batch_number, {"products_010.json": 10} | dict.fromkeys(invalid))


def test_product_of(check):
    payload = '{"id":1,"name":"B\\u00fat","price":5,"images":[{"base_url":"a"},{"base_url":""},{},null]}'
    cases = {
        payload: (1, "Bút", None, 5.0, "", ["a"]),
        '{"id":"04","description":null,"images":null}': (4, None, None, None, None, []),
        '{"price":"free","name":"n","id":1,"id":2}': (2, "n", None, None, "", []),
        '{"seller":{"description":"x"}}': (None, None, None, None, "", []),
    }
    check(
        product_of,
        cases | dict.fromkeys(['{"id":5,', '{"id":5} x', "[]", "null", "", None]),
    )


def test_malformed_batch_item_does_not_affect_other_items(check):
    content = '[{"id":1},null,7,"{\\"id\\":9}",{"id":"-2"},{"id":-2},{"id":1.5},{"id":3.0},{"id":"4"}]'
    expected_ids = [1, None, None, None, None, -2, None, 3, 4]
    cases = {
        content: expected_ids,
        "[]": [],
        '[{"id":1},': None,
        '{"id":1}': None,
        "[][]": None,
    }
    check(lambda text: parse_batch_items(text)["id"], cases)


def is_valid_json(text: str) -> bool:
    try:
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True


# Synthetic fragments that combine into valid JSON, truncated JSON, or JSON with trailing text.
JSON_FRAGMENTS = [
    "{",
    "}",
    "[",
    "]",
    ",",
    '"a":',
    '"a"',
    "{}",
    '{"a":1}',
    "1",
    "01",
    "NaN",
    " ",
    "'",
    '"\n"',
]


@few_examples
@given(
    st.lists(
        st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=6).map("".join),
        min_size=80,
        max_size=80,
    )
)
def test_json_validation_matches_python_parser(check, texts):
    texts = [*texts, '{}],"a":[1', "{}]}}", '{"a":"x\n}', '{"a":1},"b":2']
    check(strict_json.is_json, {text: is_valid_json(text) for text in texts})
    object_cases = {
        text: is_valid_json(text) and text.lstrip().startswith("{") for text in texts
    }
    check(
        lambda text: strict_json.parse_object(text, "struct<a:string>").isNotNull(),
        object_cases,
    )


def test_backoff_seconds(spark):
    cases = [
        ("throttled", 1, "2.9", 1.5, 2.0),
        ("throttled", 1, "-3", 1.5, 0.0),
        ("throttled", 3, "Sat, 29 Mar 2025 00:00:00 GMT", 1.5, 12.0),
        ("exception", 2, "9", None, 4.0),
        ("http_error", 6, "9", 1.5, 64.0),
        ("http_error", 7, None, 1.5, None),
        ("not_found", 1, None, 1.5, None),
    ]
    df = make_df(
        spark,
        cases,
        "kind string, attempt int, header string, jitter double, due double",
    )
    delays = df.select(attempts.backoff_seconds(*map(col, df.columns[:4]))).collect()
    assert [delay for (delay,) in delays] == [case[-1] for case in cases]


def test_physical_lines(check):
    cases = {
        'a\r\n"b\n\nc"\n': ["a", '"b', "", 'c"'],
        "a\rb\r": ["a\rb\r"],
        "\n": [""],
        "": [],
    }
    check(delimited.physical_lines, cases)


def test_csv_records_handles_quoted_line_breaks_and_long_fields(check):
    long_field = '"' + 'ab""' * 100_000 + '"'
    cases = {
        'a,"b\r\nc"\r\n\r\n5" disk,x\nlast': ['a,"b\r\nc"', '5" disk,x', "last"],
        f"{long_field}\n{',' * 50_000}": [long_field, "," * 50_000],
    }
    check(delimited.csv_records, cases)


@few_examples
@given(
    st.lists(
        st.lists(st.text('a ,\t"\\\r\n', max_size=4), min_size=2, max_size=3),
        min_size=30,
    )
)
def test_join_fields_matches_python_csv_writer(spark, records):
    serialized_df = make_df(
        spark, [(fields,) for fields in records], "fields array<string>"
    ).select(delimited.join_fields(col("fields"), "\t"))
    expected = io.StringIO()
    csv.writer(expected, delimiter="\t").writerows(records)
    assert (
        "".join(f"{record}\r\n" for (record,) in serialized_df.collect())
        == expected.getvalue()
    )
