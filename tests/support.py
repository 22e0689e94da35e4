"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import csv
import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reelstock.operators import skew
from reelstock.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(rows: Iterable, schema: str) -> pa.Table:
    fields = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: Iterable, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts. ``schema`` is a DDL string or a table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def answer(pid: int, attempt: int = 1, second: int = 0, **overrides) -> dict:
    """Build a synthetic request log row: a successful response unless changed by ``overrides``."""
    timestamp = datetime(2025, 3, 1) + timedelta(seconds=second)
    return {
        "log_id": (second * 1000 + pid) * 10 + attempt,
        "run_id": 1,
        "pid": pid,
        "attempt": attempt,
        "fetched_at": timestamp,
        "logged_at": timestamp,
        "http_status": 200,
        "body": json.dumps({"id": pid, "price": second}),
    } | overrides


def write_tables(folder: Path, **tables: Iterable) -> str:
    """Write every table to ``folder`` as Parquet. Tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


@contextmanager
def like_large_data(spark: SparkSession) -> Iterator[None]:
    """Simulate large inputs on small data: many tasks, no automatic broadcast joins, and hot keys."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        with patch.object(skew, "ROWS_PER_LANE", 10):
            yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@contextmanager
def splits_of(spark: SparkSession, size: int) -> Iterator[None]:
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_csv_rows(
    folder: Path, header: Iterable[str], separator: str = ","
) -> list[tuple]:
    """Read records from CSV part files in path order, using Python's CSV parser."""
    rows = []
    for part in sorted(folder.rglob("part-*")):
        with open(part, newline="", encoding="utf-8") as file:
            actual_header, *records = csv.reader(file, delimiter=separator)
        assert actual_header == list(header)
        rows += [tuple(field or None for field in fields) for fields in records]
    return rows


def read_stored_batches(folder: Path) -> dict[int, list]:
    """Read batches with Python's JSON parser, keyed by batch number. Each must be a single file."""
    batches = {}
    for part in folder.glob("**/batch=*/part-*"):
        batch_number = int(part.parent.name.removeprefix("batch="))
        assert batch_number not in batches
        batches[batch_number] = json.loads(part.read_bytes())
    return batches


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def names(text: str | None) -> list[str]:
    return [item.lstrip(" ") for item in (text or "").split("|") if item.lstrip(" ")]


def query(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.execute(sql)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6e}" for value in row if isinstance(value, float)
    ]


def _same_value(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return repr(actual) == repr(expected) or math.isclose(
            actual, expected, rel_tol=1e-9
        )
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order. Doubles use a tolerance; other values must be equal."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_same_value, row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = query(data_dir, sql)
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(collect_tuples(result_df), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
