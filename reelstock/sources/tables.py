"""Schemas and readers for the Parquet input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline

from reelstock.functions.products import PRODUCT_SCHEMA

# Catalog columns, in the order they appear in the CSV files.
MOVIE_COLUMNS = (
    "movie_id",
    "ext_ref",
    "popularity",
    "budget_nominal",
    "revenue_nominal",
    "title",
    "cast_list",
    "homepage",
    "director",
    "tagline",
    "keywords",
    "overview",
    "runtime",
    "genres",
    "companies",
    "release_date",
    "vote_count",
    "vote_average",
    "release_year",
    "budget",
    "revenue",
)
MOVIE_TEXT_COLUMNS = MOVIE_COLUMNS[1:]

SCHEMAS = {
    "movies": "movie_id bigint, "
    + ", ".join(f"{name} string" for name in MOVIE_TEXT_COLUMNS),
    "movie_files": "file_id bigint, delivered_at timestamp_ntz, content string",
    "id_lines": "line_no bigint, line string",
    "fetch_log": (
        "log_id bigint, run_id bigint, pid bigint, attempt int, worker int, "
        "fetched_at timestamp_ntz, logged_at timestamp_ntz, elapsed_ms int, http_status int, "
        "retry_after string, error_type string, jitter double, body string"
    ),
    "crawl_runs": (
        "run_id bigint, node string, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "exit_code int, start_batch bigint, carried_rows int"
    ),
    "stored_products": f"batch bigint, slot int, {PRODUCT_SCHEMA}",
    "failure_log": "pid_text string, status string",
    "batch_files": "file_id bigint, folder string, file_name string, content string",
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the schema of table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a file or a folder."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load table ``name`` from ``data_dir``."""
    return read_table(spark, table_path(data_dir, name), name)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are pruned."""
    return (
        spark.range(1).select(inline(array().cast(f"array<struct<{schema}>>"))).limit(0)
    )
