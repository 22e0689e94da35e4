"""Read and write the CSV log of IDs for which no product was fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from reelstock.functions.ids import parse_id
from reelstock.sources import files
from reelstock.sources.delimited import read_csv, write_csv
from reelstock.sources.records import read_records
from reelstock.sources.tables import SCHEMAS, empty_table, read_table

# File name of the single-file log, and the CSV header.
FAILURE_FILE = "fail_ids.csv"
FAILURE_HEADER = ("pid", "status/error")


def read_failure_log(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(pid_text, status)`` rows from a table or CSV. A missing log is treated as empty.

    ``run`` is the run that appended the row, or null if the log is not partitioned by run.
    """
    if files.has_partition(spark, path, "run"):
        return read_csv(spark, path, f"{SCHEMAS['failure_log']}, run bigint")
    columns = ["pid_text", "status"]
    if not files.exists(spark, path):
        df = empty_table(spark, SCHEMAS["failure_log"])
    elif files.is_parquet(spark, path):
        df = read_table(spark, path, "failure_log")
    else:
        df = read_records(spark, path).filter(col("record_no") > 0)
        df = df.withColumns({name: get("fields", i) for i, name in enumerate(columns)})
    return df.select(*columns, lit(None).cast("long").alias("run"))


def parse_failed_ids(failure_log: DataFrame) -> DataFrame:
    """Replace ``pid_text`` with the parsed ``pid`` and drop rows without a valid ID. Duplicates are kept."""
    entries = failure_log.withColumn("pid", parse_id(col("pid_text"))).drop("pid_text")
    return entries.filter(col("pid").isNotNull())


def append_failures(failures: DataFrame, path: str, run_id: int) -> None:
    """Append one run's (ID, status) rows to the log, skipping the write if there are none.

    Each run overwrites its own partition, so the append is idempotent. Failures are sparse, so they
    are rebalanced to avoid small files.
    """
    if not failures.isEmpty():
        write_csv(
            failures.toDF(*FAILURE_HEADER).hint("rebalance"), f"{path}/run={run_id}"
        )


def replace_failures(failures: DataFrame, path: str) -> None:
    """Overwrite the entire log with (ID, status, run) rows. ``failures`` must not be read from ``path``."""
    write_csv(failures.toDF(*FAILURE_HEADER, "run"), path, partition_by=["run"])
