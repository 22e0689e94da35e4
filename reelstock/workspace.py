"""Materialize intermediate tables in the cluster's shared directory.

A result that is read more than once, or whose lineage must be truncated, is written as Parquet under
``spark.checkpoint.dir``. It then survives executor loss, downstream steps benefit from column
pruning, and the optimizer plans joins using its actual size.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from reelstock.session import is_local
from reelstock.sources.files import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


@cache
def _local_folder() -> str:
    folder = tempfile.mkdtemp(prefix="reelstock-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    If none is configured, only local sessions fall back to a temporary directory, deleted on exit.
    """
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return _local_folder()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, grouped by application for easy cleanup."""
    app_id = spark.conf.get("spark.app.id")
    return f"{shared_folder(spark)}/reelstock-{app_id}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[str]:
    """Create a directory for tables materialized in this context and delete it on exit.

    Intended for jobs that write their outputs before returning. DataFrames derived from these
    tables must not be used after the context exits.
    """
    folder = scratch_path(spark, "temporary")
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    token = _temporary_folder.set(folder)
    try:
        yield folder
    finally:
        _temporary_folder.reset(token)
        fs.delete(hadoop_path, True)


def store_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def table_folder(spark: SparkSession, label: str) -> str:
    """Return a unique intermediate table path, under the ``temporary_tables`` directory if active."""
    if folder := _temporary_folder.get():
        return f"{folder}/{label}-{uuid.uuid4().hex}"
    return scratch_path(spark, label)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back to avoid recomputation."""
    return store_table(rows, table_folder(rows.sparkSession, label))


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute aggregate metrics over the stored table."""
    materialized_df = materialize(rows, label)
    metrics_df = materialized_df.agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    return materialized_df, metrics_df.collect()[0].asDict()


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them. The count reads only the Parquet footers."""
    materialized_df = materialize(rows, label)
    return materialized_df, materialized_df.count()
