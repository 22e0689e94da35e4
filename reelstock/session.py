"""Spark session setup and configuration helpers for these jobs."""

from __future__ import annotations

from collections.abc import Mapping
from copy import copy

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MIN_FILE_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Runs, micro-batches and iterations repeat the same stages. Their generated code is compiled
    # only once if the codegen cache is large enough and sessions share a class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing a Python call site for every column operation slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it.

    These settings do not affect results, so the jobs also work with any other session.
    """
    builder = SparkSession.builder.appName("reelstock")
    if master:
        builder = builder.master(master)
    return builder.config(map=DEFAULT_SETTINGS | dict(settings or {})).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution does not resize.

    Uses the session setting, falling back to the number of cores if it is unset in local mode.
    """
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def pin_file_splits(spark: SparkSession) -> None:
    """Keep file splits consistent across scans. By default they vary with the active executors."""
    if spark.conf.get(_MIN_FILE_PARTITIONS_KEY, None) is None:
        spark.conf.set(_MIN_FILE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)


def build_small_files_session(spark: SparkSession) -> SparkSession:
    """Clone the session for reading, tuned so that each task lists and scans many small files.

    By default Spark uses one listing task per path and an open cost of 4 MiB per file. Values set
    explicitly on the session are preserved. Unlike ``newSession``, this does not change the active session.
    """
    read_session = copy(spark)
    read_session._jsparkSession = spark._jsparkSession.cloneSession()
    settings = {
        _OPEN_COST_KEY: "32k",
        _LISTING_PARALLELISM_KEY: str(4 * spark.sparkContext.defaultParallelism),
    }
    for key, value in settings.items():
        read_session._jsparkSession.conf().set(key, spark.conf.get(key, value))
    return read_session


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the session's maximum number of bytes per file scan partition."""
    return spark._jconf.filesMaxPartitionBytes()
