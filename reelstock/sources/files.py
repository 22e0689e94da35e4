"""Utilities for listing paths and managing small marker files on any file system configured in Spark."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

_COMMIT_MARKER = "_SUCCESS"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, without a trailing slash."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path for ``path``, or ``None`` if it is not on the local file system."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` ends in ``.parquet`` or contains Parquet files."""
    return path.rstrip("/").endswith(".parquet") or glob_exists(
        spark, f"{path}/*.parquet"
    )


def iter_partition_values(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield the value of each ``name=value`` partition in ``folder``, in listing order."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        key, separator, value = statuses.next().getPath().getName().partition("=")
        if separator and key == name:
            yield value


def has_partition(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether any ``name=...`` partition exists. Stops listing at the first match."""
    return next(iter_partition_values(spark, folder, name), None) is not None


def list_partition_numbers(spark: SparkSession, folder: str, name: str) -> list[int]:
    """Return the integer values of the ``name=N`` partitions in ascending order."""
    return sorted(map(int, iter_partition_values(spark, folder, name)))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def writer_with_commit_marker(rows: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer that creates ``_SUCCESS`` for ``is_committed`` on any cluster config."""
    return rows.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


def tolerant_reader(spark: SparkSession) -> DataFrameReader:
    """Return a recursive reader for files that other tools may have copied, truncated or edited.

    It ignores Hadoop's checksum sidecars for local files, because a stale checksum fails the job.
    """
    no_checksum_options = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    return spark.read.options(**no_checksum_options, recursiveFileLookup="true")


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether a ``writer_with_commit_marker`` write to ``path`` completed."""
    return exists(spark, f"{path}/{_COMMIT_MARKER}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to a path that does not exist yet."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}")


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename a finished file to ``target``, overwriting any existing file without exposing a partial write."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    if fs.isDirectory(target_path):
        raise IsADirectoryError(f"{target} is a folder, not a file.")
    hadoop = spark._jvm.org.apache.hadoop.fs
    parent_dir = target_path.getParent()
    if not fs.exists(parent_dir):
        fs.mkdirs(parent_dir)
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileUtil.rename(fs, source_path, target_path, options)
    # A local file may have a checksum sidecar, which FileUtil.rename does not move.
    new_crc, old_crc = (
        hadoop.Path(f"{file.getParent()}/.{file.getName()}.crc")
        for file in (source_path, target_path)
    )
    if fs.exists(old_crc) and fs.exists(new_crc):
        hadoop.FileUtil.rename(fs, new_crc, old_crc, options)


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """List the non-hidden files in a folder. Spark part files are returned in task order."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = [status.getPath().getName() for status in statuses]
    sorted_names = sorted(
        names, key=lambda name: [int(number) for number in re.findall("[0-9]+", name)]
    )
    return [
        f"{folder}/{name}" for name in sorted_names if not name.startswith(("_", "."))
    ]


@contextmanager
def staging_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """Create a hidden staging folder inside ``folder`` and delete it on exit."""
    path = f"{folder}/_staging-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def folder_until_done(spark: SparkSession, folder: str) -> Iterator[str]:
    """Create a temporary folder inside ``folder`` and delete it only if the block succeeds."""
    path = f"{folder}/{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    yield path
    fs.delete(hadoop_path, True)


@contextmanager
def marked_unfinished(spark: SparkSession, marker: str, text: str) -> Iterator[None]:
    """Write a marker file and delete it only if the block succeeds."""
    write_text(spark, marker, text)
    yield
    fs, hadoop_path = resolve_hadoop_path(spark, marker)
    fs.delete(hadoop_path, False)


def validate_output_path(spark: SparkSession, source: str, output: str) -> None:
    """Raise ``ValueError`` if ``output`` equals or contains ``source``, as writing would overwrite the input."""
    if f"{qualify_path(spark, source)}/".startswith(f"{qualify_path(spark, output)}/"):
        raise ValueError(f"Writing to {output} would replace the input {source}.")
