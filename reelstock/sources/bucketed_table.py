"""An appendable table, hash-bucketed by key so that joins on that key never shuffle it."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from reelstock.sources import files
from reelstock.sources.tables import empty_table

ROWS_PER_BUCKET = 4_000_000

_MAX_INITIAL_BUCKETS = 64
_VERSION_FILE = "_version.json"


class _TableVersion(NamedTuple):
    number: int
    buckets: int


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table at ``path``, bucketed and sorted by ``key``.

    Spark reads bucketing metadata only from its catalog, so each read or write temporarily registers
    the files as a uniquely named external table. The directory is self-contained and can be copied.
    Rewrites alternate between two subdirectories, so a failed rewrite leaves the current version intact.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._version() is not None

    def read(self) -> DataFrame:
        """Read the current rows, or return an empty DataFrame if the table does not exist."""
        if not (version := self._version()):
            return empty_table(self.spark, self.schema)
        with self._in_catalog(version) as table_name:
            return self.spark.table(table_name)

    def unmatched(self, df: DataFrame, condition: Column) -> DataFrame:
        """Anti-join ``df`` on the key against stored rows matching ``condition``. Only ``df`` is shuffled."""
        if not (version := self._version()):
            return df
        repartitioned = df.repartition(version.buckets, self.key)
        return repartitioned.join(self.read().filter(condition), self.key, "left_anti")

    def append(self, df: DataFrame) -> None:
        """Append ``df``, writing at most one file per bucket."""
        if version := self._version():
            self._write(df, version, overwrite=False)
        else:
            self.rewrite(df)

    def rewrite(self, df: DataFrame, expected_rows: int = 0) -> None:
        """Overwrite the table with ``df``, writing one file per bucket. ``df`` may read from this table."""
        num_buckets = min(
            self.spark.sparkContext.defaultParallelism, _MAX_INITIAL_BUCKETS
        )
        while num_buckets * ROWS_PER_BUCKET < expected_rows:
            num_buckets *= 2
        prev = self._version()
        version = (
            _TableVersion(prev.number + 1, max(num_buckets, prev.buckets))
            if prev
            else _TableVersion(0, num_buckets)
        )
        self._write(df, version, overwrite=True)
        version_path = f"{self._folder(version.number)}/{_VERSION_FILE}"
        files.write_text(
            self.spark, f"{version_path}.new", json.dumps(version._asdict())
        )
        files.replace_file(self.spark, f"{version_path}.new", version_path)

    def _folder(self, version_number: int) -> str:
        return f"{self.path}/{('even', 'odd')[version_number % 2]}"

    def _version(self) -> _TableVersion | None:
        paths = (f"{self._folder(parity)}/{_VERSION_FILE}" for parity in (0, 1))
        texts = (
            files.read_text(self.spark, path)
            for path in paths
            if files.exists(self.spark, path)
        )
        return max((_TableVersion(**json.loads(text)) for text in texts), default=None)

    def _write(self, df: DataFrame, version: _TableVersion, overwrite: bool) -> None:
        with self._in_catalog(version) as table_name:
            repartitioned = df.select(self.spark.table(table_name).columns).repartition(
                version.buckets, self.key
            )
            repartitioned.write.insertInto(table_name, overwrite)

    @contextmanager
    def _in_catalog(self, version: _TableVersion) -> Iterator[str]:
        table_name = f"reelstock_{uuid.uuid4().hex}"
        version_dir = self._folder(version.number)
        if not files.exists(self.spark, version_dir):
            files.make_folder(self.spark, version_dir)
        location = re.sub(
            r"['\\]", r"\\\g<0>", files.qualify_path(self.spark, version_dir)
        )
        self.spark.sql(
            f"CREATE TABLE {table_name} ({self.schema}) USING parquet CLUSTERED BY ({self.key}) "
            f"SORTED BY ({self.key}) INTO {version.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
