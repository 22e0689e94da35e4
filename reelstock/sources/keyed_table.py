"""Upserts and deletes on plain Parquet."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelstock.operators.selection import latest_per_key
from reelstock.sources import files
from reelstock.sources.tables import empty_table

DELETED_COLUMN = "_deleted"
_VERSION_COLUMN = "_version"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per ``key``, stored as versioned change sets.

    An upsert writes only the changed rows, and rewriting a version overwrites it, so replaying a
    micro-batch is idempotent. Reads return the latest row per key, ordered by ``sequence`` and then
    by version. A snapshot is written every ``snapshot_every`` versions, which bounds the number of
    change sets a read has to merge.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    sequence: Sequence[str] = ()
    snapshot_every: int = 16

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Write ``changes``, which must have one row per key. Rows with ``_deleted`` set delete their key."""
        is_deleted = (
            col(DELETED_COLUMN) if DELETED_COLUMN in changes.columns else lit(False)
        )
        versioned_df = changes.withColumns(
            {DELETED_COLUMN: is_deleted, _VERSION_COLUMN: lit(version).cast("long")}
        )
        files.writer_with_commit_marker(versioned_df).parquet(
            f"{self.path}/changes={version}"
        )
        if version and version % self.snapshot_every == 0:
            snapshot_df = self._merge(
                [*self._sources(before=version), f"{self.path}/changes={version}"]
            )
            files.writer_with_commit_marker(snapshot_df).parquet(
                f"{self.path}/snapshot={version}"
            )

    def next_version(self) -> int:
        """Return the highest stored version plus one, or 0 if there are none."""
        return (
            max(
                files.list_partition_numbers(self.spark, self.path, "changes"),
                default=-1,
            )
            + 1
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or the state just prior to version ``before``."""
        return (
            self._merge(self._sources(before))
            .filter(~col(DELETED_COLUMN))
            .drop(DELETED_COLUMN, _VERSION_COLUMN)
        )

    def changes(self, version: int) -> DataFrame:
        """Read the change set of one version, including the ``_deleted`` column."""
        return self._merge([f"{self.path}/changes={version}"]).drop(_VERSION_COLUMN)

    def _sources(self, before: int | None) -> list[str]:
        """Return the paths of the latest committed snapshot and the change sets committed after it."""
        paths = []
        for version in reversed(
            files.list_partition_numbers(self.spark, self.path, "changes")
        ):
            if before is not None and version >= before:
                continue
            snapshot_path = f"{self.path}/snapshot={version}"
            changes_path = f"{self.path}/changes={version}"
            if files.is_committed(self.spark, snapshot_path):
                return [*paths, snapshot_path]
            if files.is_committed(self.spark, changes_path):
                paths.append(changes_path)
        return paths

    def _merge(self, paths: list[str]) -> DataFrame:
        """Return the latest row per key. Tombstones are kept so that they supersede late-arriving older rows."""
        schema = f"{self.schema}, {DELETED_COLUMN} boolean, {_VERSION_COLUMN} bigint"
        if not paths:
            return empty_table(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(*paths)
        if len(paths) == 1:
            return df
        return latest_per_key(df, self.key, [*self.sequence, _VERSION_COLUMN])
