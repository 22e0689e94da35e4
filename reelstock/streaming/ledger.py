"""Parquet-backed deduplication across micro-batches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelstock.sources import files
from reelstock.sources.tables import empty_table
from reelstock.workspace import store_table


@dataclass(frozen=True)
class DeduplicatingTable:
    """An append-only table that stores each ``key`` once, no matter how late a duplicate arrives.

    A streaming ``dropDuplicates`` without a watermark would hold every key in executor state and
    send all duplicates of a key to one task. This table stores the keys in Parquet and combines
    duplicates before the shuffle. Rows with the same key must be identical.

    After ``compact_every`` micro-batches, all rows are compacted and sorted by key, so a read opens
    at most that many folders and can skip row groups by key.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    compact_every: int = 16

    def _folders(self, before: int | None) -> list[str]:
        """Return the paths of the latest compaction and subsequent batches, up to ``before`` (exclusive)."""

        def list_batch_ids(column: str) -> list[int]:
            return [
                n
                for n in files.list_partition_numbers(self.spark, self.path, column)
                if before is None or n < before
            ]

        committed_compactions = (
            n
            for n in reversed(list_batch_ids("through"))
            if files.is_committed(self.spark, f"{self.path}/through={n}")
        )
        last_compacted_id = next(committed_compactions, -1)
        compacted = (
            [f"{self.path}/through={last_compacted_id}"]
            if last_compacted_id >= 0
            else []
        )
        return compacted + [
            f"{self.path}/arrival={n}"
            for n in list_batch_ids("arrival")
            if n > last_compacted_id
        ]

    def read(self, before: int | None = None) -> DataFrame:
        """Read all stored rows, optionally limited to batch IDs less than ``before``."""
        if not (paths := self._folders(before)):
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append the rows with new keys and return them. Reprocessing a micro-batch is idempotent."""
        key = col(self.key)
        if len(self._folders(batch_id)) >= self.compact_every:
            files.writer_with_commit_marker(self.read(batch_id).orderBy(key)).parquet(
                f"{self.path}/through={batch_id - 1}"
            )
        # When keys are mostly increasing, this range filter skips nearly all of the table's row groups.
        min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
        existing_rows = self.read(before=batch_id).filter(key.between(min_key, max_key))
        new_rows = batch_df.distinct().join(existing_rows, self.key, "left_anti")
        return store_table(new_rows, f"{self.path}/arrival={batch_id}")
