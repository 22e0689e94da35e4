"""Index of the completed IDs in a crawl folder's files.

The index is derived entirely from those files. Each entry is tied to its file's *identity*, a hash of
the relative path (which includes the run and file name) and the file size. Timestamps and the folder's
location are excluded, so a copied folder resumes like the original. Entries for deleted or resized
files are ignored as stale, and files without entries are read and indexed.
"""

from __future__ import annotations

import secrets
from collections.abc import Collection
from posixpath import dirname
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    posexplode_outer,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from reelstock.functions.ids import parse_id
from reelstock.functions.products import parse_batch_items
from reelstock.sources import files
from reelstock.sources.batch_files import extract_batch_number, read_batch_texts
from reelstock.sources.bucketed_table import BucketedTable
from reelstock.sources.delimited import CSV_OPTIONS
from reelstock.sources.tables import SCHEMAS, empty_table
from reelstock.workspace import temporary_tables

PRODUCTS, FAILURES = "products", "failures"
MAX_CHANGED_FILES = 20_000

# Each scan of a file (``reading``) produces one row per ID, plus a summary row with a null ID that holds
# the ``file``, its ``items`` count and the total of the other rows' ``ids``. This detects partial writes.
_SCHEMA = "pid bigint, identity bigint, stored boolean, file string, items bigint, ids bigint, reading bigint"


class LastBatch(NamedTuple):
    """The highest-numbered readable batch, its item count, and its folder relative to the crawl root."""

    batch: int
    items: int
    folder: str


def _select_with_file_identity(
    df: DataFrame, path_col: str, size_col: str, *columns: Column
) -> DataFrame:
    rel_path = regexp_extract(
        path_col, rf"/((?:{PRODUCTS}|{FAILURES})/(?:[a-z]++=[^/]*+/)++[^/]++)\z", 1
    )
    identity = xxhash64(rel_path, size_col).alias("identity")
    return df.select(rel_path.alias("file"), identity, *columns).filter(
        col("file") != ""
    )


class CrawlIndex:
    """The index of the crawl folder at ``path``, stored as a table bucketed by ID."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.table = BucketedTable(spark, f"{path}/index", _SCHEMA, "pid")
        self._counts = lit(True)

    def add(self, folders: Collection[str]) -> None:
        """Index the files under ``folders``, given relative to the crawl root."""
        with temporary_tables(self.spark):
            self.table.append(self._read(folders))

    def refresh(self, rebuild: bool = False) -> None:
        """Reconcile the index with the file listing and index any files that have no entries.

        The index is fully rebuilt if ``rebuild`` is set or there are more than ``MAX_CHANGED_FILES`` changes.
        Only a full rebuild detects corruption that leaves a file's size unchanged.
        """
        changes = (
            None
            if rebuild or not self.table.exists()
            else self._changes().take(MAX_CHANGED_FILES + 1)
        )
        if changes is None or len(changes) > MAX_CHANGED_FILES:
            if self.table.exists() or self._present([PRODUCTS, FAILURES]):
                with temporary_tables(self.spark):
                    self.table.rewrite(self._read([PRODUCTS, FAILURES]))
            return
        if unindexed_dirs := {dirname(file) for _, file in changes if file}:
            self.add(unindexed_dirs)
        if stale_identities := [
            f"{identity}L" for identity, file in changes if not file
        ]:
            self._counts = expr(f"identity NOT IN ({', '.join(stale_identities)})")

    def compact(self, id_count: int) -> None:
        """Rewrite the non-stale entries, with one file per bucket and enough buckets for ``id_count`` IDs."""
        self.table.rewrite(self._entries(), id_count)

    def unfinished(self, ids: DataFrame) -> DataFrame:
        """Return the rows whose ``pid`` is neither stored nor in the failure log."""
        return self.table.unmatched(ids, self._counts)

    def unstored(self, ids: DataFrame) -> DataFrame:
        """Return the rows whose ``pid`` is not in any readable batch."""
        return self.table.unmatched(ids, self._counts & col("stored"))

    def completed_count(self) -> int:
        """Count the distinct IDs that are stored or in the failure log."""
        return self._entries().agg(count_distinct("pid")).first()[0]

    def batch_files(self) -> DataFrame:
        """Return each batch ``file`` with its ``batch`` number and ``items`` count (0 if unreadable)."""
        summary_df = self._entries().filter(col("pid").isNull() & col("stored"))
        return summary_df.select(
            extract_batch_number(col("file")).alias("batch"), "items", "file"
        ).distinct()

    def survey_batches(self) -> tuple[LastBatch | None, int]:
        """Return the highest-numbered readable batch, if any, and the number of unreadable files."""
        is_readable = col("items") > 0
        agg_exprs = F.max(
            when(is_readable, struct("batch", "items", "file"))
        ), count_if(~is_readable)
        last, num_unreadable = self.batch_files().agg(*agg_exprs).first()
        return (
            last and LastBatch(last["batch"], last["items"], dirname(last["file"])),
            num_unreadable,
        )

    def _entries(self) -> DataFrame:
        return self.table.read().filter(self._counts)

    def _present(self, folders: Collection[str], prefix: str = "") -> list[str]:
        paths = (
            f"{self.path}/{folder}" for folder in folders if folder.startswith(prefix)
        )
        return [path for path in paths if files.exists(self.spark, path)]

    def _read(self, folders: Collection[str]) -> DataFrame:
        """Build index entries for the files under ``folders``.

        Fetched products are indexed by the requested ``pid``, and imported products by their own ``id``.
        """
        raw_batches = read_batch_texts(self.spark, *self._present(folders, PRODUCTS))
        ids_df = (
            _select_with_file_identity(
                raw_batches, "file_path", "length", col("content")
            )
            .select(
                "file",
                "identity",
                posexplode_outer(parse_batch_items(col("content"), ["pid", "id"])),
            )
            .select(
                "file", "identity", coalesce("col.pid", "col.id").alias("pid"), "pos"
            )
        )
        if log_paths := self._present(folders, FAILURES):
            reader = (
                files.tolerant_reader(self.spark)
                .schema(SCHEMAS["failure_log"])
                .options(**CSV_OPTIONS)
            )
            log_df = reader.csv(log_paths, header=False)
            file_cols = ("_metadata.file_path", "_metadata.file_size")
            ids_df = ids_df.union(
                _select_with_file_identity(
                    log_df, *file_cols, parse_id(col("pid_text")), lit(None)
                )
            )
        group_cols = "identity", "stored"
        return (
            ids_df.withColumn("stored", col("file").startswith(PRODUCTS))
            .groupingSets(
                [[*group_cols, "pid"], [*group_cols, "file"]],
                "pid",
                *group_cols,
                "file",
            )
            .agg(count("pos").alias("items"), count("pid").alias("ids"))
            .filter(col("pid").isNotNull() | col("file").isNotNull())
            .withColumn("reading", lit(secrets.randbits(63)).cast("long"))
        )

    def _changes(self) -> DataFrame:
        """Return each listed ``file`` that is not fully indexed, and each ``identity`` with no matching file."""
        listing = empty_table(self.spark, "path string, length bigint")
        if paths := self._present([PRODUCTS, FAILURES]):
            listing = files.tolerant_reader(self.spark).format("binaryFile").load(paths)
        id_count = col("ids")
        is_summary = col("pid").isNull()
        is_complete = F.max(when(is_summary, id_count)).eqNullSafe(
            F.sum(when(is_summary, 0).otherwise(id_count))
        )
        status_df = (
            self.table.read()
            .groupBy("identity", "reading")
            .agg(is_complete.alias("is_whole"))
            .unionByName(
                _select_with_file_identity(listing, "path", "length"),
                allowMissingColumns=True,
            )
            .groupBy("identity")
            .agg(F.max("file").alias("file"), count_if("is_whole").alias("readings"))
        )
        return status_df.filter(col("file").isNull() | (col("readings") == 0)).drop(
            "readings"
        )
