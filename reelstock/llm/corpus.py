"""Corpus table schemas and helpers for loading, deduplicating and filtering documents."""

from __future__ import annotations

from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from reelstock.sources.tables import table_path
from reelstock.workspace import materialize_with_count

MAX_BROADCAST_IDS = 4_000_000
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

_known_distinct: WeakSet[DataFrame] = WeakSet()


def load_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named corpus table from ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def deduplicate_by_id(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra ``columns``, deduplicated by ID.

    Rows with a null ID cannot be referenced and are dropped. For duplicate IDs, the row whose text
    sorts last is kept. Texts are shuffled only if duplicates exist. The duplicate check is skipped
    for DataFrames returned by this function.
    """
    df = docs.select(col("doc_id").cast("long"), col("text").cast("string"), *columns)
    df = df.filter(col("doc_id").isNotNull())
    if (
        docs not in _known_distinct
        and not df.groupBy("doc_id").count().filter("count > 1").isEmpty()
    ):
        max_row = F.max(struct("text", *columns)).alias("row")
        df = df.groupBy("doc_id").agg(max_row).select("doc_id", "row.*")
    _known_distinct.add(df)
    return df


def filter_documents_by_id(docs: DataFrame, keep_ids: DataFrame) -> DataFrame:
    """Filter ``docs``, which must have one row per ID, to rows whose ``doc_id`` is in ``keep_ids``.

    Filters usually retain most rows, so this anti-joins on the IDs to drop. If those are few enough
    to broadcast, no text is shuffled.
    """
    drop_ids, count = materialize_with_count(
        docs.select("doc_id").join(keep_ids, "doc_id", "left_anti"), "dropped-ids"
    )
    return docs.join(
        drop_ids.hint("broadcast" if count <= MAX_BROADCAST_IDS else "shuffle_hash"),
        "doc_id",
        "left_anti",
    )
