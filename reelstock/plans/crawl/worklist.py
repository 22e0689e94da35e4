"""Track crawl progress: listed, completed and pending IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    max_by,
    sort_array,
    when,
)

from reelstock.functions.attempts import NOT_FOUND
from reelstock.functions.batches import BATCH_SIZE
from reelstock.operators.bloom import build_filter, probe_filter
from reelstock.operators.ordering import among_smallest, number_rows
from reelstock.operators.skew import salted_join
from reelstock.sources.failure_log import parse_failed_ids
from reelstock.sources.id_list import listed_ids, parse_id_lines
from reelstock.sources.tables import load_table
from reelstock.workspace import (
    materialize,
    materialize_with_count,
    scratch_path,
    store_table,
)

# Number of IDs per block of work.
BLOCK_SIZE = 200_000


def classify_id_lines(id_lines: DataFrame) -> DataFrame:
    """Add each line's ``pid`` and ``verdict``: first, repeat or invalid.

    First occurrences are joined on the unique line number, so heavily duplicated IDs cause no skew.
    """
    lines = parse_id_lines(id_lines)
    first_occurrences = lines.groupBy("pid").agg(
        F.min("line_no").alias("line_no"), lit(True).alias("is_first")
    )
    verdict = when(col("pid").isNull(), "invalid").when(col("is_first"), "first")
    return lines.join(first_occurrences.drop("pid"), "line_no", "left").select(
        *lines.columns, verdict.otherwise("repeat").alias("verdict")
    )


def validate_id_list(id_lines: DataFrame, path: str) -> DataFrame:
    """Write the lines partitioned by ``verdict``, quarantining invalid lines unchanged."""
    return store_table(classify_id_lines(id_lines), path, partition_by=["verdict"])


def summarize_failures(failure_log: DataFrame) -> DataFrame:
    """Aggregate failures per ID into an ``entries`` count, distinct ``statuses`` and a ``not_found`` flag."""
    return (
        parse_failed_ids(failure_log)
        .groupBy("pid")
        .agg(
            count("*").alias("entries"),
            sort_array(collect_set("status")).alias("statuses"),
        )
        .withColumn("not_found", array_contains("statuses", NOT_FOUND))
    )


def union_completed_ids(
    stored_products: DataFrame, failure_log: DataFrame
) -> DataFrame:
    """Return one ``pid`` row per stored product and per failure, with a null ``batch`` for failures."""
    stored_ids = stored_products.filter(col("id").isNotNull()).select(
        col("id").alias("pid"), "batch"
    )
    return stored_ids.unionByName(
        parse_failed_ids(failure_log).select("pid"), allowMissingColumns=True
    )


def completed(
    stored_products: DataFrame, failure_log: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return the distinct completed IDs, flagged by the sources they appear in.

    ``redo`` flags IDs that would become pending again if the partial last batch were refetched.
    """
    partial_last_batch = (
        stored_products.groupBy("batch")
        .count()
        .agg(when(max_by("count", "batch") < batch_size, F.max("batch")))
        .scalar()
    )
    latest_batch = col("last_seen_in")
    in_failures = col("in_failures")
    return (
        union_completed_ids(stored_products, failure_log)
        .groupBy("pid")
        .agg(
            F.max("batch").alias("last_seen_in"),
            bool_or(col("batch").isNull()).alias("in_failures"),
        )
        .select(
            "pid",
            latest_batch.isNotNull().alias("in_store"),
            in_failures,
            coalesce(
                (latest_batch == partial_last_batch) & ~in_failures, lit(False)
            ).alias("redo"),
        )
    )


def get_id_block(
    id_lines: DataFrame, offset: int = 0, size: int = BLOCK_SIZE
) -> DataFrame:
    """Skip ``offset`` lines, valid or not, and return the next ``size`` lines with a valid ID."""
    is_skipped = among_smallest(id_lines, "line_no", offset)
    remaining_lines = parse_id_lines(id_lines.filter(~is_skipped)).filter(
        col("pid").isNotNull()
    )
    block = remaining_lines.filter(
        among_smallest(remaining_lines, "line_no", size)
    ).select("line_no", "pid")
    return number_rows(block, ["line_no"], "block_pos")


def get_pending_lines(id_lines: DataFrame, completed_pids: DataFrame) -> DataFrame:
    """Return the lines whose ID still needs a lookup.

    ``behind_offset`` flags lines that a crawl would miss if it resumed using its completed ID count
    as the line offset.
    """
    distinct_pids, completed_count = materialize_with_count(
        completed_pids.select("pid").distinct(), "completed-ids"
    )
    valid_lines = (
        parse_id_lines(id_lines).filter(col("pid").isNotNull()).select("line_no", "pid")
    )
    return salted_join(valid_lines, distinct_pids, "pid", "left_anti").select(
        "line_no",
        "pid",
        among_smallest(id_lines, "line_no", completed_count).alias("behind_offset"),
    )


def reconcile(
    id_lines: DataFrame, stored_products: DataFrame, failure_log: DataFrame
) -> DataFrame:
    """Return each listed or completed ID with its row count per source and its ``state``.

    The three inputs are unioned and counted in a single aggregation to avoid joins.
    """
    sources = ("listed_lines", "stored_rows", "failure_rows")
    listed_count, stored_count, failure_count = map(col, sources)
    occurrences = (
        parse_id_lines(id_lines)
        .select("pid", lit("listed_lines").alias("place"))
        .union(stored_products.select("id", lit("stored_rows")))
        .union(parse_failed_ids(failure_log).select("pid", lit("failure_rows")))
    )
    state = (
        when(listed_count == 0, "unlisted")
        .when((stored_count == 0) & (failure_count == 0), "pending")
        .when((stored_count > 0) & (failure_count > 0), "conflict")
        .when(failure_count > 0, "failed")
        .when(stored_count > 1, "doubled")
        .otherwise("stored")
    )
    counts = (count_if(col("place") == source).alias(source) for source in sources)
    return occurrences.dropna().groupBy("pid").agg(*counts).withColumn("state", state)


def _load_products_and_failures(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "stored_products"), load_table(
        spark, data_dir, "failure_log"
    )


def id_list_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the ID list, classifying each line as a first occurrence, a duplicate or invalid."""
    lines = validate_id_list(
        load_table(spark, data_dir, "id_lines"), scratch_path(spark, "id-list")
    )
    return lines.select("line_no", "pid", "verdict")


def failure_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the failure log to one row per ID."""
    return summarize_failures(load_table(spark, data_dir, "failure_log"))


def completed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the set of completed IDs from the stored products and the failure log."""
    return completed(*_load_products_and_failures(spark, data_dir))


def id_block_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next block of the ID list, using the completed ID count as the line offset."""
    offset = (
        union_completed_ids(*_load_products_and_failures(spark, data_dir))
        .select("pid")
        .distinct()
        .count()
    )
    return get_id_block(load_table(spark, data_dir, "id_lines"), offset)


def pending_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the ID list that still need a lookup."""
    id_lines = load_table(spark, data_dir, "id_lines")
    return get_pending_lines(
        id_lines, union_completed_ids(*_load_products_and_failures(spark, data_dir))
    )


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ID list with the crawl's outputs."""
    return reconcile(
        load_table(spark, data_dir, "id_lines"),
        *_load_products_and_failures(spark, data_dir),
    )


def approx_completed_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a Bloom filter of the completed IDs and probe it with the ID list."""
    bloom_filter = build_filter(
        union_completed_ids(*_load_products_and_failures(spark, data_dir)), "pid"
    )
    ids = listed_ids(load_table(spark, data_dir, "id_lines"))
    return probe_filter(
        ids, "pid", materialize(bloom_filter, "completed-filter"), "maybe_completed"
    )
