"""Uniform random shuffling into shards of exact sizes, with a single exchange and entirely in the JVM.

This follows Gustedt, "Efficient sampling of random permutations" (Journal of Discrete Algorithms
2008). A uniform permutation sends a random number of rows from each input partition to each shard,
and the matrix of these counts is multivariate hypergeometric. The matrix is sampled first, using only
the partition row counts. Each partition then permutes its rows and splits them according to its
matrix row, the rows are exchanged, and each shard permutes the rows it received.

A shard is too large for one task, so its rows are randomly assigned to consecutive *blocks*.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    crc32,
    element_at,
    get,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reelstock.llm.hypergeometric import communication_matrix
from reelstock.session import pin_file_splits, get_shuffle_partitions
from reelstock.sources.tables import table_path
from reelstock.workspace import materialize, materialize_with_metrics

SHARDS = 8
MAX_BROADCAST_CELLS = 8_000_000

_LOCAL_ORDER, _BLOCK_CHOICE, _FINAL_ORDER = range(3)


def shard_sizes(rows: int, shards: int) -> list[int]:
    """Return each shard's row count. Counts differ by at most one, with larger shards first."""
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def _deterministic_random(seed: int, stream_id: int) -> Column:
    """Derive a pseudorandom number from a row's position, so that a retried task gets the same value."""
    return xxhash64(lit(seed), lit(stream_id), "partition", "place")


def _permute_within_partitions(rows: DataFrame, seed: int) -> DataFrame:
    """Return each ``row`` with its ``partition`` and a random zero-based index (``place``) within it."""
    # The lower 33 bits of a generated ID are the row's index within its partition.
    row_index = (monotonically_increasing_id() % (1 << 33)).alias("place")
    return (
        rows.select(
            struct("*").alias("row"), spark_partition_id().alias("partition"), row_index
        )
        .sortWithinPartitions(_deterministic_random(seed, _LOCAL_ORDER), "place")
        .select("row", "partition", row_index)
    )


def _with_shard(permuted: DataFrame, matrix: DataFrame, shards: int) -> DataFrame:
    """Assign shards by binary search for each row index in the prefix sums of its partition's matrix row."""
    initial = array(lit(0).cast("long"))
    prefix_sums = aggregate(
        "counts",
        initial,
        lambda acc, count: array_append(acc, element_at(acc, -1) + count),
    )
    row_index, shard = col("place"), col("shard")
    in_range = row_index < element_at("cuts", -1)
    rows = permuted.join(
        matrix.select("partition", prefix_sums.alias("cuts")), "partition", "left"
    ).withColumn(
        "shard",
        when(in_range, 0).otherwise(
            raise_error("The table changed while it was sharded.")
        ),
    )
    for step in (1 << bit for bit in reversed(range((shards - 1).bit_length()))):
        should_advance = get("cuts", shard + step) <= row_index
        rows = rows.withColumn("shard", shard + when(should_advance, step).otherwise(0))
    return rows.drop("cuts")


def _shard_stored(stored: DataFrame, shards: int, seed: int) -> DataFrame:
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    spark = stored.sparkSession
    pin_file_splits(spark)
    partition_sizes, metrics = materialize_with_metrics(
        stored.select(spark_partition_id().alias("partition"))
        .groupBy("partition")
        .count(),
        "partition-sizes",
        row_count=zeroifnull(F.sum("count")),
        partitions=F.count("*"),
    )
    sizes = shard_sizes(metrics["row_count"], shards)
    matrix = materialize(
        communication_matrix(partition_sizes, metrics["partitions"], sizes, seed),
        "matrix",
    )
    if metrics["partitions"] * shards <= MAX_BROADCAST_CELLS:
        matrix = broadcast(matrix)

    blocks_per_shard = math.ceil(
        max(metrics["partitions"], get_shuffle_partitions(spark)) / shards
    )
    block_index = pmod(
        _deterministic_random(seed, _BLOCK_CHOICE), lit(blocks_per_shard)
    ).cast("int")
    assigned = _with_shard(
        _permute_within_partitions(stored.drop("shard", "slot"), seed), matrix, shards
    ).select(
        "row",
        "shard",
        (col("shard") * blocks_per_shard + block_index).alias("block"),
        struct(_deterministic_random(seed, _FINAL_ORDER), "partition", "place").alias(
            "order"
        ),
    )
    # Block offsets take one row per task and are computed without reading any of the table's columns.
    preceding_blocks = (
        Window.partitionBy("shard")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        assigned.groupBy("shard", "block")
        .count()
        .select(
            "block",
            zeroifnull(F.sum("count").over(preceding_blocks)).alias("first_slot"),
        )
    )
    return (
        assigned.repartitionById(shards * blocks_per_shard, "block")
        .withColumn(
            "number", row_number().over(Window.partitionBy("block").orderBy("order"))
        )
        .join(broadcast(block_offsets), "block", "left")
        .select("row.*", "shard", (col("first_slot") + col("number") - 1).alias("slot"))
    )


def shard_table(
    spark: SparkSession, path: str, shards: int = SHARDS, seed: int = 0
) -> DataFrame:
    """Assign each row of a Parquet table a ``shard`` and a ``slot`` within it, both contiguous from 0.

    All permutations are equally likely, and shards are sized by ``shard_sizes``. Assignment ignores
    column values, so nulls, ties, duplicate rows and long texts need no special handling, and there
    are no hot keys. All columns are preserved, except that existing ``shard`` and ``slot`` columns are
    replaced. Empty input returns no rows. The order is deterministic given the ``seed`` and file splits.
    """
    return _shard_stored(spark.read.parquet(path), shards, seed)


def shard_rows(rows: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Shard a DataFrame like ``shard_table``, materializing it first so partition sizes stay stable."""
    return _shard_stored(materialize(rows, "unsharded"), shards, seed)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write sharded rows to ``shard=N`` partitions in a new ``path``, with slots in file name order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into eight shards balanced by row count, with document sizes and checksums."""
    text = coalesce(col("text").cast("binary"), lit(b""))
    return shard_table(spark, table_path(data_dir, "documents")).select(
        "doc_id",
        (length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
