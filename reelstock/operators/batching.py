"""Fixed-size batch assignment and batch statistics."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from reelstock.functions.batches import BATCH_SIZE, get_batch_number, get_batch_slot
from reelstock.functions.dates import seconds_between
from reelstock.operators.ordering import SortKey, number_rows
from reelstock.workspace import table_folder


@dataclass(frozen=True)
class ResumePoint:
    """The next write position: a batch number and the number of rows already in that batch."""

    batch: int = 1
    carried_rows: int = 0

    @classmethod
    def after(
        cls, last_batch: int, its_rows: int, size: int = BATCH_SIZE
    ) -> ResumePoint:
        """Resume the last batch if it is partial, otherwise start the next one."""
        return cls(last_batch, its_rows) if its_rows < size else cls(last_batch + 1, 0)

    def advanced(self, row_count: int, size: int = BATCH_SIZE) -> ResumePoint:
        """Return the resume point after appending ``row_count`` rows."""
        full_batches, carried_rows = divmod(self.carried_rows + row_count, size)
        return ResumePoint(self.batch + full_batches, carried_rows)


def assign_batches(
    df: DataFrame,
    order_by: Sequence[SortKey],
    start: ResumePoint = ResumePoint(),
    size: int = BATCH_SIZE,
) -> DataFrame:
    """Assign a ``batch`` and ``slot`` to each row, sorted by ``order_by`` and resuming at ``start``."""
    position = col("_row") + start.carried_rows
    columns = {
        "batch": get_batch_number(position, lit(start.batch), size),
        "slot": get_batch_slot(position, size),
    }
    return number_rows(df, order_by, "_row").withColumns(columns).drop("_row")


def count_chunks(id_count: int, size: int | None) -> int:
    """Return the number of chunks of at most ``size`` IDs needed. ``None`` means no size limit."""
    if size is not None and size < 1:
        raise ValueError("A block or chunk must hold at least one ID.")
    return math.ceil(id_count / size) if size else min(id_count, 1)


def write_id_chunks(
    ids: DataFrame, size: int, path: str, first_size: int | None = None
) -> None:
    """Write the IDs in ascending chunks, one Parquet partition each. The first may be smaller."""
    start = ResumePoint(carried_rows=size - (first_size or size))
    chunks = assign_batches(ids, ["pid"], start, size).select("pid", "batch")
    writer = chunks.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("batch").parquet(path)


def read_piece(spark: SparkSession, path: str, number: int) -> DataFrame:
    """Read a stored ID chunk by its 1-based number."""
    return spark.read.schema("pid bigint").parquet(f"{path}/batch={number}")


def iter_id_blocks(
    ids: DataFrame, id_count: int, size: int | None
) -> Iterator[tuple[DataFrame, bool]]:
    """Split ``id_count`` IDs into ascending blocks and yield ``(block, has_more)`` for each."""
    block_count = count_chunks(id_count, size)
    if block_count == 1:
        yield ids, False
    elif block_count:
        write_id_chunks(ids, size, path := table_folder(ids.sparkSession, "blocks"))
        for number in range(1, block_count + 1):
            yield read_piece(ids.sparkSession, path, number), number < block_count


def batch_statistics(batched_df: DataFrame, close_in_order: bool = False) -> DataFrame:
    """Compute ``ok_total``, ``ok_new`` and ``seconds`` since the previous batch, per run and batch.

    ``batched_df`` has one row per new product, with its ``batch`` and ``fetched_at`` and its run's
    ``run_id``, ``started_at``, ``start_batch`` and ``carried_rows``. A run's batch numbers are
    contiguous, so a self-join finds the previous batch without sorting the run in a single task. With
    ``close_in_order``, a batch that fills before an earlier one takes that batch's close time.
    """
    batch = col("batch")
    batches = batched_df.groupBy(
        "run_id", "started_at", "start_batch", "carried_rows", "batch"
    ).agg(count("*").alias("ok_new"), F.max("fetched_at").alias("closed_at"))
    if close_in_order:
        run_window = Window.partitionBy("run_id").orderBy("batch")
        batches = batches.withColumn("closed_at", F.max("closed_at").over(run_window))
    start_times = batches.select(
        "run_id", (batch + 1).alias("batch"), col("closed_at").alias("opened_at")
    )
    carried_rows = when(batch == col("start_batch"), col("carried_rows")).otherwise(0)
    return batches.join(start_times, ["run_id", "batch"], "left").select(
        "run_id",
        "batch",
        (col("ok_new") + carried_rows).alias("ok_total"),
        "ok_new",
        seconds_between(coalesce("opened_at", "started_at"), col("closed_at")).alias(
            "seconds"
        ),
    )
