"""Row numbers, running sums, lag and lead over windows too large for one task.

A standard window shuffles each window partition, or the whole table, to a single task. These
operators range-partition by group and sort key instead, so a skewed group spans many partitions.
Each partition is scanned independently, then adjusted with carry values from the other partitions.
Only the first and last group of a partition can cross its boundaries, so the carry table has at
most two rows per shuffle partition and is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from reelstock.workspace import materialize

SortKey = Column | str

_HISTOGRAM_BITS = 12


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into steps so it can be evaluated per range partition."""

    local: Callable[[WindowSpec], Column]
    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _sum_preceding(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def running_sum(value: Column) -> Scan:
    """Build a scan that sums ``value`` up to and including each row, treating nulls as 0."""
    value = coalesce(value, lit(0))
    return Scan(
        local=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=F.sum(value),
        carry=_sum_preceding,
        combine=lambda local, carry: local + coalesce(carry, lit(0)),
    )


def row_number() -> Scan:
    """Build a scan that returns the 1-based row number as a bigint."""
    return running_sum(lit(1))


def _offset_scan(value: Column, offset_fn: Callable, boundary_agg: Callable) -> Scan:
    value_struct = struct(value.alias("value"))
    return Scan(
        local=lambda window: offset_fn(value_struct).over(window),
        summary=boundary_agg(value_struct, "_position"),
        carry=lambda summary, window: offset_fn(summary).over(window),
        combine=lambda local, carry: coalesce(local, carry)["value"],
    )


def lag_scan(value: Column) -> Scan:
    """Build a scan that returns ``value`` from the previous row, or null for the first row."""
    return _offset_scan(value, lag, max_by)


def lead_scan(value: Column) -> Scan:
    """Build a scan that returns ``value`` from the next row, or null for the last row."""
    return _offset_scan(value, lead, min_by)


def salted_sort(df: DataFrame, order_by: Sequence[SortKey]) -> DataFrame:
    """Sort globally, salting the sort key so rows with equal keys can span several partitions."""
    salted_df = df.withColumn("_origin", spark_partition_id())
    return salted_df.orderBy(*order_by, "_origin").drop("_origin")


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[SortKey]
) -> tuple[DataFrame, int]:
    """Range-partition and sort ``df``, returning the result and its partition count.

    Adds ``_range`` (the partition ID) and ``_position`` (the row number within the partition).
    Spark resamples range boundaries on each evaluation, so the result is materialized to keep them
    stable. Each partition is written as one file.
    """
    # The lower 33 bits of a generated ID hold the row index within its partition.
    position = monotonically_increasing_id() % (1 << 33) + 1
    partitioned_df = salted_sort(df, order_by).withColumns(
        {"_range": spark_partition_id(), "_position": position}
    )
    materialized_df = materialize(partitioned_df, "sorted-ranges")
    return materialized_df, max(1, len(materialized_df.inputFiles()))


def number_rows(
    df: DataFrame, order_by: Sequence[SortKey], output_col: str
) -> DataFrame:
    """Add consecutive 1-based bigint row numbers in ``order_by`` order, using a single shuffle."""
    partitioned_df, num_partitions = _range_partition_and_sort(df, order_by)
    row_num = col("_position")
    if num_partitions > 1:
        preceding_count = _sum_preceding(col("count"), Window.orderBy("_range")).alias(
            "_earlier"
        )
        offsets_df = (
            partitioned_df.groupBy("_range").count().select("_range", preceding_count)
        )
        partitioned_df = partitioned_df.join(broadcast(offsets_df), "_range")
        row_num += coalesce("_earlier", lit(0))
    return partitioned_df.select(*df.columns, row_num.alias(output_col))


def _compute_carries(
    partitioned_df: DataFrame, group_cols: Sequence[str], scans: Mapping[str, Scan]
) -> DataFrame:
    """Compute each scan's per-partition carry value for groups that span several partitions."""
    group_window = Window.partitionBy(*group_cols)
    carry_cols = (
        scan.carry(col(name), group_window.orderBy("_range")).alias(name)
        for name, scan in scans.items()
    )
    return (
        partitioned_df.groupBy("_range", *group_cols)
        .agg(*(scan.summary.alias(name) for name, scan in scans.items()))
        .select(
            struct("_range", *group_cols).alias("_piece"),
            struct(*carry_cols).alias("_carried"),
            count("*").over(group_window).alias("_pieces"),
        )
        .filter(col("_pieces") > 1)
    )


def scan_in_order(
    df: DataFrame,
    order_by: Sequence[SortKey],
    group_cols: Sequence[str] = (),
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan, grouped by ``group_cols`` and ordered by ``order_by``."""
    partitioned_df, num_partitions = _range_partition_and_sort(
        df, [*group_cols, *order_by]
    )
    local_window = Window.partitionBy("_range", *group_cols).orderBy("_position")
    # Repartition by ID, since hashing could put several ranges of a skewed group in one partition.
    scanned_df = partitioned_df.repartitionById(num_partitions, "_range").withColumns(
        {name: scan.local(local_window) for name, scan in scans.items()}
    )
    carries = dict.fromkeys(scans, lit(None))
    if num_partitions > 1:
        join_condition = struct("_range", *group_cols) == col("_piece")
        scanned_df = scanned_df.join(
            broadcast(_compute_carries(partitioned_df, group_cols, scans)),
            join_condition,
            "left",
        )
        carries = {name: col("_carried")[name] for name in scans}
    result_cols = (
        scan.combine(col(name), carries[name]).alias(name)
        for name, scan in scans.items()
    )
    return scanned_df.select(*df.columns, *result_cols)


def among_smallest(df: DataFrame, column: str, k: int) -> Column:
    """Return a predicate matching the ``k`` smallest values of a unique integer column.

    The cutoff is found by iteratively refining a histogram of at most 4,097 bins. For billions of
    rows, this takes three passes over the column and does not shuffle the input rows.
    """
    if k <= 0:
        return lit(False)
    value = col(column)
    low, high, row_count = df.agg(F.min(value), F.max(value), count(value)).first()
    if k >= row_count:
        return lit(True)
    while high - low + 1 > row_count:
        shift = max(0, (high - low).bit_length() - _HISTOGRAM_BITS)
        bins = (
            df.filter(value.between(low, high))
            .groupBy(shiftright(value, shift).alias("bin"))
            .agg(F.min(value), F.max(value), count("*"))
            .collect()
        )
        for _, low, high, row_count in sorted(bins):
            if k <= row_count:
                break
            k -= row_count
    return value < low + k
