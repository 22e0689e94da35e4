"""Row selection: filtering on a computed column, top-k and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, explode, max_by, row_number, struct

from reelstock.operators.ordering import SortKey


def with_non_null_column(df: DataFrame, output_col: str, value: Column) -> DataFrame:
    """Add ``value`` as ``output_col`` and keep the rows where it is not null.

    Predicate pushdown would move a plain filter below the projection and evaluate ``value`` twice.
    A generator prevents that, which matters for expensive expressions such as document parsing.
    """
    return df.withColumn(output_col, explode(array(value))).filter(
        col(output_col).isNotNull()
    )


def top_k(df: DataFrame, order_by: Sequence[SortKey], k: int) -> DataFrame:
    """Return the top ``k`` rows with a leading ``rank_no`` column. Each task emits at most ``k``."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("rank_no"), "*")


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[SortKey], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a ``rank_no`` column.

    Spark applies the row number limit before the shuffle, so even the largest group shuffles at
    most ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= k)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], sequence_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``sequence_cols``. Nulls sort lowest.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    payload = struct(*(column for column in df.columns if column not in key_cols))
    return (
        df.groupBy(*key_cols)
        .agg(max_by(payload, struct(*sequence_cols)).alias("_latest"))
        .select(*key_cols, "_latest.*")
        .select(*df.columns)
    )
