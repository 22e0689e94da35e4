"""Resolve pointer chains to their terminal nodes by pointer jumping, with cycle detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, least, lit, struct, when

from reelstock.operators.skew import find_hot_keys, salted_join
from reelstock.workspace import materialize_with_metrics


def _extend_paths(
    active_df: DataFrame, paths_df: DataFrame, active_count: int
) -> DataFrame:
    """Extend each active path with the path that starts at its current end node."""
    next_paths_df = paths_df.select(
        col("node").alias("end"),
        struct("end", "hops", "lowest", "state").alias("onward"),
    )
    hot_keys = find_hot_keys(active_df, "end", active_count)
    # A node that is the minimum of both segments was visited twice, so it is the minimum of a cycle.
    closes_cycle = col("lowest") == col("onward.lowest")
    state = when(closes_cycle, "looped").otherwise(
        coalesce("onward.state", lit("ended"))
    )
    return salted_join(active_df, next_paths_df, "end", "left", hot_keys).select(
        "node",
        "target",
        when(closes_cycle, col("lowest"))
        .otherwise(coalesce("onward.end", "end"))
        .alias("end"),
        (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
        least("lowest", "onward.lowest").alias("lowest"),
        state.alias("state"),
    )


def follow_pointers(pointers_df: DataFrame) -> DataFrame:
    """Resolve ``(node, target)`` pairs, one per node, to ``end``, ``hops`` and ``in_loop``.

    ``end`` is the first node on the path with no outgoing pointer. If the path enters a cycle, it
    is the minimum node of that cycle and ``hops`` is null. Each iteration doubles the path length
    and skips resolved paths, so the iteration count is logarithmic in the longest path.
    """
    is_active = col("state") == "walking"
    paths_df = pointers_df.select(
        "node",
        "target",
        col("target").alias("end"),
        lit(1).cast("long").alias("hops"),
        col("target").alias("lowest"),
        lit("walking").alias("state"),
    )
    paths_df, metrics = materialize_with_metrics(
        paths_df, "walks", walking=count_if(is_active)
    )
    resolved_df = paths_df.limit(0)
    while metrics["walking"]:
        active_df = paths_df.filter(is_active)
        paths_df = _extend_paths(
            active_df, resolved_df.unionByName(active_df), metrics["walking"]
        )
        paths_df, metrics = materialize_with_metrics(
            paths_df, "walks", walking=count_if(is_active)
        )
        resolved_df = resolved_df.unionByName(paths_df.filter(~is_active))

    has_cycle = col("state") == "looped"
    return resolved_df.select(
        "node",
        "target",
        "end",
        when(~has_cycle, col("hops")).alias("hops"),
        has_cycle.alias("in_loop"),
    )
