"""Connected components by randomized contraction.

Implements Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE
2020). Each node merges into the neighbour with the lowest hash, which shrinks any graph by a
constant factor. The number of iterations is thus logarithmic even for long chains, and each
iteration is cheaper than the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from reelstock.operators.skew import HotKeys, find_hot_keys, salted_join
from reelstock.workspace import materialize_with_count


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges regardless of direction."""
    return (
        edges.filter(col("node") != col("other"))
        .select(
            least("node", "other").alias("node"),
            greatest("node", "other").alias("other"),
        )
        .distinct()
    )


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Select each node's leader: the node with the lowest hash among itself and its neighbours."""
    node_hash, other_hash = (
        xxhash64(endpoint, lit(iteration)) for endpoint in ("node", "other")
    )
    candidates = edges.select(
        least(
            struct(node_hash.alias("hash"), col("node").alias("leader")),
            struct(other_hash.alias("hash"), col("other").alias("leader")),
        ).alias("offer"),
        explode(array("node", "other")).alias("end"),
    )
    return candidates.groupBy(col("end").alias("node")).agg(
        F.min("offer")["leader"].alias("leader")
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace both endpoints with their leaders, then drop self-loops and duplicate edges."""

    def relabel_and_reverse(df: DataFrame) -> DataFrame:
        joined_df = salted_join(df, leaders, "node", hot=hot_keys)
        return joined_df.select(
            col("other").alias("node"), col("leader").alias("other")
        )

    return _deduplicate_edges(relabel_and_reverse(relabel_and_reverse(edges)))


def _propagate_leaders(
    leaders: DataFrame, next_leaders: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace each leader with its own leader from ``next_leaders``, if it has one."""
    next_leaders = next_leaders.select(
        col("node").alias("leader"), col("leader").alias("onward")
    )
    return salted_join(leaders, next_leaders, "leader", "left", hot_keys).select(
        "node", coalesce("onward", "leader").alias("leader")
    )


def connected_components(nodes: DataFrame, raw_edges: DataFrame) -> DataFrame:
    """Label each node with ``component``, the lowest node in its component, and ``component_size``.

    ``nodes`` has a ``node`` column and ``raw_edges`` has ``node`` and ``other``. Both may contain
    duplicates, and edges are undirected. To connect a whole group, link its members to one of them.
    """
    contractions: list[tuple[DataFrame, HotKeys]] = []
    edges, edge_count = materialize_with_count(_deduplicate_edges(raw_edges), "edges")
    while edge_count:
        endpoints = edges.select(explode(array("node", "other")).alias("node"))
        hot_keys = find_hot_keys(endpoints, "node", edge_count)
        leaders = _select_leaders(edges, len(contractions))
        contractions.append((leaders, hot_keys))
        edges, edge_count = materialize_with_count(
            _contract_edges(edges, leaders, hot_keys), "edges"
        )

    # Propagate the final leaders backwards. Reuse the hot keys, as only a hot node can lead many others.
    initial_leaders = nodes.select("node").distinct().withColumn("leader", col("node"))
    contractions.insert(0, (initial_leaders, HotKeys()))
    labels, _ = contractions.pop()
    for leaders, hot_keys in reversed(contractions):
        labels = _propagate_leaders(leaders, labels, hot_keys)

    labels, node_count = materialize_with_count(labels, "component-labels")
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    hot_keys = find_hot_keys(labels, "leader", node_count)
    return salted_join(labels, components, "leader", hot=hot_keys).drop("leader")
