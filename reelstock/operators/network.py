"""Shortest paths and PageRank on the graph that links members who share a group.

Both pass messages from members to groups and back, so their cost is linear in the memberships.
The member-to-member edges, which are quadratic in group size, are never enumerated.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    inline,
    lit,
    struct,
    when,
)

from reelstock.operators.memberships import Memberships
from reelstock.operators.pairs import find_cooccurring_pairs
from reelstock.operators.skew import find_hot_keys, salted_join
from reelstock.workspace import materialize, materialize_with_count

_ITERATIONS_PER_CHECKPOINT = 5


def _expand_frontier(network: Memberships, frontier: DataFrame) -> DataFrame:
    """Return members sharing a group with the frontier; ``via`` is the lowest such frontier member."""
    frontier_groups = (
        salted_join(network.rows, frontier, "member", "left_semi", network.hot_members)
        .groupBy("group")
        .agg(F.min("member").alias("via"))
    )
    return (
        salted_join(network.rows, frontier_groups, "group", hot=network.hot_groups)
        .groupBy("member")
        .agg(F.min("via").alias("via"))
    )


def _exclude_visited(network: Memberships, levels: list[DataFrame]) -> Memberships:
    visited = reduce(DataFrame.union, levels)
    unvisited = salted_join(
        network.rows, visited, "member", "left_anti", network.hot_members
    )
    return replace(network, rows=materialize(unvisited, "unvisited"))


def distances_from(network: Memberships, sources: DataFrame) -> DataFrame:
    """Return ``(member, via, hops)`` for every member reachable from ``sources``.

    ``via`` is the lowest predecessor on a shortest path. The breadth-first search runs one iteration
    per hop. Visited members are pruned whenever they exceed half of the remaining members, so the
    graph's long tail is traversed without rescanning its core.
    """
    remaining_count = network.rows.agg(approx_count_distinct("member")).first()[0]
    frontier = sources.select("member", when(lit(False), col("member")).alias("via"))
    levels: list[DataFrame] = []
    visited_count, pruned_levels = 0, 0
    while True:
        frontier, frontier_size = materialize_with_count(
            frontier.withColumn("hops", lit(len(levels))), "level"
        )
        if not frontier_size:
            return reduce(DataFrame.union, levels, frontier)
        if 2 * visited_count > remaining_count > 0:
            network = _exclude_visited(network, levels[pruned_levels:])
            remaining_count = remaining_count - visited_count
            visited_count = 0
            pruned_levels = len(levels)
        levels.append(frontier)
        visited_count += frontier_size
        # Edges are undirected, so any visited neighbour must be in one of the last two levels.
        recently_visited = reduce(DataFrame.union, levels[-2:])
        frontier = _expand_frontier(network, frontier.select("member")).join(
            recently_visited, "member", "left_anti"
        )


def _self_pool_id(member_col: str) -> Column:
    """Return the ID of a member's own pool, negative to avoid colliding with group pool IDs."""
    return (-col(member_col) - 1).alias("pool")


def _contribution_weights(sized_network: Memberships) -> DataFrame:
    """Return each member's contribution weight (``shares``) per ``pool``, and the pool's ``size``.

    A member contributes with weight 1 to each of its groups, and every member of a group receives
    the group's total. Negative weights correct the overcounting by cancelling self-contributions
    and all but one contribution from a neighbour that shares several groups.
    """

    def build_correction(source_col: str, target_col: str, weight: Column) -> Column:
        return struct(
            col(source_col), _self_pool_id(target_col), (-weight).alias("shares")
        )

    overcount = col("shared") - 1
    symmetric_corrections = array(
        build_correction("first.member", "second.member", overcount),
        build_correction("second.member", "first.member", overcount),
    )
    pair_corrections = find_cooccurring_pairs(sized_network).select(
        inline(symmetric_corrections)
    )
    self_corrections = sized_network.rows.select(
        "member", _self_pool_id("member"), -col("degree")
    ).distinct()
    group_weights = sized_network.rows.select("member", "group", lit(1), "size")
    return (
        pair_corrections.union(self_corrections)
        .withColumn("size", lit(1))
        .union(group_weights)
    )


def page_rank(
    network: Memberships, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank as ``(member, links, score)``, counting each edge once across shared groups.

    Member and group IDs must be non-negative bigints, and each group must have at least two members.
    """
    weights, weight_count = materialize_with_count(
        _contribution_weights(network.with_sizes()), "payments"
    )
    hot_contributors = find_hot_keys(weights, "member", weight_count)
    # After corrections each neighbour receives a net weight of 1, so this sum counts the neighbours.
    neighbour_count = F.sum(col("shares") * col("size")).alias("links")
    members, member_count = materialize_with_count(
        weights.groupBy("member").agg(neighbour_count), "link-counts"
    )
    weights = weights.drop("size")
    # Only the row for a member's own pool carries its ``links`` count into the next iteration.
    recipients = members.select(_self_pool_id("member"), "member", "links").unionByName(
        network.rows.select(col("group").alias("pool"), "member"),
        allowMissingColumns=True,
    )

    uniform_score = 1 / max(member_count, 1)
    pool_total = F.sum(col("shares") * col("share")).alias("total")
    new_score = ((1 - damping) * uniform_score + damping * F.sum("total")).alias(
        "score"
    )
    scores = members.withColumn("score", lit(uniform_score))
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores, "scores")
        contributions = scores.select(
            "member", (col("score") / col("links")).alias("share")
        )
        pools = (
            salted_join(weights, contributions, "member", hot=hot_contributors)
            .groupBy("pool")
            .agg(pool_total)
        )
        scores = (
            salted_join(recipients, pools, "pool", hot=network.hot_groups)
            .groupBy("member")
            .agg(F.max("links").alias("links"), new_score)
        )
    return scores
