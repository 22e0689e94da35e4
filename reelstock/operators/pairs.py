"""Find pairs of members that co-occur in several groups without a full self-join.

Two members and two groups that they share form a 4-cycle, and every 4-cycle can be found from its
highest-degree vertex by visiting only lower-ranked ones (Chiba and Nishizeki, "Arboricity and
subgraph listing algorithms", 1985). The cost per membership is then the minimum of its group's size
and its member's degree, which avoids a quadratic self-join on large groups or high-degree members.

Enumerating the pairs in a group's overlaps can still cost more than self-joining the group, such as
when many large groups are nearly identical. Each group uses the strategy that yields fewer pairs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from reelstock.operators.memberships import Memberships
from reelstock.operators.skew import (
    PAIRING_ROWS_PER_SALT_BUCKET,
    HotKeys,
    find_hot_keys,
    salted_join,
)
from reelstock.workspace import materialize, materialize_with_count

# Anchoring on a group takes an extra join, so a group outranks a member only if its size exceeds
# the member's degree by this factor. The factor affects performance only, not the result.
_GROUP_COST_FACTOR = 8

Side = Callable[[Column], Column]


def _join_member_pairs(
    higher_df: DataFrame,
    lower_df: DataFrame,
    on: list[str],
    side: Side | None,
    hot_keys: HotKeys,
) -> DataFrame:
    """Join each member (``first``) to the lower-ranked members (``second``) with the same join key."""
    higher_df = higher_df.select(*on, col("member_rank").alias("first"))
    lower_df = lower_df.select(*on, col("member_rank").alias("second"))
    if side:
        higher_df = higher_df.withColumn("side", side(col("first.member")))
        lower_df = lower_df.withColumn("side", ~side(col("second.member")))
        on = [*on, "side"]
    return salted_join(lower_df, higher_df, on, hot=hot_keys).filter(
        col("second") < col("first")
    )


def _split_by_pairing_strategy(
    memberships: Memberships, df: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Return the memberships to pair directly and, for the rest, the overlaps per ``anchor`` group."""
    group_is_larger = col("size") > _GROUP_COST_FACTOR * col("degree")
    anchored_df = df.filter(group_is_larger)
    overlaps_df, overlap_count = materialize_with_count(
        salted_join(
            df,
            anchored_df.select("member", col("group").alias("anchor")),
            "member",
            hot=memberships.hot_members,
        )
        .filter(col("group") != col("anchor"))
        .select("anchor", "group", "member_rank"),
        "group-overlaps",
    )
    if not overlap_count:
        return df, None

    pair_count = (count("*") * (count("*") - 1.0)).alias("pairs")
    overlap_costs_df = (
        overlaps_df.groupBy("anchor", "group")
        .agg(pair_count)
        .groupBy("anchor")
        .agg(F.sum("pairs"))
    )
    self_join_groups_df = materialize(
        overlap_costs_df.toDF("group", "overlap_pairs")
        .join(anchored_df.groupBy("group").agg(pair_count), "group")
        .filter(col("pairs") <= col("overlap_pairs"))
        .select("group"),
        "whole-groups",
    )
    self_join_members_df = salted_join(
        anchored_df, self_join_groups_df, "group", "left_semi", memberships.hot_groups
    )
    return (
        df.filter(~group_is_larger).unionByName(self_join_members_df),
        salted_join(
            overlaps_df,
            self_join_groups_df.toDF("anchor"),
            "anchor",
            "left_anti",
            memberships.hot_groups,
        ),
    )


def candidate_pairs(
    memberships: Memberships, side: Side | None = None
) -> list[DataFrame]:
    """Generate candidate pairs from groups and any overlaps, never more than a self-join would."""
    df = memberships.rows.filter((col("degree") > 1) & (col("size") > 1))
    df = df.withColumn("member_rank", struct("degree", "member"))
    direct_df, overlaps_df = _split_by_pairing_strategy(memberships, df)
    if overlaps_df is None:
        return [
            _join_member_pairs(direct_df, df, ["group"], side, memberships.hot_groups)
        ]
    return [
        _join_member_pairs(
            higher_df,
            lower_df,
            on,
            side,
            find_hot_keys(higher_df, on, rows_per_lane=PAIRING_ROWS_PER_SALT_BUCKET),
        )
        for higher_df, lower_df, on in (
            (direct_df, df, ["group"]),
            (overlaps_df, overlaps_df, ["anchor", "group"]),
        )
    ]


def find_cooccurring_pairs(
    memberships: Memberships, side: Side | None = None
) -> DataFrame:
    """Return the distinct member pairs with two or more groups in common, counted in ``shared``.

    ``memberships`` must come from ``Memberships.with_sizes``. ``first`` and ``second`` are structs
    of ``degree`` and ``member``. ``side`` maps a member to a boolean and limits the search to pairs
    from opposite sides.
    """
    pair_cols = ["first", "second"]
    direct_pairs_df, *overlap_pair_dfs = candidate_pairs(memberships, side)
    counts_df = (
        direct_pairs_df.groupBy(pair_cols)
        .agg(count("*").alias("shared"))
        .filter(col("shared") > 1)
    )
    if not overlap_pair_dfs:
        return counts_df
    # Each anchor gives a pair's full count, while the count above omits anchor groups, so take the max.
    anchor_counts_df = (
        overlap_pair_dfs[0]
        .groupBy(*pair_cols, "anchor")
        .agg((count("*") + 1).alias("shared"))
    )
    return (
        counts_df.unionByName(anchor_counts_df.drop("anchor"))
        .groupBy(pair_cols)
        .agg(F.max("shared").alias("shared"))
    )
