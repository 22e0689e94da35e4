"""Exact set similarity join of groups using prefix filtering.

With members sorted by ascending frequency, two similar groups must share a member in their
prefixes, since enough members must follow it to reach the required overlap (Xiao, Wang, Lin and Yu,
"Efficient similarity joins for near duplicate detection", 2008). A group's most frequent members
can therefore be excluded from candidate generation without missing any pair.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, greatest, least, struct

from reelstock.operators.memberships import Memberships
from reelstock.operators.ordering import row_number, scan_in_order
from reelstock.operators.skew import (
    PAIRING_ROWS_PER_SALT_BUCKET,
    find_hot_keys,
    salted_join,
)
from reelstock.workspace import materialize_with_count


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, threshold: Fraction
) -> Column:
    """Check ``overlap / (size_sum - overlap) >= threshold`` using integer arithmetic."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def _candidates(df: DataFrame, threshold: Fraction, min_shared: int) -> DataFrame:
    """Return the group pairs (``small``, ``large``) that pass the prefix and positional filters."""
    size, max_overlap = col("size"), col("room")
    # Numbering from the most frequent member gives the maximum overlap possible from each member on.
    frequency_desc = [desc("degree"), desc("member")]
    ranked_df = scan_in_order(df, frequency_desc, ["group"], room=row_number())
    prefix_df, prefix_count = materialize_with_count(
        ranked_df.filter(
            (max_overlap >= min_shared)
            & _meets_jaccard_threshold(max_overlap, size + max_overlap, threshold)
        ),
        "early-members",
    )
    group_key = struct("size", "group")
    large_df = prefix_df.select(
        "member", group_key.alias("large"), max_overlap.alias("large_room")
    )
    small_df = prefix_df.filter(
        _meets_jaccard_threshold(max_overlap, 2 * size, threshold)
    ).select("member", group_key.alias("small"), max_overlap.alias("small_room"))
    hot_keys = find_hot_keys(
        prefix_df, "member", prefix_count, PAIRING_ROWS_PER_SALT_BUCKET
    )
    size_sum = col("small.size") + col("large.size")
    return (
        salted_join(large_df, small_df, "member", hot=hot_keys)
        .filter(col("small") < col("large"))
        .filter(
            _meets_jaccard_threshold(
                least("small_room", "large_room"), size_sum, threshold
            )
        )
        .select(
            col("small.group").alias("small"),
            col("large.group").alias("large"),
            size_sum.alias("both_sizes"),
        )
        .distinct()
    )


def find_similar_groups(
    memberships: Memberships, threshold: Fraction, min_shared: int
) -> DataFrame:
    """Return all pairs ``group_a < group_b`` that meet ``min_shared`` and the Jaccard ``threshold``.

    ``memberships`` must come from ``Memberships.with_sizes``.
    """
    df = memberships.rows.filter((col("size") >= min_shared) & (col("degree") > 1))
    small_members_df = df.select(col("group").alias("small"), "member")
    large_members_df = df.select(col("group").alias("large"), "member")
    candidates_df = _candidates(df, threshold, min_shared)
    overlap = col("shared")
    size_sum = col("both_sizes")
    return (
        salted_join(
            small_members_df, candidates_df, "small", hot=memberships.hot_groups
        )
        .join(large_members_df, ["large", "member"], "left_semi")
        .groupBy("small", "large", "both_sizes")
        .agg(count("*").alias("shared"))
        .filter(
            (overlap >= min_shared)
            & _meets_jaccard_threshold(overlap, size_sum, threshold)
        )
        .select(
            least("small", "large").alias("group_a"),
            greatest("small", "large").alias("group_b"),
            overlap,
            (overlap / (size_sum - overlap)).alias("similarity"),
        )
    )
