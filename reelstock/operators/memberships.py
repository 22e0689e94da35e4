"""The bipartite member-group graph used as input to the pair and network operators."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from reelstock.concurrency import run_concurrently
from reelstock.operators.skew import HotKeys, find_hot_keys, salted_join
from reelstock.workspace import materialize, materialize_with_count


@dataclass(frozen=True)
class Memberships:
    """Materialized, distinct ``(member, group)`` rows, with the hot keys of both columns."""

    rows: DataFrame
    hot_members: HotKeys
    hot_groups: HotKeys

    @classmethod
    def of(cls, distinct_rows: DataFrame) -> Memberships:
        """Materialize ``distinct_rows`` and detect hot keys once, for reuse in later joins."""
        df, row_count = materialize_with_count(
            distinct_rows.select("member", "group"), "memberships"
        )
        hot_members, hot_groups = run_concurrently(
            df.sparkSession,
            lambda: find_hot_keys(df, "member", row_count),
            lambda: find_hot_keys(df, "group", row_count),
        )
        return cls(df, hot_members, hot_groups)

    def with_sizes(self) -> Memberships:
        """Add ``degree`` (groups per member) and ``size`` (members per group)."""
        degrees = self.rows.groupBy("member").agg(count("*").alias("degree"))
        sizes = self.rows.groupBy("group").agg(count("*").alias("size"))
        df = salted_join(self.rows, degrees, "member", hot=self.hot_members)
        df = salted_join(df, sizes, "group", hot=self.hot_groups)
        return replace(self, rows=materialize(df, "sized-memberships"))
