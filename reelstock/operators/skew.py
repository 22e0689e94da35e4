"""Salted joins for skewed data, where a few keys hold a large share of the rows.

Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle,
which excludes the common case of joining rows to their own aggregate. These joins detect the hot
keys and salt only those, so all other keys cost the same as in a regular join.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from reelstock.session import get_shuffle_partitions

# Row counts above which a key is salted: the first for lookup joins, the second for joins whose
# output grows quadratically with their input.
ROWS_PER_LANE = 20_000
PAIRING_ROWS_PER_SALT_BUCKET = 1_000
# Maximum salted keys per shuffle task. Any further key holds less than 1/64 of a task's rows.
_HOT_KEYS_PER_TASK = 64
_SAMPLES_PER_SALT_BUCKET = 100


@dataclass(frozen=True)
class HotKeys:
    """The number of salt buckets (``lanes``) for each hot key, indexed by key hash.

    The hashes cover the first ``width`` columns of the join key. They affect only partitioning,
    never the join result.
    """

    lanes: Mapping[int, int] = field(default_factory=dict)
    width: int = 1

    def lanes_of(self, keys: Sequence[str]) -> Column:
        """Return the number of salt buckets for each row's key, or 1 if the key is not hot."""
        hashes_by_count = defaultdict(list)
        for key_hash, count in self.lanes.items():
            hashes_by_count[count].append(f"{key_hash}L")
        # A SQL string sends thousands of hashes to the JVM in one call, where they become set lookups.
        hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys[: self.width])})"
        cases = (
            f"WHEN {hash_sql} IN ({', '.join(hashes)}) THEN {count}"
            for count, hashes in hashes_by_count.items()
        )
        return expr(f"CASE {' '.join(cases)} ELSE 1 END")


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _collect_top_hot_keys(bucket_estimates_df: DataFrame, num_key_cols: int) -> HotKeys:
    """Collect the key hashes that need the most salt buckets, among those that need more than one."""
    num_partitions = get_shuffle_partitions(bucket_estimates_df.sparkSession)
    top_keys = (
        bucket_estimates_df.filter(col("lanes") > 1)
        .orderBy(desc("lanes"))
        .take(_HOT_KEYS_PER_TASK * num_partitions)
    )
    bucket_counts = {
        key_hash: min(2 ** math.ceil(math.log2(estimate)), 4 * num_partitions)
        for key_hash, estimate in top_keys
    }
    return HotKeys(bucket_counts, num_key_cols)


def find_hot_keys(
    rows: DataFrame,
    on: str | Sequence[str],
    row_count: int | None = None,
    rows_per_lane: int | None = None,
) -> HotKeys:
    """Estimate which keys have more than ``rows_per_lane`` rows by sampling the keys in one pass.

    Pass ``row_count``, if known, to skip the scan when the input is too small to have a hot key.
    """
    rows_per_lane = rows_per_lane or ROWS_PER_LANE
    if row_count is not None and row_count <= rows_per_lane:
        return HotKeys()
    keys = _as_list(on)
    fraction = min(1.0, _SAMPLES_PER_SALT_BUCKET / rows_per_lane)
    bucket_estimates_df = (
        rows.select(xxhash64(*keys).alias("hash"))
        .sample(fraction, seed=0)
        .groupBy("hash")
        .agg((F.count("*") / (fraction * rows_per_lane)).alias("lanes"))
    )
    return _collect_top_hot_keys(bucket_estimates_df, len(keys))


def hot_keys_from_counts(
    counts: DataFrame, on: str | Sequence[str], count: Column
) -> HotKeys:
    """Find hot keys from a table with one row per key, where ``count`` is its row count or a bound on it."""
    keys = _as_list(on)
    bucket_estimates_df = counts.select(
        xxhash64(*keys).alias("hash"), (count / ROWS_PER_LANE).alias("lanes")
    )
    return _collect_top_hot_keys(bucket_estimates_df, len(keys))


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute ``rows.join(lookup_df, on, how)``, salting each hot key of ``rows`` across several tasks.

    A hot key's rows are distributed across salt buckets and its lookup rows are replicated to each.
    The join key must have the same type on both sides. Pass ``hot`` to reuse an earlier estimate.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A salted join cannot be {how!r}: it copies rows of the right side."
        )
    keys = _as_list(on)
    if hot is None:
        hot = find_hot_keys(rows, keys)
    if not hot.lanes:
        return rows.join(lookup_df, keys, how)
    if rows.select(keys).dtypes != lookup_df.select(keys).dtypes:
        raise TypeError(f"The types of {keys} differ between the two sides.")

    num_buckets = hot.lanes_of(keys)
    # Hashing the source partition ID spreads out duplicate rows and is stable across task retries.
    salt = pmod(F.hash(spark_partition_id(), *rows.columns), num_buckets)
    salted_df = rows.withColumn("_lane", when(num_buckets > 1, salt).otherwise(0))
    replicated_df = lookup_df.withColumn(
        "_lane", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_lane"], how).drop("_lane")
