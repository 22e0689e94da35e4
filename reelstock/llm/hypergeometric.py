"""Hypergeometric sampling as column expressions, used to build a random matrix with fixed margins.

All randomness comes from hashing a key, so draws are deterministic under re-evaluation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)

from reelstock.functions.binding import let
from reelstock.session import get_shuffle_partitions

# By Hoeffding's bound, the probability that a count deviates from its mean by more than this multiple
# of the square root of its range is below double-precision machine epsilon.
_TAIL_CUTOFF = 4.5
_LEVELS_PER_STAGE = 6


def _gumbel(*key: Column) -> Column:
    uniform = (shiftrightunsigned(xxhash64(*key), 12) + 0.5) / 2.0**52
    return -log(-log(uniform))


def _total(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda total, count: total + count)


def hypergeometric(
    successes: Column, population: Column, draws: Column, key: Column
) -> Column:
    """Sample how many of a ``population``'s ``successes`` appear in ``draws`` draws without replacement.

    All three must be bigints. Uses the Gumbel-max trick: fold over the possible counts, deriving each
    probability from the previous one, and keep the count with the highest log probability plus noise.
    """
    failures = population - successes
    mean = floor(successes / greatest(population, lit(1)) * draws)
    radius = 1 + ceil(
        _TAIL_CUTOFF * sqrt(least(successes, failures, draws, population - draws))
    )
    lower = greatest(lit(0), draws - failures, mean - radius)
    upper = least(successes, draws, mean + radius)

    def make_candidate(score: Column, count: Column) -> Column:
        return struct(score.alias("value"), count.alias("count"))

    def make_state(log_weight: Column, best: Column) -> Column:
        return struct(log_weight.alias("log_weight"), best.alias("best"))

    def step(state: Column, count: Column) -> Column:
        pmf_ratio = (
            (successes - count)
            / (count + 1)
            * (draws - count)
            / (failures - draws + count + 1)
        )
        best = greatest(
            state["best"],
            make_candidate(state["log_weight"] + _gumbel(key, count), count),
        )
        return make_state(state["log_weight"] + log(pmf_ratio), best)

    initial = make_state(lit(0.0), make_candidate(lit(float("-inf")), lower))
    return aggregate(sequence(lower, upper), initial, step)["best"]["count"]


def multivariate_hypergeometric(counts: Column, draws: Column, key: Column) -> Column:
    """Sample per-category counts for ``draws`` draws without replacement, given category sizes ``counts``."""

    def make_state(
        population: Column, remaining_draws: Column, sampled: Column
    ) -> Column:
        return struct(
            population.alias("population"),
            remaining_draws.alias("wanted"),
            sampled.alias("taken"),
        )

    def step(state: Column, successes: Column) -> Column:
        population = state["population"]
        remaining_draws = state["wanted"]
        sampled = state["taken"]
        return let(
            hypergeometric(
                successes, population, remaining_draws, xxhash64(key, size(sampled))
            ),
            lambda count: make_state(
                population - successes,
                remaining_draws - count,
                array_append(sampled, count),
            ),
        )

    return aggregate(
        counts, make_state(_total(counts), draws, array().cast("array<long>")), step
    )["taken"]


def communication_matrix(
    partitions: DataFrame, num_partitions: int, target_sizes: Sequence[int], seed: int
) -> DataFrame:
    """Sample the row ``counts`` that a uniform permutation sends from each ``partition`` to each target.

    ``partitions`` has ``num_partitions`` rows, one per task, each with that partition's row ``count``.
    ``target_sizes`` must sum to the total row count. Each level splits every range of partitions in
    two and samples how many of the range's target slots go to its left half.
    """
    spark = partitions.sparkSession
    ranges = partitions.agg(
        sort_array(collect_list(struct("partition", "count"))).alias("members"),
        lit(list(target_sizes)).cast("array<long>").alias("counts"),
    )
    members = col("members")
    counts = col("counts")
    left_counts = col("taken")
    midpoint = shiftright(size(members) + 1, 1)
    left = F.slice(members, 1, midpoint)
    right = F.slice(members, midpoint + 1, midpoint)
    right_counts = zip_with(
        counts, left_counts, lambda total, left_count: total - left_count
    )
    halves = array(
        struct(left.alias("members"), left_counts.alias("counts")),
        struct(right.alias("members"), right_counts.alias("counts")),
    )
    for level in range(max(num_partitions - 1, 0).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            ranges = ranges.repartition(
                min(2**level, get_shuffle_partitions(spark)), members[0]
            )
        key = xxhash64(lit(seed), lit(level), members[0]["partition"])
        ranges = (
            ranges.withColumn(
                "taken", multivariate_hypergeometric(counts, _total(left["count"]), key)
            )
            .select(inline(halves))
            .filter(size(members) > 0)
        )
    return ranges.select(explode(members["partition"]).alias("partition"), counts)
