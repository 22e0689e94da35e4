"""Compare the distributed operators with built-in window functions, regular joins and brute force."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from reelstock.operators import ordering
from reelstock.operators.batching import ResumePoint, assign_batches
from reelstock.operators.components import connected_components
from reelstock.operators.memberships import Memberships
from reelstock.operators.pairs import candidate_pairs, find_cooccurring_pairs
from reelstock.operators.pointers import follow_pointers
from reelstock.operators.similarity import find_similar_groups
from reelstock.operators.skew import hot_keys_from_counts, find_hot_keys, salted_join
from tests.support import assert_same_rows, make_df, collect_tuples


def largest_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark, num_rows):
    return spark.range(num_rows).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )


@pytest.mark.parametrize("within", [[], ["kind"]])
@pytest.mark.parametrize("session", ["spark", "many_tasks"])
def test_ordered_scans_match_window_functions(request, session, within):
    rng = Random(0)
    data = [
        (
            rng.choice(["hot", "hot", None, f"cold{n % 40}"]),
            n,
            rng.choice([None, -2, 5]),
        )
        for n in range(600)
    ]
    df = make_df(
        request.getfixturevalue(session), data, "kind string, n int, value int"
    )
    value = col("value")
    window = Window.partitionBy(*within).orderBy(desc("n"))
    result = ordering.scan_in_order(
        df,
        [desc("n")],
        within,
        place=ordering.row_number(),
        total=ordering.running_sum(value),
        before=ordering.lag_scan(value),
        after=ordering.lead_scan(value),
    )
    window_funcs = (
        row_number(),
        F.sum(coalesce(value, lit(0))),
        lag(value),
        lead(value),
    )
    assert_same_rows(
        collect_tuples(result),
        collect_tuples(df.select("*", *(f.over(window) for f in window_funcs))),
    )


def test_tied_rows_are_spread_across_partitions_and_numbered_consecutively(many_tasks):
    df = many_tasks.range(0, 9000, numPartitions=16).select(
        (col("id") % 3 > 0).alias("key")
    )
    partition_ids = (
        ordering.salted_sort(df, ["key"]).select(spark_partition_id()).collect()
    )
    assert max(Counter(partition_ids).values()) < 0.25 * 9000
    numbered_rows = sorted(collect_tuples(ordering.number_rows(df, ["key"], "n")))
    assert numbered_rows == [(n > 3000, n) for n in range(1, 9001)]


def test_among_smallest_handles_full_bigint_range(spark):
    rng = Random(0)
    values = sorted(
        {-(2**63), 2**63 - 1, *range(50), *(rng.getrandbits(40) for _ in range(6000))}
    )
    df = make_df(spark, [(value,) for value in values], "value bigint")
    for count in (0, 1, 30, 3000, len(values) - 1, len(values) + 1):
        smallest_df = df.filter(ordering.among_smallest(df, "value", count))
        assert sorted(value for (value,) in smallest_df.collect()) == values[:count]


def test_batch_assignment_starts_at_resume_point(many_tasks):
    start = ResumePoint.after(last_batch=5, its_rows=985)
    assignments = assign_batches(many_tasks.range(1981), ["id"], start).collect()
    assert Counter(row.batch for row in assignments) == {5: 15, 6: 1000, 7: 966}
    assert min(assignments) == (0, 5, 986) and max(assignments) == (1980, 7, 966)
    assert start.advanced(1981) == ResumePoint(7, 966)
    assert ResumePoint.after(5, 1000) == start.advanced(15) == ResumePoint(6, 0)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("lowest_key", [-1, 0])
def test_salted_join_matches_regular_join(many_tasks, how, lowest_key):
    df = make_skewed_df(many_tasks, 300).withColumn(
        "key", when(col("id") % 7 > 0, col("key"))
    )
    lookup_df = many_tasks.range(lowest_key, 100).select(
        col("id").alias("key"), explode(lit(["a", "b"])).alias("found")
    )
    assert len(find_hot_keys(df, "key").lanes) == 2
    assert_same_rows(
        collect_tuples(salted_join(df, lookup_df, "key", how)),
        collect_tuples(df.join(lookup_df, "key", how)),
    )


def test_salted_join_reduces_partition_skew(many_tasks):
    df = make_skewed_df(many_tasks, 30_000)
    totals_df = df.groupBy("key").agg(F.count("*").alias("total"))
    assert largest_partition_fraction(df.join(totals_df, "key")) > 0.33
    assert largest_partition_fraction(salted_join(df, totals_df, "key")) < 0.2


def test_salt_bucket_count_is_set_per_key_for_hundreds_of_hot_keys(many_tasks):
    df = many_tasks.range(13_000).withColumn("key", least(expr("id div 30"), lit(400)))
    num_salt_buckets = find_hot_keys(df, "key").lanes_of(["key"])
    assert Counter(
        row[0]
        for row in many_tasks.range(402).toDF("key").select(num_salt_buckets).collect()
    ) == {4: 400, 32: 1, 1: 1}


def test_connected_components_of_long_chain_star_and_isolated_node(many_tasks):
    chain = Random(0).sample(range(1, 301), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 500)),
        (900, 900),
    ] * 2
    nodes_df = make_df(
        many_tasks,
        [(node,) for node in (*chain, *range(400, 501), 900, 900)],
        "node bigint",
    )
    result = connected_components(
        nodes_df, make_df(many_tasks, edges, "node bigint, other bigint")
    )
    expected = (
        [(n, 1, 300) for n in chain]
        + [(n, 400, 101) for n in range(400, 501)]
        + [(900, 900, 1)]
    )
    assert_same_rows(collect_tuples(result), expected)


def test_follow_pointers_matches_sequential_traversal(many_tasks):
    rng = Random(0)
    pointers = {node: rng.randrange(330) for node in range(300)}
    pointers |= {node: node + 1 for node in range(1000, 1070)}
    pointers |= {2000 + step: 2000 + (step + 1) % 16 for step in range(16)} | {
        -2: -1,
        -1: 2005,
        7: 7,
    }
    expected = []
    for node, target in pointers.items():
        path, current = [], node
        while current in pointers and current not in path:
            path.append(current)
            current = pointers[current]
        resolution = (
            (min(path[path.index(current) :]), None, True)
            if current in path
            else (current, len(path), False)
        )
        expected.append((node, target, *resolution))
    result = follow_pointers(
        make_df(many_tasks, pointers.items(), "node bigint, target bigint")
    )
    assert_same_rows(collect_tuples(result), expected)


def skewed_groups() -> dict[int, set[int]]:
    """Build small groups, a few large ones and near-duplicates, with one hot member in a third of them."""
    rng = Random(0)
    groups = [
        set(rng.sample(range(200), size))
        for size in [1, 2, 3, 5, 8] * 20 + [60, 90, 90, 150]
    ]
    groups += [
        set(rng.sample(sorted(group), len(group) * 4 // 5 + 1)) for group in groups[::3]
    ]
    return {
        group_id: group | {0} if group_id % 3 == 0 else group
        for group_id, group in enumerate(groups)
    }


def make_sized_memberships(spark, groups) -> Memberships:
    rows = [
        (member, group_id) for group_id, group in groups.items() for member in group
    ]
    return Memberships.of(
        make_df(spark, rows, "member bigint, group bigint")
    ).with_sizes()


@pytest.mark.parametrize("across", [False, True])
def test_cooccurring_pairs_match_brute_force(many_tasks, across):
    groups = skewed_groups()
    counts = Counter(
        pair for group in groups.values() for pair in combinations(sorted(group), 2)
    )
    expected = [
        (a, b, n)
        for (a, b), n in counts.items()
        if n > 1 and (not across or (a + b) % 2)
    ]
    side_predicate = (lambda member: member % 2 == 0) if across else None
    result = find_cooccurring_pairs(
        make_sized_memberships(many_tasks, groups), side_predicate
    ).collect()
    assert_same_rows(
        [(*sorted([a.member, b.member]), n) for a, b, n in result], expected
    )


def test_large_group_does_not_cause_pair_explosion(spark):
    member = col("id").alias("member")
    df = spark.range(100_000).select(
        member, explode(expr("array(-1L, id div 2)")).alias("group")
    )
    assert find_cooccurring_pairs(Memberships.of(df).with_sizes()).count() == 50_000


@pytest.mark.parametrize("shift", [0, 1], ids=["identical", "nearly identical"])
def test_candidate_pairs_for_similar_groups_do_not_exceed_self_join_size(spark, shift):
    group = expr("id div 400")
    df = spark.range(40 * 400).select(
        (col("id") % 400 + shift * group).alias("member"), group.alias("group")
    )
    memberships = Memberships.of(df).with_sizes()
    assert (
        sum(pairs_df.count() for pairs_df in candidate_pairs(memberships))
        <= 40 * 400 * 399 // 2
    )
    num_common = 400 - 39 * shift
    assert (
        find_cooccurring_pairs(memberships).filter("shared = 40").count()
        == num_common * (num_common - 1) // 2
    )


@pytest.mark.parametrize(
    ("threshold", "min_shared"), [(Fraction(3, 5), 3), (Fraction(1, 3), 1)]
)
def test_similar_groups_match_brute_force_jaccard(many_tasks, threshold, min_shared):
    groups = skewed_groups() | {
        900: {1, 2, 3},
        901: {1, 2, 3, 901, 902},
        902: {1, 2, 3, 903},
    }
    expected = [
        (a, b, len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(groups.items(), 2)
        if len(left & right) >= max(min_shared, threshold * len(left | right))
    ]
    assert_same_rows(
        collect_tuples(
            find_similar_groups(
                make_sized_memberships(many_tasks, groups), threshold, min_shared
            )
        ),
        expected,
    )


def test_salt_buckets_are_derived_from_precomputed_counts(spark):
    counts_df = make_df(
        spark,
        [("cold", 20_000), ("warm", 20_001), ("hot", 100_000)],
        "key string, uses bigint",
    )
    num_salt_buckets = hot_keys_from_counts(counts_df, "key", col("uses")).lanes_of(
        ["key"]
    )
    assert dict(collect_tuples(counts_df.select("key", num_salt_buckets))) == {
        "cold": 1,
        "warm": 2,
        "hot": 8,
    }
