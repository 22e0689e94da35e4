"""Tests comparing hypergeometric samples with exact distributions, plus round-trip tests for the shuffle."""

import math
import zlib
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from reelstock.llm import sharding
from reelstock.llm.hypergeometric import (
    communication_matrix,
    hypergeometric,
    multivariate_hypergeometric,
)
from reelstock.llm.sharding import (
    shard_rows,
    shard_sizes,
    shard_table,
    shuffled_shards,
    write_shards,
)
from tests.llm.support import load_sample_texts
from tests.support import make_df, get_physical_plan, collect_tuples


def assert_matches_distribution(observed: Counter, expected: dict) -> None:
    """Assert chi-squared goodness of fit. A correct distribution fails for about 1 in 10,000 seeds."""
    assert set(observed) <= set(expected)
    frequent_outcomes = {
        outcome: count for outcome, count in expected.items() if count >= 5
    }
    statistic = sum(
        (observed[outcome] - count) ** 2 / count
        for outcome, count in frequent_outcomes.items()
    )
    assert (
        statistic < len(frequent_outcomes) + 6 * math.sqrt(len(frequent_outcomes)) + 6
    )


def assert_contiguous_slots(places: list[tuple], num_shards: int) -> None:
    sizes = shard_sizes(len(places), num_shards)
    assert sorted(places) == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def collect_samples(spark, sample_expr, num_samples: int) -> list:
    return [row[0] for row in spark.range(num_samples).select(sample_expr).collect()]


def big(value: int):
    return lit(value).cast("long")


@pytest.mark.parametrize(
    ("marked", "population", "drawn"),
    [(5, 12, 7), (400, 1000, 300), (2990, 3000, 1500), (0, 0, 0), (3, 9, 9)],
)
def test_samples_follow_hypergeometric_distribution(spark, marked, population, drawn):
    observed = collect_samples(
        spark, hypergeometric(big(marked), big(population), big(drawn), col("id")), 8000
    )
    subset_counts = {
        n: math.comb(marked, n) * math.comb(population - marked, drawn - n)
        for n in range(drawn + 1)
    }
    total = math.comb(population, drawn)
    assert_matches_distribution(
        Counter(observed),
        {n: 8000 * count / total for n, count in subset_counts.items() if count},
    )


def test_large_population_samples_have_expected_mean_and_variance(spark):
    successes, population = 4 * 10**8, 32 * 10**9
    sample_expr = hypergeometric(
        big(successes), big(population), big(population // 2), col("id")
    )
    z_scores = [
        (count - successes / 2) / math.sqrt(successes / 4)
        for count in collect_samples(spark, sample_expr, 48)
    ]
    assert (
        abs(sum(z_scores)) < 4 * math.sqrt(48)
        and 0.4 < sum(z * z for z in z_scores) / 48 < 2
    )


def test_multivariate_samples_match_enumerated_distribution(spark):
    categories = [0, 0, 0, 2, 2, 3, 3]
    sample_expr = multivariate_hypergeometric(
        lit([3, 0, 2, 2]).cast("array<long>"), big(3), col("id")
    )
    subset_counts = Counter(
        tuple(map(subset.count, range(4))) for subset in combinations(categories, 3)
    )
    expected = {
        outcome: 7000 * count / subset_counts.total()
        for outcome, count in subset_counts.items()
    }
    assert_matches_distribution(
        Counter(map(tuple, collect_samples(spark, sample_expr, 7000))), expected
    )


def test_communication_matrix_has_given_marginals_and_uniform_permutation_variance(
    spark,
):
    rows = [(3 * n, 100 + 5 * n) for n in range(150)]
    total = sum(count for _, count in rows)
    target_sizes = shard_sizes(total, 7)
    matrix = dict(
        collect_tuples(
            communication_matrix(
                make_df(spark, rows, "partition int, count bigint"),
                150,
                target_sizes,
                0,
            )
        )
    )
    assert {partition: sum(counts) for partition, counts in matrix.items()} == dict(
        rows
    )
    assert list(map(sum, zip(*matrix.values()))) == target_sizes
    cells = (
        (observed, count * size / total)
        for n, count in rows
        for observed, size in zip(matrix[n], target_sizes)
    )
    degrees_of_freedom = 149 * 6
    assert abs(
        sum((observed - expected) ** 2 / expected for observed, expected in cells)
        - degrees_of_freedom
    ) < 4 * math.sqrt(2 * degrees_of_freedom)


def test_shuffles_rows_uniformly_across_and_within_shards(spark):
    rows = collect_tuples(shard_rows(spark.range(0, 24_000, numPartitions=3), shards=5))
    assert_contiguous_slots([row[1:] for row in rows], 5)
    assert sorted(row[0] for row in rows) == list(range(24_000))
    bucket_counts = Counter(
        (row_id // 2000, shard, slot // 600) for row_id, shard, slot in rows
    )
    assert len(bucket_counts) == 12 * 5 * 8
    assert_matches_distribution(bucket_counts, dict.fromkeys(bucket_counts, 50))
    shuffled_ids = [row_id for row_id, *_ in sorted(rows, key=lambda row: row[1:])]
    assert abs(
        sum(a < b for a, b in zip(shuffled_ids, shuffled_ids[1:])) - 12_000
    ) < 4 * math.sqrt(24_000 / 12)


def test_seed_determines_order_regardless_of_join_strategy(
    many_tasks, tmp_path, monkeypatch
):
    many_tasks.range(0, 500, numPartitions=4).write.parquet(path := f"{tmp_path}/table")
    seed_1_rows, seed_2_rows = (
        sorted(collect_tuples(shard_table(many_tasks, path, 3, seed)))
        for seed in (1, 2)
    )
    monkeypatch.setattr(sharding, "MAX_BROADCAST_CELLS", 0)
    assert (
        sorted(collect_tuples(shard_table(many_tasks, path, 3, seed=1)))
        == seed_1_rows
        != seed_2_rows
    )


@pytest.mark.parametrize("shards", [1, 4, 11])
def test_edge_case_rows_round_trip_through_parquet(spark, tmp_path, shards):
    rows = [
        (None, None, "x", 1),
        *[(1, "same", "x", 1)] * 4,
        (2, "", None, 1),
        (3, "é" * 2_000_000, "x", 1),
    ]
    docs_df = make_df(spark, rows, "doc_id bigint, text string, block string, slot int")
    write_shards(shard_rows(docs_df, shards), f"{tmp_path}/shards")
    written_rows = [
        (int(file.parent.name.removeprefix("shard=")), *row.values())
        for file in sorted(tmp_path.glob("shards/*/part-*"), key=lambda file: file.name)
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    shard_slots = [(row[0], row[-1]) for row in written_rows]
    assert_contiguous_slots(shard_slots, shards)
    assert shard_slots == sorted(shard_slots)
    assert Counter(row[1:4] for row in written_rows) == Counter(row[:3] for row in rows)


def test_job_reports_each_document_once(spark, sample_dir, awkward_corpus):
    for data_dir in (sample_dir, awkward_corpus):
        texts = {
            doc_id: (text or "").encode()
            for doc_id, text in load_sample_texts(data_dir).items()
        }
        rows = shuffled_shards(spark, data_dir).collect()
        assert_contiguous_slots([(row.shard, row.slot) for row in rows], 8)
        assert sorted((*row[:4], row.grown_shard) for row in rows) == [
            (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
            for doc_id, text in sorted(texts.items())
        ]


def test_scans_and_shuffles_text_once_in_jvm(spark, sample_dir):
    plan = get_physical_plan(shuffled_shards(spark, sample_dir))
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "RDD"))
    assert (
        plan.count("text:string") == 1
        and plan.partition("FileScan")[0].count("Exchange") == 1
    )
