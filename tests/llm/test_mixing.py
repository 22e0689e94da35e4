"""Test source mixing targets and balanced sampling with the cube method."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from reelstock.llm.cube import run_flight_phase, run_landing_phase
from reelstock.llm.mixing import (
    mix_sources,
    named_weights,
    upsample_documents,
    source_mix,
)
from tests.support import make_df, collect_tuples

DOCUMENT_SOURCE_SCHEMA = "doc_id bigint, text string, source string"


def assert_balanced(rows: list) -> None:
    by_source = defaultdict(list)
    for row in rows:
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 2
        if row.size:
            by_source[row.source].append(row)
    for docs in by_source.values():
        target, epochs = docs[0].target, docs[0].target / docs[0].source_size
        assert (
            abs(sum(row.taken for row in docs) - target)
            <= max(row.size for row in docs) / 2 + 1e-3
        )
        assert abs(sum(row.copies for row in docs) - epochs * len(docs)) < 2
        assert all(abs(row.copies - epochs) < 1 for row in docs)


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    random = np.random.default_rng(0)
    probabilities = random.uniform(0.1, 0.9, 10)
    sizes = np.array([900.0, 80, 70, 50, 50, 50, 20, 9, 3, 1])
    samples = np.array(
        [run_flight_phase(probabilities, sizes, random) for _ in range(1500)]
    )
    assert np.allclose(samples.sum(axis=1), probabilities.sum()) and np.allclose(
        samples @ sizes, probabilities @ sizes
    )
    assert (samples % 1 > 0).sum(axis=1).max() <= 2
    assert np.abs(samples.mean(axis=0) - probabilities).max() < 0.045


def test_equal_sizes_leave_one_fractional_unit_and_landing_phase_minimizes_error():
    assert (
        np.count_nonzero(
            run_flight_phase(np.full(9, 0.5), np.full(9, 7.0), np.random.default_rng(0))
            % 1
        )
        == 1
    )
    assert run_landing_phase(
        np.array([1, 0.3, 0.4]), np.array([5.0, 100, 40])
    ).tolist() == [1, 0, 1]


def test_source_mix_meets_targets_within_tolerance(spark, sample_dir, awkward_corpus):
    for data_dir in (sample_dir, awkward_corpus):
        assert_balanced(source_mix(spark, data_dir).collect())


def test_small_sources_are_within_tolerance_or_match_exhaustive_search(
    spark, data_root
):
    by_source = defaultdict(list)
    for row in source_mix(spark, f"{data_root}/sf0.001").collect():
        by_source[row.source].append(row)
    for docs in by_source.values():
        target, source_size = docs[0].target, docs[0].source_size
        reachable_totals = {target // source_size * source_size}
        for row in docs:
            reachable_totals |= {total + row.size for total in reachable_totals}
        min_error = min(abs(total - target) for total in reachable_totals)
        assert abs(sum(row.taken for row in docs) - target) <= max(
            0.05 * target, min_error + 1e-6
        )


def test_landing_phase_is_nearly_unbiased_for_similar_sizes():
    random = np.random.default_rng(1)
    sizes = np.arange(100.0, 110)
    samples = np.array(
        [run_landing_phase(np.full(10, 0.3), sizes, random) for _ in range(2000)]
    )
    assert np.abs(samples.mean(axis=0) - 0.3).max() < 0.06


def test_multilevel_sampling_balances_skewed_source_regardless_of_partitioning(
    many_tasks,
):
    random = Random(8)
    rows = [
        (n, "w " * int(random.paretovariate(1.5) * 9), ("hot", "hot", "b", None)[n % 4])
        for n in range(1200)
    ]
    docs_df = make_df(many_tasks, rows, DOCUMENT_SOURCE_SCHEMA)
    mixed = sorted(mix_sources(docs_df, block_units=16).collect())
    assert_balanced(mixed)
    assert (
        len(mixed) == 1200
        and sorted(mix_sources(docs_df.repartition(5), block_units=16).collect())
        == mixed
    )


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 30, "c": 50, "d": 10, "e": 0}
    docs_df = make_df(
        spark,
        [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())],
        DOCUMENT_SOURCE_SCHEMA,
    )
    mixed_df = mix_sources(docs_df, named_weights({"a": 5, "b": 2, "c": 1, "e": 9}))
    assert dict(collect_tuples(mixed_df.select("source", "target"))) == pytest.approx(
        {"a": 20, "b": 60, "c": 70, "d": 0, "e": 0}
    )
    assert sorted(
        row.source for row in upsample_documents(docs_df, mixed_df).collect()
    ) == [*"aabbc"]
