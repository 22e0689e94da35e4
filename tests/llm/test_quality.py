"""Tests for quality rules and importance resampling. The low-quality texts are synthetic."""

import math
import struct
from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import col
from xxhash import xxh3_64_intdigest, xxh64_intdigest

from reelstock.llm.corpus import load_corpus_table
from reelstock.llm.importance import resample_by_importance, load_positive_labels
from reelstock.llm.quality_rules import (
    QualityLimits,
    apply_quality_rules,
    quality_rule_report,
)
from tests.llm.support import documents, generate_text
from tests.support import make_df, get_physical_plan, read_table_rows, collect_tuples


def test_removes_per_host_boilerplate_and_rejects_documents_left_too_short(many_tasks):
    rng = Random(7)
    bodies = [generate_text(rng, 60) for _ in range(40)]
    boilerplate = generate_text(rng, 55)
    rows = [
        (n, f"Page {n % 10} | Home\n{bodies[n]}\n\n{boilerplate}", None)
        for n in range(30)
    ]
    rows += [
        (30, f"PAGE 7   home!\n{boilerplate}\nall that is left", None),
        (31, f"Page 1 | Home\n{boilerplate}", "other"),
        (
            32,
            "\n".join(["again", *bodies[32].split()[:30], *["again"] * 9, bodies[33]]),
            "other",
        ),
        (33, None, None),
    ]
    docs_df = make_df(many_tasks, rows, "doc_id bigint, text string, source string")
    results = {row.doc_id: row for row in apply_quality_rules(docs_df).collect()}
    assert all(
        results[n][-4:] == (True, [0, 3], 59, bodies[n] + "\n") for n in range(30)
    )
    assert results[30][-5:] == (False, False, [0, 1], 58, "all that is left")
    assert all(results[n][-4:] == (True, [], 0, rows[n][1]) for n in (31, 32))
    assert results[33] == (33, 0, 0, 0, 0, 0, True, False, [], 0, None)


def test_line_frequency_thresholds_are_exclusive(spark):
    lines_by_host = {
        "big": ["six"] * 6 + ["five"] * 5 + [""] * 89,
        "small": ["three"] * 3 + ["two"] * 2 + [""] * 15,
    }
    rows = [
        (n, *row)
        for n, row in enumerate(
            (line, host) for host in lines_by_host for line in lines_by_host[host]
        )
    ]
    limits = QualityLimits(line_documents=5, min_line_documents=2, line_percent=10)
    result_df = apply_quality_rules(
        make_df(spark, rows, "doc_id bigint, text string, site string"), "site", limits
    )
    assert {row.text for row in result_df.collect()} == {"", "five", "two"}


def test_line_removal_and_filtering_match_python_reference(spark):
    rng = Random(12)
    shared_lines = [generate_text(rng, rng.randint(1, 30)) for _ in range(25)]
    rows = [
        (
            n,
            [
                generate_text(rng, rng.randint(30, 70)),
                *rng.choices(shared_lines, k=n % 4),
            ],
            "ab"[n % 2],
        )
        for n in range(150)
    ]
    doc_freqs = Counter((host, line) for _, lines, host in rows for line in set(lines))
    docs_df = make_df(
        spark,
        [(n, "\n".join(lines), host) for n, lines, host in rows],
        "doc_id bigint, text string, source string",
    )
    results = sorted(apply_quality_rules(docs_df).collect())
    too_short_count = 0
    for (_, lines, host), row in zip(rows, results, strict=True):
        cleaned_text = "\n".join(line for line in lines if doc_freqs[host, line] < 5)
        has_enough_words = len(cleaned_text.split()) >= max(50, row.n_words / 2)
        assert (row.text, row.kept) == (
            cleaned_text,
            has_enough_words and not row.base_failed,
        )
        too_short_count += (
            not row.base_failed and row.n_words / 2 <= len(cleaned_text.split()) < 50
        )
    assert too_short_count > 3


def test_report_does_not_shuffle_text(spark, sample_dir):
    assert "without_lines" not in get_physical_plan(
        quality_rule_report(spark, sample_dir)
    )


def test_resampling_agrees_with_holdout_labels(spark, large_dir):
    targets_df = load_positive_labels(spark, large_dir).filter(col("doc_id") % 3 > 0)
    kept_by_doc_id = dict(
        collect_tuples(
            resample_by_importance(
                load_corpus_table(spark, large_dir), targets_df
            ).select("doc_id", "kept")
        )
    )
    holdout_rows = [
        row for row in read_table_rows(large_dir, "labels") if row["doc_id"] % 3 == 0
    ]
    positives, negatives = (
        [
            kept_by_doc_id[row["doc_id"]]
            for row in holdout_rows
            if row["quality"] == label
        ]
        for label in (1, 0)
    )
    assert sum(positives) >= 0.99 * len(positives) and sum(negatives) <= 0.05 * len(
        negatives
    )


def test_sampling_follows_weights_and_is_deterministic_per_seed(many_tasks):
    texts = ["red", "blue"] * 5000 + [None, " "]
    targets_df = make_df(
        many_tasks,
        [(n,) for n in range(10_000) if n % 2 == 0 or n % 8 == 1],
        "doc_id bigint",
    )

    def resample(num_partitions: int, seed: int) -> list:
        return sorted(
            resample_by_importance(
                documents(many_tasks, texts, num_partitions), targets_df, 600, seed=seed
            ).collect()
        )

    results = resample(1, seed=0)
    assert math.exp(results[0].log_weight - results[1].log_weight) == pytest.approx(
        4, rel=0.05
    )
    assert (
        sum(row.kept for row in results) == 600
        and 440 < sum(row.kept for row in results[::2]) < 505
    )
    assert [row[1:] for row in results[-2:]] == [
        (None, 10_001, False),
        (None, 10_002, False),
    ]
    assert resample(4, seed=0) == results != resample(1, seed=1)


def reference_features(text: str, num_buckets: int) -> Counter:
    words = text.split()
    hashes = [xxh3_64_intdigest(word.encode()) for word in words]
    hashes += [
        (first * 0x9E3779B97F4A7C15 + second) % 2**64
        for first, second in pairwise(hashes)
    ]
    fourgrams = Counter(
        tuple(words[start : start + 4]) for start in range(len(words) - 3)
    )
    repetition_feature = Counter(
        {0: sum(count for count in fourgrams.values() if count > 2)}
    )
    return (
        Counter(1 + (digest >> 32) * (num_buckets - 1) // 2**32 for digest in hashes)
        + repetition_feature
    )


def reference_gumbel(doc_id: int, seed: int) -> float:
    digest = xxh64_intdigest(
        struct.pack("<i", seed), xxh64_intdigest(struct.pack("<q", doc_id), 42)
    )
    return -math.log(-math.log(((digest >> 12) + 0.5) / 2**52))


def test_weights_and_sample_match_gumbel_top_k_reference(spark):
    rng = Random(13)
    texts = [
        generate_text(rng, rng.randint(1, 900), 30 if n % 2 else 3000)
        for n in range(60)
    ]
    texts += [*[texts[0]] * 3, "wa we " * 40]
    features = [reference_features(text, 64) for text in texts]
    raw_counts = sum(features, Counter())
    target_counts = sum(features[:40], Counter())
    ratios = {
        b: (target_counts[b] + 50)
        / (target_counts.total() * raw_counts[b] / raw_counts.total() + 50)
        for b in raw_counts
    }
    normalizer = sum(ratios[b] * raw_counts[b] for b in raw_counts) / raw_counts.total()
    log_weights = [
        sum(
            count * math.log(ratios[b] / normalizer)
            for b, count in doc_features.items()
        )
        / (1 + doc_features.total() / 512)
        for doc_features in features
    ]
    ranked_ids = sorted(
        range(len(texts)), key=lambda n: -log_weights[n] - reference_gumbel(n, 3)
    )

    docs_df = documents(spark, texts)
    targets_df = spark.range(40).toDF("doc_id")
    results = sorted(
        resample_by_importance(docs_df, targets_df, k=20, buckets=64, seed=3).collect()
    )
    assert [row.log_weight for row in results] == pytest.approx(log_weights)
    assert [(results[n].draw_no, results[n].kept) for n in ranked_ids] == [
        (n, n <= 20) for n in range(1, 65)
    ]
    assert min(log_weights[n] for n in ranked_ids[:20]) < max(
        log_weights[n] for n in ranked_ids[20:]
    )


def test_keeps_all_clean_documents_regardless_of_length(spark):
    rng = Random(11)
    texts = [generate_text(rng, length) for length in [300] * 400 + [60_000] * 3]
    result_df = resample_by_importance(
        documents(spark, texts), spark.range(150).toDF("doc_id")
    )
    assert result_df.filter("kept").count() == len(texts)


def test_keeps_all_non_empty_documents_without_targets(spark):
    result_df = resample_by_importance(
        documents(spark, ["a b", "###", ""]), make_df(spark, [], "doc_id bigint")
    )
    assert sorted(collect_tuples(result_df.select("doc_id", "kept"))) == [
        (0, True),
        (1, True),
        (2, False),
    ]
