"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstock.llm.divide_skip import InvertedLists, merge_skip
from reelstock.llm.jaccard import _shingle_sets, jaccard_groups, jaccard_join
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    words,
)
from tests.support import collect_tuples

RECORDS = range(0, 500, 21)


def brute_force_jaccard(texts: list, width: int, percent: int) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        tokens = words((text or "").encode().lower().decode())
        shingle_sets.append(
            {
                tuple(tokens[n : n + width])
                for n in range(max(len(tokens) - width + 1, bool(tokens)))
            }
        )
    component_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    return list(
        zip(range(len(texts)), map(len, shingle_sets), component_ids, link_counts)
    )


def near_duplicate_texts() -> list:
    random = Random(2)
    boilerplate = generate_text(random, 25)
    base_text = generate_text(random, 120)
    edit_chain = [generate_text(random, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(random, edit_chain[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *[base_text] * 40,
        base_text.upper(),
        "a b " * 30,
        "b a " * 9,
    ]
    texts += [
        apply_random_edits(random, base_text, random.randint(1, 4)) for _ in range(70)
    ]
    texts += [
        f"{boilerplate} {generate_text(random, random.randint(0, 12))}"
        for _ in range(60)
    ]
    texts += [
        long_text := generate_text(random, 30_000),
        apply_random_edits(random, long_text, 500),
    ]
    random.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "steering"),
    [
        (5, 80, {}),
        (5, 80, {"crowded_documents": 20, "tile_documents": 16}),
        (2, 45, {"tile_documents": 40}),
    ],
    ids=["plain", "crowded and tiled", "loose"],
)
def test_components_and_link_counts_match_brute_force(
    many_tasks, width, percent, steering
):
    texts = near_duplicate_texts()
    joined_df = jaccard_join(documents(many_tasks, texts), width, percent, **steering)
    assert sorted(collect_tuples(joined_df)) == brute_force_jaccard(
        texts, width, percent
    )


def test_groups_are_exact_when_comparisons_within_large_groups_are_skipped(spark):
    texts = near_duplicate_texts()
    groups_df = jaccard_groups(documents(spark, texts), tile_documents=6)
    assert sorted(collect_tuples(groups_df)) == [
        row[:3] for row in brute_force_jaccard(texts, 5, 80)
    ]


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 4))

    texts = [
        make_text("a", 100),
        make_text("a", 80),
        make_text("b", 100),
        make_text("b", 79),
    ]
    joined_df = jaccard_join(documents(spark, texts))
    assert sorted(collect_tuples(joined_df)) == [
        (0, 100, 0, 1),
        (1, 80, 0, 1),
        (2, 100, 2, 0),
        (3, 79, 3, 0),
    ]


def test_finds_link_when_differing_shingles_have_lowest_hashes(spark):
    texts = []
    for size in (5, 9, 10, 25, 49, 100, 333):
        tokens = [f"w{size}x{n}" for n in range(size)]
        sorted_by_hash = np.array(tokens)[
            _shingle_sets(pa.array(tokens), 1)[0].argsort()
        ]
        texts += [" ".join(sorted_by_hash), " ".join(sorted_by_hash[size // 5 :])]
    expected = brute_force_jaccard(texts, 1, 80)
    assert all(link_count == 1 for *_, link_count in expected)
    assert sorted(collect_tuples(jaccard_join(documents(spark, texts), 1))) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.sampled_from(RECORDS), min_size=1), st.integers(1, 9)),
        min_size=1,
        max_size=12,
    ),
    st.integers(1, 40),
)
def test_merge_skip_and_divide_skip_find_records_meeting_weight_threshold(
    weighted_postings, threshold
):
    posting_lists = [sorted(records) for records, _ in weighted_postings]
    weights = [weight for _, weight in weighted_postings]
    totals = [
        (
            record,
            sum(weight for records, weight in weighted_postings if record in records),
        )
        for record in RECORDS
    ]
    expected = [(record, total) for record, total in totals if total >= threshold]
    assert list(merge_skip(posting_lists, weights, threshold)) == expected

    tokens = np.arange(len(posting_lists))
    index = InvertedLists(
        tokens.repeat(list(map(len, posting_lists))), np.concatenate(posting_lists)
    )
    actual = zip(*index.divide_skip(tokens, np.array(weights), threshold, 30, 400)[:2])
    assert list(actual) == [
        (record, total) for record, total in expected if 30 <= record < 400
    ]
