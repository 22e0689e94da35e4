"""Tests comparing the Best Position Algorithm and top-k search with brute-force scoring."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from reelstock.llm import ranking
from reelstock.llm.best_positions import ImpactLists
from reelstock.llm.ranking import (
    build_inverted_index,
    open_inverted_index,
    rank_documents,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_df, collect_tuples


def terms(text: str | None) -> Counter:
    lowercased = (text or "").encode().lower().decode()
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased))


def brute_force_top_k(texts: list, queries: dict, k: int) -> list[tuple]:
    term_freqs = {
        doc_id: terms(text) for doc_id, text in enumerate(texts) if terms(text)
    }
    num_docs = len(term_freqs)
    total_terms = sum(tf.total() for tf in term_freqs.values())
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)
    idf = {
        term: math.floor(1000 * math.log((2 * num_docs + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }
    hits = []
    for query_id, query in sorted(queries.items()):
        query_terms, scored = terms(query).keys(), []
        for doc_id, tf in term_freqs.items():
            length_norm = 50 + 50 * tf.total() * num_docs // total_terms
            if score := sum(
                idf[t] * (10**9 * tf[t] // (1000 * tf[t] + 20 * length_norm))
                for t in query_terms & tf.keys()
            ):
                scored.append((-score, doc_id))
        hits += [
            (query_id, rank, doc, -neg_score)
            for rank, (neg_score, doc) in enumerate(sorted(scored)[:k], 1)
        ]
    return hits


def build_impact_lists(impacts: np.ndarray, doc_ids: np.ndarray) -> ImpactLists:
    has_term = impacts > 0
    offsets = np.cumulative_sum(has_term.sum(axis=1), include_initial=True)
    return ImpactLists(
        doc_ids, offsets, has_term.nonzero()[1].astype(np.uint16), impacts[has_term]
    )


@settings(deadline=None, max_examples=300)
@given(
    arrays(np.int64, (4, 90), elements=st.integers(0, 3)),
    st.integers(1, 12),
    st.integers(1, 9),
)
def test_top_k_is_exact_with_many_ties(impacts, k, min_score):
    doc_ids = np.random.default_rng(0).permutation(90)
    weights = np.array([1, 2, 1, 3])
    top_k = build_impact_lists(impacts, doc_ids).top(
        np.arange(4), weights, k, min_score
    )
    expected = sorted(
        (-score, doc_id)
        for score, doc_id in zip(weights @ impacts, doc_ids)
        if score >= min_score
    )
    assert list(zip(-top_k.scores, top_k.doc_ids)) == expected[:k]


def test_best_position_algorithm_stops_earlier_than_threshold_algorithm():
    # The same 400 documents rank highest in eight lists, each starting with a different 50 of them. After 50
    # sorted accesses, all 400 positions have been seen. The ninth list adds a non-top-k candidate per access.
    impacts = np.ones((9, 5400), np.int64)
    impacts[:8, :400] = [np.roll(np.arange(2000, 1600, -1), 50 * n) for n in range(8)]
    impacts[8, 400:] = 100
    top_k = build_impact_lists(impacts, np.arange(5400)).top(
        np.arange(9), np.ones(9, np.int64), 400
    )
    assert (
        top_k.doc_ids.tolist()
        == (-impacts.sum(axis=0)).argsort(kind="stable")[:400].tolist()
    )

    last_read_thresholds = -np.sort(-impacts, axis=1).sum(axis=0)
    assert (
        top_k.scored - 400 < 64
        and np.argmax(last_read_thresholds < top_k.scores[-1]) > 200
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [ranking.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "joined"]
)
def test_top_k_across_shards_and_blocks_matches_brute_force(
    many_tasks, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(ranking, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(ranking, "_SHARDS_PER_TASK", 8)
    rng = Random(1)
    texts = [generate_text(rng, rng.randint(1, 200), 500) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        *[texts[0]] * 150,
        "wa " * 70_000,
        "snake_case 3D-Éx\x7fé",
    ]
    queries = dict(
        enumerate(
            [
                *texts[:20],
                *EDGE_CASE_TEXTS,
                "CASE,3d éx",
                "unheard",
                generate_text(rng, 50_000, 500),
            ]
        )
    )
    rows = [*queries.items(), (None, "wa"), (0, "a lesser text"), (1, queries[1])]
    index = build_inverted_index(documents(many_tasks, texts), shard_bytes=6000)
    assert index.shard_count > 30
    queries_df = make_df(
        many_tasks, rows, "query_id bigint, text string, doc_id string, block string"
    ).coalesce(2)
    assert sorted(
        collect_tuples(rank_documents(index, queries_df, k=7, block_terms=700))
    ) == brute_force_top_k(texts, queries, 7)


def test_reopened_index_returns_no_hits_for_term_in_every_document(spark, tmp_path):
    texts = [*["all"] * 600, "all but one"]
    build_inverted_index(documents(spark, texts), path := f"{tmp_path}/index")
    queries = {1: "all", 2: "all one"}
    hits_df = rank_documents(
        open_inverted_index(spark, path),
        make_df(spark, queries.items(), "query_id bigint, text string"),
    )
    assert collect_tuples(hits_df) == brute_force_top_k(texts, queries, 50)
    assert [hit[:3] for hit in collect_tuples(hits_df)] == [(2, 1, 600)]


def test_empty_index_returns_no_hits(spark):
    index = build_inverted_index(documents(spark, [None, "", "?!"], 1))
    assert (
        rank_documents(
            index, make_df(spark, [(1, "word")], "query_id bigint, text string")
        ).collect()
        == []
    )
