"""Test that duplicate texts and repeated ID checks do not cause redundant work."""

from random import Random

import pyarrow as pa
import pytest

from reelstock.llm import jaccard
from reelstock.llm.corpus import deduplicate_by_id
from tests.llm.support import documents, generate_text
from tests.support import collect_tuples


@pytest.mark.parametrize("known_originals", [0, 1, 100])
def test_links_are_independent_of_broadcast_originals_limit(
    spark, monkeypatch, known_originals
):
    monkeypatch.setattr(jaccard, "MAX_BROADCAST_ORIGINALS", known_originals)
    long_text, short_text, unique_text = (
        generate_text(Random(seed), num_words, 500)
        for seed, num_words in enumerate((200, 60, 60))
    )
    texts = [
        *[long_text] * 20,
        long_text.upper(),
        f"{long_text} more",
        *[short_text] * 3,
        unique_text,
        None,
        "",
    ]
    joined_df = jaccard.jaccard_join(documents(spark, texts)).orderBy("doc_id")
    expected = [(0, 21)] * 22 + [(22, 2)] * 3 + [(25, 0), (26, 0), (27, 0)]
    assert collect_tuples(joined_df.select("component_id", "n_links")) == expected


def test_duplicates_of_known_original_have_no_postings():
    batch = pa.record_batch(
        {"doc_id": [7, 3, 8, 9], "text": ["a b c", "A  b c", "d e", "d e"]}
    )
    digest = jaccard._digests(*jaccard._shingle_sets(batch["text"], 2))[0]
    assert jaccard._postings(batch, 2, {digest: 3})[1].tolist() == [3, 3, 8, 9]
    assert [
        len(column) for column in jaccard._postings(batch.slice(0, 1), 2, {digest: 3})
    ] == [0, 0]


def test_id_check_is_cached_but_reruns_for_derived_dataframe(spark, monkeypatch):
    docs_df = deduplicate_by_id(documents(spark, ["a", "b"]))
    with monkeypatch.context() as patch:
        patch.setattr(
            type(docs_df),
            "isEmpty",
            lambda _: pytest.fail("The IDs were checked again."),
        )
        deduplicate_by_id(docs_df)
    assert sorted(collect_tuples(deduplicate_by_id(docs_df.union(docs_df)))) == [
        (0, "a"),
        (1, "b"),
    ]


def test_only_candidate_documents_are_fully_indexed(spark, monkeypatch):
    def postings_spy(
        batch, width, originals_by_digest, build_postings=jaccard._postings
    ):
        indexed_count.add(len(batch))
        return build_postings(batch, width, originals_by_digest)

    indexed_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(jaccard, "_postings", postings_spy)
    monkeypatch.setattr(jaccard, "MAX_BROADCAST_ORIGINALS", 0)
    unique_texts = [generate_text(Random(seed), 80) for seed in range(200)]
    groups_df = jaccard.jaccard_groups(
        documents(
            spark, [*unique_texts, f"{unique_texts[0]} more", *[unique_texts[1]] * 100]
        )
    )
    assert [row.component_id for row in groups_df.orderBy("doc_id").collect()] == [
        *range(200),
        0,
        *[1] * 100,
    ]
    assert 2 <= indexed_count.value < 10
