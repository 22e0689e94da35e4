"""Test phrase counts and collocations against a brute-force Python n-gram counter."""

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from reelstock.llm import phrase_counts
from reelstock.llm.collocations import cohesion, mine_collocations
from reelstock.llm.phrase_counts import frequent_phrases
from reelstock.llm.rabin_karp import WordChunk
from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support import make_df, collect_tuples

SCHEMA = "lang string, text string, count string, phrase string"


def reference_ngram_counts(rows: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for size in range(1, max_words + 1):
                ngrams = zip(*(words[offset:] for offset in range(size)))
                counts.update(
                    ("und" if lang is None else lang, ngram) for ngram in ngrams
                )
    return counts


def reference_collocation_ranking(
    rows: list[tuple], min_count: int, max_words: int, percent: int
) -> list[tuple]:
    counts = reference_ngram_counts(rows, max_words)
    totals = Counter()
    subsumed = set()
    scored = []
    for (lang, ngram), count in counts.items():
        totals[lang] += count * (len(ngram) == 1)
        if count >= min_count:
            subphrases = {
                ngram[i:j] for j in range(len(ngram) + 1) for i in range(j)
            } - {ngram}
            subsumed |= {
                (lang, subphrase)
                for subphrase in subphrases
                if 100 * count >= percent * counts[lang, subphrase]
            }
    for (lang, ngram), count in counts.items():
        if count >= min_count and len(ngram) > 1 and (lang, ngram) not in subsumed:
            splits = [
                (k, counts[lang, ngram[:k]], counts[lang, ngram[k:]])
                for k in range(1, len(ngram))
            ]
            score, _, *split_counts = min(
                (1000 * count * totals[lang] // (x * y), k, x, y) for k, x, y in splits
            )
            scored.append(
                (lang, " ".join(ngram), count, *split_counts, totals[lang], score)
            )
    ranks, ranked = Counter(), []
    for lang, *rest in sorted(
        scored, key=lambda row: (row[0], -row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        ranked.append((lang, ranks[lang], *rest))
    return ranked


def edge_case_rows() -> list[tuple]:
    random = Random(3)
    texts = [
        generate_text(random, 60, 12).replace(
            "wa ", random.choice(["wa, ", "WA\t ", "wa\r"])
        )
        for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "New York City. new york",
        "la " * 9,
        "～ a;🎞 a",
        "É É\xa0é",
        "a b c d e f g",
        "?!",
    ] * 16
    rows = [
        (("en", "de", None, "und", "")[n % 5], text) for n, text in enumerate(texts)
    ]
    return [
        *rows,
        ("en", generate_text(random, 80_000, 40)),
        ("xx", "."),
        ("yy", "lone"),
    ]


@pytest.mark.parametrize(
    "steering",
    [{}, {"stretch_bytes": 900, "key_bits": 3}],
    ids=["plain", "short stretches and collisions"],
)
def test_phrase_counts_match_reference(many_tasks, monkeypatch, steering):
    monkeypatch.setattr(phrase_counts, "MAX_BITMAP_BITS", 64 if steering else 1 << 20)
    counts = reference_ngram_counts(edge_case_rows(), 5)
    phrases_df, totals_df = frequent_phrases(
        make_df(many_tasks, edge_case_rows(), SCHEMA).coalesce(3), 3, 5, **steering
    )
    assert sorted(collect_tuples(phrases_df)) == sorted(
        (lang, " ".join(ngram), count)
        for (lang, ngram), count in counts.items()
        if count >= 3
    )
    assert dict(collect_tuples(totals_df)) == Counter(
        lang for lang, _ in reference_ngram_counts(edge_case_rows(), 1).elements()
    )


@pytest.mark.parametrize(
    ("min_count", "max_words", "percent"), [(3, 5, 100), (6, 3, 60)]
)
def test_ranks_scores_and_tie_breaks_match_reference(
    many_tasks, min_count, max_words, percent
):
    collocations_df = mine_collocations(
        make_df(many_tasks, edge_case_rows(), SCHEMA).coalesce(3),
        min_count,
        max_words,
        percent,
    )
    assert sorted(collect_tuples(collocations_df)) == reference_collocation_ranking(
        edge_case_rows(), min_count, max_words, percent
    )


def test_phrase_fingerprints_are_position_independent():
    first_chunk, second_chunk = (
        WordChunk.of_texts("en", pa.array([text]))
        for text in ("a b c a b", "x. y  A\tb")
    )
    assert (
        first_chunk.fingerprints(2)[0]
        == first_chunk.fingerprints(2)[3]
        == second_chunk.fingerprints(2)[2]
    )
    assert (
        len(
            {
                *first_chunk.fingerprints(2),
                WordChunk.of_texts("de", pa.array(["a b"])).fingerprints(2)[0],
            }
        )
        == 4
    )


def test_phrases_with_colliding_fingerprints_are_counted_separately():
    # The Thue-Morse word and its complement collide under every polynomial hash modulo 2 ** 64.
    texts = [
        " ".join(letters[n.bit_count() % 2] for n in range(2048))
        for letters in ("ab", "ba")
    ]
    chunk = WordChunk.of_texts("en", pa.array(texts))
    fingerprints, _, counts = chunk.tally(
        np.flatnonzero(chunk.within_pieces(2048)), 2048
    )
    assert fingerprints[0] == fingerprints[1] and counts.tolist() == [1, 1]


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [
        (10**13 + 1, 10**13 + 7, 3 * 10**13 + 3, 3 * 10**14 + 209 + n) for n in range(3)
    ]
    df = make_df(spark, rows, "a bigint, l bigint, r bigint, n bigint")
    scores = collect_tuples(df.select(cohesion(*map(col, df.columns))))
    assert (
        sorted(scores)
        == [(1000 * a * n // (x * y),) for a, x, y, n in rows]
        == [(9999,), *[(10_000,)] * 2]
    )
