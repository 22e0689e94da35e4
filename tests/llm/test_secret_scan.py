"""Tests for secret scanning. All credentials are synthetic and come from a seeded random generator."""

import math
import re
import string
from collections import Counter
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelstock.llm.secret_scan import (
    ALLOW_LIST,
    CLASSES,
    find_secrets,
    peak_entropy,
    secret_report,
    threshold,
)
from tests.llm.support import documents, load_sample_texts, summarize_detections

REFERENCE_DETECTORS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}
ALPHABETS = {
    "hex": "0123456789ABCDEF",
    "upper": string.ascii_uppercase + string.digits,
    "lower": string.ascii_lowercase + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
}


def detect_secret_kinds(spark, texts, **options) -> list[list[str]]:
    rows = sorted(find_secrets(documents(spark, texts), **options).collect())
    return [[span.kind for span in row.spans] for row in rows]


@given(st.text("abcdefg", max_size=60), st.integers(1, 12))
def test_incremental_peak_entropy_matches_brute_force(text, window_size):
    window_counts = (
        Counter(text[n : n + window_size]).values()
        for n in range(len(text) - window_size + 1)
    )
    entropies = (
        -sum(count / window_size * math.log2(count / window_size) for count in counts)
        for counts in window_counts
    )
    assert peak_entropy(text, window_size) == pytest.approx(
        max(entropies, default=0), abs=1e-9
    )


def test_report_includes_all_detected_spans_and_ignores_prose(
    spark, sample_dir, awkward_corpus
):
    for data_dir in (sample_dir, awkward_corpus):
        texts = load_sample_texts(data_dir)
        report = secret_report(spark, data_dir).collect()
        assert len(report) == len(texts)
        for doc_id, *metrics, spans in report:
            regex_spans = ",".join(
                span for span in spans.split(",") if not span.startswith("entropy")
            )
            assert (*metrics, regex_spans) == summarize_detections(
                texts[doc_id], REFERENCE_DETECTORS
            )
            assert regex_spans or not spans


def test_detects_random_keys_with_correct_character_class(spark):
    rng, class_names = Random(5), [*ALPHABETS] * 100
    detected_kinds = detect_secret_kinds(
        spark,
        [
            f"é use {''.join(rng.choices(ALPHABETS[name], k=40))} now"
            for name in class_names
        ],
    )
    assert sum(
        kinds == [f"entropy_{name}"] for name, kinds in zip(class_names, detected_kinds)
    ) >= 0.97 * len(class_names)


def test_detects_padded_keys_and_applies_allow_list_only_to_entropy_findings(spark):
    key = "".join(Random(6).choices(ALPHABETS["base64"], k=40))
    cases = {
        "x" * 200_000 + key + "x" * 500: ["entropy_base64"],
        "ab12" * 20: ["hex"],
        "Donaudampfschifffahrtsgesellschaft": [],
        f"sha256-{key}": [],
        f"{key}EXAMPLE": [],
        f"public_{key}": [],
        f"token = public_{key}": ["assign"],
        string.ascii_letters + string.digits: [],
    }
    assert detect_secret_kinds(
        spark, cases, allow_list=[*ALLOW_LIST, "^public_"]
    ) == list(cases.values())


def test_detects_keys_shorter_than_entropy_window(spark):
    rng = Random(7)
    keys = [
        "".join(rng.sample(alphabet, 16) * 2)[:size]
        for alphabet in ALPHABETS.values()
        for size in range(16, 24)
    ]
    keys += [
        "".join(rng.choices(ALPHABETS["base64"], k=size))
        for size in range(16, 24)
        for _ in range(30)
    ]
    keys = [key for key in keys if re.search("[0-9]", key)]
    assert sum(map(bool, detect_secret_kinds(spark, keys))) >= 0.93 * len(keys) > 200


def test_allow_listed_word_earlier_in_url_does_not_suppress_key(spark):
    key = "".join(Random(6).choices(ALPHABETS["base64"], k=40))
    texts = [f"https://api.example/v1/{key}", f"https://api.shop/v1/{key}example"]
    assert detect_secret_kinds(spark, texts) == [["entropy_base64"], []]


def test_entropy_spans_match_brute_force(spark):
    rng = Random(8)
    alphabets = [
        alphabet[-size:] + "0aA"[: size % 4]
        for alphabet in ALPHABETS.values()
        for size in (9, 16, 23, 64)
    ]
    texts = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(12, 60)))
        for _ in range(300)
    ]

    def compute_expected_spans(text: str) -> set:
        kind_by_span = {}
        for char_class in CLASSES:
            for run in re.finditer(f"[{char_class.alphabet}]{{16,}}", text):
                size = min(char_class.window, len(run[0]))
                window_counts = (
                    Counter(run[0][n : n + size]).values()
                    for n in range(len(run[0]) - size + 1)
                )
                max_entropy = max(
                    sum(n / size * math.log2(size / n) for n in counts)
                    for counts in window_counts
                )
                has_required_chars = all(
                    re.search(f"[{char_range}]", run[0])
                    for char_range in char_class.parts
                )
                if has_required_chars and max_entropy >= threshold(char_class, size):
                    kind_by_span.setdefault(run.span(), f"entropy_{char_class.name}")
        return {(kind, *span) for span, kind in kind_by_span.items()}

    rows = sorted(find_secrets(documents(spark, texts), allow_list=[]).collect())
    actual = [{span[:3] for span in row.spans if span.bits} for row in rows]
    assert (
        actual == list(map(compute_expected_spans, texts))
        and 50 < sum(map(bool, actual)) < 250
    )
