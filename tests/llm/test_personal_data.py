"""Tests for PII detection, pattern bootstrapping and masking. All addresses and numbers are synthetic."""

import math
import re
from collections import Counter, defaultdict
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstock.llm.bootstrapping import BootstrapSettings, discover_instances
from reelstock.llm.personal_data import (
    DETECTORS,
    find_personal_data,
    mask_personal_data,
    personal_data_report,
)
from reelstock.llm.spans import detect
from tests.llm.support import (
    documents,
    generate_text,
    load_sample_texts,
    summarize_detections,
)
from tests.support import make_df, collect_tuples


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m[0].split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 12 <= len(extract_digits(m[0])) <= 19
        and passes_luhn(extract_digits(m[0])),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda m: 9 <= len(extract_digits(m[0])) <= 15,
    ),
}


@settings(max_examples=2000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@.+- ()1", "0000", "255.", "256", ".7", "@b.c", "4242 4242"]
        ),
        max_size=20,
    )
)
def test_linear_time_patterns_match_reference_regexes(parts):
    text = "".join(parts)
    assert [tuple(span.values()) for span in detect(text, DETECTORS)] == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in filter(is_valid, re.finditer(pattern, text))
    ]


def test_report_includes_all_detected_spans(spark, sample_dir, awkward_corpus):
    for data_dir in (sample_dir, awkward_corpus):
        expected = {
            doc_id: summarize_detections(text, REFERENCE_DETECTORS)
            for doc_id, text in load_sample_texts(data_dir).items()
        }
        assert {
            row[0]: row[1:] for row in personal_data_report(spark, data_dir).collect()
        } == expected


def test_masks_unseen_identifiers_found_in_seed_contexts(many_tasks):
    rng = Random(4)
    texts = [
        "please write to jo(at)mail.test, thanks",
        "or call us on 030 555 0199 today",
        "it was jo(at)mail.test who said so",
        "we read the 1990s-era novel",
        "write to everyone you know",
        *(
            f"{generate_text(rng, 9)} write to u{n}@mail.test {generate_text(rng, 9)}"
            for n in range(12)
        ),
        *(
            f"{generate_text(rng, 9)} call us on +49 30 555 01{n:02} {generate_text(rng, 9)}"
            for n in range(12)
        ),
        *(
            f"{generate_text(rng, 9)} the {candidate} {generate_text(rng, 9)}"
            for n in range(12)
            for candidate in (f"10.0.0.{n}", f"model-{n}")
        ),
    ]
    masked = dict(collect_tuples(mask_personal_data(documents(many_tasks, texts))))
    assert [masked[n] for n in range(5)] == [
        "please write to [LIKELY_EMAIL], thanks",
        "or call us on [LIKELY_PHONE] today",
        "it was [LIKELY_EMAIL] who said so",
        *texts[3:5],
    ]
    assert sum("model-" in text for text in masked.values()) == 12


def test_masks_short_and_alphabetic_identifiers_after_long_context_word(spark):
    context_word = "long" * 20
    unseen = ["jo_doe", "Jo Al Doe", "u4711"]
    texts = [
        f"{context_word} {candidate} now"
        for candidate in [*unseen, "everyone", *(f"u{n}@mail.test" for n in range(20))]
    ]
    masked = dict(collect_tuples(mask_personal_data(documents(spark, texts))))
    assert [masked[n] for n in range(4)] == [
        *[f"{context_word} [LIKELY_EMAIL] now"] * 3,
        texts[3],
    ]


def test_discovered_instances_induce_further_patterns(spark):
    seeds = [(f"seed{n}", "email") for n in range(40)]
    contexts = [("first", name) for name, _ in seeds]
    contexts += [("second", "far"), ("one seed", "seed0"), ("one seed", "x")] * 9
    contexts += [
        (pattern, f"near{n}")
        for pattern in ("first", "also", "second")
        for n in range(14)
    ]
    contexts += [("also", name) for name, _ in seeds]
    graph = (
        make_df(spark, contexts, "pattern string, instance string"),
        make_df(spark, seeds, "instance string, kind string"),
    )
    first_hop = {f"near{n}" for n in range(14)}
    assert {
        row.instance
        for row in discover_instances(*graph, BootstrapSettings(iterations=1)).collect()
    } == first_hop
    assert {
        row.instance for row in discover_instances(*graph).collect()
    } == first_hop | {"far"}


def reference_bootstrap(
    edges: set[tuple[str, str]], seeds: dict[str, str]
) -> dict[str, tuple[float, str]]:
    def select_best_kinds(
        scores: dict[tuple[str, str], float],
    ) -> dict[str, tuple[float, str]]:
        ranked = sorted((score, kind, key) for (key, kind), score in scores.items())
        return {key: (score, kind) for score, kind, key in ranked}

    pattern_degrees = Counter(pattern for pattern, _ in edges)
    discovered = {}
    while True:
        known, support = (
            discovered | {seed: (1.0, kind) for seed, kind in seeds.items()},
            Counter(),
        )
        for pattern, instance in edges:
            if instance in known:
                support[pattern, known[instance][1]] += known[instance][0]
        precisions = {
            key: total / (pattern_degrees[key[0]] + 2) for key, total in support.items()
        }
        trusted_patterns = select_best_kinds(
            {key: value for key, value in precisions.items() if value >= 0.7}
        )
        error_probs = defaultdict(list)
        for pattern, instance in edges:
            if pattern in trusted_patterns and instance not in seeds:
                error_probs[instance, trusted_patterns[pattern][1]].append(
                    1 - trusted_patterns[pattern][0]
                )
        previous = discovered
        discovered = select_best_kinds(
            {key: 0.95 * (1 - math.prod(probs)) for key, probs in error_probs.items()}
        )
        if len(discovered) <= len(previous):
            return discovered


def test_confidence_scores_match_python_reference(spark):
    rng = Random(4)
    edges = {
        (f"before {kind} {pattern}", f"{kind} {number}")
        for kind in ("email", "phone")
        for pattern in range(12)
        for number in rng.sample(range(40), rng.randint(6, 17))
    }
    seeds = {
        f"{kind} {number}": kind for kind in ("email", "phone") for number in range(29)
    }
    discovered_df = discover_instances(
        make_df(spark, sorted(edges) * 2, "pattern string, instance string"),
        make_df(spark, seeds.items(), "instance string, kind string"),
    )
    expected = reference_bootstrap(edges, seeds)
    assert len(expected) > 5
    assert {
        row.instance: (pytest.approx(row.confidence), row.kind)
        for row in discovered_df.collect()
    } == expected


def test_confidence_ties_resolve_to_alphabetically_last_kind(spark):
    seeds = [
        (f"{kind} {number}", kind) for kind in ("email", "phone") for number in range(9)
    ]
    edges = [(kind, instance) for seed, kind in seeds for instance in (seed, "either")]
    discovered_df = discover_instances(
        make_df(spark, edges, "pattern string, instance string"),
        make_df(spark, seeds, "instance string, kind string"),
        BootstrapSettings(iterations=1),
    )
    assert collect_tuples(discovered_df.select("instance", "kind")) == [
        ("either", "phone")
    ]


def test_overlapping_spans_are_masked_once_and_long_runs_stay_fast(spark):
    texts = [
        "🎞 +0000 0000 0000!",
        None,
        "",
        "@ " + "7" * 300_000,
        "a" * 300_000 + "@",
        "1." + "0" * 9000 + ".3.4",
    ]
    masked = dict(collect_tuples(mask_personal_data(documents(spark, texts))))
    assert [masked[n] for n in range(6)] == ["🎞 [PHONE]!", *texts[1:5], "[IP]"]
    (spans,) = find_personal_data(documents(spark, texts[:1])).select("spans").first()
    assert spans == [("phone", 2, 17), ("card", 3, 17)]
