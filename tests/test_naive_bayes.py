"""Compare Naive Bayes predictions with a brute-force Python reference implementation."""

import math
from collections import Counter
from random import Random

import pytest

from reelstock.models import naive_bayes
from tests.support import make_df, get_physical_plan, collect_tuples

TRAINING_SCHEMA = "label string, tokens array<string>"
TARGETS_SCHEMA = "place int, tokens array<string>"


def reference_predict(training_rows: list[tuple], tokens: list | None) -> str:
    class_counts = Counter(label for label, _ in training_rows)
    token_counts = Counter(
        (label, token)
        for label, row_tokens in training_rows
        for token in set(row_tokens)
    )
    token_totals = Counter(label for label, _ in token_counts.elements())
    vocabulary = {token for _, token in token_counts}
    known_tokens = vocabulary & set(tokens or ())

    def neg_log_posterior(label: str) -> float:
        likelihoods = (
            (token_counts[label, token] + 0.1)
            / (token_totals[label] + 0.1 * len(vocabulary))
            for token in known_tokens
        )
        return -math.log(class_counts[label]) - math.fsum(map(math.log, likelihoods))

    candidates = sorted(
        {label for label, token in token_counts if token in known_tokens}
    )
    return min(
        candidates,
        key=neg_log_posterior,
        default=max(sorted(class_counts), key=class_counts.get),
    )


@pytest.mark.parametrize("broadcast_entries", [0, 60, 10_000])
def test_predictions_are_independent_of_broadcast_limit(
    spark, monkeypatch, broadcast_entries
):
    monkeypatch.setattr(naive_bayes, "MAX_BROADCAST_ENTRIES", broadcast_entries)
    monkeypatch.setattr(naive_bayes, "_SLICE_ENTRIES", 50)
    rng = Random(4)
    documents = [
        [str(int(300 ** rng.random())) for _ in range(rng.randint(0, 9))]
        for _ in range(400)
    ]
    training_rows = [(rng.choice("aabcdé"), tokens) for tokens in documents[:200]]
    training_rows += [("z", ["tie"]), ("y", ["tie"])]
    test_documents = [*documents[200:], documents[200], None, ["unknown"], ["tie"]]
    predictions_df = naive_bayes.predict_class(
        make_df(spark, training_rows, TRAINING_SCHEMA),
        make_df(spark, enumerate(test_documents), TARGETS_SCHEMA),
    )
    assert sorted(collect_tuples(predictions_df)) == [
        (n, reference_predict(training_rows, tokens))
        for n, tokens in enumerate(test_documents)
    ]


def test_rows_with_common_tokens_are_scored_without_a_shuffle(many_tasks):
    training_df = make_df(
        many_tasks, [("a", ["x", "y"]), ("b", ["y", "z"])], TRAINING_SCHEMA
    )
    predictions_df = naive_bayes.predict_class(
        training_df, many_tasks.range(1).selectExpr("array('z') AS tokens")
    )
    assert "Exchange" not in get_physical_plan(predictions_df) and collect_tuples(
        predictions_df
    ) == [("b",)]
