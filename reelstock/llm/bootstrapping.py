"""Entity set expansion by bootstrapping from seed entities and their context patterns.

Patterns and instances are scored alternately, as in Snowball (Agichtein and Gravano, DL 2000).
A pattern's confidence is its precision for one kind over its distinct instances. An instance's
confidence is the probability that at least one of its patterns is correct (noisy-OR). Each pattern is
assigned a single kind, so generic contexts that match many kinds get low confidence.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log, struct

from reelstock.operators.skew import find_hot_keys, salted_join
from reelstock.workspace import materialize_with_count


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings for confidence scoring and convergence.

    ``smoothing`` is a pseudocount added to each pattern's instance count. With the defaults, a pattern
    needs five distinct seeds and no unknown instances to reach ``min_confidence``. The confidence of a
    discovered instance is multiplied by ``damping``, so evidence weakens with each iteration.
    The loop stops when an iteration adds no instances, or after ``iterations`` if that is set.
    """

    iterations: int | None = None
    min_confidence: float = 0.7
    smoothing: float = 2.0
    damping: float = 0.95


def _select_most_likely_kind(
    scores: DataFrame, key: str, confidence: Column
) -> DataFrame:
    best = F.max(struct(confidence.alias("confidence"), "kind")).alias("best")
    return scores.groupBy(key).agg(best).select(key, "best.kind", "best.confidence")


def _exact_sum(value: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(value.cast("decimal(20, 12)")).cast("double")


def discover_instances(
    occurrences: DataFrame,
    seeds: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return ``instance``, ``kind`` and ``confidence`` for non-seed instances matched by trusted patterns.

    ``occurrences`` has ``pattern`` and ``instance``, and ``seeds`` has ``instance`` and ``kind``.
    Both inputs are deduplicated. Ties between kinds go to the one that sorts last.
    """
    edges, edge_count = materialize_with_count(
        occurrences.select("pattern", "instance").distinct(), "contexts"
    )
    hot_patterns, hot_instances = (
        find_hot_keys(edges, key, edge_count) for key in ("pattern", "instance")
    )
    instance_counts = edges.groupBy("pattern").agg(F.count("*").alias("instances"))
    seeds = _select_most_likely_kind(seeds, "instance", lit(1.0))

    discovered, discovered_count = seeds.limit(0), 0
    for _ in islice(count(), settings.iterations):
        support = (
            salted_join(
                edges, seeds.unionByName(discovered), "instance", hot=hot_instances
            )
            .groupBy("pattern", "kind")
            .agg(_exact_sum(col("confidence")).alias("support"))
            .join(instance_counts, "pattern")
        )
        precision = col("support") / (col("instances") + settings.smoothing)
        trusted = _select_most_likely_kind(
            support.filter(precision >= settings.min_confidence), "pattern", precision
        )
        log_error_probs = (
            salted_join(edges, trusted, "pattern", hot=hot_patterns)
            .groupBy("instance", "kind")
            .agg(
                _exact_sum(log(greatest(1 - col("confidence"), lit(1e-9)))).alias(
                    "log_doubt"
                )
            )
        )
        instances = _select_most_likely_kind(
            log_error_probs, "instance", settings.damping * (1 - exp("log_doubt"))
        )
        previous_count = discovered_count
        discovered, discovered_count = materialize_with_count(
            instances.join(seeds, "instance", "left_anti"), "instances"
        )
        if discovered_count <= previous_count:
            break
    return discovered
