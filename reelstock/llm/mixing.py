"""Resample corpus sources to match target mixture weights.

Each source is assigned a target word count. Its documents are repeated for as many full epochs as fit
in the target, and balanced sampling selects those that get one extra copy. Only IDs and sizes are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    struct,
    when,
)

from reelstock.llm.arrays import Batches, slice_batches_by_bytes
from reelstock.llm.corpus import load_corpus_table, deduplicate_by_id
from reelstock.llm.cube import BLOCK_UNITS, balanced_sample
from reelstock.llm.tokens import count_tokens
from reelstock.operators.ordering import number_rows, running_sum, scan_in_order
from reelstock.operators.skew import salted_join
from reelstock.workspace import materialize, materialize_with_metrics

WEIGHT_CYCLE = (5, 2, 1)
MAX_BROADCAST_SOURCES = 100_000

Weighting = Callable[[DataFrame], DataFrame]


def cycling_weights(cycle: Sequence[float] = WEIGHT_CYCLE) -> Weighting:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, [asc_nulls_last("source")], "weight")
        return numbered.withColumn(
            "weight", lit(list(cycle))[(col("weight") - 1) % len(cycle)]
        )

    return assign_weights


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weighting:
    """Assign ``weights`` by source name, using ``default_weight`` for unlisted and null sources."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_map = map_from_arrays(
            lit(list(weights)), lit(list(map(float, weights.values())))
        )
        return sources.withColumn(
            "weight", coalesce(weight_map[col("source")], lit(default_weight))
        )

    return assign_weights


def _sizes(batches: Batches) -> Batches:
    for batch in slice_batches_by_bytes(batches):
        yield batch.drop_columns("text").append_column(
            "size", pa.array(count_tokens(batch["text"]))
        )


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate ``budget`` by weight, capping each source at ``max_epochs`` and redistributing the excess.

    Sources reach their caps in order of cap-to-weight ratio. Each source yields a candidate rate by
    assuming earlier sources are capped and the rest share the remaining budget. The maximum is the true rate.
    """
    cap = max_epochs * col("source_size").cast("double")
    weight = col("weight").cast("double")
    weighted = sources.filter(weight > 0)
    (total_weight,) = weighted.agg(F.sum(weight)).first()
    running_totals = scan_in_order(
        weighted,
        [cap / weight, "source"],
        limits=running_sum(cap),
        weights=running_sum(weight),
    )
    remaining_weight = greatest(lit(total_weight) - col("weights"), lit(0.0)) + weight
    (rate,) = running_totals.agg(
        F.max((budget - (col("limits") - cap)) / remaining_weight)
    ).first()
    return sources.withColumn(
        "target", least(cap, greatest(weight, lit(0.0)) * (rate or 0.0))
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting = cycling_weights(),
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
    block_units: int = BLOCK_UNITS,
) -> DataFrame:
    """Compute the ``copies`` of each document needed for a mix of ``budget`` times the corpus word count.

    ``weighting`` adds a ``weight`` column to a table of ``source`` and ``source_size``. Returns one row
    per document (see ``deduplicate_by_id``) with ``doc_id``, ``source``, ``size`` in words, the source's
    ``source_size`` and ``target``, ``copies`` (at most ``max_epochs``) and ``taken`` (words sampled).

    Documents are never split, so a source misses its target by at most half of one document. Null is
    treated as a regular source, and documents with no words are not sampled. Long texts are not
    truncated, size ties are broken by ID, other columns are ignored, and empty input returns no rows.
    """
    sizes = materialize(
        deduplicate_by_id(docs, "source").mapInArrow(
            _sizes, "doc_id long, source string, size long"
        ),
        "sizes",
    )
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("members")
    )
    sources, metrics = materialize_with_metrics(
        weighting(totals), "sources", words=F.sum("source_size"), sources=count("*")
    )
    # Wrap the join key in an array to make the join null-safe.
    stratum = array("source").alias("stratum")
    targets = _with_targets(
        sources, budget * (metrics["words"] or 0), max_epochs
    ).select(stratum, "source_size", "members", "target")
    if metrics["sources"] <= MAX_BROADCAST_SOURCES:
        units = sizes.select("*", stratum).join(broadcast(targets), "stratum")
    else:
        units = salted_join(sizes.select("*", stratum), targets, "stratum")

    epochs = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    units = units.withColumns({"whole": floor(epochs), "chance": epochs % 1})
    copies = col("whole") + col("chance").cast("long")
    return balanced_sample(units, seed, block_units).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
    )


def upsample_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` according to the ``copies`` for its ``doc_id`` in ``mix``."""
    rows = docs.select("doc_id", struct("*").alias("row"))
    with_copies = rows.join(
        mix.filter(col("copies") > 0).hint("shuffle_hash"), "doc_id"
    )
    return with_copies.select(inline(array_repeat("row", col("copies").cast("int"))))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with cycling 5:2:1 weights to 150% of the corpus word count, at most two epochs each."""
    return mix_sources(load_corpus_table(spark, data_dir))
