"""Naive Bayes with counts stored in a table, so the number of classes and tokens is unbounded.

Common tokens occur in most rows and most classes, so a join would copy long class lists to every
row. Their weights are broadcast instead, up to a size limit, and rows are scored map-side.
Only the short class lists of any remaining rare tokens are joined.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    flatten,
    lit,
    log,
    log1p,
    min_by,
    size,
    struct,
    xxhash64,
)

import reelstock
from reelstock.operators.skew import find_hot_keys, salted_join
from reelstock.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Maximum number of (token, class) pairs to broadcast.
MAX_BROADCAST_ENTRIES = 1_000_000

_SMOOTHING = 0.1
# Store gains as fixed-point integers (millionths) so that sums are order-independent.
_GAIN_UNITS = 1_000_000
_SLICE_ENTRIES = 250_000

# Pickle the package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(reelstock)


def _compute_token_weights(train_df: DataFrame) -> tuple[DataFrame, str | None]:
    """Return each ``token`` with its weights in the ``classes`` it occurs in, and the majority class.

    A row with n known tokens scores ``prior + n * floor`` for a class, plus the ``gain`` of each
    token observed in that class. ``sightings`` is the token's total count across all classes.
    """
    # Append a null sentinel token to count the examples in each class.
    tokens = explode(array_append(array_distinct("tokens"), lit(None).cast("string")))
    counts, metrics = materialize_with_metrics(
        train_df.select("label", tokens.alias("token"))
        .groupBy("label", "token")
        .count(),
        "token-counts",
        entries=count("*"),
        vocabulary=count_distinct("token"),
        commonest=min_by("label", struct(-col("count"), "label")),
    )
    example_count = F.max("count")
    smoothed_total = F.sum("count") - example_count + _SMOOTHING * metrics["vocabulary"]
    class_weights = counts.groupBy("label").agg(
        log(example_count).alias("prior"),
        (-log(smoothed_total / _SMOOTHING)).alias("floor"),
    )
    gain = (log1p(col("count") / _SMOOTHING).cast("decimal(8, 6)") * _GAIN_UNITS).cast(
        "int"
    )
    token_gains = counts.filter(col("token").isNotNull()).withColumn("gain", gain)
    token_weights = (
        salted_join(
            token_gains,
            class_weights,
            "label",
            hot=find_hot_keys(token_gains, "label", metrics["entries"]),
        )
        .groupBy("token")
        .agg(
            collect_list(struct("label", "prior", "floor", "gain")).alias("classes"),
            F.sum("count").alias("sightings"),
        )
    )
    return materialize(token_weights, "token-evidence"), metrics["commonest"]


def _parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.arange(len(lists)).repeat(lists.value_lengths().fill_null(0).to_numpy())


def _encode_classes(entries: pa.StructArray) -> tuple[np.ndarray, pa.StructArray]:
    """Return each entry's integer class code, assigned in label order, and one entry per class."""
    ranks = pc.rank(entries.field("label"), tiebreaker="dense").to_numpy()
    _, first_indices, codes = np.unique(ranks, return_index=True, return_inverse=True)
    return codes, entries.take(first_indices)


@dataclass(frozen=True)
class _Model:
    """Common-token weights in CSR layout. Token i's ``codes`` and ``gains`` start at ``bounds[i]``."""

    tokens: pa.Array
    bounds: np.ndarray
    codes: np.ndarray
    gains: np.ndarray
    classes: pa.StructArray

    @classmethod
    def of(cls, token_weights: DataFrame) -> _Model:
        tokens, class_lists = (
            column.combine_chunks()
            for column in token_weights.select("token", "classes").toArrow()
        )
        entries = class_lists.flatten()
        codes, classes = _encode_classes(entries)
        bounds = np.cumulative_sum(
            class_lists.value_lengths().to_numpy(), include_initial=True
        )
        return cls(
            tokens,
            bounds,
            codes.astype(np.int32),
            entries.field("gain").to_numpy(),
            classes,
        )

    def predict(
        self, tokens: pa.Array, rare_weights: pa.Array, rare_count: pa.Array
    ) -> pa.Array:
        """Return each row's top label, or null. ``rare_weights`` covers its ``rare_count`` rare tokens."""
        token_ids = pc.index_in(tokens.flatten(), self.tokens).fill_null(-1).to_numpy()
        common_rows = _parent_indices(tokens)[token_ids >= 0]
        token_ids = token_ids[token_ids >= 0]
        starts = self.bounds[token_ids]
        sizes = self.bounds[token_ids + 1] - self.bounds[token_ids]
        rare_entries = rare_weights.flatten()
        rare_rows = _parent_indices(rare_weights)
        known_counts = (
            np.bincount(common_rows, minlength=len(tokens))
            + rare_count.fill_null(0).to_numpy()
        )
        codes, classes = _encode_classes(
            pa.concat_arrays([self.classes, rare_entries.cast(self.classes.type)])
        )
        common_codes, rare_codes = np.split(codes, [len(self.classes)])
        rare_gains = rare_entries.field("gain").to_numpy()
        priors, floors = (classes.field(name).to_numpy() for name in ("prior", "floor"))

        best_codes = np.full(len(tokens), -1)
        slice_ids = (
            np.bincount(common_rows, sizes, len(tokens)).cumsum() // _SLICE_ENTRIES
        )
        for bounds in pairwise(
            [*np.unique(slice_ids, return_index=True)[1], len(tokens)]
        ):
            common_slice = slice(*common_rows.searchsorted(bounds))
            rare_slice = slice(*rare_rows.searchsorted(bounds))
            counts = sizes[common_slice]
            entry_indices = (starts[common_slice] + counts - counts.cumsum()).repeat(
                counts
            ) + np.arange(counts.sum())
            row_ids = np.concatenate(
                [common_rows[common_slice].repeat(counts), rare_rows[rare_slice]]
            )
            class_codes = np.concatenate(
                [common_codes[self.codes[entry_indices]], rare_codes[rare_slice]]
            )
            pairs = pc.dictionary_encode(row_ids * len(classes) + class_codes)
            entry_gains = np.concatenate(
                [self.gains[entry_indices], rare_gains[rare_slice]]
            )
            total_gains = np.bincount(pairs.indices.to_numpy(), entry_gains)
            row_ids, class_codes = np.divmod(pairs.dictionary.to_numpy(), len(classes))
            scores = (
                priors[class_codes]
                + known_counts[row_ids] * floors[class_codes]
                + total_gains / _GAIN_UNITS
            )
            order = np.lexsort((class_codes, -scores, row_ids))
            scored_rows, first_indices = np.unique(row_ids[order], return_index=True)
            best_codes[scored_rows] = class_codes[order[first_indices]]
        return classes.field("label").take(pa.array(best_codes, mask=best_codes < 0))


def _rare_token_threshold(token_weights: DataFrame) -> int:
    """Return the highest token frequency excluded from the broadcast, or 0 if all tokens fit.

    Collects one row per distinct frequency, so at most O(sqrt(total token count)) rows.
    """
    histogram = sorted(
        token_weights.groupBy("sightings").agg(F.sum(size("classes"))).collect(),
        reverse=True,
    )
    running_totals = accumulate(entry_count for _, entry_count in histogram)
    return next(
        (
            row[0]
            for row, total in zip(histogram, running_totals)
            if total > MAX_BROADCAST_ENTRIES
        ),
        0,
    )


def _with_rare_token_weights(
    inference_df: DataFrame, common_weights: DataFrame, rare_weights: DataFrame
) -> DataFrame:
    """Add ``_rare`` and ``_rare_count``: the class weights and count of each row's known rare tokens."""
    keyed_df = inference_df.withColumn("_text", xxhash64("tokens"))
    tokens = keyed_df.select("_text", explode("tokens").alias("token"))
    lookup_tokens, row_count = materialize_with_count(
        tokens.join(
            broadcast(common_weights.select("token")), "token", "left_anti"
        ).distinct(),
        "tokens",
    )
    matched_weights = (
        salted_join(
            lookup_tokens,
            rare_weights,
            "token",
            hot=find_hot_keys(lookup_tokens, "token", row_count),
        )
        .groupBy("_text")
        .agg(
            flatten(collect_list("classes")).alias("_rare"),
            count("*").alias("_rare_count"),
        )
    )
    return salted_join(keyed_df, matched_weights, "_text", "left").drop("_text")


def predict_class(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Predict a string ``label`` for ``inference_df``, replacing ``tokens`` with ``prediction``.

    Only classes that share a token with a row are candidates, and ties go to the lowest label. A row
    with no known token gets the majority class, or null if there is no training data.
    """
    weights, majority_class = _compute_token_weights(train_df)
    common_df = weights.filter(
        col("sightings") > (threshold := _rare_token_threshold(weights))
    )
    if threshold:
        inference_df = _with_rare_token_weights(
            inference_df, common_df, weights.filter(col("sightings") <= threshold)
        )
    else:
        empty_weights = array().cast(dict(weights.dtypes)["classes"])
        inference_df = inference_df.withColumns(
            {"_rare": empty_weights, "_rare_count": lit(0)}
        )
    broadcast_model = inference_df.sparkSession.sparkContext.broadcast(
        vars(_Model.of(common_df))
    )

    @arrow_udf("string")
    def predict_label(
        tokens: pa.Array, rare_weights: pa.Array, rare_count: pa.Array
    ) -> pa.Array:
        return _Model(**broadcast_model.value).predict(tokens, rare_weights, rare_count)

    prediction = coalesce(
        predict_label(array_distinct("tokens"), "_rare", "_rare_count"),
        lit(majority_class),
    )
    return inference_df.withColumn("prediction", prediction).drop(
        "tokens", "_rare", "_rare_count"
    )
