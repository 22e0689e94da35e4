"""Select documents that resemble a target distribution using importance resampling.

Implements Xie, Santurkar, Ma and Liang, "Data selection for language models via importance
resampling" (NeurIPS 2023). Two bag-of-n-grams models over hashed unigrams and bigrams are fitted, one
on the target and one on the full raw corpus. A document's importance weight is its likelihood ratio
under the two. Taking the top k log weights after adding Gumbel noise gives a weighted sample without
replacement.

A bag of n-grams cannot distinguish repeated phrases from distinct ones, so an extra bucket counts
4-grams that occur more than twice in the same text. The paper uses fixed-length examples. Here the
log ratio of every document is scaled by 1 / (1 + n / 512), where n is its n-gram count, so that
accumulated noise from the target model does not penalize long documents.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from reelstock.llm.arrays import Batches, parent_indices, slice_batches_by_bytes
from reelstock.llm.corpus import load_corpus_table, deduplicate_by_id
from reelstock.llm.tokens import TERM_AND_PUNCTUATION_BYTE_CLASSES, tokenize
from reelstock.operators.ordering import number_rows
from reelstock.workspace import materialize_with_metrics

BUCKETS = 10_000
MAX_TARGETS = 200_000
MIN_WEIGHT = 1e-4

_REPEATED_NGRAM_BUCKET = 0
_EXAMPLE_NGRAMS = 512
_PRIOR_COUNT = 50
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_ngram_features(
    texts: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket and source text index of every unigram, bigram and repeated 4-gram."""
    tokens = tokenize(pc.utf8_lower(texts), TERM_AND_PUNCTUATION_BYTE_CLASSES)
    unigrams = tokens.hashes()
    text_idx = parent_indices(tokens.bounds)
    bigrams = unigrams[:-1] * _HASH_MULTIPLIER + unigrams[1:]
    fourgrams = (bigrams[:-2] ^ text_idx[3:].view(np.uint64)) * _HASH_MULTIPLIER + (
        bigrams[2:] >> 1
    )
    codes = pa.array(fourgrams).dictionary_encode().indices.to_numpy()
    repeat_text_idx = text_idx[3:][
        (np.bincount(codes) > 2)[codes] & (text_idx[:-3] == text_idx[3:])
    ]
    same_text = text_idx[:-1] == text_idx[1:]
    hashed = 1 + (
        (np.concatenate([unigrams, bigrams[same_text]]) >> 32) * np.uint64(buckets - 1)
        >> 32
    )
    features = np.concatenate(
        [hashed.view(np.int64), np.full(len(repeat_text_idx), _REPEATED_NGRAM_BUCKET)]
    )
    return features, np.concatenate(
        [text_idx, text_idx[1:][same_text], repeat_text_idx]
    )


def _log_ratios(docs: DataFrame, target_ids: DataFrame, buckets: int) -> np.ndarray:
    """Return each bucket's log probability ratio between the target and the full corpus."""

    def count_features(batches: Batches) -> Batches:
        raw, target = np.zeros((2, buckets), np.int64)
        for batch in slice_batches_by_bytes(batches):
            features, text_idx = _hash_ngram_features(batch["text"], buckets)
            in_target = batch["in_target"].is_valid().to_numpy(zero_copy_only=False)
            raw += np.bincount(features, minlength=buckets)
            target += np.bincount(features[in_target[text_idx]], minlength=buckets)
        observed = np.flatnonzero(raw)
        yield pa.record_batch(
            {"bucket": observed, "raw": raw[observed], "target": target[observed]}
        )

    totals = (
        docs.join(
            broadcast(target_ids.withColumn("in_target", lit(True))), "doc_id", "left"
        )
        .mapInArrow(count_features, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw"), F.sum("target"))
        .toArrow()
    )
    observed, raw, target = (column.to_numpy() for column in totals.columns)
    raw_model = raw / max(raw.sum(), 1)
    # The target sample is small, so smooth its model toward the raw distribution.
    smoothed_ratio = (target + _PRIOR_COUNT) / (target.sum() * raw_model + _PRIOR_COUNT)
    target_model = raw_model * smoothed_ratio / (raw_model @ smoothed_ratio)
    log_ratios = np.zeros(buckets)
    log_ratios[observed] = np.log(target_model / raw_model)
    return log_ratios


def _log_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    def compute_weights(batches: Batches) -> Batches:
        for batch in slice_batches_by_bytes(batches):
            features, text_idx = _hash_ngram_features(batch["text"], len(log_ratios))
            sums = np.bincount(text_idx, log_ratios[features], len(batch))
            counts = np.bincount(text_idx, minlength=len(batch))
            weights = pa.array(sums / (1 + counts / _EXAMPLE_NGRAMS), mask=counts == 0)
            yield pa.record_batch({"doc_id": batch["doc_id"], "log_weight": weights})

    return docs.mapInArrow(compute_weights, "doc_id long, log_weight double")


def resample_by_importance(
    docs: DataFrame,
    targets: DataFrame,
    k: int | None = None,
    min_weight: float = MIN_WEIGHT,
    buckets: int = BUCKETS,
    max_targets: int = MAX_TARGETS,
    seed: int = 0,
) -> DataFrame:
    """Sample ``k`` documents that resemble those whose ``doc_id`` is in ``targets``.

    The target model is fitted on a deterministic sample of at most ``max_targets`` IDs, and the raw
    model on all documents. ``k`` defaults to the number of documents with a weight of at least
    ``min_weight``, so the drop rate tracks the fraction of text that is very unlikely under the target.

    Returns one row per document (see ``deduplicate_by_id``): ``doc_id``, ``log_weight``, the sampling
    rank ``draw_no``, and ``kept``. The noise depends only on ``seed`` and the ID, which also breaks ties.
    Documents with no tokens have a null weight, rank last and are never kept. If there is no target
    text, all other documents have weight 1. Long texts are not truncated, other columns are ignored, and
    empty input returns no rows.
    """
    docs = deduplicate_by_id(docs)
    id_hash = xxhash64("doc_id", lit(seed))
    target_ids = (
        targets.select("doc_id")
        .distinct()
        .orderBy(xxhash64(id_hash))
        .limit(max_targets)
    )
    log_weight = col("log_weight")
    weighted, metrics = materialize_with_metrics(
        _log_weights(docs, _log_ratios(docs, target_ids, buckets)),
        "log-weights",
        plausible=count_if(log_weight >= math.log(min_weight)),
    )
    uniform = (shiftrightunsigned(id_hash, 12) + 0.5) / 2.0**52
    perturbed = log_weight - log(-log(uniform))
    is_sampled = col("draw_no") <= (metrics["plausible"] if k is None else k)
    ranked = number_rows(weighted, [perturbed.desc_nulls_last(), "doc_id"], "draw_no")
    return ranked.withColumn("kept", is_sampled & log_weight.isNotNull())


def load_positive_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels of documents rated as high quality."""
    return load_corpus_table(spark, data_dir, "labels").filter(col("quality") == 1)


def importance_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run importance resampling on the corpus, using positively labelled documents as the target."""
    return resample_by_importance(
        load_corpus_table(spark, data_dir), load_positive_labels(spark, data_dir)
    )
