"""Detection of hot keys that would cause skew in a shuffle."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, lit, pmod, xxhash64

from reelstock.session import get_shuffle_partitions

_SAMPLE_HITS_AT_LIMIT = 50
_KEYS_PER_TASK = 64


def crowded_keys(
    docs: DataFrame,
    extract_keys: Callable[[DataFrame], DataFrame],
    threshold: int,
    *aggs: Column,
) -> list[np.ndarray]:
    """Return the sorted ``key`` values estimated to exceed ``threshold`` rows, and their ``aggs``.

    Rows come from applying ``extract_keys`` to a sample of ``docs``. The estimate only affects
    partitioning, so sampling error does not change job results. Only the most frequent keys are
    returned, at most 64 per shuffle partition, so they can be broadcast. Any key cut off by that limit
    accounts for less than 1/64 of a partition.
    """
    sample_interval = max(1, threshold // _SAMPLE_HITS_AT_LIMIT)
    sample = docs.filter(pmod(xxhash64("doc_id"), lit(sample_interval)) == 0)
    hot_keys = (
        extract_keys(sample)
        .groupBy("key")
        .agg(*aggs, count("*").alias("sightings"))
        .filter(col("sightings") * sample_interval > threshold)
        .orderBy(desc("sightings"), "key")
        .limit(_KEYS_PER_TASK * get_shuffle_partitions(docs.sparkSession))
        .drop("sightings")
    )
    return [column.to_numpy() for column in hot_keys.toArrow().sort_by("key").columns]


def isin_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Return whether each value is in the ascending array ``sorted_keys``, using binary search."""
    if not len(sorted_keys):
        return np.zeros(values.shape, bool)
    return sorted_keys.take(sorted_keys.searchsorted(values), mode="clip") == values
