"""Bounded-memory approximate aggregates with shared accuracy settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, percentile_approx

# 2^15 registers: about 16 KB, and a standard error of 0.6%.
_LOG2_REGISTERS = 15
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000


def distinct_sketch(value: Column) -> Column:
    """Aggregate ``value`` into a HyperLogLog sketch that can be stored and merged."""
    return hll_sketch_agg(value, _LOG2_REGISTERS)


def quantiles(value: Column, probabilities: Sequence[float]) -> Column:
    """Compute approximate quantiles. Each result is an input value with a rank error of at most 0.05%."""
    return percentile_approx(value, list(probabilities), _RANK_ACCURACY)
