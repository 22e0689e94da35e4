"""A blocked Bloom filter stored as a table, so that it scales with the number of keys.

All bits of a key lie in one 64-bit word (Putze, Sanders and Singler, "Cache-, hash- and
space-efficient Bloom filters", 2007). Building therefore takes one aggregation by word and probing
one join by word. At 16 bits per key the false positive rate is about 0.4%.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    collect_list,
    lit,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

BITS_PER_KEY = 16
WORDS_PER_PAGE = 512
_BITS_SET_PER_KEY = 6


def _word_index(key: str, word_count: int) -> Column:
    return pmod(xxhash64(key), lit(word_count))


def _bit_mask(key: str) -> Column:
    digest = xxhash64(key, lit("bits"))
    one = lit(1).cast("long")
    mask = lit(0)
    for index in range(_BITS_SET_PER_KEY):
        bit_position = shiftright(digest, 6 * index).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", one, bit_position))
    return mask


def build_filter(keys: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter as ``(page, words, page_count)`` rows. Duplicate keys are allowed."""
    distinct_count = keys.agg(approx_count_distinct(key)).first()[0]
    page_count = max(
        1, math.ceil(distinct_count * BITS_PER_KEY / (64 * WORDS_PER_PAGE))
    )
    word_count = page_count * WORDS_PER_PAGE
    zero_words = keys.sparkSession.range(word_count).select(
        col("id").alias("word"), lit(0).cast("long").alias("bits")
    )
    sorted_words = sort_array(collect_list(struct("word", "bits")))
    return (
        keys.select(
            _word_index(key, word_count).alias("word"), _bit_mask(key).alias("bits")
        )
        .unionByName(zero_words)
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(call_function("div", col("word"), lit(WORDS_PER_PAGE)).alias("page"))
        .agg(sorted_words["bits"].alias("words"))
        .withColumn("page_count", lit(page_count).cast("long"))
    )


def probe_filter(
    keys: DataFrame, key: str, pages: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` to distinct ``keys``: true if possibly present, false if definitely absent."""
    word_count = pages.select("page_count").first()[0] * WORDS_PER_PAGE
    words = pages.select("page", posexplode("words").alias("place", "_bits")).select(
        (col("page") * WORDS_PER_PAGE + col("place")).alias("_word"), "_bits"
    )
    mask = _bit_mask(key)
    return keys.join(words, _word_index(key, word_count) == col("_word")).select(
        *keys.columns, (col("_bits").bitwiseAND(mask) == mask).alias(output_col)
    )
