"""Per-language mining of collocations, such as names and idioms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    call_function,
    col,
    collect_list,
    desc,
    explode,
    lit,
    map_from_entries,
    sequence,
    size,
    split,
    struct,
    transform,
    zeroifnull,
)

from reelstock.llm.corpus import load_corpus_table
from reelstock.llm.phrase_counts import frequent_phrases
from reelstock.operators.ordering import row_number, scan_in_order
from reelstock.operators.skew import salted_join
from reelstock.workspace import materialize

_KEY = ["lang", "phrase"]


def cohesion(joint: Column, left: Column, right: Column, total: Column) -> Column:
    """Return the exact floor of 1000 times the lift (observed / expected co-occurrences) of two parts."""
    joint, left, right, total = (
        count.cast("decimal(19,0)") for count in (joint, left, right, total)
    )
    return call_function("div", joint * total * 1000, left * right)


def _slice_phrase(num_words: Column) -> Column:
    """Return the first ``num_words`` words of the phrase, or the last ``-num_words`` if negative."""
    return call_function("substring_index", col("phrase"), lit(" "), num_words)


def _drop_subsumed_phrases(candidates: DataFrame, percent: int) -> DataFrame:
    """Drop candidates that have at least ``percent`` of their occurrences inside one longer candidate.

    Only candidates one word longer are checked: if any longer phrase qualifies, one of those does too.
    """
    subphrase_length = col("words") - 1
    subphrases = array(
        _slice_phrase(subphrase_length), _slice_phrase(-subphrase_length)
    )
    superphrase_counts = (
        candidates.filter(subphrase_length > 1)
        .select("lang", explode(subphrases).alias("phrase"), "count")
        .groupBy(_KEY)
        .agg(F.max("count").alias("inside_longer"))
    )
    not_subsumed = 100 * zeroifnull("inside_longer") < percent * col("count")
    return (
        candidates.join(superphrase_counts, _KEY, "left")
        .filter(not_subsumed)
        .drop("inside_longer")
    )


def _with_part_counts(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add ``parts``, which maps k to the count of the k-word prefix and -k to that of the k-word suffix."""
    max_size = col("words") - 1
    sizes = array_remove(sequence(-max_size, max_size), 0)
    parts = candidates.withColumn("size", explode(sizes)).withColumn(
        "part", _slice_phrase(col("size"))
    )
    part_counts = phrases.select(
        "lang", col("phrase").alias("part"), col("count").alias("part_count")
    )
    return (
        salted_join(parts, part_counts, ["lang", "part"])
        .groupBy(candidates.columns)
        .agg(
            map_from_entries(collect_list(struct("size", "part_count"))).alias("parts")
        )
    )


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    subsumed_percent: int = 100,
) -> DataFrame:
    """Rank each language's phrases of 2 to ``max_words`` words that occur at least ``min_count`` times.

    See ``frequent_phrases`` for how phrases are counted and how nulls and duplicate rows are handled.
    Texts are never truncated, extra columns are ignored, and empty input returns no rows. A phrase is
    dropped if at least ``subsumed_percent`` of its occurrences are inside one longer phrase.

    A phrase's score is its minimum ``cohesion`` over all prefix/suffix splits; the earliest split wins
    ties. The output has ``lang``, ``rank``, ``phrase``, the phrase count ``a``, that split's prefix and
    suffix counts ``l`` and ``r``, the language's word count ``n``, and ``score``. Phrases are ranked by
    descending score, then descending count, then byte order.
    """
    if subsumed_percent < 1:
        raise ValueError("Only a share of at least 1 percent can absorb a phrase.")
    phrases, totals = frequent_phrases(docs, min_count, max_words)
    candidates = phrases.withColumn("words", size(split("phrase", " "))).filter(
        col("words") > 1
    )
    filtered = materialize(
        _drop_subsumed_phrases(candidates, subsumed_percent), "standing-phrases"
    )

    def score_split(prefix_length: Column) -> Column:
        left = col("parts")[prefix_length]
        right = col("parts")[prefix_length - col("words")]
        score = cohesion(col("count"), left, right, col("total"))
        return struct(
            score.alias("score"), prefix_length, left.alias("l"), right.alias("r")
        )

    scored = (
        _with_part_counts(salted_join(filtered, totals, "lang"), phrases)
        .withColumn(
            "weakest",
            array_min(transform(sequence(lit(1), col("words") - 1), score_split)),
        )
        .withColumnsRenamed({"count": "a", "total": "n"})
        .select(*_KEY, "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )
    order = [desc("score"), desc("a"), "phrase"]
    ranked = scan_in_order(
        materialize(scored, "scored-phrases"), order, ["lang"], rank=row_number()
    )
    return ranked.select("lang", "rank", *scored.columns[1:])


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 phrases by cohesion among those that occur at least 100 times."""
    return mine_collocations(load_corpus_table(spark, data_dir)).filter(
        col("rank") <= 2000
    )
