"""Rule-based cleaning: per-document quality metrics and per-host boilerplate removal.

Menus, banners and footers appear as lines shared by many documents from the same host. Detecting
them shuffles only line hashes; texts are shuffled only if the cleaned ``text`` column is selected.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lit,
    size,
    sort_array,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from reelstock.llm.arrays import (
    Batches,
    flag_first_and_duplicates,
    parent_indices,
    splitmix64,
    slice_batches_by_bytes,
)
from reelstock.llm.corpus import load_corpus_table, deduplicate_by_id
from reelstock.llm.tokens import Tokens, tokenize
from reelstock.operators.skew import find_hot_keys, salted_join
from reelstock.workspace import materialize_with_count

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SPACES = string.whitespace.encode()
_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"000000000")
_IGNORED_IN_LINES = _SPACES + string.punctuation.encode()
_LINE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "host": pa.int64(),
        "line": pa.int64(),
        "places": pa.list_(pa.int32()),
        "words": pa.int64(),
    }
)


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for per-document quality checks, boilerplate detection and content loss.

    A line is boilerplate if it appears in more than ``line_documents`` of a host's documents, or in
    at least ``min_line_documents`` that make up more than ``line_percent`` of that host's documents.
    """

    min_words: int = 50
    repeat_percent: int = 50
    line_documents: int = 1_000
    min_line_documents: int = 5
    line_percent: int = 1
    removed_percent: int = 50


def _count_repeated_words(words: Tokens) -> np.ndarray:
    """Count the words in each text that are covered by a trigram repeated within that text."""
    text_indices = parent_indices(words.bounds)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    codes = words.codes.astype(np.int64)
    prefix_hashes = splitmix64(text_indices[starts] << 32 | codes[starts]).view(
        np.int64
    )
    _, is_repeated = flag_first_and_duplicates(
        pa.array(prefix_hashes ^ (codes[starts + 1] << 32 | codes[starts + 2]))
    )
    is_covered = np.zeros(len(codes), bool)
    is_covered[starts[is_repeated, None] + np.arange(3)] = True
    return np.bincount(text_indices[is_covered], minlength=len(words.bounds) - 1)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_measures(texts: pa.Array) -> pa.Array:
    words = tokenize(texts)
    encoded = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    columns = (
        np.diff(words.bounds),
        [len(text.translate(None, _SPACES + _CONTINUATION_BYTES)) for text in encoded],
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in encoded],
        [_count_duplicate_lines(text) for text in encoded],
        _count_repeated_words(words),
    )
    return pa.StructArray.from_arrays(
        [pa.array(column, pa.int64()) for column in columns], MEASURES
    )


def text_measures(text: Column) -> Column:
    """Return a struct of the ``MEASURES`` for a text, all 0 if the text is null.

    The fields count words separated by ASCII whitespace; code points in words; the symbols
    ``#*$%&|<>``; non-blank lines that duplicate an earlier line; and words covered by trigrams
    that occur more than once.
    """

    @arrow_udf(", ".join(f"{name} bigint" for name in MEASURES))
    def measure_texts(texts: pa.Array) -> pa.Array:
        batches = slice_batches_by_bytes([pa.record_batch({"text": texts})], 1 << 18)
        return pa.concat_arrays([_compute_measures(batch["text"]) for batch in batches])

    return measure_texts(text)


def _hash_lines(batches: Batches) -> Batches:
    """Emit one row per document and normalized line hash, with its line numbers and total word count."""
    for batch in slice_batches_by_bytes(batches):
        rows = {}
        for doc in batch.to_pylist():
            for line_no, line in enumerate(
                (doc["text"] or "").lower().encode().split(b"\n")
            ):
                if word_count := len(line.split()):
                    digest = (
                        xxh3_64_intdigest(
                            line.translate(_DIGITS_AS_ZERO, _IGNORED_IN_LINES)
                        )
                        >> 1
                    )
                    row = rows.setdefault(
                        (doc["doc_id"], digest),
                        {**doc, "line": digest, "places": [], "words": 0},
                    )
                    row["places"].append(line_no)
                    row["words"] += word_count
        yield pa.RecordBatch.from_pylist(list(rows.values()), _LINE_SCHEMA)


def _find_boilerplate(docs: DataFrame, limits: QualityLimits) -> DataFrame:
    """Return ``removed_lines`` and ``removed_words`` for each document that contains boilerplate."""
    lines, line_count = materialize_with_count(
        docs.mapInArrow(
            _hash_lines,
            "doc_id long, host long, line long, places array<int>, words long",
        ),
        "lines",
    )
    doc_freq = col("holders")
    candidates, candidate_count = materialize_with_count(
        lines.groupBy("host", "line")
        .agg(count("*").alias("holders"))
        .filter(doc_freq >= min(limits.min_line_documents, limits.line_documents + 1)),
        "shared-lines",
    )
    host_counts = docs.groupBy("host").agg(count("*").alias("documents"))
    boilerplate = salted_join(
        candidates,
        host_counts,
        "host",
        hot=find_hot_keys(candidates, "host", candidate_count),
    ).filter(
        (doc_freq > limits.line_documents)
        | (100 * doc_freq > limits.line_percent * col("documents"))
    )
    join_keys = ["host", "line"]
    return (
        salted_join(
            lines,
            boilerplate.select(join_keys),
            join_keys,
            "left_semi",
            find_hot_keys(lines, join_keys, line_count),
        )
        .groupBy("doc_id")
        .agg(
            sort_array(flatten(collect_list("places"))).alias("removed_lines"),
            F.sum("words").alias("removed_words"),
        )
    )


def _remove_lines(text: Column, places: Column) -> Column:
    def clean_text(text: str | None, excluded: set[int]) -> str | None:
        return text and "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if line_no not in excluded
        )

    @arrow_udf("string")
    def drop_lines(texts: pa.Array, line_numbers: pa.Array) -> pa.Array:
        return pa.array(
            map(clean_text, texts.to_pylist(), map(set, line_numbers.to_pylist())),
            pa.string(),
        )

    return drop_lines(text, places)


def apply_quality_rules(
    docs: DataFrame, host: str = "source", limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Compute quality metrics, remove boilerplate lines and flag whether each document is ``kept``.

    Lines are compared after lowercasing, mapping digits to 0 and removing ASCII whitespace and punctuation.

    Returns one row per document (see ``deduplicate_by_id``): ``doc_id``; the ``MEASURES`` of the original
    text; ``base_failed``, true if it is too short or too repetitive; the zero-based ``removed_lines`` and
    their word count, ``removed_words``; and the cleaned ``text``. A document is kept unless it failed the
    base checks, lost more than ``removed_percent`` of its words, or has fewer than ``min_words`` left.

    A null host is treated like any other host. Null and empty texts fail and are returned unchanged, and
    long texts are not truncated. A value equal to a limit passes. Other columns are ignored, and empty
    input returns no rows.
    """
    deduplicated = deduplicate_by_id(
        docs.select("doc_id", "text", col(host).alias("host")), "host"
    )
    with_host_hash = deduplicated.withColumn("host", xxhash64("host"))
    with_measures = with_host_hash.select(
        "doc_id", "text", text_measures(col("text")).alias("measures")
    )
    n_words = col("n_words")
    n_removed = coalesce("removed_words", lit(0))
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.repeat_percent * n_words
    )
    too_few_remaining = (100 * n_removed > limits.removed_percent * n_words) | (
        n_words - n_removed < limits.min_words
    )
    removed_lines = coalesce("removed_lines", array())
    return (
        with_measures.select("doc_id", "text", "measures.*")
        .join(
            _find_boilerplate(with_host_hash, limits).hint("shuffle_hash"),
            "doc_id",
            "left",
        )
        .select(
            "doc_id",
            *MEASURES,
            base_failed.alias("base_failed"),
            (~base_failed & ~too_few_remaining).alias("kept"),
            removed_lines.alias("removed_lines"),
            n_removed.alias("removed_words"),
            _remove_lines(col("text"), removed_lines).alias("text"),
        )
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document using its quality metrics and per-source boilerplate detection."""
    return apply_quality_rules(load_corpus_table(spark, data_dir)).select(
        "doc_id",
        *MEASURES,
        "base_failed",
        "kept",
        size("removed_lines").cast("long").alias("n_removed_lines"),
        col("removed_words").alias("n_removed_words"),
    )
