"""Helpers for building small test corpora and checking results. All texts are synthetic."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession

from reelstock.llm.corpus import SCHEMAS
from tests.support import assert_same_rows, make_df, read_table_rows, collect_tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE",
    "one two",
    "É é x",
    "\x00 \x1f",
    "🎞 🎞 🎞 🎞 🎞 🎞",
    "a\n\na\n",
]


def documents(
    spark: SparkSession, texts: Iterable[str | None], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts), "doc_id bigint, text string").coalesce(
        num_partitions
    )


def load_sample_texts(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_text(random: Random, num_words: int, vocab_size: int = 2000) -> str:
    """Generate text of alphabetic words with a Zipf-like frequency distribution."""
    ranks = (int(vocab_size ** random.random()) for _ in range(num_words))
    return " ".join(
        "w" + str(rank).translate(str.maketrans("0123456789", "aeioustnrl"))
        for rank in ranks
    )


def apply_random_edits(random: Random, text: str, num_edits: int) -> str:
    """Return ``text`` with random word substitutions, insertions and deletions."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        index = random.randrange(len(tokens))
        tokens[index : index + random.randint(0, 1)] = words(
            generate_text(random, random.randint(0, 1))
        )
    return " ".join(tokens)


def summarize_detections(text: str | None, detectors: dict) -> tuple:
    """Summarize validated regex matches as counts per kind, a SHA-256 digest and serialized spans."""
    spans = sorted(
        (match.start(), detector_index, kind, match.end())
        for detector_index, (kind, (pattern, validator)) in enumerate(detectors.items())
        for match in filter(validator, re.finditer(pattern, text or ""))
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = (sum(span[2] == kind for span in spans) for kind in detectors)
    return (
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` matches the DuckDB query, comparing only the query's columns."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    expected = connection.execute(sql)
    columns = [column[0] for column in expected.description]
    assert_same_rows(collect_tuples(result_df.select(columns)), expected.fetchall())
