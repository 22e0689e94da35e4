"""Pipeline that turns raw documents into a tokenized training mix.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written as Parquet to shared
storage and read back as the next stage's ``docs``, so a lost executor costs at most one stage's work.
All stages except the last return the ``documents`` columns and ignore any others. Up to the mixing
stage, rows with a null ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``. Empty input
produces empty output. No stage truncates text, regardless of its length.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from reelstock.llm.corpus import (
    DOCUMENT_COLUMNS,
    filter_documents_by_id,
    load_corpus_table,
    deduplicate_by_id,
)
from reelstock.llm.importance import resample_by_importance, load_positive_labels
from reelstock.llm.jaccard import jaccard_groups
from reelstock.llm.mixing import mix_sources, upsample_documents
from reelstock.llm.personal_data import mask_personal_data
from reelstock.llm.piece_model import load_piece_model
from reelstock.llm.pieces import encode
from reelstock.llm.secret_scan import CREDENTIALS
from reelstock.session import build_session
from reelstock.workspace import store_table, table_folder, temporary_tables

_METADATA_COLUMNS = DOCUMENT_COLUMNS[2:]


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling towards the positive labels. Blank texts are dropped."""
    docs = deduplicate_by_id(docs, *_METADATA_COLUMNS)
    return filter_documents_by_id(
        docs,
        resample_by_importance(docs, load_positive_labels(spark, sf_dir)).filter(
            "kept"
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Blank texts never match and are retained."""
    docs = deduplicate_by_id(docs, *_METADATA_COLUMNS)
    return filter_documents_by_id(
        docs, jaccard_groups(docs).filter(col("doc_id") == col("component_id"))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data and credentials by markers such as ``[EMAIL]``, and count ``n_chars`` anew.

    Null stays null, and findings that overlap share the first one's marker.
    """
    masked_df = mask_personal_data(docs, *_METADATA_COLUMNS, further=CREDENTIALS)
    return masked_df.withColumn("n_chars", length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times to meet the target source weights. Blank texts are dropped."""
    docs = deduplicate_by_id(docs, *_METADATA_COLUMNS)
    return upsample_documents(docs, mix_sources(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and check the round trip. Null and empty texts yield no tokens."""
    return encode(docs, load_piece_model())


STAGES = [
    ("quality_classifier", select_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_to_weights),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the final stage's table is retained."""
    # Fail fast on a missing model instead of after four stages.
    load_piece_model()
    docs = load_corpus_table(spark, sf_dir)
    output_path = table_folder(spark, "training-mix")
    with temporary_tables(spark):
        for name, stage in STAGES:
            path = output_path if name == STAGES[-1][0] else table_folder(spark, name)
            with temporary_tables(spark):
                docs = store_table(stage(spark, docs, sf_dir), path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized training mix."
    )
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="Parquet folder to create")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
