"""Tests comparing encoding and decoding with the SentencePiece library."""

import os
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

import corpus_pipeline
from reelstock.llm.lattice import segment_words
from reelstock.llm.piece_model import DEFAULT_MODEL_FILE, load_piece_model
from reelstock.llm.pieces import BROADCAST_BYTES, decode, encode, piece_ids
from tests.llm.support import EDGE_CASE_TEXTS, documents, load_sample_texts
from tests.support import get_physical_plan, collect_tuples


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)


@pytest.fixture(scope="module")
def model(model_file):
    return load_piece_model(str(model_file))


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


def edge_case_texts(processor) -> list:
    rng = Random(9)
    pieces = [
        processor.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, len(processor))
    ]
    return [
        *EDGE_CASE_TEXTS,
        *(
            "<s> <unk> <0x41> a▁b ▁",
            "ab" * 40_000,
            " " * 300 + "x",
            "é" * 70,
            "=" * 200,
            "🜁" * 99 + "é",
        ),
        *(
            "".join(rng.choices(alphabet, k=size))
            for alphabet in ("ACGT", "aeht")
            for size in (127, 128, 3000)
        ),
        *(
            char * length + suffix
            for char in " a=-."
            for length in range(1, 40)
            for suffix in ("", "b")
        ),
        *("".join(rng.choices(pieces, k=8)) for _ in range(600)),
        *("".join(rng.choices("aaeehtn   \n\r\t.;é中🜁\x00", k=30)) for _ in range(600)),
    ]


@pytest.mark.parametrize(
    "limit", [BROADCAST_BYTES, 2000, 0], ids=["broadcast", "both", "joined"]
)
def test_token_ids_and_decoded_text_match_sentencepiece(
    many_tasks, model, library, limit
):
    texts = edge_case_texts(library)
    encoded_df = encode(documents(many_tasks, texts), model, limit)
    rows = sorted(
        collect_tuples(
            encoded_df.select("doc_id", "ids", decode(col("ids"), model), "round_trips")
        )
    )
    expected = [library.encode(text or "") for text in texts]
    assert rows == [
        (n, ids, library.decode(ids), "▁" not in (texts[n] or ""))
        for n, ids in enumerate(expected)
    ]


def test_sample_documents_round_trip(spark, sample_dir, library):
    expected = {
        doc_id: library.encode(text)
        for doc_id, text in load_sample_texts(sample_dir).items()
    }
    assert sorted(collect_tuples(piece_ids(spark, sample_dir))) == [
        (n, len(ids), ids, True) for n, ids in sorted(expected.items())
    ]


def test_unigram_model_selects_highest_scoring_segmentation(
    spark, model_file, library, tmp_path
):
    # Reuse the vocabulary with synthetic log probabilities.
    proto = ModelProto.FromString(model_file.read_bytes())
    rng = Random(10)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in proto.pieces[259:]:
        piece.score = -rng.randint(200, 900) / 64
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    unigram = SentencePieceProcessor(model_proto=proto.SerializeToString())
    texts = edge_case_texts(library)
    encoded_df = encode(
        documents(spark, texts), load_piece_model(f"{tmp_path}/unigram.model")
    )
    for doc_id, ids in encoded_df.select("doc_id", "ids").collect():
        expected = unigram.encode(texts[doc_id] or "")
        assert sum(map(unigram.get_score, ids)) == sum(map(unigram.get_score, expected))
        assert unigram.decode(ids) == unigram.decode(expected)


def test_rejects_model_with_lossy_normalization(model_file, tmp_path):
    proto = ModelProto.FromString(model_file.read_bytes())
    proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "lossy.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="lossless"):
        load_piece_model(f"{tmp_path}/lossy.model")


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        corpus_pipeline.run(None, "unread")


def test_decode_handles_null_special_and_invalid_ids(spark, model, library):
    word_ids = library.encode("word")
    id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [None, -5, 99_999, *word_ids],
        [library.piece_to_id("<0xC3>")],
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).coalesce(1)
    assert [row[0] for row in ids_df.select(decode(col("ids"), model)).collect()] == [
        None,
        "",
        "word",
        "word",
        "�",
    ]


def test_segmentation_runs_in_jvm_with_single_shuffle(spark, model):
    words_df = spark.range(9).select(
        col("id").cast("string").cast("binary").alias("word")
    )
    plan = get_physical_plan(segment_words(words_df, model, 9))
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and "Python" not in plan
        and "MapInArrow" not in plan
    )
