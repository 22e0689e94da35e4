"""SentencePiece encoding and decoding of full texts.

Texts are split into words at boundaries that no piece can span, and each distinct word is segmented
once by ``lattice.segment_words``. The most frequent words are broadcast, up to a size limit in bytes.
If any words remain, the texts are compressed and shuffled once to look up those rare words with a join.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from functools import partial
from itertools import accumulate, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_set,
    count_if,
    explode,
    floor,
    length,
    lit,
    log2,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from reelstock.llm.arrays import (
    Batches,
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    slice_batches_by_bytes,
)
from reelstock.llm.corpus import load_corpus_table
from reelstock.llm.lattice import SHORT_WORD_BYTES, segment_long_words, segment_words
from reelstock.llm.piece_model import SPACE_MARK, PieceModel, load_piece_model
from reelstock.llm.tokens import Tokens
from reelstock.operators.skew import hot_keys_from_counts, find_hot_keys, salted_join
from reelstock.workspace import materialize, materialize_with_metrics

BROADCAST_BYTES = 128 << 20

_COUNT_BATCH_BYTES = 4 << 20
_DECODE_BATCH_ROWS = 256
_SPARK_HASH_SEED = 42
_IDS_TYPE = pa.list_(pa.int32())


class _PreTokenizer(NamedTuple):
    """The model settings needed to split texts into words."""

    joined: np.ndarray
    adds_space: bool

    def split(self, texts: pa.Array) -> Tokens:
        """Split each text into words, preserving spaces."""
        normalized = pc.replace_substring(texts, SPACE_MARK, " ")
        if self.adds_space:
            normalized = pc.if_else(
                pc.equal(normalized, ""),
                normalized,
                pc.binary_replace_slice(normalized, 0, 0, " "),
            )
        data, text_offsets = flatten_bytes(normalized)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        (word_offsets,) = is_boundary.nonzero()
        words = binary_array(data, word_offsets).dictionary_encode()
        return Tokens(
            words.indices.to_numpy(),
            words.dictionary,
            word_offsets.searchsorted(text_offsets),
        )


def _count_words(df: DataFrame, pre_tokenizer: _PreTokenizer) -> DataFrame:
    def count_per_batch(batches: Batches) -> Batches:
        for batch in slice_batches_by_bytes(batches, _COUNT_BATCH_BYTES):
            words = pre_tokenizer.split(batch["text"])
            yield pa.record_batch(
                {"word": words.vocabulary, "uses": np.bincount(words.codes)}
            )

    partial_counts = df.select("text").mapInArrow(
        count_per_batch, "word binary, uses long"
    )
    return partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))


def _build_lexicon(words: DataFrame, model: PieceModel) -> DataFrame:
    """Segment each word and return it with its piece ``ids``."""
    is_long = length("word") > SHORT_WORD_BYTES
    words, counts = materialize_with_metrics(
        words, "words", short=count_if(~is_long), long=count_if(is_long)
    )
    lexicon = segment_words(words.filter(~is_long), model, counts["short"])
    if counts["long"]:
        lexicon = lexicon.union(segment_long_words(words.filter(is_long), model))
    return materialize(lexicon, "lexicon")


def _broadcast_frequent(
    lexicon: DataFrame, model: PieceModel, max_bytes: int
) -> tuple[Broadcast, DataFrame | None]:
    """Broadcast the most frequent words that fit in ``max_bytes``, sorted by hash; also return the rest, if any."""
    tier = floor(log2("uses"))
    tier_sizes = (
        lexicon.groupBy(tier.alias("tier")).agg(F.sum(12 + 4 * size("ids"))).collect()
    )
    tier_sizes.sort(reverse=True)
    overflow_tiers = [
        row["tier"]
        for row, total in zip(tier_sizes, accumulate(row[1] for row in tier_sizes))
        if total > max_bytes
    ]
    is_frequent = tier > max(overflow_tiers, default=-1)
    id_type = "smallint" if len(model.surfaces) <= 1 << 15 else "int"
    hashed = lexicon.filter(is_frequent).select(
        xxhash64("word").alias("hash"), col("ids").cast(f"array<{id_type}>")
    )
    hashes, ids = hashed.orderBy("hash").toArrow().columns
    frequent_lexicon = hashes.to_numpy(), ids.combine_chunks()
    rare_lexicon = lexicon.filter(~is_frequent) if overflow_tiers else None
    return lexicon.sparkSession.sparkContext.broadcast(frequent_lexicon), rare_lexicon


def _lookup_word_indices(words: pa.Array, hashes: np.ndarray) -> pa.Array:
    """Return the index of each word's hash in the sorted ``hashes``, or null if it is missing."""
    if not len(hashes):
        return pa.nulls(len(words), pa.int64())
    digests = map(
        xxh64_intdigest, words.to_numpy(zero_copy_only=False), repeat(_SPARK_HASH_SEED)
    )
    word_hashes = np.fromiter(digests, np.uint64, len(words)).view(np.int64)
    order = word_hashes.argsort()
    indices = np.empty(len(words), np.int64)
    indices[order] = hashes.searchsorted(word_hashes[order])
    return pa.array(indices, mask=hashes.take(indices, mode="clip") != word_hashes)


def _extract_rare_words(
    text: Column, pre_tokenizer: _PreTokenizer, frequent_lexicon: Broadcast
) -> Column:
    @arrow_udf("array<binary>")
    def find_rare_words(texts: pa.Array) -> pa.Array:
        chunks = []
        for batch in slice_batches_by_bytes([pa.record_batch({"text": texts})]):
            words = pre_tokenizer.split(batch["text"])
            is_rare = _lookup_word_indices(
                words.vocabulary, frequent_lexicon.value[0]
            ).is_null()
            (rare_indices,) = is_rare.to_numpy(zero_copy_only=False)[
                words.codes
            ].nonzero()
            chunks.append(
                list_array(
                    words.vocabulary.take(words.codes[rare_indices]),
                    rare_indices.searchsorted(words.bounds),
                )
            )
        return pa.concat_arrays(chunks)

    return array_distinct(find_rare_words(text))


def _build_encoder(
    model: PieceModel, frequent_lexicon: Broadcast
) -> Callable[[pa.RecordBatch], pa.Array]:
    """Build an encoder that concatenates the piece IDs of each text's words, from the broadcast or ``fetched``."""
    pre_tokenizer = _PreTokenizer(model.joined, model.adds_space)

    def encode_batch(batch: pa.RecordBatch) -> pa.Array:
        hashes, frequent_ids = frequent_lexicon.value
        fetched_words, fetched_ids = batch["fetched"].flatten().flatten()
        words = pre_tokenizer.split(batch["text"])
        ids_by_word = pc.coalesce(
            fetched_ids.take(pc.index_in(words.vocabulary, fetched_words)).cast(
                _IDS_TYPE
            ),
            frequent_ids.take(_lookup_word_indices(words.vocabulary, hashes)).cast(
                _IDS_TYPE
            ),
        )
        ids, offsets = flatten_lists(ids_by_word.take(words.codes))
        return list_array(ids, offsets[words.bounds])

    return encode_batch


def _build_decoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    surfaces = pa.concat_arrays([model.surfaces, pa.array([b""])])
    dummy_prefix = " " if model.adds_space else ""

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        flat_ids, offsets = flatten_lists(id_lists)
        surface_indices = np.minimum(
            flat_ids.fill_null(-1).to_numpy().view(np.uint32), len(surfaces) - 1
        )
        data, piece_offsets = flatten_bytes(surfaces.take(surface_indices))
        texts = binary_array(data, piece_offsets[offsets]).to_pylist()
        return pa.array(
            [
                text.decode(errors="replace").removeprefix(dummy_prefix)
                for text in texts
            ],
            pa.string(),
        )

    return decode_batch


def _recode_bytes(data: Column, recode: Callable[[bytes], bytes]) -> Column:
    @arrow_udf("binary")
    def recode_values(values: pa.Array) -> pa.Array:
        return pa.array(
            [recode(value.as_py()) if value.is_valid else None for value in values],
            pa.binary(),
        )

    return recode_values(data.cast("binary"))


def _with_rare_words(
    df: DataFrame, rare_lexicon: DataFrame | None, rare_words: Column
) -> DataFrame:
    """Add a ``fetched`` column with each row's rare words and their IDs from ``rare_lexicon``."""
    fetched_type = "array<struct<word: binary, ids: array<int>>>"
    if rare_lexicon is None:
        return df.withColumn("fetched", lit(None).cast(fetched_type))
    join_keys = ["id_hash", "text_hash"]
    keyed = df.withColumns({"id_hash": xxhash64("doc_id"), "text_hash": F.hash("text")})
    exploded = keyed.select(*join_keys, explode(rare_words).alias("word"))
    fetched = (
        salted_join(
            exploded,
            rare_lexicon,
            "word",
            hot=hot_keys_from_counts(rare_lexicon, "word", col("uses")),
        )
        .groupBy(join_keys)
        .agg(
            collect_set(struct(col("word").cast("string"), "ids"))
            .cast(fetched_type)
            .alias("fetched")
        )
    )
    # Compress with zlib first: the default shuffle codec has no entropy coding and barely compresses prose.
    compressed = keyed.withColumn(
        "text", _recode_bytes(col("text"), partial(zlib.compress, level=1))
    )
    joined = salted_join(
        compressed, fetched, join_keys, "left", find_hot_keys(keyed, "id_hash")
    ).drop(*join_keys)
    return joined.withColumn(
        "text", _recode_bytes(col("text"), zlib.decompress).cast("string")
    )


def encode(
    docs: DataFrame, model: PieceModel, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Encode every row, returning ``doc_id``, ``n_tokens``, ``ids`` and ``round_trips``.

    Duplicate rows and rows with a null ``doc_id`` are kept. The IDs match the SentencePiece library's,
    without BOS and EOS tokens, and ``round_trips`` indicates whether they decode to the original text.
    Null and empty texts produce no IDs. Texts and words of any length are segmented with the lattice;
    ties between paths go to the one with the earliest merges. Other columns are ignored, and empty
    input returns no rows.
    """
    df = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    pre_tokenizer = _PreTokenizer(model.joined, model.adds_space)
    lexicon = _build_lexicon(_count_words(df, pre_tokenizer), model)
    frequent_lexicon, rare_lexicon = _broadcast_frequent(
        lexicon, model, broadcast_bytes
    )
    encoder = _build_encoder(model, frequent_lexicon)
    decoder = _build_decoder(model)

    def encode_batches(batches: Batches) -> Batches:
        for batch in slice_batches_by_bytes(batches):
            ids = encoder(batch)
            round_trips = pc.equal(decoder(ids), batch["text"].fill_null(""))
            token_counts = ids.value_lengths().cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": token_counts,
                    "ids": ids,
                    "round_trips": round_trips,
                }
            )

    enriched = _with_rare_words(
        df,
        rare_lexicon,
        _extract_rare_words(col("text"), pre_tokenizer, frequent_lexicon),
    )
    return enriched.mapInArrow(
        encode_batches,
        "doc_id long, n_tokens long, ids array<int>, round_trips boolean",
    )


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode arrays of piece IDs to text, returning null for a null array.

    The result matches the original text, except that the model treats U+2581 as a space. BOS and EOS
    tokens, null IDs and out-of-vocabulary IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    decoder = _build_decoder(model)

    @arrow_udf("string")
    def decode_pieces(id_lists: pa.Array) -> pa.Array:
        chunks = [
            decoder(id_lists.slice(start, _DECODE_BATCH_ROWS))
            for start in range(0, len(id_lists), _DECODE_BATCH_ROWS)
        ]
        return pc.if_else(id_lists.is_valid(), pa.concat_arrays(chunks), None)

    return decode_pieces(ids.cast("array<int>"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as SentencePiece IDs and check that they decode to the original text."""
    return encode(load_corpus_table(spark, data_dir), load_piece_model())
