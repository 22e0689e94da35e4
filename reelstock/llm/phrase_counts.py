"""Compute exact counts of all frequent phrases without shuffling the text of rare ones.

1. Texts are materialized once as chunks of dictionary-encoded words, with the chunk ID in ``stretch``.
2. For each phrase length, every chunk counts its n-grams by Rabin-Karp fingerprint. Each partial count
   is shuffled as twelve bytes: 32 bits of the fingerprint (the other bits select its bucket), a count,
   and a pointer to one occurrence. Each bucket sums by fingerprint and keeps the partial counts of
   frequent fingerprints.
3. Those pointers are cogrouped with their chunks and resolved to phrase text. Adjacent chunks
   pre-aggregate identical phrases, which are packed and shuffled to the buckets. The final aggregation
   is by text, which resolves fingerprint collisions.

A phrase is no more frequent than its subphrases, so a bitmap of one length's frequent fingerprints prunes
most candidates of the next length. The bitmap's size is capped; saturation only adds false positives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    shiftright,
    size,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reelstock.llm.arrays import (
    Batches,
    binary_array,
    unpack_numbers,
    list_array,
    parent_indices,
    run_offsets,
    splitmix64,
    slice_batches_by_bytes,
    to_single_batch,
)
from reelstock.llm.rabin_karp import WordChunk
from reelstock.session import get_shuffle_partitions
from reelstock.workspace import materialize, materialize_with_metrics, table_folder

UNKNOWN_LANGUAGE = "und"
CHUNK_BYTES = 3 << 20
BUCKET_WORDS = 1_500_000
MAX_BITMAP_BITS = 1 << 29

_BITS_PER_FINGERPRINT = 32
_NEIGHBOUR_BITS = 2
_PHRASE_COUNTS_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "lang": pa.string(),
        "phrases": pa.binary(),
        "counts": pa.binary(),
    }
)
_CHUNK_SCHEMA = (
    "stretch long, lang string, size long, vocabulary array<binary>, words binary"
)
_FINGERPRINT_COUNTS_SCHEMA = (
    "bucket int, stretch long, keys binary, pointers binary, counts binary"
)
# Parquet assumes small rows and by default would buffer 100 chunks before its first size check.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 2 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def _materialize_chunks(docs: DataFrame, stretch_bytes: int) -> DataFrame:
    def split_into_chunks(batches: Batches) -> Batches:
        chunk_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            languages = batch["lang"].dictionary_encode().indices.to_numpy()
            order = languages.argsort(kind="stable")
            for start, end in pairwise(run_offsets(languages[order])):
                for batch_slice in slice_batches_by_bytes(
                    [batch.take(order[start:end])], stretch_bytes
                ):
                    chunk = WordChunk.of_texts(
                        batch_slice["lang"][0].as_py(), batch_slice["text"]
                    )
                    if len(chunk.codes):
                        yield _serialize_chunk(chunk, next(chunk_ids))

    spark = docs.sparkSession
    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)).alias("lang")
    chunks = docs.select(lang, col("text").cast("string")).mapInArrow(
        split_into_chunks, _CHUNK_SCHEMA
    )
    chunks.write.options(**_SMALL_ROW_GROUPS).parquet(
        path := table_folder(spark, "stretches")
    )
    return spark.read.schema(_CHUNK_SCHEMA).parquet(path)


def _serialize_chunk(stretch: WordChunk, number: int) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "stretch": [number],
            "lang": [stretch.lang],
            "size": [len(stretch.codes)],
            "vocabulary": list_array(
                stretch.vocabulary, np.array([0, len(stretch.vocabulary)])
            ),
            "words": [stretch.packed_words()],
        }
    )


def _iter_chunks(batches: Batches) -> Iterator[tuple[int, WordChunk]]:
    for batch in batches:
        rows = zip(*batch.select(["stretch", "lang", "vocabulary", "words"]).columns)
        for chunk_id, lang, vocabulary, words in rows:
            yield chunk_id.as_py(), WordChunk.unpacked(
                lang.as_py(), vocabulary.values, words.as_buffer()
            )


def _split_fingerprints(
    fingerprints: np.ndarray, buckets: int, key_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's bucket, which is monotonic in the fingerprint, and its key within the bucket."""
    return (fingerprints >> 32) * np.uint64(buckets) >> 32, fingerprints & np.uint64(
        (1 << key_bits) - 1
    )


def _bitmap_hashes(bucket: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Hash (bucket, key) pairs. The low bits of each hash give its position in a bitmap."""
    return (splitmix64(bucket << np.uint64(32) | keys) >> 1).view(np.int64)


def _build_bitmap(frequent: DataFrame, fingerprints: int) -> np.ndarray:
    """Build a bitmap of the hashes in ``marks``, collecting at most one row per 64 bits to the driver."""
    num_bits = min(
        1 << (_BITS_PER_FINGERPRINT * fingerprints).bit_length(), MAX_BITMAP_BITS
    )
    bit_idx = col("mark") % num_bits
    indices, bitmasks = (
        frequent.select(explode("marks").alias("mark"))
        .groupBy(shiftright(bit_idx, 6).cast("int"))
        .agg(
            bit_or(
                call_function(
                    "shiftleft", lit(1).cast("long"), (bit_idx % 64).cast("int")
                )
            )
        )
        .toArrow()
        .columns
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[indices.to_numpy()] = bitmasks.to_numpy()
    return bitmap


def _group_by_bucket(rows: DataFrame, buckets: int) -> GroupedData:
    return rows.repartitionById(
        min(buckets, get_shuffle_partitions(rows.sparkSession)), "bucket"
    ).groupBy("bucket")


def _count_frequent_fingerprints(
    chunks: DataFrame,
    length: int,
    min_count: int,
    prev_bitmap: Broadcast | None,
    buckets: int,
    key_bits: int,
) -> DataFrame:
    """Return per-chunk ``pointers`` and ``counts`` of frequent fingerprints, with one hash each in ``marks``."""

    def count_ngrams(batches: Batches) -> Batches:
        for chunk_id, chunk in _iter_chunks(batches):
            is_candidate = chunk.within_pieces(length)
            if prev_bitmap:
                hashes = _bitmap_hashes(
                    *_split_fingerprints(
                        chunk.fingerprints(length - 1), buckets, key_bits
                    )
                )
                in_bitmap = (
                    prev_bitmap.value[hashes >> 6 & len(prev_bitmap.value) - 1]
                    >> (hashes & 63)
                    & 1
                ) > 0
                is_candidate &= in_bitmap[:-1] & in_bitmap[1:]
            fingerprints, pointers, counts = chunk.tally(
                np.flatnonzero(is_candidate), length
            )
            bucket, keys = _split_fingerprints(fingerprints, buckets, key_bits)
            offsets = run_offsets(bucket)
            columns = {"keys": keys, "pointers": pointers, "counts": counts}
            yield pa.record_batch(
                {
                    "bucket": bucket[offsets[:-1]].astype(np.int32),
                    "stretch": np.full(len(offsets) - 1, chunk_id),
                }
                | {
                    name: binary_array(values.astype(np.uint32), offsets)
                    for name, values in columns.items()
                }
            )

    def filter_frequent(bucket: pa.Table) -> pa.Table:
        rows = to_single_batch(bucket)
        (keys, offsets), (pointers, _), (counts, _) = (
            unpack_numbers(rows[name], np.uint32)
            for name in ("keys", "pointers", "counts")
        )
        order = keys.argsort()
        key_offsets = run_offsets(keys[order])
        is_frequent = (
            np.add.reduceat(counts[order], key_offsets[:-1], dtype=np.int64)
            >= min_count
        )
        frequent_indices = np.sort(order[is_frequent.repeat(np.diff(key_offsets))])
        hashes = _bitmap_hashes(
            np.uint64(rows["bucket"][0].as_py()),
            keys[order[key_offsets[:-1][is_frequent]]],
        )
        offsets = frequent_indices.searchsorted(offsets)
        return pa.table(
            {
                "bucket": rows["bucket"],
                "stretch": rows["stretch"],
                "pointers": binary_array(pointers[frequent_indices], offsets),
                "counts": binary_array(counts[frequent_indices], offsets),
                "marks": list_array(hashes, np.minimum(offsets, len(hashes))),
            }
        ).filter(np.diff(offsets) > 0)

    return _group_by_bucket(
        chunks.mapInArrow(count_ngrams, _FINGERPRINT_COUNTS_SCHEMA), buckets
    ).applyInArrow(
        filter_frequent,
        "bucket int, stretch long, pointers binary, counts binary, marks array<long>",
    )


def _sum_counts(phrases: pa.Table, *keys: str) -> pa.Table:
    sums = phrases.group_by(list(keys), use_threads=False).aggregate([("count", "sum")])
    return sums.rename_columns({"count_sum": "count"})


def _resolve_phrases(stretch_rows: pa.Table, tallies: pa.Table) -> pa.Table:
    """Resolve the pointers in ``tallies`` to distinct ``phrases`` and their ``counts``, by bucket and language."""
    if not len(tallies):
        return _PHRASE_COUNTS_SCHEMA.empty_table()
    chunks_by_id = dict(_iter_chunks(stretch_rows.to_batches()))
    phrase_tables = []
    rows = to_single_batch(
        tallies.sort_by([("stretch", "ascending"), ("length", "ascending")])
    )
    for start, end in pairwise(_group_offsets(rows, "stretch", "length")):
        group = rows[start:end]
        chunk = chunks_by_id[group["stretch"][0].as_py()]
        length = group["length"][0].as_py()
        pointers, offsets = unpack_numbers(group["pointers"], np.uint32)
        columns = {
            "bucket": group["bucket"].to_numpy().repeat(np.diff(offsets)),
            "lang": pa.repeat(chunk.lang, len(pointers)),
            "phrase": chunk.phrases(pointers, length),
            "count": unpack_numbers(group["counts"], np.uint32)[0],
        }
        phrase_tables.append(pa.table(columns))
    sums = _sum_counts(pa.concat_tables(phrase_tables), "bucket", "lang", "phrase")
    sums = to_single_batch(
        sums.sort_by([("bucket", "ascending"), ("lang", "ascending")])
    )
    offsets = _group_offsets(sums, "bucket", "lang")
    phrases = pc.binary_join(list_array(sums["phrase"], offsets), b"\n")
    counts = binary_array(sums["count"].to_numpy().astype(np.uint32), offsets)
    return pa.table(
        [*sums.select(["bucket", "lang"]).take(offsets[:-1]).columns, phrases, counts],
        schema=_PHRASE_COUNTS_SCHEMA,
    )


def _group_offsets(rows: pa.RecordBatch, *keys: str) -> np.ndarray:
    """Return the offsets delimiting runs of consecutive rows with the same ``keys``."""
    return reduce(
        np.union1d,
        (run_offsets(rows[key].dictionary_encode().indices.to_numpy()) for key in keys),
    )


def _filter_frequent_phrases(bucket: pa.Table, min_count: int) -> pa.Table:
    """Sum a bucket's counts by language and phrase text, and keep phrases that reach ``min_count``."""
    rows = to_single_batch(bucket)
    counts, offsets = unpack_numbers(rows["counts"], np.uint32)
    phrases = pc.split_pattern(rows["phrases"], "\n").flatten()
    columns = {
        "lang": rows["lang"].take(parent_indices(offsets)),
        "phrase": phrases,
        "count": counts.astype(np.int64),
    }
    return _sum_counts(pa.table(columns), "lang", "phrase").filter(
        pc.field("count") >= min_count
    )


def frequent_phrases(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    stretch_bytes: int = CHUNK_BYTES,
    key_bits: int = 32,
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent phrases and the ``total`` word count of each language.

    The phrase table has ``lang``, ``phrase`` and ``count`` for phrases of up to ``max_words`` words that
    occur at least ``min_count`` times. Phrases never cross a line break or any of ``.,;:!?``. Words are
    split on spaces and tabs, ASCII letters are lowercased, and occurrences may overlap.

    Only ``text`` and ``lang`` are read, and rows are not deduplicated. A null language becomes ``und``,
    and a null text has no words. ``stretch_bytes`` and ``key_bits`` do not affect the result.
    """
    if min_count < 1 or max_words < 1 or not 0 <= key_bits <= 32:
        raise ValueError(
            "A phrase needs at least one word and one occurrence, and a key 32 bits at most."
        )
    spark = docs.sparkSession
    chunks = _materialize_chunks(docs, stretch_bytes)
    totals, corpus_metrics = materialize_with_metrics(
        chunks.groupBy("lang").agg(F.sum("size").alias("total")),
        "language-sizes",
        words=F.sum("total"),
    )
    buckets = max(
        math.ceil((corpus_metrics["words"] or 0) / BUCKET_WORDS),
        spark.sparkContext.defaultParallelism,
    )

    counts_by_length, prev_bitmap = [], None
    for length in range(1, max_words + 1):
        frequent, metrics = materialize_with_metrics(
            _count_frequent_fingerprints(
                chunks, length, min_count, prev_bitmap, buckets, key_bits
            ),
            "frequent-tallies",
            fingerprints=F.sum(size("marks")),
        )
        counts_by_length.append(
            frequent.drop("marks").withColumn("length", lit(length))
        )
        if prev_bitmap:
            prev_bitmap.destroy()
        if length == max_words or not metrics["fingerprints"]:
            break
        prev_bitmap = spark.sparkContext.broadcast(
            _build_bitmap(frequent, metrics["fingerprints"])
        )

    def group_adjacent_chunks(rows: DataFrame) -> GroupedData:
        return rows.withColumn("group", shiftright("stretch", _NEIGHBOUR_BITS)).groupBy(
            "group"
        )

    resolved = (
        group_adjacent_chunks(chunks)
        .cogroup(group_adjacent_chunks(reduce(DataFrame.union, counts_by_length)))
        .applyInArrow(_resolve_phrases, from_arrow_schema(_PHRASE_COUNTS_SCHEMA))
    )
    verified = (
        _group_by_bucket(resolved, buckets)
        .applyInArrow(
            lambda bucket: _filter_frequent_phrases(bucket, min_count),
            "lang string, phrase binary, count long",
        )
        .withColumn("phrase", col("phrase").cast("string"))
    )
    return materialize(verified, "frequent-phrases"), totals
