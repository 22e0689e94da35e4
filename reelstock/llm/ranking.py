"""Ranked lexical search with integer scores: the exact top-k documents for each row of a query table.

The index is a table of posting lists, one row per term and *shard* of a few thousand documents, and is
built without a shuffle. A search joins it with the query terms, so only matching posting lists are passed
downstream. Each shard is then cogrouped with each block of queries and evaluates them with the Best
Position Algorithm, using corpus-wide statistics. Neither queries nor posting lists pass through the driver.

A sample of shards is searched first. Each query's k-th score in that sample is a lower bound for the
remaining shards, which terminate early once they cannot reach it and return no hits below it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    log,
    pmod,
    sequence,
    struct,
    zeroifnull,
)

from reelstock.llm.arrays import (
    Batches,
    binary_array,
    flatten_lists,
    unpack_numbers,
    parent_indices,
    run_offsets,
    slice_batches_by_bytes,
    to_single_batch,
)
from reelstock.llm.best_positions import ImpactLists
from reelstock.llm.corpus import load_corpus_table, deduplicate_by_id
from reelstock.llm.tokens import byte_classes, tokenize
from reelstock.operators.selection import top_per_group
from reelstock.operators.skew import find_hot_keys, salted_join
from reelstock.workspace import materialize, materialize_with_metrics, table_folder

SHARD_BYTES = 32 << 20
BLOCK_TERMS = 100_000
MAX_BROADCAST_BYTES = 32 << 20

_TERM_BYTES = byte_classes(
    "".join(char for char in map(chr, range(128)) if not char.isalnum())
)
_SHARDS_PER_SAMPLE = 8
_SHARDS_PER_TASK = 100
_BYTES_PER_JOINED_ROW = 64
# A posting list row stores 16-bit document indices and term frequencies. A shard's metadata row has a null
# term and stores all its document IDs and lengths, the number of documents with at least one term
# (``holders``), and the sum of the lengths.
_INDEX_SCHEMA = (
    "shard long, term binary, holders long, docs binary, counts binary, length long"
)
_HIT_COLUMNS = ("query_id", "doc_id", "score")


def _term_counts(
    texts: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and each posting's term index, text index and count, sorted by term, then text."""
    vocabularies = []
    posting_keys = []
    counts = []
    term_offset = 0
    text_offset = 0
    for batch in slice_batches_by_bytes([texts], 2 << 20):
        tokens = tokenize(pc.ascii_lower(batch["text"]), _TERM_BYTES)
        token_keys = np.sort(
            (tokens.codes + np.int64(term_offset)) << 16
            | parent_indices(tokens.bounds) + text_offset
        )
        offsets = run_offsets(token_keys)
        vocabularies.append(tokens.vocabulary)
        posting_keys.append(token_keys[offsets[:-1]])
        counts.append(np.diff(offsets).astype(np.uint32))
        term_offset = term_offset + len(tokens.vocabulary)
        text_offset = text_offset + len(batch)
    merged = pa.concat_arrays(vocabularies).dictionary_encode()
    posting_keys = np.concatenate(posting_keys)
    term_indices = merged.indices.to_numpy()[posting_keys >> 16]
    text_indices = posting_keys.astype(np.uint16)
    order = (term_indices.astype(np.int64) << 16 | text_indices).argsort()
    return (
        merged.dictionary,
        term_indices[order],
        text_indices[order],
        np.concatenate(counts)[order],
    )


def _build_posting_lists(docs: pa.RecordBatch, shard: int) -> Batches:
    vocabulary, term_indices, doc_indices, counts = _term_counts(docs)
    offsets = run_offsets(term_indices)
    lengths = np.bincount(doc_indices, counts, len(docs)).astype(np.int64)
    metadata_row = {
        "shard": [shard],
        "term": pa.nulls(1, pa.binary()),
        "holders": [int(np.count_nonzero(lengths))],
        "docs": [docs["doc_id"].to_numpy().tobytes()],
        "counts": [lengths.tobytes()],
        "length": [int(lengths.sum())],
    }
    postings = {
        "shard": np.full(len(vocabulary), shard),
        "term": vocabulary,
        "holders": np.diff(offsets),
        "docs": binary_array(doc_indices, offsets),
        "counts": binary_array(counts, offsets),
        "length": pa.nulls(len(vocabulary), pa.int64()),
    }
    return map(pa.record_batch, (metadata_row, postings))


@dataclass(frozen=True)
class InvertedIndex:
    """Stored posting lists and shard metadata, with counts of shards, documents with any term, and tokens."""

    lists: DataFrame
    shards: DataFrame
    shard_count: int
    documents: int
    length: int


def open_inverted_index(spark: SparkSession, path: str) -> InvertedIndex:
    """Load the index that ``build_inverted_index`` wrote to ``path``."""
    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(path)
    shards, totals = materialize_with_metrics(
        index_df.filter(col("length") > 0),
        "index-shards",
        shard_count=count("*"),
        documents=zeroifnull(F.sum("holders")),
        length=zeroifnull(F.sum("length")),
    )
    shards = shards.select(
        "shard", col("docs").alias("doc_ids"), col("counts").alias("lengths")
    )
    return InvertedIndex(
        index_df.filter(col("term").isNotNull()).drop("length"), shards, **totals
    )


def build_inverted_index(
    docs: DataFrame, path: str | None = None, shard_bytes: int = SHARD_BYTES
) -> InvertedIndex:
    """Index every document (see ``deduplicate_by_id``), writing to the new directory ``path`` if given.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
    Texts are never truncated. Texts with no terms, including nulls, do not affect corpus statistics.
    """

    def index_partition(batches: Batches) -> Batches:
        first_shard = TaskContext.get().partitionId() << 32
        for shard, batch in enumerate(
            slice_batches_by_bytes(batches, shard_bytes), first_shard
        ):
            yield from _build_posting_lists(batch, shard)

    path = path or table_folder(docs.sparkSession, "inverted-lists")
    deduplicate_by_id(docs).mapInArrow(index_partition, _INDEX_SCHEMA).write.parquet(
        path
    )
    return open_inverted_index(docs.sparkSession, path)


@dataclass(frozen=True)
class BM25Scoring:
    """BM25 with integer scores, so that summation order cannot affect the ranking.

    ``saturation_tenths`` is k1 in tenths, and ``length_percent`` is b as a percentage.
    """

    saturation_tenths: int = 20
    length_percent: int = 50

    @staticmethod
    def weight(holders: Column, documents: int) -> Column:
        """Return a term's inverse document frequency in thousandths, which is 0 if nearly all documents contain it."""
        return floor(1000 * log((2 * documents + 2) / (2 * holders + 1)))

    def impacts(self, counts: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return saturated term frequencies in millionths, given ``length_norms`` from ``stretches``."""
        counts = counts.astype(np.int64)
        return (
            1_000_000_000
            * counts
            // (1000 * counts + self.saturation_tenths * length_norms)
        )

    def stretches(
        self, lengths: np.ndarray, documents: int, total_length: int
    ) -> np.ndarray:
        """Return each document's length normalization factor as a percentage (100 at the mean length)."""
        scaled_lengths = [
            self.length_percent * length * documents // total_length
            for length in lengths.tolist()
        ]
        return 100 - self.length_percent + np.array(scaled_lengths, np.int64)


def _extract_query_terms(batches: Batches) -> Batches:
    for batch in slice_batches_by_bytes(batches):
        vocabulary, term_indices, query_indices, _ = _term_counts(batch)
        yield pa.record_batch(
            {
                "query_id": batch["doc_id"].take(query_indices),
                "term": vocabulary.take(term_indices),
            }
        )


def _search_shards(
    index: InvertedIndex,
    postings: DataFrame,
    requests: DataFrame,
    k: int,
    scoring: BM25Scoring,
) -> DataFrame:
    """Return the top ``k`` hits per query for each shard and block of ``queries`` in ``requests``."""
    doc_count = index.documents
    total_length = index.length

    def search_shard(shard_postings: pa.Table, request: pa.Table) -> pa.Table:
        hits = [np.empty((3, 0), np.int64)]
        if len(shard_postings) and len(request):
            posting_batch = to_single_batch(shard_postings)
            request_batch = to_single_batch(request)
            doc_indices, offsets = unpack_numbers(posting_batch["docs"], np.uint16)
            counts, _ = unpack_numbers(posting_batch["counts"], np.uint32)
            doc_ids, lengths = (
                unpack_numbers(request_batch[name], np.int64)[0]
                for name in ("doc_ids", "lengths")
            )
            impacts = scoring.impacts(
                counts, scoring.stretches(lengths, doc_count, total_length)[doc_indices]
            )
            impact_lists = ImpactLists(doc_ids, offsets, doc_indices, impacts)

            query_ids, min_scores, weighted_terms = (
                request_batch["queries"].flatten().flatten()
            )
            flat_terms, query_offsets = flatten_lists(weighted_terms)
            term_indices = (
                pc.index_in(flat_terms.field("term"), posting_batch["term"])
                .fill_null(-1)
                .to_numpy()
            )
            (matched,) = (term_indices >= 0).nonzero()
            term_indices = term_indices[matched].astype(np.int64)
            weights = flat_terms.field("weight").to_numpy()[matched]
            spans = pairwise(matched.searchsorted(query_offsets))
            for query_id, min_score, (start, end) in zip(
                query_ids.to_pylist(), min_scores.to_pylist(), spans
            ):
                top_hits = impact_lists.top(
                    term_indices[start:end], weights[start:end], k, min_score
                )
                hits.append(
                    np.stack(
                        [
                            np.full(len(top_hits.scores), query_id),
                            top_hits.doc_ids,
                            top_hits.scores,
                        ]
                    )
                )
        return pa.table(list(np.concatenate(hits, axis=1)), _HIT_COLUMNS)

    cogrouped = postings.groupBy("shard", "block").cogroup(
        requests.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(
        search_shard, "query_id long, doc_id long, score long"
    )


def rank_documents(
    index: InvertedIndex,
    queries: DataFrame,
    k: int = 50,
    scoring: BM25Scoring = BM25Scoring(),
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return the top ``k`` documents for each query: ``query_id``, ``rank``, ``doc_id`` and ``score``.

    ``queries`` must have ``query_id`` and ``text``; other columns are ignored. As with documents, rows
    with a null ID are dropped, and duplicate IDs keep the greatest text. A score is the sum of weight
    times impact over the distinct terms in the full query text. Only positive scores are hits, so null
    or empty queries return no rows, as does an empty index or query table. Ties go to the lower ``doc_id``.
    ``block_terms`` limits how many queries a task holds at once and does not affect the results.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    query_texts = deduplicate_by_id(
        queries.select(col("query_id").alias("doc_id"), "text")
    )
    terms, metrics = materialize_with_metrics(
        query_texts.mapInArrow(_extract_query_terms, "query_id long, term binary"),
        "query-terms",
        count=count("*"),
        bytes=zeroifnull(F.sum(F.length("term") + _BYTES_PER_JOINED_ROW)),
    )
    block_count = max(1, math.ceil(metrics["count"] / block_terms))
    terms = terms.withColumn("block", pmod(F.hash("query_id"), lit(block_count)))

    def join_on_term(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        if metrics["bytes"] <= MAX_BROADCAST_BYTES:
            return df.join(broadcast(lookup_df), "term")
        return salted_join(df, lookup_df, "term")

    weights = (
        join_on_term(
            index.lists.select("term", "holders"), terms.select("term").distinct()
        )
        .groupBy("term")
        .agg(scoring.weight(F.sum("holders"), index.documents).alias("weight"))
        .filter(col("weight") > 0)
    )
    weighted_queries = materialize(
        join_on_term(terms, weights)
        .groupBy("block", "query_id")
        .agg(collect_list(struct("term", "weight")).alias("terms")),
        "weighted-queries",
    )

    def search(shard_filter: Column, queries_with_min_score: DataFrame) -> DataFrame:
        query_blocks = queries_with_min_score.groupBy("block").agg(
            collect_list(struct("query_id", "floor", "terms")).alias("queries")
        )
        shard_blocks = index.shards.filter(shard_filter).withColumn(
            "block", explode(sequence(lit(0), lit(block_count - 1)))
        )
        hot_keys = find_hot_keys(
            shard_blocks, "block", index.shard_count, _SHARDS_PER_TASK
        )
        postings = join_on_term(
            index.lists.filter(shard_filter).drop("holders"),
            terms.select("term", "block").distinct(),
        )
        return _search_shards(
            index,
            postings,
            salted_join(shard_blocks, query_blocks, "block", hot=hot_keys),
            k,
            scoring,
        )

    def select_top_k(hits: DataFrame) -> DataFrame:
        return top_per_group(hits, ["query_id"], [desc("score"), "doc_id"], k)

    is_sampled = pmod(F.hash("shard"), lit(_SHARDS_PER_SAMPLE)) == 0
    sample_hits = materialize(
        select_top_k(search(is_sampled, weighted_queries.withColumn("floor", lit(1)))),
        "scouted-hits",
    )
    min_scores = sample_hits.filter(col("rank_no") == k).select(
        "query_id", col("score").alias("floor")
    )
    remaining_hits = search(
        ~is_sampled,
        weighted_queries.join(min_scores, "query_id", "left").fillna({"floor": 1}),
    )
    ranked = select_top_k(remaining_hits.union(sample_hits.select(*_HIT_COLUMNS)))
    return ranked.select("query_id", col("rank_no").alias("rank"), "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 matching documents for each benchmark item, as candidates for benchmark contamination."""
    items = load_corpus_table(spark, data_dir, "benchmark").withColumnRenamed(
        "item_id", "query_id"
    )
    ranked = rank_documents(
        build_inverted_index(load_corpus_table(spark, data_dir)), items
    )
    return ranked.withColumnRenamed("query_id", "item_id")
