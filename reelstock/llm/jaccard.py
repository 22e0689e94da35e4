"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets into one *original* with a copy count.
2. Apply a prefix filter: similar sets share several of their lowest hashes, their *prefixes*. Index
   these first and keep only originals with enough shared hashes as *candidates*. This loses no links.
3. Build an inverted index over all candidate shingles. Drop shingles unique to one document, which
   cannot add to an overlap, and merge those with identical posting lists into one weighted *token*.
4. Order tokens rarest first, so that similar documents share a leading token. Assign each original to
   the *cells* (blocks) of its leading tokens. A pair belongs to the cell of its first shared token.
   Split large cells into tiles.
5. Within a tile, run each original as a T-occurrence query against the inverted lists of the larger
   ones. Emit only link counts and a spanning forest, never the individual pairs.

When only the groups are needed, a few tiles of each large cell are processed first. Documents they
connect are not compared again, so the cost of a near-duplicate group is linear in its size.

Shingles and tokens are compared by 64-bit hashes, and whole sets by 128-bit ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_union,
    bit_or,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from reelstock.llm.arrays import (
    Batches,
    binary_array,
    counts_to_offsets,
    flatten_lists,
    unpack_numbers,
    list_array,
    parent_indices,
    concat_ranges,
    run_offsets,
    splitmix64,
    slice_batches_by_bytes,
    to_single_batch,
)
from reelstock.llm.corpus import load_corpus_table, deduplicate_by_id
from reelstock.llm.crowding import isin_sorted, crowded_keys
from reelstock.llm.divide_skip import InvertedLists
from reelstock.llm.tokens import tokenize
from reelstock.operators.components import connected_components
from reelstock.operators.skew import (
    PAIRING_ROWS_PER_SALT_BUCKET,
    find_hot_keys,
    salted_join,
)
from reelstock.session import get_shuffle_partitions
from reelstock.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

HOT_KEY_DOCUMENTS = 100_000
TILE_DOCUMENTS = 512
MAX_BROADCAST_ORIGINALS = 100_000

_TILE_TOKENS = 1_000_000
_BUCKET_POSTINGS = 2_000_000
_PACKED_BYTES = 4 << 20
_DOCUMENTS_PER_SALT = 64
_MAX_FILTER_WORDS = 1 << 21
# Sentinel for a shingle that is already known to be shared.
_SHARED = 0


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text as a flat array with offsets."""
    words = tokenize(pc.ascii_lower(texts))
    counts = np.diff(words.bounds)
    total = len(words.codes)
    words_left = words.bounds[1:].repeat(counts) - np.arange(total)
    padded = np.concatenate([words.hashes(), np.zeros(width, np.uint64)])
    hashes = np.zeros(total, np.uint64)
    for pos in range(width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += padded[pos : pos + total] * (words_left > pos)
    (starts,) = (words_left >= np.minimum(counts, width).repeat(counts)).nonzero()
    shingles = hashes[starts].view(np.int64)
    offsets = starts.searchsorted(words.bounds)

    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    (distinct,) = is_new[:-1].nonzero()
    return shingles[distinct], distinct.searchsorted(offsets)


def _digests(shingles: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return [
        xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    ]


def _prefix_margin(sizes: np.ndarray) -> np.ndarray:
    """Return the extra prefix length beyond the maximum number of shingles a similar set can lack."""
    return 4 + sizes // 10


def _compute_fingerprints(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Compute each set's ``size``, ``digest``, ``prefix`` and the prefix overlap ``needed`` for a link.

    A similar set is at least as large as the minimum overlap, so both prefix margins are at least the
    margin for that overlap, and that many of the lowest common shingles appear in both prefixes.
    """

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in slice_batches_by_bytes(batches):
            shingles, offsets = _shingle_sets(batch["text"], width)
            sizes = np.diff(offsets)
            min_overlap = -(-percent * sizes // 100)
            lengths = np.minimum(sizes, sizes - min_overlap + _prefix_margin(sizes))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sizes,
                    "digest": _digests(shingles, offsets),
                    "prefix": binary_array(
                        shingles[concat_ranges(offsets[:-1], lengths)],
                        counts_to_offsets(lengths),
                    ),
                    "needed": np.minimum(min_overlap, _prefix_margin(min_overlap)),
                }
            )

    return docs.mapInArrow(
        fingerprint_batches,
        "doc_id long, size long, digest binary, prefix binary, needed long",
    )


def _find_most_duplicated(originals: DataFrame) -> dict[bytes, int]:
    """Map digest to document ID for a bounded number of originals with the most duplicated shingles."""
    redundant = (col("copies") - 1) * col("size")
    top_originals = (
        originals.filter(redundant > 0)
        .orderBy(redundant.desc())
        .limit(MAX_BROADCAST_ORIGINALS)
    )
    return {
        bytes(digest): doc_id
        for digest, doc_id in top_originals.select("digest", "doc_id").collect()
    }


def _is_not_known_duplicate(
    batch: pa.RecordBatch, digests: Iterable[bytes], copied: dict[bytes, int]
) -> np.ndarray:
    """Return a mask that excludes duplicates of the originals in ``copied``."""
    doc_ids = batch["doc_id"].to_numpy()
    return doc_ids == np.array(
        list(map(copied.get, digests, doc_ids.tolist())), np.int64
    )


def _postings(
    batch: pa.RecordBatch, width: int, copied: dict[bytes, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel shingle and document ID arrays, skipping duplicates of the originals in ``copied``."""
    sets = [
        _shingle_sets(chunk["text"], width) for chunk in slice_batches_by_bytes([batch])
    ]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in sets])
    keep_mask = _is_not_known_duplicate(
        batch, (digest for chunk in sets for digest in _digests(*chunk)), copied
    )
    shingles = np.concatenate([shingles for shingles, _ in sets])
    return shingles[keep_mask.repeat(sizes)], batch["doc_id"].to_numpy().repeat(
        sizes * keep_mask
    )


def _bucket_count(spark: SparkSession, postings: int) -> int:
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(postings / _BUCKET_POSTINGS)
    )


def _packed_schema(*names: str) -> str:
    return ", ".join(["bucket int", *(f"{name} binary" for name in names)])


def _pack_by_bucket(
    keys: np.ndarray, buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition 64-bit integer columns by ``keys`` and pack them into one row per bucket."""
    bucket_ids = ((splitmix64(keys) >> 32) * np.uint64(buckets) >> 32).astype(
        np.min_scalar_type(buckets)
    )
    order = bucket_ids.argsort(kind="stable")
    offsets = run_offsets(bucket_ids[order])
    packed = {
        name: binary_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[offsets[:-1]]].astype(np.int32)} | packed
    )


def _map_buckets(
    packed: DataFrame, buckets: int, func: Callable, schema: str
) -> DataFrame:
    """Group packed rows by bucket and apply ``func`` to each bucket's unpacked columns."""
    names = packed.columns[1:]

    def process_bucket(bucket: pa.Table) -> pa.Table:
        return pa.table(
            func(
                *(
                    unpack_numbers(bucket[name].combine_chunks(), np.int64)[0]
                    for name in names
                )
            )
        )

    partitioned = packed.repartitionById(
        min(buckets, get_shuffle_partitions(packed.sparkSession)), "bucket"
    )
    return partitioned.groupBy("bucket").applyInArrow(process_bucket, schema)


def _flag_duplicates(sorted_values: np.ndarray) -> np.ndarray:
    equals_previous = np.zeros(len(sorted_values) + 1, bool)
    equals_previous[1:-1] = sorted_values[1:] == sorted_values[:-1]
    return equals_previous[:-1] | equals_previous[1:]


def _find_candidates(
    fingerprints: DataFrame, originals: DataFrame, copied: Broadcast, postings: int
) -> DataFrame:
    """Return the originals that share enough prefix shingles with other prefixes to allow a link.

    Each batch slice sends a shingle to its bucket at most twice, which is enough to mark it as shared.
    Further occurrences are partitioned by document ID, so frequent shingles do not cause skew.
    """
    buckets = _bucket_count(fingerprints.sparkSession, postings)

    def pack(batches: Batches) -> Batches:
        for batch in slice_batches_by_bytes(batches, _PACKED_BYTES, "prefix"):
            batch = batch.filter(
                _is_not_known_duplicate(
                    batch, batch["digest"].to_pylist(), copied.value
                )
            )
            shingles, offsets = unpack_numbers(batch["prefix"], np.int64)
            order = shingles.argsort()
            shingles = shingles[order]
            doc_ids = batch["doc_id"].to_numpy().repeat(np.diff(offsets))[order]
            shingles[2:][shingles[2:] == shingles[:-2]] = _SHARED
            keys = np.where(shingles == _SHARED, doc_ids, shingles)
            yield _pack_by_bucket(keys, buckets, shingles=shingles, doc_ids=doc_ids)

    def count_shared(shingles: np.ndarray, doc_ids: np.ndarray) -> pa.RecordBatch:
        order = shingles.argsort()
        shingles = shingles[order]
        matched_ids = doc_ids[order[_flag_duplicates(shingles) | (shingles == _SHARED)]]
        return pa.record_batch(
            list(np.unique(matched_ids, return_counts=True)), ["doc_id", "shared"]
        )

    packed = fingerprints.select("doc_id", "digest", "prefix").mapInArrow(
        pack, _packed_schema("shingles", "doc_ids")
    )
    return (
        _map_buckets(packed, buckets, count_shared, "doc_id long, shared long")
        .groupBy("doc_id")
        .agg(F.sum("shared").alias("shared"))
        .join(originals.hint("shuffle_hash"), "doc_id")
        .filter(col("shared") >= col("needed"))
        .select("doc_id", "size", "copies")
    )


def _bloom_positions(batch: pa.RecordBatch, words: int) -> list[np.ndarray]:
    """Return each document's Bloom filter word index and bitmask."""
    hashes = splitmix64(batch["doc_id"].to_numpy()).view(np.int64)
    bits = np.bitwise_or.reduce(
        [1 << (hashes >> shift & 63) for shift in range(0, 30, 6)]
    )
    return [(hashes >> 32) % words, bits]


def _build_bloom_filter(
    candidates: DataFrame, count: int
) -> Callable[[Batches], Batches]:
    """Build a batch filter that selects candidate documents without shuffling their text.

    Uses a Bloom filter of bounded size. False positives add work but do not affect the result.
    """
    words = min(1 + count // 4, _MAX_FILTER_WORDS)

    def compute_positions(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(_bloom_positions(batch, words), ["word", "bits"])

    positions = candidates.select("doc_id").mapInArrow(
        compute_positions, "word long, bits long"
    )
    bitmasks = positions.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    bloom = np.zeros(words, np.int64)
    bloom[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
    bloom_broadcast = candidates.sparkSession.sparkContext.broadcast(bloom)

    def filter_batches(batches: Batches) -> Batches:
        for batch in batches:
            word, bits = _bloom_positions(batch, words)
            yield batch.filter((bloom_broadcast.value[word] & bits) == bits)

    return filter_batches


def _shared_tokens(
    docs: DataFrame,
    prefilter: Callable,
    copied: Broadcast,
    width: int,
    total: int,
    crowded_documents: int,
) -> DataFrame:
    """Return the shared ``tokens``, rarest first, of each document that passes ``prefilter``.

    Parallel arrays hold their ``weights``, the suffix sums of those weights (``onward``) and their
    ``anchors``. A token's anchor is the lowest document ID containing it, which maps most shingles of a
    near-duplicate group to the same cell.

    Postings are shuffled in packed buckets: by shingle to build posting lists, by token to merge identical
    lists, and then by document. Hot shingles are salted across all buckets, and each becomes its own
    token. Tokens with a high document frequency are salted for the merge.
    """
    spark = docs.sparkSession

    def emit_postings(batches: Batches) -> Batches:
        for batch in slice_batches_by_bytes(prefilter(batches)):
            yield pa.record_batch(
                list(_postings(batch, width, copied.value)), ["key", "doc_id"]
            )

    def build_postings(sample: DataFrame) -> DataFrame:
        return sample.mapInArrow(emit_postings, "key long, doc_id long")

    hot_shingles = spark.sparkContext.broadcast(
        crowded_keys(docs, build_postings, crowded_documents, F.min("doc_id"))
    )
    # Adding the token columns doubles the size of a posting.
    buckets = _bucket_count(spark, 2 * total)

    def pack(batches: Batches) -> Batches:
        for batch in slice_batches_by_bytes(prefilter(batches), _PACKED_BYTES):
            shingles, doc_ids = _postings(batch, width, copied.value)
            salted = shingles + doc_ids * isin_sorted(shingles, hot_shingles.value[0])
            yield _pack_by_bucket(salted, buckets, shingles=shingles, doc_ids=doc_ids)

    def build_inverted_index(
        shingles: np.ndarray, doc_ids: np.ndarray
    ) -> pa.RecordBatch:
        order = shingles.argsort()
        shingles = shingles[order]
        hot_keys, hot_anchors = hot_shingles.value
        is_shared = _flag_duplicates(shingles) | isin_sorted(shingles, hot_keys)
        shingles = shingles[is_shared]
        doc_ids = doc_ids[order[is_shared]]

        offsets = run_offsets(shingles)
        hashes = splitmix64(doc_ids).view(np.int64)
        starts, sizes = offsets[:-1], np.diff(offsets)
        is_hot = isin_sorted(shingles[starts], hot_keys)
        token = np.where(is_hot, shingles[starts], np.add.reduceat(hashes, starts))
        anchor = np.minimum.reduceat(doc_ids, starts)
        anchor[is_hot] = hot_anchors[hot_keys.searchsorted(token[is_hot])]
        per_shingle = {
            "tokens": token,
            "holders": np.where(is_hot, total, sizes),
            "anchors": anchor,
        }
        columns = {name: values.repeat(sizes) for name, values in per_shingle.items()}
        salts = hashes % (1 + columns["holders"] // _DOCUMENTS_PER_SALT)
        return _pack_by_bucket(
            columns["tokens"] + salts, buckets, doc_ids=doc_ids, **columns
        )

    def merge_postings(
        doc_ids: np.ndarray,
        tokens: np.ndarray,
        doc_freqs: np.ndarray,
        anchors: np.ndarray,
    ) -> pa.RecordBatch:
        token_codes, doc_codes = (
            pc.dictionary_encode(ids).indices.to_numpy() for ids in (tokens, doc_ids)
        )
        pairs = token_codes.astype(np.int64) << 32 | doc_codes
        _, first_idx, weights = np.unique(pairs, return_index=True, return_counts=True)
        columns = {
            "doc_ids": doc_ids,
            "tokens": tokens,
            "holders": doc_freqs,
            "anchors": anchors,
        }
        merged = {name: values[first_idx] for name, values in columns.items()}
        return _pack_by_bucket(merged["doc_ids"], buckets, **merged, weights=weights)

    def collect_tokens(
        doc_ids: np.ndarray,
        tokens: np.ndarray,
        doc_freqs: np.ndarray,
        anchors: np.ndarray,
        weights: np.ndarray,
    ) -> pa.RecordBatch:
        order = np.lexsort((tokens, anchors, doc_freqs, doc_ids))
        offsets = run_offsets(doc_ids[order])
        prefix_sums = counts_to_offsets(weights[order])
        suffix_sums = (
            prefix_sums[offsets[1:]].repeat(np.diff(offsets)) - prefix_sums[:-1]
        )
        ordered = tokens[order], weights[order], anchors[order], suffix_sums
        columns = [
            doc_ids[order[offsets[:-1]]],
            *(list_array(values, offsets) for values in ordered),
        ]
        return pa.record_batch(
            columns, ["doc_id", "tokens", "weights", "anchors", "onward"]
        )

    names = "doc_ids", "tokens", "holders", "anchors"
    by_shingle = docs.mapInArrow(pack, _packed_schema("shingles", "doc_ids"))
    by_token = _map_buckets(
        by_shingle, buckets, build_inverted_index, _packed_schema(*names)
    )
    by_document = _map_buckets(
        by_token, buckets, merge_postings, _packed_schema(*names, "weights")
    )
    schema = "doc_id long, tokens array<long>, weights array<long>, anchors array<long>, onward array<long>"
    return _map_buckets(by_document, buckets, collect_tokens, schema)


def _candidates(
    shared: DataFrame, prefix_candidates: DataFrame, percent: int
) -> DataFrame:
    """Return the candidates with enough shared weight for a link, along with their ordered tokens.

    A pair's entire overlap lies at or after its first shared token. The overlap must be at least
    ``percent`` of the larger set, which defines the index prefix ``listed_at``, and a higher fraction of
    the smaller set, which defines the probe prefix ``asks_at``. Both hold those leading tokens' anchors.
    """

    def prefix_anchors(numerator: int, denominator: int) -> Column:
        prefix = F.filter(
            "onward", lambda weight: denominator * weight >= numerator * col("size")
        )
        return F.slice("anchors", 1, size(prefix))

    return (
        shared.join(prefix_candidates.hint("shuffle_hash"), "doc_id")
        .filter(100 * col("onward")[0] >= percent * col("size"))
        .select(
            "doc_id",
            "size",
            "copies",
            "tokens",
            "weights",
            array_distinct(prefix_anchors(percent, 100)).alias("listed_at"),
            prefix_anchors(2 * percent, 100 + percent).alias("asks_at"),
        )
    )


def _explode_to_cells(
    candidates: DataFrame, count: int, tile_documents: int
) -> DataFrame:
    """Explode each candidate into one row per ``cell`` in which it is indexed."""
    num_cells = 1 + 4 * count // tile_documents

    def hash_to_cells(anchors_col: str) -> Column:
        return transform(
            anchors_col, lambda anchor: pmod(xxhash64(anchor), lit(num_cells))
        )

    return (
        candidates.withColumn("asks_at", hash_to_cells("asks_at"))
        .withColumn("cell", explode(array_distinct(hash_to_cells("listed_at"))))
        .drop("listed_at")
    )


def _part_count(tile_documents: int) -> Column:
    """Return an aggregate for the fractional number of partitions a group of candidates needs."""
    return greatest(F.count("*") / tile_documents, F.sum(size("tokens")) / _TILE_TOKENS)


def _build_spanning_forests(
    parted: DataFrame, probed_by: Column, probes: Column, percent: int
) -> DataFrame:
    """Replicate candidates to tiles and build a spanning forest for each tile.

    ``probed_by`` lists the partitions that probe a candidate's ``part``, and ``probes`` those it probes.
    """

    def tile_key(probe_part: Column, index_part: Column) -> Column:
        return struct(probe_part.alias("asking"), index_part.alias("listed"))

    part = col("part")
    index_tiles = transform(probed_by, lambda other: tile_key(other, part))
    all_tiles = array_union(
        index_tiles, transform(probes, lambda other: tile_key(part, other))
    )
    probes_cell = array_contains("asks_at", col("cell"))
    tiles = parted.select(
        "*", inline(when(probes_cell, all_tiles).otherwise(index_tiles))
    )
    linked = tiles.groupBy("cell", "asking", "listed").applyInArrow(
        lambda rows: _link_tile(rows, percent), "node long, other long, links long"
    )
    return materialize(linked, "link-forests")


def _link_tile(rows: pa.Table, percent: int) -> pa.Table:
    """Return the lowest reachable ID and the link count of each linked original within a tile."""
    tile = to_single_batch(
        rows.sort_by([("size", "ascending"), ("doc_id", "ascending")])
    )
    cell, probe_part, index_part = (
        tile[name][0].as_py() for name in ("cell", "asking", "listed")
    )
    doc_ids, sizes, copies, parts = (
        tile[name].to_numpy() for name in ("doc_id", "size", "copies", "part")
    )
    tokens, offsets = flatten_lists(tile["tokens"])
    tokens = tokens.dictionary_encode().indices.to_numpy().astype(np.int64)
    weights = tile["weights"].flatten().to_numpy()
    row_idx = parent_indices(offsets)
    probe_cells, probe_offsets = flatten_lists(tile["asks_at"])
    in_cell = probe_cells.to_numpy() == cell
    index = InvertedLists(
        tokens[parts[row_idx] == index_part], row_idx[parts[row_idx] == index_part]
    )
    search_ends = (percent * sizes).searchsorted(100 * sizes, "right")
    min_overlap = -(-2 * percent * sizes // (100 + percent))

    roots = doc_ids.copy()
    links = np.zeros(len(tile), np.int64)
    probe_rows = np.unique(parent_indices(probe_offsets)[in_cell])
    for query in probe_rows[parts[probe_rows] == probe_part].tolist():
        query_slice = slice(offsets[query], offsets[query + 1])
        matches, overlaps, first_shared = index.divide_skip(
            tokens[query_slice],
            weights[query_slice],
            int(min_overlap[query]),
            query + 1,
            search_ends[query],
        )
        is_similar = 100 * overlaps >= percent * (
            sizes[query] + sizes[matches] - overlaps
        )
        matches = matches[is_similar][
            in_cell[probe_offsets[query] + first_shared[is_similar]]
        ]
        if not len(matches):
            continue
        links[query] += copies[matches].sum()
        links[matches] += copies[query]
        merged_roots = np.sort(np.append(roots[matches], roots[query]))
        roots[isin_sorted(roots, merged_roots)] = merged_roots[0]
    return pa.table({"node": doc_ids, "other": roots, "links": links}).filter(links > 0)


def _count_links(parted: DataFrame, percent: int) -> DataFrame:
    """Process all tiles and return each linked ``node`` with its ``component`` and number of ``links``."""
    all_parts = sequence(lit(0), col("parts") - 1)
    forests = _build_spanning_forests(parted, all_parts, all_parts, percent)
    links = forests.groupBy("node").agg(F.sum("links").alias("links"))
    return connected_components(forests, forests).join(links, "node")


def _find_connected_components(
    parted: DataFrame, percent: int, tile_documents: int
) -> DataFrame:
    """Return each linked ``node`` with its ``component``.

    Each partition first probes itself and the next one, which fully covers cells of up to two partitions.
    """
    part, parts = col("part"), col("parts")
    probed_by, probes = (
        array_distinct(array(part, pmod(part + step, parts))) for step in (-1, 1)
    )
    forests = _build_spanning_forests(parted, probed_by, probes, percent)
    components = materialize(
        connected_components(forests, forests).drop("component_size"),
        "known-components",
    )

    members = (
        parted.filter(parts > 2)
        .drop("part", "parts")
        .join(components.toDF("doc_id", "known"), "doc_id", "left")
        .withColumn("known", coalesce("known", "doc_id"))
    )
    cross_links = _link_across_components(members, percent, tile_documents)
    if cross_links is None or cross_links.isEmpty():
        return components
    links = components.toDF("node", "other").union(cross_links.drop("links"))
    return connected_components(links, links)


def _link_across_components(
    members: DataFrame, percent: int, tile_documents: int
) -> DataFrame | None:
    """Return forests for all tiles that could merge two ``known`` components, or None if no cell has two.

    A large component gets dedicated partitions that do not probe each other. Small ones share partitions.
    """
    cell_window = Window.partitionBy("cell")
    load = col("load")
    key = ["cell", "known"]
    loads = members.groupBy(key).agg(_part_count(tile_documents).alias("load"))
    loads = materialize(
        loads.withColumn("own", array(when(load >= 0.5, col("known")))), "cell-loads"
    )
    part_ranges, count = materialize_with_count(
        loads.groupBy("cell", "own")
        .agg(ceil(F.sum(load)).alias("own_parts"))
        .withColumn("end", F.sum("own_parts").over(cell_window.orderBy("own")))
        .withColumn("parts", F.sum("own_parts").over(cell_window))
        .filter(col("own")[0].isNull() | (col("own_parts") < col("parts"))),
        "cell-sections",
    )
    if not count:
        return None
    first_part = col("end") - col("own_parts")
    all_parts = sequence(lit(0), col("parts") - 1)
    other_parts = array_except(all_parts, sequence(first_part, col("end") - 1))
    parts_to_compare = when(col("own")[0].isNull(), all_parts).otherwise(other_parts)
    hot_keys = find_hot_keys(
        members, "cell", rows_per_lane=PAIRING_ROWS_PER_SALT_BUCKET
    )
    assigned = salted_join(
        members,
        salted_join(loads, part_ranges, ["cell", "own"], hot=hot_keys),
        key,
        hot=hot_keys,
    )
    partitioned = assigned.withColumn(
        "part", first_part + pmod(F.hash("doc_id"), "own_parts")
    )
    return _build_spanning_forests(
        partitioned, parts_to_compare, parts_to_compare, percent
    )


def _group_documents(
    docs: DataFrame,
    link_fn: Callable,
    width: int,
    percent: int,
    crowded_documents: int,
    tile_documents: int,
) -> DataFrame:
    """Return each document with its set's ``size`` and ``copies`` and its original's ``link_fn`` result."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the similarity 1 to 100 percent."
        )
    docs = deduplicate_by_id(docs)
    fingerprints, totals = materialize_with_metrics(
        _compute_fingerprints(docs, width, percent),
        "shingle-sets",
        documents=F.count("*"),
        in_prefixes=F.sum(col("size") * (100 - percent) / 100 + col("needed")),
    )
    min_aggs = (F.min(name).alias(name) for name in ("doc_id", "size", "needed"))
    originals = materialize(
        fingerprints.groupBy("digest").agg(*min_aggs, F.count("*").alias("copies")),
        "originals",
    )
    copied = docs.sparkSession.sparkContext.broadcast(_find_most_duplicated(originals))
    prefix_candidates, candidate_totals = materialize_with_metrics(
        _find_candidates(
            fingerprints, originals, copied, int(totals["in_prefixes"] or 0)
        ),
        "link-contenders",
        documents=F.count("*"),
        shingles=F.sum("size"),
    )
    prefilter = _build_bloom_filter(prefix_candidates, candidate_totals["documents"])
    shared = _shared_tokens(
        docs,
        prefilter,
        copied,
        width,
        candidate_totals["shingles"] or 0,
        crowded_documents,
    )
    candidates, count = materialize_with_count(
        _candidates(shared, prefix_candidates, percent), "link-candidates"
    )
    exploded = _explode_to_cells(candidates, count, tile_documents)
    part_counts = materialize(
        exploded.groupBy("cell").agg(ceil(_part_count(tile_documents)).alias("parts")),
        "cell-parts",
    )
    with_part_counts = salted_join(
        exploded, part_counts, "cell", hot=find_hot_keys(exploded, "cell", count)
    )
    linked = link_fn(
        with_part_counts.withColumn("part", pmod(F.hash("doc_id"), "parts")), percent
    )
    digest_components = (
        originals.filter(col("size") > 0)
        .join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component", coalesce("component", "doc_id"))
        .drop("doc_id", "size", "needed")
    )
    fingerprints = fingerprints.select("doc_id", "size", "digest")
    hot_keys = find_hot_keys(
        fingerprints, "digest", totals["documents"], PAIRING_ROWS_PER_SALT_BUCKET
    )
    return salted_join(
        fingerprints, digest_components, "digest", "left", hot_keys
    ).withColumns(
        {"n_shingles": col("size"), "component_id": coalesce("component", "doc_id")}
    )


def jaccard_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    crowded_documents: int = HOT_KEY_DOCUMENTS,
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are at least ``percent`` similar.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than ``width``
    words is one shingle, a null or blank text has no shingles or links, and long texts are not truncated.

    Returns one row per document (see ``deduplicate_by_id``): ``doc_id``, ``n_shingles``, and
    ``component_id``, the lowest ID in its connected component. Empty input returns no rows, and other
    columns are ignored. ``crowded_documents`` and ``tile_documents`` only affect performance.
    """
    link_fn = partial(_find_connected_components, tile_documents=tile_documents)
    grouped = _group_documents(
        docs, link_fn, width, percent, crowded_documents, tile_documents
    )
    return grouped.select("doc_id", "n_shingles", "component_id")


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    crowded_documents: int = HOT_KEY_DOCUMENTS,
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Like ``jaccard_groups``, but also return ``n_links``, the number of other documents each one matches.

    Counting links requires comparing all distinct near duplicates pairwise.
    """
    grouped = _group_documents(
        docs, _count_links, width, percent, crowded_documents, tile_documents
    )
    links = zeroifnull("links") + zeroifnull(col("copies") - 1)
    return grouped.select(
        "doc_id", "n_shingles", "component_id", links.alias("n_links")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the corpus into connected components at 80% Jaccard similarity of five-word shingles."""
    return jaccard_groups(load_corpus_table(spark, data_dir))
