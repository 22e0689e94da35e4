"""Segment words into subword pieces using joins and a fold, entirely inside the JVM.

A word's substrings are exploded and joined to the piece table to produce the edges of its
lattice. The edges are grouped by word, and a higher-order aggregate runs Viterbi over them.
Costs are relative to encoding the word byte by byte, so single bytes need no edges.

Long words are decoded in chunks. After each chunk, the entries common to all active paths are finalized
and removed from those paths, so the paths stay short regardless of word length.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_intersect,
    array_remove,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from reelstock.functions.binding import let
from reelstock.llm.piece_model import GAP_BITS, PieceModel
from reelstock.session import get_shuffle_partitions

SHORT_WORD_BYTES = 1 << GAP_BITS

_WORDS_PER_TASK = 40_000
_CHUNK_BYTES = 64
# Exceeds the number of pieces or ranks in any model.
_ID_RANGE = 1 << 23


class _EntryEncoding(NamedTuple):
    """Packs a merge or piece into an integer of type ``kind``: a rank, then a position in the low ``bits``."""

    kind: str
    bits: int

    def of(self, rank: Column, pos: Column | int = 0) -> Column:
        return shiftleft(rank.cast(self.kind), self.bits) + pos

    def rank(self, entry: Column) -> Column:
        return shiftright(entry, self.bits)

    def place(self, entry: Column) -> Column:
        return entry % (1 << self.bits)


_SHORT = _EntryEncoding("int", GAP_BITS)
_LONG = _EntryEncoding("long", 32)


class _PathOps(NamedTuple):
    """Operations on lattice paths, encoded so that the best path sorts lowest.

    A path's ``entries`` are its sorted merges, followed by its pieces encoded with ranks above all
    merges. Together they include every byte position that its pieces cover.
    """

    empty: Column
    extend: Callable[[Column, Column], Column]
    entries: Callable[[Column], Column]
    without: Callable[[Column, Column], Column]


def _with_edge(entries: Column, edge: Column) -> Column:
    return sort_array(
        concat(entries, transform(edge["entries"], lambda entry: entry + edge["start"]))
    )


def _bpe_paths(numbers: _EntryEncoding) -> _PathOps:
    """Return BPE path operations. A maximal trailing sentinel makes any merge preferable to none."""
    sentinel = (2 * _ID_RANGE << numbers.bits) - 1
    return _PathOps(
        array(lit(sentinel)),
        _with_edge,
        lambda path: array_remove(path, sentinel),
        array_except,
    )


def _unigram_paths(numbers: _EntryEncoding) -> _PathOps:
    def extend(path: Column, edge: Column) -> Column:
        loss = path["loss"] + edge["loss"]
        return struct(
            loss.alias("loss"), _with_edge(path["entries"], edge).alias("entries")
        )

    def remove_entries(path: Column, entries: Column) -> Column:
        return struct(
            path["loss"].alias("loss"),
            array_except(path["entries"], entries).alias("entries"),
        )

    empty = struct(lit(0.0), array()).cast(
        f"struct<loss: double, entries: array<{numbers.kind}>>"
    )
    return _PathOps(empty, extend, lambda path: path["entries"], remove_entries)


def _frontier(settled: Column, best_path: Column) -> Column:
    """Build the Viterbi frontier from the best path to each ``settled`` position and the current best path.

    ``best_path`` also reaches every later position through single-byte fallback.
    """
    return struct(settled.alias("settled"), best_path.alias("leading"))


def _viterbi(
    edges: Column, path_ops: _PathOps, frontier: Column, start_pos: Column
) -> Column:
    """Advance a frontier that begins at ``start_pos`` over ``edges``, which must be sorted by end position."""

    def relax(state: Column, edge: Column) -> Column:
        settled = state["settled"]
        best_path = state["leading"]
        num_to_settle = edge["end"] - start_pos - F.size(settled)
        prefix_path = coalesce(get(settled, edge["start"] - start_pos), best_path)
        return _frontier(
            when(
                num_to_settle > 0,
                concat(settled, array_repeat(best_path, num_to_settle)),
            ).otherwise(settled),
            least(best_path, path_ops.extend(prefix_path, edge)),
        )

    return aggregate(edges, frontier, relax)


def _viterbi_in_chunks(
    chunks: Column, path_ops: _PathOps, max_piece_bytes: int
) -> Column:
    """Run Viterbi over an array of edge arrays and return the entries of the best path."""

    def make_state(frontier: Column, start_pos: Column, finalized: Column) -> Column:
        return struct(
            frontier.alias("frontier"),
            start_pos.alias("first_place"),
            finalized.alias("final"),
        )

    def advance(state: Column, edges: Column) -> Column:
        def compact_frontier(frontier: Column) -> Column:
            num_pruned = greatest(F.size(frontier["settled"]) - max_piece_bytes, lit(0))
            active = F.slice(frontier["settled"], num_pruned + 1, max_piece_bytes)
            best_path = frontier["leading"]

            def finalize_common(common: Column) -> Column:
                trimmed = transform(active, lambda path: path_ops.without(path, common))
                return make_state(
                    _frontier(trimmed, path_ops.without(best_path, common)),
                    state["first_place"] + num_pruned,
                    array_append(state["final"], common),
                )

            def intersect_entries(common: Column, path: Column) -> Column:
                return array_intersect(common, path_ops.entries(path))

            return aggregate(
                active, path_ops.entries(best_path), intersect_entries, finalize_common
            )

        return let(
            _viterbi(edges, path_ops, state["frontier"], state["first_place"]),
            compact_frontier,
        )

    def finish(state: Column) -> Column:
        return concat(
            flatten(state["final"]), path_ops.entries(state["frontier"]["leading"])
        )

    empty_entries = array().cast("array<array<long>>")
    initial = make_state(
        _frontier(array(path_ops.empty), path_ops.empty), lit(0), empty_entries
    )
    return aggregate(chunks, initial, advance, finish)


def _path_to_ids(
    word: Column, entries: Column, numbers: _EntryEncoding, byte_ids: list[int]
) -> Column:
    """Convert a path to ordered token IDs, falling back to byte IDs where no piece applies."""

    def pack_piece(entry: Column) -> Column:
        return (numbers.place(entry) - 1) * _ID_RANGE + numbers.rank(entry)

    def pack_byte(pos: Column) -> Column:
        byte = conv(F.hex(substring(word, pos.cast("int") + 1, 1)), 16, 10).cast("int")
        return pos * _ID_RANGE + lit(byte_ids)[byte]

    positions = sequence(lit(0).cast(numbers.kind), length(word).cast(numbers.kind) - 1)
    fallback_positions = array_except(positions, transform(entries, numbers.place))
    pieces = F.filter(entries, lambda entry: numbers.rank(entry) >= _ID_RANGE)
    packed = concat(
        transform(pieces, pack_piece), transform(fallback_positions, pack_byte)
    )
    return transform(sort_array(packed), lambda entry: (entry % _ID_RANGE).cast("int"))


def _max_piece_bytes(model: PieceModel) -> int:
    return pc.max(pc.binary_length(model.pieces["piece"])).as_py() or 2


def _build_edges(
    df: DataFrame,
    ends: Column,
    offset: Column,
    model: PieceModel,
    numbers: _EntryEncoding,
) -> DataFrame:
    """Return one row per piece that ends at one of ``ends``. ``word`` omits its first ``offset`` bytes."""
    spark = df.sparkSession
    start = col("start")
    end = col("end")
    merges = transform(
        "merges", lambda merge: numbers.of(_SHORT.rank(merge), _SHORT.place(merge))
    )
    entries = array_append(merges, numbers.of(_ID_RANGE + col("id")))
    pieces = spark.createDataFrame(model.pieces).select(
        "piece", "loss", entries.alias("entries")
    )
    # The empty substring after a word's first byte is a no-op edge, so the inner join drops no words.
    pieces = pieces.union(spark.range(1).select(lit(b""), lit(0.0), array()))
    min_start = greatest(end - _max_piece_bytes(model), lit(0))
    return (
        df.withColumn("end", explode(ends))
        .withColumn(
            "start",
            explode(when(end > 1, sequence(min_start, end - 2)).otherwise(array(end))),
        )
        .withColumn("piece", substring("word", start - offset + 1, end - start))
        .join(broadcast(pieces), "piece")
    )


def _sorted_edges(model: PieceModel) -> Column:
    cost_cols = [] if model.is_bpe else ["loss"]
    return sort_array(collect_list(struct("end", "start", "entries", *cost_cols)))


def segment_words(words: DataFrame, model: PieceModel, word_count: int) -> DataFrame:
    """Add token ``ids`` to rows with a distinct binary ``word`` of 1 to ``SHORT_WORD_BYTES`` bytes.

    Words are repartitioned once, with the partition count based on ``word_count``, and sorted within
    partitions. Their edges are therefore generated in grouping order and need no shuffle.
    """
    word = col("word")
    path_ops = (_bpe_paths if model.is_bpe else _unigram_paths)(_SHORT)
    num_partitions = max(
        get_shuffle_partitions(words.sparkSession),
        math.ceil(word_count / _WORDS_PER_TASK),
    )
    partitioned = words.repartition(num_partitions, word).sortWithinPartitions(word)
    frontier = _viterbi(
        _sorted_edges(model),
        path_ops,
        _frontier(array(path_ops.empty), path_ops.empty),
        lit(0),
    )
    ids = let(
        path_ops.entries(frontier["leading"]),
        lambda entries: _path_to_ids(word, entries, _SHORT, model.byte_ids),
    )
    edges = _build_edges(
        partitioned, sequence(lit(1), length(word)), lit(0), model, _SHORT
    )
    return edges.groupBy(words.columns).agg(ids.alias("ids"))


def segment_long_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Like ``segment_words``, but for any word length. Edges carry a hash instead of the full word."""
    word = col("word")
    path_ops = (_bpe_paths if model.is_bpe else _unigram_paths)(_LONG)
    first_end = col("first_end")
    size = col("size")
    max_piece_bytes = _max_piece_bytes(model)
    offset = greatest(first_end - max_piece_bytes, lit(0))
    keyed = words.withColumns({"key": xxhash64(word), "size": length(word)})
    partitioned = keyed.repartition(get_shuffle_partitions(words.sparkSession), "key")
    chunks = partitioned.withColumn(
        "first_end", explode(sequence(lit(1), size, lit(_CHUNK_BYTES)))
    )
    chunks = chunks.withColumn(
        "word", substring(word, offset + 1, max_piece_bytes + _CHUNK_BYTES)
    )
    ends = sequence(first_end, least(first_end + _CHUNK_BYTES - 1, size))
    sorted_chunks = sort_array(collect_list(struct(first_end, "edges")))["edges"]
    best_paths = (
        _build_edges(chunks, ends, offset, model, _LONG)
        .groupBy("key", first_end)
        .agg(_sorted_edges(model).alias("edges"))
        .groupBy("key")
        .agg(_viterbi_in_chunks(sorted_chunks, path_ops, max_piece_bytes).alias("best"))
    )
    ids = let(
        word,
        lambda full_word: _path_to_ids(full_word, col("best"), _LONG, model.byte_ids),
    )
    return partitioned.join(best_paths, "key").select(*words.columns, ids.alias("ids"))
