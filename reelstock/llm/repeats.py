"""Exact substring deduplication using a depth-limited suffix sort.

The output matches the suffix-array method of Lee et al., "Deduplicating training data makes
language models better" (ACL 2022). Suffixes only need to be sorted up to the window length, and
only against those that could share a prefix of that length:

1. Adjacent suffixes are grouped into *runs* by a key that identical windows share. A run with a
   unique key contains no repeated window, so most text is never sorted.
2. The remaining runs are shuffled by key along with their text *fragment*. A fragment with an exact
   duplicate is repeated in full, so only one copy is passed to the next step.
3. Each task radix-sorts its suffixes. Hashes only partition the data; matching compares the bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lag,
    lead,
    length,
    sha2,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelstock.llm.arrays import (
    Batches,
    binary_array,
    counts_to_offsets,
    flag_first_and_duplicates,
    flatten_bytes,
    flatten_lists,
    list_array,
    parent_indices,
    concat_ranges,
    run_offsets,
    slice_batches_by_bytes,
)
from reelstock.llm.corpus import load_corpus_table, deduplicate_by_id
from reelstock.llm.crowding import crowded_keys
from reelstock.llm.windows import WindowKeys, find_repeated_suffixes
from reelstock.session import get_shuffle_partitions

WINDOW_BYTES = 200
HOT_KEY_FRAGMENTS = 10_000

_COMBINED_BYTES = 8 << 20


def _extract_substrings(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    buffer = data.tobytes()
    abs_starts = offsets[rows] + starts
    substrings = [
        buffer[start:end]
        for start, end in zip(abs_starts.tolist(), (abs_starts + lengths).tolist())
    ]
    return pa.array(substrings, pa.binary())


def _assign_salts(is_first: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Assign salt 0 to each first occurrence in a batch. Its duplicates may go to any partition."""
    return np.where(is_first, 0, doc_ids | 1)


def _find_hot_minimizers(
    docs: DataFrame, window: int, max_fragments: int
) -> np.ndarray:
    """Find the minimizers with many distinct fragments, such as those inside a boilerplate line."""

    def generate_fragments(batches: Batches) -> Batches:
        window_keys = WindowKeys(window, np.empty(0, np.int64))
        for batch in slice_batches_by_bytes(batches):
            runs = window_keys.runs(*flatten_bytes(batch["text"]))
            fragments = _extract_substrings(
                batch["text"], runs["row"], runs["start"], runs["count"] + window - 1
            )
            yield pa.record_batch({"key": runs["key"], "fragment": fragments})

    def get_distinct_fragments(sample: DataFrame) -> DataFrame:
        fragments = sample.mapInArrow(generate_fragments, "key long, fragment binary")
        return fragments.select("key", xxhash64("fragment")).distinct()

    return crowded_keys(docs, get_distinct_fragments, max_fragments)[0]


def _find_shared_runs(
    docs: DataFrame, window: int, hot_minimizers: np.ndarray
) -> DataFrame:
    """Collect each document's ``runs`` whose key occurs more than once."""
    hot_keys_broadcast = docs.sparkSession.sparkContext.broadcast(hot_minimizers)

    def generate_runs(batches: Batches) -> Batches:
        window_keys = WindowKeys(window, hot_keys_broadcast.value)
        for batch in slice_batches_by_bytes(batches, _COMBINED_BYTES):
            runs = window_keys.runs(*flatten_bytes(batch["text"]))
            doc_ids = batch["doc_id"].to_numpy()[runs["row"]]
            is_first, is_duplicated = flag_first_and_duplicates(pa.array(runs["key"]))
            yield pa.record_batch(
                {name: runs[name] for name in ("key", "start", "count")}
                | {"doc_id": doc_ids, "lane": _assign_salts(is_first, doc_ids)}
                | {"shared": is_duplicated | runs["periodic"]}
            )

    by_salted_key = Window.partitionBy("key", "lane")
    return (
        docs.mapInArrow(
            generate_runs,
            "key long, start long, count long, doc_id long, lane long, shared boolean",
        )
        .withColumn("shared", col("shared") | (count("*").over(by_salted_key) > 1))
        .filter("shared")
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "count", "key"))).alias("runs"))
    )


def _extract_fragments(docs: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """Return runs sorted by ``key``, flagging duplicates as ``copied`` and emitting each ``fragment`` once."""

    def generate_fragments(batches: Batches) -> Batches:
        for batch in slice_batches_by_bytes(batches, _COMBINED_BYTES):
            flat_runs, offsets = flatten_lists(batch["runs"])
            starts, counts, keys = (column.to_numpy() for column in flat_runs.flatten())
            rows = parent_indices(offsets)
            doc_ids = batch["doc_id"].to_numpy()[rows]
            fragments = _extract_substrings(
                batch["text"], rows, starts, counts + window - 1
            )
            is_first, is_duplicated = flag_first_and_duplicates(fragments)
            yield pa.record_batch(
                {"key": keys, "start": starts, "count": counts, "doc_id": doc_ids}
                | {"lane": _assign_salts(is_first, doc_ids), "copied": is_duplicated}
                | {"fragment": pc.if_else(is_first, fragments, None)}
            )

    schema = "key long, start long, count long, doc_id long, lane long, copied boolean, fragment binary"
    fragment = col("fragment")
    by_salted_key = Window.partitionBy("key", "lane").orderBy(fragment)
    equals_prev, equals_next = (
        shift(fragment).over(by_salted_key).eqNullSafe(fragment)
        for shift in (lag, lead)
    )
    return (
        docs.join(runs.hint("merge"), "doc_id")
        .mapInArrow(generate_fragments, schema)
        .withColumns(
            {
                "copied": col("copied") | equals_prev | equals_next,
                "fragment": when(~equals_prev, fragment),
            }
        )
        .sortWithinPartitions("key")
    )


def _covered_spans(
    doc_ids: np.ndarray, starts: np.ndarray, counts: np.ndarray, window: int
) -> pa.RecordBatch:
    return pa.record_batch(
        {"doc_id": doc_ids, "start": starts, "end": starts + counts + window - 1}
    )


def _find_spans_by_suffix_sort(runs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Find the spans covered by repeated windows. ``runs`` must hold all distinct fragments of its keys."""
    runs = runs.filter(
        pc.is_in(runs["key"], runs["key"].filter(pc.invert(runs["copied"])))
    )
    data, offsets = flatten_bytes(runs["fragment"])
    keys, starts, counts, doc_ids = (
        runs[name].to_numpy() for name in ("key", "start", "count", "doc_id")
    )
    is_repeated = np.zeros(len(data) + 2, bool)
    is_repeated[
        1
        + find_repeated_suffixes(
            data, concat_ranges(offsets[:-1], counts), keys.repeat(counts), window
        )
    ] = True
    abs_starts, abs_ends = (
        (is_repeated[1:] != is_repeated[:-1]).nonzero()[0].reshape(-1, 2).T
    )
    rows = offsets.searchsorted(abs_starts, "right") - 1
    return _covered_spans(
        doc_ids[rows],
        starts[rows] + abs_starts - offsets[rows],
        abs_ends - abs_starts,
        window,
    )


def _iter_repeated_spans(batches: Batches, window: int) -> Batches:
    """Yield the spans covered by repeated windows, carrying each batch's last key over to the next batch."""
    pending = []
    for batch in batches:
        duplicates = batch.select(["doc_id", "start", "count"]).filter(batch["copied"])
        yield _covered_spans(
            *(column.to_numpy() for column in duplicates.columns), window
        )
        if len(
            runs := pa.concat_batches(
                [*pending, batch.filter(batch["fragment"].is_valid())]
            )
        ):
            last_key_offset = run_offsets(runs["key"].to_numpy())[-2]
            yield _find_spans_by_suffix_sort(runs.slice(0, last_key_offset), window)
            pending = [runs.slice(last_key_offset)]
    yield from (_find_spans_by_suffix_sort(runs, window) for runs in pending)


def _remove_spans(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each document's overlapping or adjacent spans (``stretches``) and remove them from its text."""
    data, offsets = flatten_bytes(docs["text"])
    raw_spans, raw_span_offsets = flatten_lists(docs["stretches"])
    rows = parent_indices(raw_span_offsets)
    # Leave a one-byte gap between documents so that spans never merge across them.
    doc_starts = offsets[:-1] + np.arange(len(docs))
    starts, ends = (
        np.sort(column.to_numpy() + doc_starts[rows]) for column in raw_spans.flatten()
    )
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > ends[:-1]
    rows = rows[has_gap[:-1]]
    starts = starts[has_gap[:-1]] - doc_starts[rows]
    ends = ends[has_gap[1:]] - doc_starts[rows]

    boundaries = np.column_stack([starts + offsets[rows], ends + offsets[rows]]).ravel()
    keep_mask = (np.arange(len(boundaries) + 1) % 2 == 0).repeat(
        np.diff(boundaries, prepend=0, append=len(data))
    )
    span_offsets = rows.searchsorted(np.arange(len(docs) + 1))
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": list_array(
                pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
                span_offsets,
            ),
            "kept": binary_array(
                data[keep_mask],
                offsets - counts_to_offsets(ends - starts)[span_offsets],
            ),
        }
    )


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    crowded_fragments: int = HOT_KEY_FRAGMENTS,
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, within or across documents, overlapping or not. Returns one row per
    document (see ``deduplicate_by_id``): ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as
    end-exclusive byte ranges, and the ``kept`` bytes, in which a span may have split a character. Null
    text is treated as empty, texts are never truncated, other columns are ignored, and empty input
    returns no rows. ``crowded_fragments`` only affects performance: a key with more fragments is
    treated as a hot key and split per window.
    """
    if not 2 <= window <= 1 << 20:
        raise ValueError("The window must be from 2 bytes to 1 MiB long.")
    docs = deduplicate_by_id(docs)
    hot_minimizers = _find_hot_minimizers(docs, window, crowded_fragments)
    # All three passes reuse this shuffle of the texts. Sorting makes it deterministic, so a retried
    # task picks the same rows as first occurrences.
    partitioned = docs.repartition(
        get_shuffle_partitions(docs.sparkSession), "doc_id"
    ).sortWithinPartitions("doc_id")
    spans = (
        _extract_fragments(
            partitioned, _find_shared_runs(partitioned, window, hot_minimizers), window
        )
        .mapInArrow(
            lambda batches: _iter_repeated_spans(batches, window),
            "doc_id long, start long, end long",
        )
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "end")).alias("stretches"))
    )
    return partitioned.join(spans.hint("merge"), "doc_id", "left").mapInArrow(
        lambda batches: map(_remove_spans, slice_batches_by_bytes(batches)),
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics on removing all repeated 200-byte substrings."""
    return remove_repeats(load_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
