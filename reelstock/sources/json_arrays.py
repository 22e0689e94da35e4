"""Read files that each contain one JSON array, regardless of size or formatting.

A small file is read as one row. A large file is read in parallel, as fragments delimited by closing braces.
Running counts of quotes and brackets identify the braces that end a top-level array element, and the file
is split there into chunks, each of which becomes a standalone array. A file is valid if and only if all its
chunks are, so a malformed file is still rejected in its entirety.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    col,
    collect_list,
    concat,
    every,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from reelstock.functions.strict_json import array_length
from reelstock.operators.ordering import running_sum, scan_in_order
from reelstock.session import build_small_files_session, get_max_partition_bytes
from reelstock.sources.files import tolerant_reader
from reelstock.sources.tables import empty_table
from reelstock.workspace import materialize

MAX_UNSPLIT_BYTES = 32 << 20

_SCHEMA = "file_path string, length bigint, earlier int, content string, text string"
_FILE_COLUMNS = ["file_path", "length"]


def _read_texts(
    spark: SparkSession, paths: Sequence[str], **options: object
) -> DataFrame:
    raw_df = tolerant_reader(spark).text(list(paths), **options)
    columns = (
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start",
        "value",
    )
    return raw_df.select(*columns).toDF(*_FILE_COLUMNS, "split", "text")


def _text_or_empty(condition: Column, text: str) -> Column:
    return when(condition, text).otherwise("")


def _pieces(fragments: DataFrame) -> DataFrame:
    """Group fragments into chunks with a 0-based ``piece`` index, dropping files with unbalanced quotes or brackets."""
    text = col("text")
    structural_chars = col("signs")
    depth = col("depth")
    quote_count = regexp_count(structural_chars, lit('"'))
    with_structure = fragments.withColumn(
        "signs", regexp_replace(text, r'[^"\\\[\]{]++|\\(?s:.)?', "")
    )
    with_offsets = scan_in_order(
        with_structure,
        ["place"],
        ["file_path"],
        quotes=running_sum(quote_count),
        end=running_sum(octet_length(text) + 1),
    )

    is_last = col("end") > col("length")
    ends_in_string = col("quotes") % 2 == 1
    begins_in_string = (col("quotes") - quote_count) % 2 == 1
    brackets = regexp_replace(
        concat(
            _text_or_empty(begins_in_string, '"'),
            structural_chars,
            _text_or_empty(~is_last, "}"),
        ),
        '"[^"]*+"?',
        "",
    )
    depth_delta = 2 * regexp_count(brackets, lit(r"[\[{]")) - length(brackets)
    with_depth = scan_in_order(
        with_offsets, ["end"], ["file_path"], depth=running_sum(depth_delta)
    )

    ends_item = (~ends_in_string & (depth == 1)).cast("int")
    with_item_counts = scan_in_order(
        with_depth, ["end"], ["file_path"], items_ended=running_sum(ends_item)
    )
    balanced_files = with_item_counts.filter(
        is_last & ~ends_in_string & (depth == 0)
    ).select("file_path")
    sorted_fragments = sort_array(
        collect_list(
            struct("end", concat(text, _text_or_empty(~is_last, "}")).alias("text"))
        )
    )
    return (
        with_item_counts.join(broadcast(balanced_files), "file_path")
        .groupBy("file_path", (col("items_ended") - ends_item).alias("piece"))
        .agg(
            array_join(sorted_fragments["text"], "").alias("text"),
            bool_or(is_last).alias("is_last"),
        )
    )


def _split_arrays(fragments: DataFrame) -> DataFrame:
    """Split large files into ordered rows of standalone arrays. Broadcasts hold at most one row per file."""
    text = col("text")
    is_continuation = col("piece") > 0
    suffix = _text_or_empty(~col("is_last"), "]")
    # An empty object is a placeholder for the elements that precede the chunk.
    num_items = array_length(
        concat(_text_or_empty(is_continuation, "[{}"), text, suffix)
    ) - is_continuation.cast("int")
    chunks = materialize(
        _pieces(fragments).withColumn("items", num_items), "array-pieces"
    )
    valid_files = (
        chunks.groupBy("file_path")
        .agg(every(col("items").isNotNull()).alias("valid"))
        .filter("valid")
    )
    large_files = materialize(
        fragments.select(_FILE_COLUMNS)
        .distinct()
        .join(valid_files, "file_path", "left"),
        "large-files",
    )

    content = concat(
        _text_or_empty(is_continuation, "["),
        regexp_replace(text, r"\A\s*+,", ""),
        suffix,
    )
    valid_chunks = (
        scan_in_order(
            chunks, ["piece"], ["file_path"], through=running_sum(col("items"))
        )
        .join(broadcast(large_files.filter("valid")), "file_path")
        .select(
            *_FILE_COLUMNS,
            (col("through") - col("items")).cast("int").alias("earlier"),
            content,
            text,
        )
    )
    invalid_files = large_files.filter(col("valid").isNull()).select(
        *_FILE_COLUMNS, lit(0), lit(None), lit(None)
    )
    return valid_chunks.orderBy("file_path", "earlier").union(invalid_files)


def read_arrays(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the JSON array files at or under ``paths``, with each file's ``file_path`` and ``length`` in bytes.

    Each row holds a chunk of raw ``text``, its elements as the JSON array ``content``, and the count of ``earlier``
    elements. A file that is not one valid array yields a single row whose content is not a valid array either.
    """
    if not paths:
        return empty_table(spark, _SCHEMA)
    is_large = col("length") > min(MAX_UNSPLIT_BYTES, get_max_partition_bytes(spark))
    whole_files = _read_texts(build_small_files_session(spark), paths, wholetext=True)
    small_files = whole_files.filter(~is_large).select(
        *_FILE_COLUMNS, lit(0), col("text").alias("content"), "text"
    )
    # The union binds the result to the caller's session, while the scan keeps its own session's config.
    arrays = empty_table(spark, _SCHEMA).union(small_files)
    # The length filter is pushed down to the file listing, so this check reads no data.
    if not whole_files.filter(is_large).rdd.getNumPartitions():
        return arrays
    position = struct("split", monotonically_increasing_id())
    return arrays.union(
        _split_arrays(
            _read_texts(spark, paths, lineSep="}")
            .filter(is_large)
            .withColumn("place", position)
        )
    )
