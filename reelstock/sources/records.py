"""Read and write external delimited files with any number of fields per record, entirely in the JVM.

Spark's CSV reader needs a fixed column count, cannot distinguish a quoted CR from a line ending, and reads
each multiline file in a single task. This module reads files as lines, so every file is splittable. A first
pass tracks quote state and emits *markers* for headers and for the lines of multiline records. Only those
records' lines are shuffled and concatenated. Every other line is already a complete record when scanned.

Markers are broadcast up to a threshold. Above it, lines that do not look like complete records are shuffle
joined to their markers, and only the remaining markers (headers and lines that look complete) are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    element_at,
    explode,
    get,
    getbit,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelstock.functions.dates import to_utc
from reelstock.functions.delimited import (
    parse_csv_fields,
    ends_within_quotes,
    field_count,
    join_fields,
)
from reelstock.operators.selection import with_non_null_column
from reelstock.session import pin_file_splits
from reelstock.sources.named_files import write_single_file
from reelstock.workspace import materialize, temporary_tables

MAX_BROADCAST_MARKS = 1_000_000

PathOrPaths = str | list[str]

# A line number is the split's byte offset times this factor, plus the line's position in its partition.
_LINE_NUMBERS_PER_BYTE = 1 << 16
_STRETCH_BITS = 12
_SAMPLED_LINES = 10_000
_LINE_KEY = ["file_id", "line_no"]


def _read_lines(spark: SparkSession, path: PathOrPaths) -> DataFrame:
    """Read lines with a nonzero ``line_no`` that increases within a file and is consecutive within a split."""
    pin_file_splits(spark)
    metadata = col("_metadata")
    # The lower 33 bits of a generated ID hold the row's index within its partition.
    position = monotonically_increasing_id() % (1 << 33) + 1
    return spark.read.text(path, lineSep="\n").select(
        xxhash64(metadata["file_path"]).alias("file_id"),
        (metadata["file_block_start"] * _LINE_NUMBERS_PER_BYTE + position).alias(
            "line_no"
        ),
        metadata["file_path"].alias("file_path"),
        to_utc(metadata["file_modification_time"]).alias("modified_at"),
        col("value").alias("record"),
    )


def _is_odd(count: Column) -> Column:
    return count % 2 == 1


def _compute_block_boundaries(lines: DataFrame, separator: str) -> DataFrame:
    """Compute record *boundaries* per block of a few thousand lines, for both initial quote states.

    Boundaries are the alternating first and last lines of multiline records. A block that starts
    inside such a record uses its own first line as the opening boundary.
    """
    line = col("record")
    line_no = col("line_no")
    transition = col("effect")
    opens_quote, stays_quoted = (
        ends_within_quotes(line, separator, in_quotes) for in_quotes in (False, True)
    )

    def apply_transition(boundaries: Column, event: Column) -> Column:
        changes_state = getbit(event, size(boundaries) % 2) == 1
        return when(
            changes_state, array_append(boundaries, shiftright(event, 2))
        ).otherwise(boundaries)

    # In the effect bitmask, bit 0 means that the line enters the quoted state and bit 1 that it leaves it.
    transitions = lines.select(
        *_LINE_KEY,
        (opens_quote.cast("int") + 2 * (~stays_quoted).cast("int")).alias("effect"),
        when(~line.isin("", "\r"), line_no).alias("filled"),
    )
    events = sort_array(collect_list(when(transition > 0, 4 * line_no + transition)))
    return transitions.groupBy("file_id", shiftright(line_no, _STRETCH_BITS)).agg(
        F.max(line_no).alias("last_line"),
        F.min("filled").alias("first_filled"),
        aggregate(events, array().cast("array<long>"), apply_transition).alias(
            "from_outside"
        ),
        aggregate(events, array(F.min(line_no)), apply_transition).alias("from_inside"),
    )


def _compute_record_markers(lines: DataFrame, separator: str) -> DataFrame:
    """Compute markers for header lines and for the lines of multiline records.

    ``is_part`` flags lines of multiline records. ``record_no`` is the record's first line, or 0 for a header.
    A block whose final quote state is independent of its initial state determines the state for the blocks
    after it, and each later block that always inverts the state toggles it.
    """
    prior_blocks = (
        Window.partitionBy("file_id")
        .orderBy("last_line")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opens_quote, stays_quoted = (
        _is_odd(size(name)) for name in ("from_outside", "from_inside")
    )
    toggled, in_quotes, boundaries, position, start = map(
        col, ("flipped", "inside", "turns", "place", "start")
    )
    base_state = last(
        when(opens_quote == stays_quoted, opens_quote != toggled), ignorenulls=True
    ).over(prior_blocks)
    header = when(
        F.min("first_filled").over(prior_blocks).isNull(), col("first_filled")
    )
    open_record_start = when(
        _is_odd(size(boundaries)) & (~in_quotes | (size(boundaries) > 1)),
        element_at(boundaries, -1),
    )
    single_line_header = when(~array_contains(boundaries, col("header")), col("header"))
    first_line = when(in_quotes & (position == 0), col("begun")).otherwise(start)
    return (
        _compute_block_boundaries(lines, separator)
        .withColumns(
            {
                "flipped": _is_odd(
                    count_if(opens_quote & ~stays_quoted).over(prior_blocks)
                ),
                "header": header,
            }
        )
        .withColumn("inside", coalesce(base_state, lit(False)) != toggled)
        .withColumn(
            "turns", when(in_quotes, col("from_inside")).otherwise(col("from_outside"))
        )
        .select(
            "file_id",
            "last_line",
            in_quotes,
            single_line_header.alias("lone_header"),
            last(open_record_start, ignorenulls=True).over(prior_blocks).alias("begun"),
            coalesce("header", F.min("header").over(prior_blocks)).alias("header_line"),
            concat(
                array_compact(array_repeat(single_line_header, 2)), boundaries
            ).alias("bounds"),
        )
        .select("*", posexplode("bounds").alias("place", "start"))
        .filter(~_is_odd(position))
        .select(
            "file_id",
            when(first_line == col("header_line"), 0)
            .otherwise(first_line)
            .alias("record_no"),
            (~start.eqNullSafe(col("lone_header"))).alias("is_part"),
            explode(
                sequence(start, coalesce(get("bounds", position + 1), "last_line"))
            ).alias("line_no"),
        )
    )


def _is_likely_complete_record(lines: DataFrame, separator: str) -> Column:
    """Check whether a line closes its quotes and has the typical field count of the first lines.

    This heuristic affects only performance, not the result.
    """
    line = col("record")
    num_fields = when(
        ~ends_within_quotes(line, separator), field_count(line, separator)
    )
    # Lines inside a long multiline field can outnumber the records, so weight each by its separator count.
    histogram = lines.limit(_SAMPLED_LINES).groupBy(num_fields.alias("width")).count()
    (typical_num_fields,) = histogram.agg(
        max_by("width", (col("width") - 1) * col("count"))
    ).first()
    return num_fields.eqNullSafe(typical_num_fields or 0)


def _collect_if_broadcastable(markers: DataFrame) -> pa.Table | None:
    collected_markers = markers.limit(MAX_BROADCAST_MARKS + 1).toArrow()
    return collected_markers if len(collected_markers) <= MAX_BROADCAST_MARKS else None


def _attach_record_markers(
    lines: DataFrame, separator: str
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Join lines to markers. Return DataFrames covering all lines, and DataFrames of any multiline record lines."""
    markers = _compute_record_markers(lines, separator)
    marked_dfs = []
    multiline_dfs = []
    if (collected_markers := _collect_if_broadcastable(markers)) is None:
        looks_complete = _is_likely_complete_record(lines, separator)
        has_line = col("record").isNotNull()
        joined_df = materialize(
            lines.filter(~looks_complete).join(markers, _LINE_KEY, "full"),
            "doubtful-lines",
        )
        marked_dfs.append(joined_df.filter(has_line))
        multiline_dfs.append(joined_df.filter(has_line & col("is_part")))
        lines = lines.filter(looks_complete)
        markers = joined_df.filter(~has_line).select(markers.columns)
        collected_markers = _collect_if_broadcastable(markers)
    if collected_markers is not None:
        markers = broadcast(lines.sparkSession.createDataFrame(collected_markers))
    marked_dfs.append(lines.join(markers, _LINE_KEY, "left"))
    if collected_markers is None or collected_markers["is_part"].to_numpy().any():
        multiline_dfs.append(lines.join(markers.filter("is_part"), _LINE_KEY))
    return marked_dfs, multiline_dfs


def read_record_texts(
    spark: SparkSession,
    path: PathOrPaths,
    separator: str = ",",
    keep_order: bool = False,
) -> DataFrame:
    """Read the raw records of the files at ``path``, which may have LF or CRLF line endings.

    Each row has ``file_path``, ``modified_at``, the raw ``record`` text, and a ``record_no`` that is 0 for
    the header and increasing but not consecutive. Empty lines are skipped, and an unterminated quote
    extends to the end of its file.

    Nothing is materialized unless there are too many markers to broadcast, and then only the lines that
    look incomplete. All lines are shuffled only if the remaining markers also exceed the threshold.

    Multiline records come last. With ``keep_order`` they keep their original position, which requires
    a sort if there are any.
    """
    marked_dfs, multiline_dfs = _attach_record_markers(
        _read_lines(spark, path), separator
    )
    record = col("record")
    file_columns = ["file_path", "modified_at"]
    records = (
        reduce(DataFrame.unionByName, marked_dfs)
        .filter(~col("is_part").eqNullSafe(True) & ~record.isin("", "\r"))
        .select(
            *file_columns, coalesce("record_no", "line_no").alias("record_no"), record
        )
    )
    if multiline_dfs:
        merged_text = array_join(
            sort_array(collect_list(struct("line_no", record)))["record"], "\n"
        )
        records = records.union(
            reduce(DataFrame.unionByName, multiline_dfs)
            .groupBy(*file_columns, "record_no")
            .agg(merged_text)
        )
        if keep_order:
            records = records.orderBy("file_path", "record_no")
    without_cr = when(
        record.endswith("\r"), left(record, length(record) - 1)
    ).otherwise(record)
    return records.withColumn("record", without_cr)


def read_records(
    spark: SparkSession,
    path: PathOrPaths,
    separator: str = ",",
    keep_order: bool = False,
) -> DataFrame:
    """Read records with ``read_record_texts`` and add their parsed ``fields``. Empty fields are null."""
    raw_records = read_record_texts(spark, path, separator, keep_order)
    return with_non_null_column(
        raw_records, "fields", parse_csv_fields(col("record"), separator)
    )


def _format_csv_line(fields: Column, separator: str) -> Column:
    is_single_empty_field = fields == array(lit(None).cast("string"))
    return when(is_single_empty_field, '""').otherwise(join_fields(fields, separator))


def _string_array_literal(fields: Sequence[str | None]) -> Column:
    return lit(list(fields)).cast("array<string>")


def write_records(
    records: DataFrame,
    path: str,
    separator: str = ",",
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite ``path`` with delimited files of the rows' ``fields``, each starting with their ``header``.

    Both columns are arrays, so header names may be duplicated or empty. A row with null ``fields`` ensures
    that a file with its header is written. With ``partition_by``, rows must be sorted by those columns, and
    each group must begin with such a row. Sorted input keeps its order when files are read in name order.
    """
    header, fields = col("header"), col("fields")
    has_fields = fields.isNotNull()
    begins_file = (monotonically_increasing_id() % (1 << 33) == 0) | (
        ~has_fields & bool(partition_by)
    )
    header_line = when(col("begins_file"), _format_csv_line(header, separator))
    lines = header_line, when(has_fields, _format_csv_line(fields, separator))
    (
        records.withColumn("begins_file", begins_file)
        .filter(col("begins_file") | has_fields)
        .select(*partition_by, concat_ws("\n", *lines).alias("value"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
        .text(path, lineSep="\n")
    )


def write_record_file(
    records: DataFrame, header: Sequence[str | None], path: str, separator: str = ","
) -> None:
    """Write ``header`` and then the rows' ``fields``, in order, to a single delimited file at ``path``."""
    single_row_df = records.sparkSession.range(1, numPartitions=1)
    (header_line,) = single_row_df.select(
        _format_csv_line(_string_array_literal(header), separator)
    ).first()
    write_single_file(
        records.select(_format_csv_line(col("fields"), separator)), path, header_line
    )


def get_single_header(headers: DataFrame) -> list[str | None]:
    """Return the header shared by all rows, or an empty list if there are none. Raise if headers differ."""
    distinct_headers = [header for (header,) in headers.distinct().take(2)]
    if len(distinct_headers) > 1:
        raise ValueError(
            f"The files have different headers: {distinct_headers[0]} and {distinct_headers[1]}"
        )
    return distinct_headers[0] if distinct_headers else []


def transcode(
    spark: SparkSession,
    source: str,
    target: str,
    from_separator: str,
    to_separator: str,
    one_file: bool = False,
) -> None:
    """Convert files with a common header to another separator, preserving the header and all fields.

    With ``one_file``, records are ordered by file name and then by position within the file.
    """
    with temporary_tables(spark):
        records = read_records(spark, source, from_separator, keep_order=not one_file)
        is_header = col("record_no") == 0
        header = get_single_header(records.filter(is_header).select("fields"))
        if one_file:
            write_record_file(
                records.filter(~is_header).orderBy("file_path", "record_no"),
                header,
                target,
                to_separator,
            )
        else:
            fields = when(~is_header, col("fields")).alias("fields")
            write_records(
                records.select(_string_array_literal(header).alias("header"), fields),
                target,
                to_separator,
            )
