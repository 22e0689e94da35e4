"""Readers for the movie catalog as a table, as CSV files, or as a table of raw CSV file contents.

Reports consume CSV records without validating the field count or the first field. Only valid records
can be loaded or merged. Validated records carry their delivery order columns, the 21 string
``fields``, an ``is_valid`` flag and, for invalid records, the raw ``record`` text.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    get,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from reelstock.functions.dates import to_utc
from reelstock.functions.delimited import (
    parse_csv_fields,
    csv_records,
    field_count,
    unquoted,
    extract_raw_fields,
)
from reelstock.functions.ids import parse_id
from reelstock.operators.selection import with_non_null_column
from reelstock.operators.skew import find_hot_keys, salted_join
from reelstock.sources.files import is_parquet
from reelstock.sources.records import PathOrPaths, read_record_texts, read_records
from reelstock.sources.tables import (
    MOVIE_COLUMNS,
    MOVIE_TEXT_COLUMNS,
    SCHEMAS,
    empty_table,
    read_table,
)
from reelstock.workspace import materialize, materialize_with_count, store_table

_log = logging.getLogger(__name__)

# When a movie is delivered more than once, the last version in this sort order is the current one.
DELIVERY_ORDER = ("delivered_at", "file_id", "record_no")
_LINEAGE_SCHEMA = "delivered_at timestamp_ntz, file_id bigint, record_no bigint"

MAX_FILES_PER_TRIGGER = 1000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")


@dataclass(frozen=True)
class Layout:
    """A catalog's field separator and 1-based overrides of the default column positions."""

    separator: str = ","
    positions: Mapping[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for name, position in self.positions.items():
            if name not in MOVIE_COLUMNS or position < 1:
                raise ValueError(
                    f"{name}={position} is not a catalog column with a place from 1."
                )

    def column(self, name: str) -> Column:
        """Return a column's value from ``fields``, or null if the record has too few fields."""
        return get(
            "fields", self.positions.get(name, MOVIE_COLUMNS.index(name) + 1) - 1
        )


def delivered_records(deliveries: DataFrame) -> DataFrame:
    """Explode a table or stream of files into CSV records, with the header as ``record_no`` 0."""
    lineage_cols = [name for name in deliveries.columns if name != "content"]
    raw_records = deliveries.select(
        *lineage_cols,
        posexplode(csv_records(col("content"))).alias("record_no", "record"),
    ).withColumn("record_no", col("record_no").cast("long"))
    return with_non_null_column(raw_records, "fields", parse_csv_fields(col("record")))


def read_delivery_files(
    spark: SparkSession, path: PathOrPaths, separator: str = ","
) -> DataFrame:
    """Read CSV records, using the path hash as ``file_id`` and the modification time as ``delivered_at``."""
    records = read_records(spark, path, separator).withColumnRenamed(
        "modified_at", "delivered_at"
    )
    return records.select(xxhash64("file_path").alias("file_id"), "*")


def _validate_records(records: DataFrame) -> DataFrame:
    """Drop headers and flag each record as valid if it has 21 fields and the first parses as an ID."""
    lineage_cols = [
        name for name in records.columns if name not in ("record", "fields")
    ]
    is_valid = (size("fields") == len(MOVIE_COLUMNS)) & parse_id(
        get("fields", 0)
    ).isNotNull()
    return records.filter(col("record_no") > 0).select(
        *lineage_cols,
        is_valid.alias("is_valid"),
        struct(*(Layout().column(name).alias(name) for name in MOVIE_COLUMNS)).alias(
            "fields"
        ),
        when(~is_valid, col("record")).alias("record"),
    )


def parse_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse and validate the records in a table or stream of files, keeping the file metadata columns."""
    return _validate_records(delivered_records(deliveries))


def stream_file_paths(
    spark: SparkSession, input_dir: str, max_files: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Stream the ``path`` of each new file without opening it, up to ``max_files`` per micro-batch."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return reader.option("maxFilesPerTrigger", max_files).load(input_dir).select("path")


def read_micro_batch(batch_df: DataFrame) -> DataFrame:
    """Read and validate one micro-batch of ``stream_file_paths``. Large files are split across tasks."""
    spark = batch_df.sparkSession
    if paths := [
        _GLOB_CHARACTER.sub(r"\\\g<0>", path) for (path,) in batch_df.collect()
    ]:
        return _validate_records(read_delivery_files(spark, paths))
    return parse_deliveries(empty_table(spark, SCHEMAS["movie_files"]))


def assign_catalog_ids(records: DataFrame) -> DataFrame:
    """Add each record's ``header`` and a ``catalog_id``, the lowest ID among files with that header.

    One header record is kept per catalog, with null ``fields``.
    """
    records, count = materialize_with_count(records.drop("record"), "records")
    is_header = col("record_no") == 0
    headers = records.filter(is_header).select("file_id", col("fields").alias("header"))
    catalogs = headers.groupBy("header").agg(F.min("file_id").alias("catalog_id"))
    file_catalogs = salted_join(
        headers, catalogs, "header", hot=find_hot_keys(headers, "header", count)
    )
    return (
        salted_join(
            records,
            materialize(file_catalogs, "files"),
            "file_id",
            hot=find_hot_keys(records, "file_id", count),
        )
        .filter(~is_header | (col("file_id") == col("catalog_id")))
        .withColumn("fields", when(~is_header, col("fields")))
    )


def to_movie_rows(records: DataFrame) -> DataFrame:
    """Flatten ``fields`` into the catalog columns, which are all null for invalid records."""
    fields = col("fields")
    columns = {name: fields[name] for name in MOVIE_TEXT_COLUMNS}
    return (
        records.withColumn("fields", when(col("is_valid"), fields))
        .withColumns({"movie_id": fields["movie_id"].try_cast("long"), **columns})
        .drop("fields")
    )


def select_valid_movies(records: DataFrame) -> DataFrame:
    """Return the valid records as catalog rows with their lineage columns."""
    return to_movie_rows(records.filter("is_valid")).drop("is_valid", "record")


def load_records(records: DataFrame, path: str) -> DataFrame:
    """Write records in a single pass, partitioned by ``is_valid``, and return the stored table.

    ``<path>/is_valid=true`` is a catalog table. ``<path>/is_valid=false`` is the quarantine, which
    holds the source file and raw text of each invalid record.
    """
    return store_table(to_movie_rows(records), path, partition_by=["is_valid"])


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate records from CSV files or from a Parquet table of file contents."""
    if is_parquet(spark, path):
        return parse_deliveries(read_table(spark, path, "movie_files"))
    return _validate_records(read_delivery_files(spark, path))


def load_valid_records(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Load records from ``source`` into ``path``, log the invalid count, and return the valid records.

    Raises ``ValueError`` if there are records but none is valid, since the source is then not a catalog
    in the expected format.
    """
    loaded_df = load_records(read_deliveries(spark, source), path)
    num_valid, num_invalid = loaded_df.agg(
        count_if("is_valid"), count_if(~col("is_valid"))
    ).first()
    message = f"{num_invalid} of {num_valid + num_invalid} records of {source} are invalid; see {path}/is_valid=false"
    if num_invalid and not num_valid:
        raise ValueError(message)
    if num_invalid:
        _log.warning(message)
    return loaded_df.filter("is_valid")


def _log_width_mismatch(count: int | None, file_path: str | None) -> None:
    if count:
        _log.warning(
            "%d records are not as wide as their header, for example in %s",
            count,
            file_path,
        )


def read_raw_records(
    spark: SparkSession, path: str, layout: Layout = Layout()
) -> DataFrame:
    """All records of CSV files, ``in_catalogs``. Those not as wide as their header are logged and kept."""
    records = assign_catalog_ids(read_delivery_files(spark, path, layout.separator))
    mismatched_df = records.filter(array_size("fields") != array_size("header"))
    _log_width_mismatch(*mismatched_df.agg(F.count("*"), F.min("file_path")).first())
    return records


def check_field_counts(raw_records: DataFrame, layout: Layout = Layout()) -> None:
    """Log how many records from ``read_record_texts`` differ in field count from their file's header."""
    field_counts = raw_records.groupBy(
        "file_path", field_count(col("record"), layout.separator)
    ).agg(F.count("*").alias("records"), F.min("record_no").alias("first"))
    _log_width_mismatch(
        *field_counts.filter(col("first") > 0)
        .agg(F.sum("records"), F.min("file_path"))
        .first()
    )


def parse_catalog_rows(
    raw_records: DataFrame,
    layout: Layout = Layout(),
    columns: Sequence[str] = MOVIE_COLUMNS,
) -> DataFrame:
    """Parse records from ``read_record_texts`` into the given catalog ``columns``, skipping headers.

    Missing fields and unparseable ``movie_id`` values become null.
    """
    fields = extract_raw_fields(col("record"), layout.separator)
    records = with_non_null_column(
        raw_records.filter(col("record_no") > 0), "fields", fields
    )
    values = {name: unquoted(layout.column(name)) for name in columns}
    if "movie_id" in values:
        values["movie_id"] = parse_id(values["movie_id"])
    return records.select([value.alias(name) for name, value in values.items()])


def read_catalog(
    spark: SparkSession, path: str, layout: Layout = Layout()
) -> DataFrame:
    """Read the catalog from a Parquet table, or from CSV files with headers via ``parse_catalog_rows``."""
    if is_parquet(spark, path):
        return read_table(spark, path, "movies")
    return parse_catalog_rows(read_record_texts(spark, path, layout.separator), layout)


def read_merged_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog table with its lineage columns, which are populated if a previous merge wrote it."""
    return spark.read.schema(f"{SCHEMAS['movies']}, {_LINEAGE_SCHEMA}").parquet(path)
