"""Load, convert and merge the catalog's CSV deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    get,
    lit,
    nullif,
    octet_length,
    posexplode,
    size,
    struct,
    substring_index,
    when,
)

from reelstock.concurrency import run_concurrently
from reelstock.functions.dates import date_key, short_date_position
from reelstock.functions.delimited import join_fields, physical_lines, split_fields
from reelstock.functions.ids import parse_id
from reelstock.operators.ordering import row_number, running_sum, scan_in_order
from reelstock.operators.selection import latest_per_key
from reelstock.operators.skew import salted_join
from reelstock.sources.catalog import (
    DELIVERY_ORDER,
    load_records,
    parse_deliveries,
    select_valid_movies,
)
from reelstock.sources.delimited import write_csv, write_csv_file
from reelstock.sources.records import read_record_texts, transcode
from reelstock.sources.tables import MOVIE_COLUMNS, MOVIE_TEXT_COLUMNS, load_table
from reelstock.workspace import materialize, scratch_path, store_table, temporary_tables


def split_lines(deliveries_df: DataFrame, separator: str = ",") -> DataFrame:
    """Split each physical line after the header into ``fields``, ignoring CSV quoting."""
    lines = posexplode(physical_lines(col("content"))).alias("place", "line")
    return (
        deliveries_df.select("file_id", lines)
        .filter(col("place") > 0)
        .select(
            "file_id",
            (col("place") + 1).alias("line_no"),
            split_fields(col("line"), separator).alias("fields"),
        )
    )


def find_date_positions(deliveries_df: DataFrame) -> DataFrame:
    """Locate the first date field on each physical line, for files too malformed to parse as CSV."""
    lines_df = split_lines(deliveries_df).withColumn(
        "date_field", short_date_position(col("fields"))
    )
    return lines_df.select(
        "file_id",
        "line_no",
        size("fields").alias("field_count"),
        "date_field",
        date_key(get("fields", col("date_field") - 1)).alias("date_key"),
    )


def merge_deliveries(catalog_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert the latest version of each delivered movie into the catalog, replacing all its rows.

    The result includes each row's ``action`` and source delivery. When it is used as the catalog in
    a later merge, previously merged versions are compared with the new ones, so the merge is
    idempotent and files can be applied in any order.
    """
    versions_df = updates_df.select(*MOVIE_COLUMNS, *DELIVERY_ORDER)
    if "file_id" in catalog_df.columns:
        previously_merged_df = catalog_df.filter(col("file_id").isNotNull()).select(
            versions_df.columns
        )
        versions_df = versions_df.unionByName(previously_merged_df)
    existing_ids_df = (
        catalog_df.select("movie_id").distinct().withColumn("action", lit("replaced"))
    )
    upserts_df = (
        latest_per_key(versions_df, ["movie_id"], DELIVERY_ORDER)
        .join(existing_ids_df, "movie_id", "left")
        .fillna({"action": "inserted"})
    )
    delivered_ids_df = versions_df.select("movie_id").distinct()
    unchanged_df = salted_join(
        catalog_df.select(*MOVIE_COLUMNS), delivered_ids_df, "movie_id", "left_anti"
    )
    return upserts_df.unionByName(
        unchanged_df.withColumn("action", lit("kept")), allowMissingColumns=True
    )


def find_corrections(catalog_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the existing movies that a merge would change, with their changed columns.

    A merge replaces all of a movie's rows, so a column counts as changed if any row differs from the
    delivered value. Empty strings are treated as null, as in CSV.
    """
    latest_df = latest_per_key(
        updates_df.select(*MOVIE_COLUMNS, *DELIVERY_ORDER), ["movie_id"], DELIVERY_ORDER
    )
    latest_df = latest_df.select(
        "movie_id", "file_id", struct(*MOVIE_TEXT_COLUMNS).alias("delivered")
    )

    def get_name_if_changed(col_name: str) -> Column:
        is_unchanged = nullif(col(col_name), lit("")).eqNullSafe(
            col("delivered")[col_name]
        )
        return when(bool_or(~is_unchanged), col_name)

    changed_cols = array_compact(array(*map(get_name_if_changed, MOVIE_TEXT_COLUMNS)))
    return (
        salted_join(catalog_df.select(*MOVIE_COLUMNS), latest_df, "movie_id")
        .groupBy("movie_id", "file_id")
        .agg(count("*").alias("replaced_rows"), changed_cols.alias("changed_columns"))
        .filter(size("changed_columns") > 0)
    )


def consolidate_records(
    records_df: DataFrame, output_path: str, quarantine_path: str
) -> None:
    """Write all valid records, including duplicates, to a single CSV file in delivery order.

    Field text is preserved and quoted only when necessary. Invalid records are written, with their
    source files, to the table at ``quarantine_path``. Both outputs are overwritten on each call.
    """
    spark = records_df.sparkSession
    with temporary_tables(spark):
        parsed_df = materialize(records_df, "parsed-records")
        valid_df = (
            parsed_df.filter("is_valid").orderBy(*DELIVERY_ORDER).select("fields.*")
        )
        run_concurrently(
            spark,
            lambda: write_csv_file(valid_df, output_path),
            lambda: store_table(
                parsed_df.filter(~col("is_valid")).drop("is_valid", "fields"),
                quarantine_path,
            ),
        )


def record_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Index a consolidated file, returning each record's number, byte offset, movie ID and text."""
    record = col("record")
    size_bytes = octet_length(record).cast("long") + 1
    records_df = read_record_texts(spark, path).select("record_no", record)
    return (
        scan_in_order(
            records_df, ["record_no"], line=row_number(), end=running_sum(size_bytes)
        )
        .filter(col("line") > 1)
        .select(
            (col("line") - 1).alias("record_no"),
            (col("end") - size_bytes).alias("byte_offset"),
            parse_id(substring_index(record, ",", 1)).alias("movie_id"),
            record.alias("csv_record"),
        )
    )


def _load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    records_df = parse_deliveries(load_table(spark, data_dir, "movie_files"))
    return load_records(records_df, scratch_path(spark, "delivered-records"))


def movie_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files into a table, quarantining malformed records."""
    return _load_deliveries(spark, data_dir).select(
        "file_id",
        "is_valid",
        "movie_id",
        "title",
        "cast_list",
        "overview",
        "release_date",
        "revenue",
    )


def movie_csv_transcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the valid delivered records to tab-separated files and back."""
    parsed_df = parse_deliveries(load_table(spark, data_dir, "movie_files"))
    valid_df = materialize(
        parsed_df.filter("is_valid").select("file_id", "fields.*"), "valid-records"
    )
    output_dir = scratch_path(spark, "transcoded")
    write_csv(valid_df.drop("file_id"), f"{output_dir}/tabs", "\t")
    transcode(spark, f"{output_dir}/tabs", f"{output_dir}/commas", "\t", ",")
    return valid_df.select(
        "file_id",
        col("movie_id").cast("long").alias("movie_id"),
        join_fields(array(*MOVIE_COLUMNS), "\t").alias("tsv_record"),
    )


def movie_files_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate all deliveries into one CSV file with a single header and return its record offsets."""
    output_dir = scratch_path(spark, "consolidated")
    records_df = parse_deliveries(load_table(spark, data_dir, "movie_files"))
    consolidate_records(
        records_df, f"{output_dir}/movies.csv", f"{output_dir}/quarantine"
    )
    return record_offsets(spark, f"{output_dir}/movies.csv")


def movie_line_date_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first date on every physical line of the delivered files."""
    return find_date_positions(load_table(spark, data_dir, "movie_files"))


def movie_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered files into the catalog and materialize the result."""
    updates_df = _load_deliveries(spark, data_dir).filter("is_valid")
    merged_df = merge_deliveries(load_table(spark, data_dir, "movies"), updates_df)
    return materialize(merged_df, "merged-catalog").select(
        "movie_id", "action", "file_id", "title", "vote_average", "revenue"
    )


def movie_delivery_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which fields of existing movies would be overwritten by merging the delivered files."""
    updates_df = select_valid_movies(
        parse_deliveries(load_table(spark, data_dir, "movie_files"))
    )
    return find_corrections(load_table(spark, data_dir, "movies"), updates_df)
