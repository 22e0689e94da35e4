"""Exports of raw CSV catalogs that accept any column count or IDs and preserve the input header.

The transforms take records from ``assign_catalog_ids`` and return the rows to export, with an
``order`` column as the sort key.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    lit,
    posexplode,
    regexp_extract,
    replace,
    struct,
)

from reelstock.concurrency import run_concurrently
from reelstock.functions.dates import YEAR_PIVOT, date_key, is_short_date
from reelstock.functions.numbers import number, positive_number
from reelstock.operators.ordering import row_number, scan_in_order, salted_sort
from reelstock.operators.selection import with_non_null_column
from reelstock.plans.catalog.terms import HIGH_RATING
from reelstock.sources.catalog import Layout, delivered_records, assign_catalog_ids
from reelstock.sources.records import (
    get_single_header,
    read_records,
    write_record_file,
    write_records,
)
from reelstock.sources.tables import load_table
from reelstock.workspace import materialize, scratch_path


def newest_first(records: DataFrame, pivot: int = YEAR_PIVOT) -> DataFrame:
    """Select records with a date in any field and add a newest-first sort key.

    The leftmost date is used. Ties are broken on write by field values, ascending.
    """
    dated_df = with_non_null_column(
        records, "first_date", get(F.filter("fields", is_short_date), 0)
    )
    date_int = replace(date_key(col("first_date"), pivot), lit("-")).cast("int")
    return dated_df.withColumn("order", -date_int)


def high_rated(
    records: DataFrame, threshold: float = HIGH_RATING, layout: Layout = Layout()
) -> DataFrame:
    """Select records rated above ``threshold``, with file and record number as the sort key."""
    file_col = "file_path" if "file_path" in records.columns else "file_id"
    high_rated_df = records.filter(number(layout.column("vote_average")) > threshold)
    return high_rated_df.withColumn("order", struct(file_col, "record_no"))


def lowest_and_highest(records: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """Select each catalog's records with the minimum and maximum known revenue, in that order."""

    def min_record_by(sort_key: Column) -> Column:
        return F.min(struct(sort_key, "fields"))["fields"]

    amount = col("amount")
    return (
        with_non_null_column(
            records, "amount", positive_number(layout.column("revenue"))
        )
        .groupBy("catalog_id", "header")
        .agg(array(min_record_by(amount), min_record_by(-amount)).alias("both"))
        .select("catalog_id", "header", posexplode("both").alias("order", "fields"))
    )


def write_export(
    records: DataFrame,
    chosen: DataFrame,
    path: str,
    separator: str = ",",
    by_catalog: bool = False,
) -> None:
    """Overwrite ``path`` with the sorted ``chosen`` rows, using the headers from ``records``.

    The output is partitioned into ``catalog_id=N`` directories if ``by_catalog`` is set or there
    are multiple catalogs.
    """
    headers_df = records.filter(col("fields").isNull()).select("catalog_id", "header")
    partition_cols = ["catalog_id"] if by_catalog or headers_df.count() > 1 else []
    export_df = chosen.select("catalog_id", "header", "order", "fields").unionByName(
        headers_df, allowMissingColumns=True
    )
    write_records(
        salted_sort(export_df, [*partition_cols, "order", "fields"]),
        path,
        separator,
        partition_cols,
    )


def write_export_file(
    records: DataFrame, chosen: DataFrame, path: str, separator: str = ","
) -> None:
    """Write the sorted ``chosen`` rows to a single file. All records must share the same header."""
    header = get_single_header(records.filter(col("fields").isNull()).select("header"))
    sorted_df = salted_sort(chosen.select("order", "fields"), ["order", "fields"])
    write_record_file(sorted_df, header, path, separator)


def movie_exports_as_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each raw catalog's sorted, high-rated and min/max revenue records and read them back."""
    records = assign_catalog_ids(
        delivered_records(load_table(spark, data_dir, "movie_files"))
    )
    output_dir = scratch_path(spark, "exports")
    exports = {
        "sorted": newest_first,
        "high_rated": high_rated,
        "extremes": lowest_and_highest,
    }
    write_tasks = (
        partial(
            write_export,
            records,
            transform(records),
            f"{output_dir}/export_name={name}",
            by_catalog=True,
        )
        for name, transform in exports.items()
    )
    run_concurrently(spark, *write_tasks)

    partition_cols = ["catalog_id", "export_name"]
    catalog_id, export_name = (
        regexp_extract("file_path", f".*/{name}=([^/]+)/", 1) for name in partition_cols
    )
    exported_df = read_records(spark, output_dir).withColumns(
        dict(zip(partition_cols, [catalog_id.cast("long"), export_name]))
    )
    exported_df = materialize(exported_df.drop("record"), "written-records")
    is_header = col("record_no") == 0
    numbered_df = scan_in_order(
        exported_df.filter(~is_header),
        ["file_path", "record_no"],
        partition_cols,
        row_no=row_number(),
    )
    headers_df = (
        exported_df.filter(is_header)
        .select(*partition_cols, col("record_no").alias("row_no"), "fields")
        .distinct()
    )
    return headers_df.unionByName(numbered_df.select(headers_df.columns))
