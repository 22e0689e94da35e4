"""Read and write quoted, delimited files so that field values round-trip unchanged.

By default, Spark trims whitespace on write, escapes with a backslash and ends a record at any line
break. This reader and writer follow RFC 4180 instead. For externally produced files, see ``records``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array
from pyspark.sql.types import StructType

from reelstock.sources.records import write_record_file

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    # If unset, the parser drops NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    # If unset, the line separator is auto-detected and CRLF inside fields is rewritten.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(
    rows: DataFrame, path: str, separator: str = ",", partition_by: Sequence[str] = ()
) -> None:
    """Overwrite ``path`` with CSV files, each with a header. Sorted rows stay sorted in file name order."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer = writer.partitionBy(*partition_by)
    writer.options(**CSV_OPTIONS, sep=separator, emptyValue="").csv(path)


def write_csv_file(rows: DataFrame, path: str, separator: str = ",") -> None:
    """Write the rows in order to a single CSV file with a header, overwriting any file at ``path``."""
    fields = array(*(rows[i].cast("string") for i in range(len(rows.columns))))
    write_record_file(
        rows.select(fields.alias("fields")), rows.columns, path, separator
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, separator: str = ","
) -> DataFrame:
    """Read files written by ``write_csv``. Values are preserved, except that empty strings become null."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, sep=separator).csv(path)
