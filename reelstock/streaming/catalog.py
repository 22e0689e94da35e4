"""Streaming catalog reports, updated incrementally as records and file deliveries arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, count_if, desc, explode, when
from pyspark.sql.streaming import DataStreamWriter

from reelstock.functions.names import split_names
from reelstock.functions.numbers import to_decimal, sum_or_zero
from reelstock.operators.selection import latest_per_key, top_k, with_non_null_column
from reelstock.plans.catalog import terms
from reelstock.sources import files
from reelstock.sources.catalog import (
    DELIVERY_ORDER,
    to_movie_rows,
    parse_deliveries,
    read_micro_batch,
    select_valid_movies,
)
from reelstock.sources.keyed_table import KeyedTable
from reelstock.sources.tables import SCHEMAS, empty_table, load_table
from reelstock.streaming.runner import foreach_micro_batch, replay
from reelstock.workspace import scratch_path, store_table


class HighRatedFeed:
    """Appends incoming high-rated records to a feed and quarantines invalid records.

    A single write stores both, as ``route=feed`` and ``route=quarantine``, with exactly-once semantics.
    Record streams are written to ``records`` through a file sink. Reading files in splits requires a
    batch job, so each micro-batch of files is written to its own folder under ``arrivals``.
    """

    def __init__(
        self, spark: SparkSession, output: str, threshold: float = terms.HIGH_RATING
    ):
        self.spark = spark
        self.output = output
        self.threshold = threshold

    def job(self, records: DataFrame) -> DataStreamWriter:
        """Build the stream writer for records from ``parse_deliveries``."""
        return (
            self._routed(records)
            .writeStream.format("parquet")
            .partitionBy("route")
            .option("path", f"{self.output}/records")
            .option("checkpointLocation", f"{self.output}/checkpoint")
        )

    def job_for_files(self, paths: DataFrame) -> DataStreamWriter:
        """Build the stream writer for CSV files of any size, given paths from ``stream_file_paths``."""
        return foreach_micro_batch(paths, self.output, self.add_files)

    def add_files(self, paths: DataFrame, batch_id: int) -> None:
        """Write the records from a micro-batch's files, overwriting any earlier attempt at that batch."""
        store_table(
            self._routed(read_micro_batch(paths)),
            f"{self.output}/arrivals/arrival={batch_id}",
            ["route"],
        )

    def read(self, route: str = "feed") -> DataFrame:
        """Read the records routed to ``feed`` or ``quarantine``."""
        schema = f"file_id bigint, {SCHEMAS['movies']}, record string"
        result = empty_table(self.spark, schema)
        for table, parent_glob in (("records", "records"), ("arrivals", "arrivals/*")):
            if files.glob_exists(
                self.spark, f"{self.output}/{parent_glob}/route={route}"
            ):
                stored = self.spark.read.schema(f"{schema}, route string").parquet(
                    f"{self.output}/{table}"
                )
                result = result.union(
                    stored.filter(col("route") == route).select(result.columns)
                )
        return result

    def _routed(self, records: DataFrame) -> DataFrame:
        route = when(~col("is_valid"), "quarantine").when(
            terms.rating() > self.threshold, "feed"
        )
        return with_non_null_column(to_movie_rows(records), "route", route).drop(
            "is_valid"
        )


class GenreTotals:
    """Maintains each genre's occurrence count, high-rated occurrence count and total revenue in ``table``."""

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        schema = (
            "genre string, movie_count bigint, high_rated bigint, total_revenue double"
        )
        self.table = KeyedTable(spark, f"{output}/totals", schema, key=["genre"])

    def job(self, movies: DataFrame) -> DataStreamWriter:
        """Build the stream writer for catalog rows."""
        totals = (
            movies.select(
                "genres",
                (terms.rating() > terms.HIGH_RATING).alias("is_high"),
                to_decimal(terms.revenue(), decimals=12).alias("amount"),
            )
            .withColumn("genre", explode(split_names(col("genres"))))
            .groupBy("genre")
            .agg(
                count("*").alias("movie_count"),
                count_if("is_high").alias("high_rated"),
                sum_or_zero(col("amount")).cast("double").alias("total_revenue"),
            )
        )
        return foreach_micro_batch(totals, self.output, self.table.upsert)


class TopProfit:
    """Publishes a ranking of the most profitable movies after each micro-batch of deliveries.

    A correction can lower a top movie's profit and promote one from outside the ranking, so the current
    profit of every movie is stored. That table is scanned only when a ranked movie has changed; otherwise
    the new ranking is computed from the previous one and the micro-batch.
    """

    _ENTRY = "movie_id bigint, title string, profit bigint"

    def __init__(
        self, spark: SparkSession, output: str, places: int = terms.TOP_PROFIT_LIMIT
    ):
        self.spark = spark
        self.output = output
        self.places = places
        self.profits = KeyedTable(
            spark, f"{output}/profits", self._ENTRY, key=["movie_id"]
        )

    def job(self, deliveries: DataFrame) -> DataStreamWriter:
        """Build the stream writer for deliveries, with one whole file per row."""
        versions = select_valid_movies(parse_deliveries(deliveries)).select(
            "movie_id", "title", terms.profit().alias("profit"), *DELIVERY_ORDER
        )
        latest_versions = latest_per_key(versions, ["movie_id"], DELIVERY_ORDER).drop(
            *DELIVERY_ORDER
        )
        return foreach_micro_batch(latest_versions, self.output, self._publish)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest committed ranking, optionally limited to batch IDs less than ``before``."""
        schema = f"rank_no int, {self._ENTRY}"
        folder = f"{self.output}/lists"
        for batch_id in reversed(
            files.list_partition_numbers(self.spark, folder, "arrival")
        ):
            path = f"{folder}/arrival={batch_id}"
            if (before is None or batch_id < before) and files.is_committed(
                self.spark, path
            ):
                return self.spark.read.schema(schema).parquet(path)
        return empty_table(self.spark, schema)

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self.profits.upsert(batch_df, batch_id)
        changes = self.profits.changes(batch_id).select(batch_df.columns)
        previous_top = self.read(before=batch_id).drop("rank_no")
        if changes.join(broadcast(previous_top), "movie_id", "left_semi").isEmpty():
            candidates = changes.unionByName(previous_top)
        else:
            candidates = self.profits.read()
        order = [desc("profit"), "title", "movie_id"]
        top = top_k(candidates.filter(col("profit").isNotNull()), order, self.places)
        files.writer_with_commit_marker(top).parquet(
            f"{self.output}/lists/arrival={batch_id}"
        )


def stream_high_rated_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered files and return the feed of high-rated movies."""
    feed = HighRatedFeed(spark, scratch_path(spark, "high-rated-feed"))
    deliveries = load_table(spark, data_dir, "movie_files")
    replay(
        deliveries, col("file_id"), lambda stream: feed.job(parse_deliveries(stream))
    )
    return feed.read().select(
        "file_id", "movie_id", "title", terms.rating().alias("vote_average")
    )


def stream_genre_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the catalog and return the genre totals."""
    totals = GenreTotals(spark, scratch_path(spark, "genre-totals"))
    replay(load_table(spark, data_dir, "movies"), col("movie_id"), totals.job)
    return totals.table.read()


def stream_top_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered files and return the final top-profit ranking."""
    top_profit = TopProfit(spark, scratch_path(spark, "top-profit"))
    replay(load_table(spark, data_dir, "movie_files"), col("file_id"), top_profit.job)
    return top_profit.read()
