"""Intermediate steps of the catalog reports, exposed as standalone jobs for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from reelstock.functions.dates import calendar_date, date_key
from reelstock.functions.names import split_names
from reelstock.functions.numbers import number, whole
from reelstock.plans.catalog import reports, terms
from reelstock.plans.catalog.deliveries import split_lines
from reelstock.sources.catalog import parse_deliveries, select_valid_movies
from reelstock.sources.delimited import read_csv, write_csv
from reelstock.sources.tables import SCHEMAS, load_table
from reelstock.workspace import scratch_path

NUMERIC_FIELDS = (
    "popularity",
    "budget_nominal",
    "revenue_nominal",
    "runtime",
    "vote_count",
    "vote_average",
    "release_year",
    "budget",
    "revenue",
)
LIST_FIELDS = ("cast_list", "director", "keywords", "genres", "companies")


def _load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "movies")


def _load_delivered_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_valid_movies(
        parse_deliveries(load_table(spark, data_dir, "movie_files"))
    )


def _most_credited(movies: DataFrame, column: str) -> DataFrame:
    counts = reports.count_names(movies, column, "person", "credits")
    return counts.orderBy(desc("credits"), "person").limit(1)


def numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every numeric field of the catalog as a number."""
    numeric_cols = (number(col(name)).alias(name) for name in NUMERIC_FIELDS)
    return _load_movies(spark, data_dir).select("movie_id", *numeric_cols)


def whole_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round budget and revenue to integers using half-even rounding."""
    amount_cols = (
        whole(number(col(name))).alias(name) for name in ("budget", "revenue")
    )
    return _load_movies(spark, data_dir).select("movie_id", *amount_cols)


def name_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every list field of the catalog into an array of names."""
    array_cols = (split_names(col(name)).alias(name) for name in LIST_FIELDS)
    return _load_movies(spark, data_dir).select("movie_id", *array_cols)


def first_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's leftmost date field, which determines its sort order."""
    return terms.with_date_key(_load_movies(spark, data_dir)).select(
        "movie_id", "first_date"
    )


def release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release date as a sort key and as a date, with its century inferred."""
    sort_key = date_key(col("release_date"))
    return _load_movies(spark, data_dir).select(
        "movie_id",
        sort_key.alias("date_key"),
        calendar_date(sort_key).alias("released"),
    )


def records_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full records that have a date, newest first."""
    return reports.sort_by_release(_load_movies(spark, data_dir))


def high_rated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full records rated above 7.5."""
    return reports.rated_above(_load_movies(spark, data_dir))


def records_with_known_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full records whose revenue and budget are both positive."""
    return _load_movies(spark, data_dir).filter(
        terms.revenue().isNotNull() & terms.budget().isNotNull()
    )


def all_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the profit or loss of every movie with a positive revenue and budget."""
    return reports.profits(_load_movies(spark, data_dir), "title")


def extreme_revenue_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full records with the lowest and the highest positive revenue."""
    return reports.revenue_extremes(_load_movies(spark, data_dir))


def lowest_revenue_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full record with the lowest positive revenue."""
    return (
        extreme_revenue_records(spark, data_dir)
        .filter(col("kind") == "min")
        .drop("kind")
    )


def highest_revenue_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full record with the highest revenue."""
    return (
        extreme_revenue_records(spark, data_dir)
        .filter(col("kind") == "max")
        .drop("kind")
    )


def most_credited_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the director with the most credits, scanning only the ``director`` column."""
    return _most_credited(_load_movies(spark, data_dir), "director")


def most_credited_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the actor with the most credits, scanning only the ``cast_list`` column."""
    return _most_credited(_load_movies(spark, data_dir), "cast_list")


def catalog_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full catalog as CSV and read the export back."""
    path = scratch_path(spark, "catalog-export")
    write_csv(_load_movies(spark, data_dir), path)
    return read_csv(spark, path, SCHEMAS["movies"])


def delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the delivered files into physical lines and fields, ignoring CSV quoting."""
    return split_lines(load_table(spark, data_dir, "movie_files"))


def delivered_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the revenue in the delivered CSV files."""
    return reports.total_revenue(_load_delivered_movies(spark, data_dir))


def delivered_top_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most profitable records in the delivered CSV files."""
    return reports.top_profit(_load_delivered_movies(spark, data_dir))


def delivered_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each genre in the delivered CSV files."""
    return reports.genre_counts(_load_delivered_movies(spark, data_dir))
