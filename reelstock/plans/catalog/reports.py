"""The seven standard reports on the movie catalog."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    col,
    concat,
    count,
    desc,
    explode,
    inline,
    lit,
    min_by,
    struct,
)

from reelstock.concurrency import run_concurrently
from reelstock.functions.dates import YEAR_PIVOT, date_key
from reelstock.functions.names import split_names
from reelstock.functions.numbers import to_decimal, sum_or_zero, whole
from reelstock.operators.ordering import number_rows, salted_sort
from reelstock.operators.selection import top_k, with_non_null_column
from reelstock.plans.catalog import terms
from reelstock.sources.catalog import load_records, read_deliveries
from reelstock.sources.delimited import read_csv, write_csv
from reelstock.sources.tables import MOVIE_COLUMNS, SCHEMAS, load_table, table_path
from reelstock.workspace import materialize, scratch_path


def _filter_dated_movies(movies: DataFrame, pivot: int) -> DataFrame:
    dated_df = with_non_null_column(movies, "first_date", terms.first_date())
    return dated_df.withColumn("date_key", date_key(col("first_date"), pivot))


def _newest_first() -> list[Column]:
    return [desc("date_key"), asc("movie_id"), asc("title")]


def sort_by_release(movies: DataFrame, pivot: int = YEAR_PIVOT) -> DataFrame:
    """Return the full records that contain a date, newest first, breaking ties by ID, then title."""
    return salted_sort(_filter_dated_movies(movies, pivot), _newest_first()).select(
        *MOVIE_COLUMNS
    )


def release_order(movies: DataFrame, pivot: int = YEAR_PIVOT) -> DataFrame:
    """Return each record's position in ``sort_by_release`` (``sort_no``), date key, ID and title."""
    sort_cols = ["date_key", "movie_id", "title"]
    sort_keys_df = materialize(
        _filter_dated_movies(movies, pivot).select(sort_cols), "release-keys"
    )
    return number_rows(sort_keys_df, _newest_first(), "sort_no").select(
        "sort_no", *sort_cols
    )


def rated_above(movies: DataFrame, threshold: float = terms.HIGH_RATING) -> DataFrame:
    """Return the full records with a numeric rating strictly above ``threshold``."""
    return movies.filter(terms.rating() > threshold)


def revenue_extremes(movies: DataFrame) -> DataFrame:
    """Return the full records with the minimum, then maximum, known revenue, labeled by ``kind``.

    The two IDs are found by scanning only two columns. The full records are then fetched with a
    filter that can be pushed down to the Parquet scan to skip row groups.
    """
    amount = col("amount")
    revenue_df = with_non_null_column(movies, "amount", terms.revenue())
    min_max_ids = revenue_df.agg(
        F.min(struct(amount, "movie_id"))["movie_id"],
        F.min(struct(-amount, "movie_id"))["movie_id"],
    ).first()

    def min_record_by(kind: str, sort_key: Column) -> Column:
        record = struct(lit(kind).alias("kind"), *MOVIE_COLUMNS).alias("record")
        return F.min(struct(sort_key, "movie_id", "title", record))["record"]

    min_max_records = array_compact(
        array(min_record_by("min", amount), min_record_by("max", -amount))
    )
    candidates_df = revenue_df.filter(col("movie_id").isin(*min_max_ids))
    return candidates_df.agg(min_max_records.alias("both")).select(inline("both"))


def total_revenue(movies: DataFrame) -> DataFrame:
    """Return the sum and count of known revenues, rounding only the final sum."""
    return movies.select(terms.revenue().alias("amount")).agg(
        whole(sum_or_zero(to_decimal(col("amount")))).alias("total_revenue"),
        count("amount").alias("movie_count"),
    )


def profits(movies: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and ``profit`` for each movie whose revenue and budget are known."""
    return with_non_null_column(movies, "profit", terms.profit()).select(
        *columns, "profit"
    )


def top_profit(movies: DataFrame, places: int = terms.TOP_PROFIT_LIMIT) -> DataFrame:
    """Return the most profitable movies, breaking ties by title."""
    return top_k(profits(movies, "title"), [desc("profit"), "title"], places)


def count_names(
    movies: DataFrame, list_col: str, name_col: str, count_col: str
) -> DataFrame:
    """Count occurrences of each name in ``list_col``, returning ``name_col`` and ``count_col``."""
    exploded_df = movies.select(explode(split_names(col(list_col))).alias(name_col))
    return exploded_df.groupBy(name_col).agg(count("*").alias(count_col))


def top_people(movies: DataFrame) -> DataFrame:
    """Return the most credited director and actor, breaking ties by name, ascending."""
    top_person = min_by("person", struct(-col("credits"), "person"))
    return (
        terms.credits(movies)
        .groupBy("role", "person")
        .agg(count("*").alias("credits"))
        .groupBy("role")
        .agg(top_person.alias("person"), F.max("credits").alias("credits"))
    )


def genre_counts(movies: DataFrame) -> DataFrame:
    """Count occurrences of each genre and rank them, most frequent first."""
    counts_df = count_names(movies, "genres", "genre", "movie_count")
    return number_rows(counts_df, [desc("movie_count"), "genre"], "rank_no").withColumn(
        "rank_no", col("rank_no").cast("int")
    )


# Maps each report's output directory to its transform and the schema used to read it back.
REPORTS: dict[str, tuple[Callable[[DataFrame], DataFrame], str]] = {
    "sorted": (sort_by_release, SCHEMAS["movies"]),
    "high_rated": (rated_above, SCHEMAS["movies"]),
    "revenue_extremes": (
        lambda movies: revenue_extremes(movies).drop("kind"),
        SCHEMAS["movies"],
    ),
    "total_revenue": (total_revenue, "total_revenue bigint, movie_count bigint"),
    "top_profit": (top_profit, "rank_no int, title string, profit bigint"),
    "top_people": (top_people, "role string, person string, credits bigint"),
    "genres": (
        lambda movies: genre_counts(movies).orderBy("rank_no"),
        "genre string, movie_count bigint, rank_no int",
    ),
}


def write_reports(movies: DataFrame, output_dir: str) -> None:
    """Write each of the seven reports as CSV to its own directory, overwriting existing output."""

    def write_report(name: str) -> None:
        transform, _ = REPORTS[name]
        write_csv(transform(movies.select(*MOVIE_COLUMNS)), f"{output_dir}/{name}")

    run_concurrently(
        movies.sparkSession, *(partial(write_report, name) for name in REPORTS)
    )


def summarize_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the reports back and return their key metrics as ``(section, rank_no, label, amount)``."""
    report_dfs = {
        name: read_csv(spark, f"{output_dir}/{name}", schema)
        for name, (_, schema) in REPORTS.items()
    }
    first_rank = lit(1)
    null_label = lit(None).cast("string")
    row_count = count("*")
    extremes_df = report_dfs["revenue_extremes"].select(
        "title", terms.revenue().alias("amount")
    )
    rounded_revenue = whole(col("amount"))
    first_part_df = read_csv(
        spark, f"{output_dir}/sorted/part-00000-*", SCHEMAS["movies"]
    )
    latest_row = terms.with_date_key(first_part_df).select("date_key").first()
    section_dfs = [
        report_dfs["sorted"].agg(
            lit("sorted"),
            first_rank,
            lit(latest_row and latest_row[0]).cast("string"),
            row_count,
        ),
        report_dfs["high_rated"].agg(
            lit("high_rated"), first_rank, null_label, row_count
        ),
        report_dfs["total_revenue"].select(
            lit("total_revenue"), first_rank, null_label, "total_revenue"
        ),
        extremes_df.orderBy("amount")
        .limit(1)
        .select(lit("min_revenue"), first_rank, "title", rounded_revenue),
        extremes_df.orderBy(desc("amount"))
        .limit(1)
        .select(lit("max_revenue"), first_rank, "title", rounded_revenue),
        report_dfs["top_people"].select(
            concat(lit("top_"), "role"), first_rank, "person", "credits"
        ),
        report_dfs["top_profit"].select(
            lit("top_profit"), "rank_no", "title", "profit"
        ),
        report_dfs["genres"].select(lit("genre"), "rank_no", "genre", "movie_count"),
    ]
    return reduce(DataFrame.union, section_dfs).toDF(
        "section", "rank_no", "label", "amount"
    )


def movies_sorted_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog as CSV, newest release first, and return the sort order."""
    movies = load_table(spark, data_dir, "movies")
    _, order_df = run_concurrently(
        spark,
        lambda: write_csv(
            sort_by_release(movies), scratch_path(spark, "sorted-movies")
        ),
        lambda: release_order(movies),
    )
    return order_df


def movies_high_rated_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the movies rated above 7.5 as CSV and read the export back."""
    path = scratch_path(spark, "high-rated-movies")
    write_csv(rated_above(load_table(spark, data_dir, "movies")), path)
    return read_csv(spark, path, SCHEMAS["movies"])


def movies_revenue_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the minimum and maximum revenue records and return their kind, ID, title and revenue."""
    extremes_df = materialize(
        revenue_extremes(load_table(spark, data_dir, "movies")), "extremes"
    )
    write_csv(extremes_df.drop("kind"), scratch_path(spark, "revenue-extremes"))
    return extremes_df.select(
        "kind", "movie_id", "title", terms.revenue().alias("revenue")
    )


def movies_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the catalog's total revenue."""
    return total_revenue(load_table(spark, data_dir, "movies"))


def movies_top_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most profitable movies."""
    return top_profit(load_table(spark, data_dir, "movies"))


def movies_top_director_and_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the director and the actor with the most credits."""
    return top_people(load_table(spark, data_dir, "movies"))


def movies_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies per genre."""
    return genre_counts(load_table(spark, data_dir, "movies"))


def movies_report_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all seven reports from the raw CSV files and return a summary."""
    output_dir = scratch_path(spark, "catalog-reports")
    records = load_records(
        read_deliveries(spark, table_path(data_dir, "movie_files")),
        f"{output_dir}/records",
    )
    write_reports(records.filter("is_valid"), output_dir)
    return summarize_reports(spark, output_dir)
