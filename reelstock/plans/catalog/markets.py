"""Movie performance metrics by genre and year."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    min_by,
    product,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from reelstock.functions.names import distinct_names
from reelstock.functions.numbers import sum_or_zero
from reelstock.operators.ordering import running_sum, scan_in_order
from reelstock.operators.selection import top_per_group, with_non_null_column
from reelstock.operators.skew import find_hot_keys, salted_join
from reelstock.plans.catalog import terms
from reelstock.plans.catalog.reports import profits
from reelstock.sources.tables import empty_table, load_table
from reelstock.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

ALL_GENRES = "*"
ALL_YEARS = 0
MIN_COMBINATION_SHARE = Fraction(1, 200)


def rollup_by_genre_and_year(movies: DataFrame) -> DataFrame:
    """Aggregate count, rating and revenue at four grains without double counting in subtotals.

    Each movie is exploded into one row per genre, plus a null-genre row representing all genres.
    Subtotals across years are then computed from the yearly aggregates instead of the movie rows.
    """
    genre, year = col("genre"), col("movie_year")
    genre_year_df = (
        movies.select(
            terms.movie_year().alias("movie_year"),
            terms.rating().alias("rating"),
            terms.revenue().alias("amount"),
            array_append(distinct_names(col("genres")), None).alias("genres"),
        )
        .withColumn("genre", explode("genres"))
        .groupBy(genre, year)
        .agg(
            count("*").alias("movies"),
            count_if(col("rating") > terms.HIGH_RATING).alias("high"),
            F.sum("rating").alias("rating_sum"),
            count("rating").alias("rated"),
            F.sum("amount").alias("amount"),
        )
    )
    grain = concat_ws(
        "_", when(genre.isNotNull(), "genre"), when(year != ALL_YEARS, "year")
    )
    return (
        genre_year_df.withColumn("movie_year", explode(array(year, lit(ALL_YEARS))))
        .filter(year.isNotNull())
        .groupBy(
            when(grain == "", "all").otherwise(grain).alias("grain"),
            coalesce(genre, lit(ALL_GENRES)).alias("genre"),
            year,
        )
        .agg(
            F.sum("movies").alias("movie_count"),
            F.sum("high").alias("high_rated"),
            try_divide(F.sum("rating_sum"), F.sum("rated")).alias("avg_rating"),
            sum_or_zero(col("amount")).alias("total_revenue"),
        )
    )


def most_profitable_by_genre(
    movies: DataFrame, places: int = terms.TOP_PROFIT_LIMIT
) -> DataFrame:
    """Return the most profitable movies per genre, breaking ties by title, then ID."""
    genre_profits_df = profits(movies, "movie_id", "title", "genres").select(
        "*", terms.explode_genres()
    )
    top_movies_df = top_per_group(
        genre_profits_df, ["genre"], [desc("profit"), "title", "movie_id"], places
    )
    return top_movies_df.select("genre", "rank_no", "movie_id", "title", "profit")


def revenue_by_year(movies: DataFrame) -> DataFrame:
    """Compute each year's revenue, growth, running total, and lowest- and highest-grossing movie.

    Two-digit years yield at most 100 rows, so unpartitioned windows are safe here.
    """
    amount = col("amount")
    total_revenue = col("total_revenue")
    revenue_df = with_non_null_column(movies, "amount", terms.revenue())
    yearly_df = (
        with_non_null_column(revenue_df, "movie_year", terms.movie_year())
        .groupBy("movie_year")
        .agg(
            count("*").alias("movie_count"),
            F.sum(amount).alias("total_revenue"),
            min_by("movie_id", struct(amount, "movie_id")).alias("lowest_movie_id"),
            min_by("movie_id", struct(-amount, "movie_id")).alias("highest_movie_id"),
        )
    )
    year_window = Window.orderBy("movie_year")
    return yearly_df.select(
        "movie_year",
        "movie_count",
        total_revenue,
        F.sum(total_revenue).over(year_window).alias("running_revenue"),
        (
            total_revenue / F.sum(total_revenue).over(year_window.rangeBetween(-1, -1))
        ).alias("growth_factor"),
        "lowest_movie_id",
        "highest_movie_id",
    )


def concentration_curve(movies: DataFrame) -> DataFrame:
    """Rank movies by revenue and compute the cumulative share of total revenue at each rank."""
    amount = col("revenue")
    revenue_df, totals = materialize_with_metrics(
        with_non_null_column(movies, "amount", terms.revenue())
        .groupBy("movie_id")
        .agg(F.max("amount").alias("revenue")),
        "earners",
        movies=count("*"),
        revenue=sum_or_zero(amount),
    )
    tie_count = col("tied")
    cumulative_count = col("movies_so_far")
    running_totals_df = scan_in_order(
        revenue_df.groupBy(amount).agg(count("*").alias("tied")),
        [amount.desc()],
        movies_so_far=running_sum(tie_count),
        revenue_so_far=running_sum(amount * tie_count),
    )
    # The two sums accumulate in different orders, so guard against floating-point error:
    # cap the share at 1 and set the last rank to exactly 1.
    share = least(try_divide("revenue_so_far", lit(totals["revenue"])), lit(1.0))
    curve_df = running_totals_df.select(
        amount,
        (cumulative_count - tie_count + 1).alias("revenue_rank"),
        when(cumulative_count < totals["movies"], share)
        .otherwise(1.0)
        .alias("cumulative_share"),
    )
    hot_keys = find_hot_keys(revenue_df, "revenue", totals["movies"])
    return salted_join(revenue_df, curve_df, "revenue", hot=hot_keys).select(
        "movie_id", "revenue", "revenue_rank", "cumulative_share"
    )


def frequent_genre_sets(
    movies: DataFrame, min_support: Fraction = MIN_COMBINATION_SHARE
) -> DataFrame:
    """Find genre sets that meet ``min_support`` and occur in at least two movies, with their lift.

    FP-growth extends only frequent itemsets, so a movie with many genres is not expanded into
    every possible subset.
    """
    baskets_df, basket_count = materialize_with_count(
        movies.select(distinct_names(col("genres")).alias("items")).filter(
            size("items") > 0
        ),
        "genre-sets",
    )
    min_count = max(2, math.ceil(basket_count * min_support))
    if basket_count < min_count:
        schema = "combination string, genre_count int, movie_count bigint, lift double"
        return empty_table(movies.sparkSession, schema)
    # FPGrowth uses ceil(minSupport * basket_count); subtract 0.5 to absorb floating-point error.
    model = FPGrowth(minSupport=(min_count - 0.5) / basket_count).fit(baskets_df)
    itemsets_df = materialize(model.freqItemsets, "frequent-genre-sets")

    support = col("freq") / basket_count
    genre_support_df = itemsets_df.filter(size("items") == 1).select(
        col("items")[0].alias("genre"), support.alias("genre_share")
    )
    return (
        itemsets_df.filter(size("items") > 1)
        .withColumn("genre", explode("items"))
        .join(genre_support_df, "genre")
        .groupBy(array_join(sort_array("items"), "|").alias("combination"), "freq")
        .agg(
            count("*").cast("int").alias("genre_count"),
            product("genre_share").alias("chance"),
        )
        .select(
            "combination",
            "genre_count",
            col("freq").alias("movie_count"),
            (support / col("chance")).alias("lift"),
        )
    )


def genre_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the catalog by genre and year, with subtotals."""
    return rollup_by_genre_and_year(load_table(spark, data_dir, "movies"))


def top_profit_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most profitable movies per genre."""
    return most_profitable_by_genre(load_table(spark, data_dir, "movies"))


def yearly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue trend by release year."""
    return revenue_by_year(load_table(spark, data_dir, "movies"))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of total revenue earned by the top-grossing movies."""
    return concentration_curve(load_table(spark, data_dir, "movies"))


def genre_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find genres that frequently co-occur."""
    return frequent_genre_sets(load_table(spark, data_dir, "movies"))
