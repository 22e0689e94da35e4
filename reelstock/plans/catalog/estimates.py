"""Catalog statistics from sketches, whose state does not grow with the number of names or movies."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    hll_sketch_estimate,
    lit,
    map_from_arrays,
)

from reelstock.functions.names import split_names
from reelstock.functions.sketches import distinct_sketch, quantiles
from reelstock.plans.catalog import terms
from reelstock.plans.catalog.reports import profits
from reelstock.sources.tables import load_table
from reelstock.workspace import materialize_with_metrics


def people_by_genre(movies_df: DataFrame) -> DataFrame:
    """Return each genre's exact movie count and approximate distinct actor and director counts."""
    movie_genres_df = movies_df.select(terms.explode_genres(), "director", "cast_list")
    people_counts_df = (
        terms.credits(movie_genres_df, "genre")
        .groupBy("genre", "role")
        .agg(hll_sketch_estimate(distinct_sketch(col("person"))).alias("people"))
        .groupBy("genre")
        .pivot("role", ["actor", "director"])
        .sum("people")
    )
    return (
        movie_genres_df.groupBy("genre")
        .count()
        .join(people_counts_df, "genre", "left")
        .fillna(0)
        .toDF("genre", "movie_count", "actors", "directors")
    )


def frequent_actors(
    movies_df: DataFrame, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return actors with at least ``min_share`` of all credits, without shuffling infrequent names.

    A Misra-Gries pass with ``2 / min_share`` counters finds candidates with no false negatives. A
    second pass counts only those candidates. The counter limit makes them safe to broadcast.
    """
    credits_df = movies_df.select(explode(split_names(col("cast_list"))).alias("name"))
    candidates_df = credits_df.stat.freqItems(["name"], float(min_share / 2)).select(
        explode("name_freqItems").alias("actor")
    )
    counts_df, metrics = materialize_with_metrics(
        credits_df.join(broadcast(candidates_df), col("name") == col("actor"), "left")
        .groupBy("actor")
        .agg(count("*").alias("credits")),
        "candidate-credits",
        credits=F.sum("credits"),
    )
    total_credits = lit(metrics["credits"]).cast("long")
    is_frequent = (
        col("credits") * min_share.denominator >= total_credits * min_share.numerator
    )
    return counts_df.filter(col("actor").isNotNull() & is_frequent).withColumn(
        "total_credits", total_credits
    )


def profit_quantiles(
    movies_df: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Return approximate profit percentiles for each genre."""
    estimates = quantiles(
        col("profit"), [percentile / 100 for percentile in percentiles]
    )
    profit_by_percentile = map_from_arrays(lit(list(percentiles)), "profits")
    return (
        profits(movies_df, "genres")
        .select(terms.explode_genres(), "profit")
        .groupBy("genre")
        .agg(count("*").alias("movie_count"), estimates.alias("profits"))
        .select(
            "genre", "movie_count", explode(profit_by_percentile).alias("pct", "profit")
        )
        .select("genre", "pct", "movie_count", "profit")
    )


def approx_people_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many actors and directors each genre has."""
    return people_by_genre(load_table(spark, data_dir, "movies"))


def approx_frequent_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most credited actors without counting every name."""
    return frequent_actors(load_table(spark, data_dir, "movies"))


def approx_profit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the profit distribution for each genre."""
    return profit_quantiles(load_table(spark, data_dir, "movies"))
