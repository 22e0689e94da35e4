"""Models for predicting a movie's revenue, rating and genre."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, exp, log, size, substring

from reelstock.functions.dates import date_key
from reelstock.functions.names import split_names
from reelstock.functions.numbers import positive_number
from reelstock.models.linear import (
    thermometer_encode,
    is_holdout,
    predict_probability,
    predict_value,
    tag_tokens,
    words,
)
from reelstock.models.naive_bayes import predict_class
from reelstock.plans.catalog import terms
from reelstock.sources.tables import load_table

FIRST_FORECAST_YEAR = 2018


def _magnitude_tokens(column: str, baseline: float) -> Column:
    """Thermometer-encode the log ratio of a positive column to a typical ``baseline`` value."""
    return thermometer_encode(column, log(positive_number(col(column)) / baseline))


def _production_tokens() -> Column:
    """Build feature tokens from the attributes known before a movie's release."""
    list_columns = ("genres", "director", "cast_list", "companies")
    return concat(
        _magnitude_tokens("budget", 1e7),
        thermometer_encode("runtime", (positive_number(col("runtime")) - 100) / 20),
        thermometer_encode("year", (terms.movie_year() - 2000) / 25),
        tag_tokens("month", substring(date_key(col("release_date")), 6, 2)),
        *(tag_tokens(column, split_names(col(column))) for column in list_columns),
    )


def forecast_revenue(
    movies: DataFrame, first_year: int = FIRST_FORECAST_YEAR
) -> DataFrame:
    """Predict revenue from ``first_year`` onward, training on earlier revenue-to-budget ratios."""
    revenue = col("amount")
    budget = col("cost")
    year = col("movie_year")
    complete_movies = movies.withColumns(
        {
            "amount": terms.revenue(),
            "cost": terms.budget(),
            "movie_year": terms.movie_year(),
        }
    ).dropna(subset=["amount", "cost", "movie_year"])
    examples = complete_movies.withColumn("tokens", _production_tokens())
    train_df = examples.filter(year < first_year).withColumn(
        "label", log(revenue) - log(budget)
    )
    return predict_value(
        train_df, examples.filter(year >= first_year), outlier_share=0.1
    ).select(
        "movie_id",
        year,
        revenue.alias("revenue"),
        (budget * exp("prediction")).alias("predicted_revenue"),
    )


def score_high_ratings(movies: DataFrame) -> DataFrame:
    """Predict the probability of a high rating for unrated movies and a 20% holdout."""
    tokens = concat(
        _production_tokens(),
        _magnitude_tokens("popularity", 0.5),
        _magnitude_tokens("vote_count", 50),
        tag_tokens("keyword", split_names(col("keywords"))),
    )
    examples = movies.withColumns(
        {"tokens": tokens, "label": terms.rating() > terms.HIGH_RATING}
    )
    is_training = col("label").isNotNull() & ~is_holdout("movie_id")
    return predict_probability(
        examples.filter(is_training), examples.filter(~is_training)
    ).select("movie_id", col("label").alias("is_high"), "score")


def suggest_genres(movies: DataFrame) -> DataFrame:
    """Predict a genre from text with naive Bayes, for movies without one and a 20% holdout."""
    is_training = (size(split_names(col("genres"))) > 0) & ~is_holdout("movie_id")
    examples = movies.withColumn("tokens", words("overview", "tagline", "keywords"))
    train_df = (
        examples.filter(is_training)
        .select("tokens", terms.explode_genres())
        .withColumnRenamed("genre", "label")
    )
    predictions = predict_class(
        train_df, examples.filter(~is_training).select("movie_id", "genres", "tokens")
    )
    return predictions.withColumnRenamed("prediction", "suggested_genre")


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the revenue of recent movies from pre-release features."""
    return forecast_revenue(load_table(spark, data_dir, "movies"))


def high_rating_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely movies are to be rated above 7.5."""
    return score_high_ratings(load_table(spark, data_dir, "movies"))


def genre_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a genre from each movie's text fields."""
    return suggest_genres(load_table(spark, data_dir, "movies"))
