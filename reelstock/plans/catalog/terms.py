"""Shared definitions of a movie's rating, revenue, profit, year and credits for the catalog jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode

from reelstock.functions import numbers
from reelstock.functions.dates import date_key, first_short_date, year_of
from reelstock.functions.names import distinct_names, split_names
from reelstock.sources.tables import MOVIE_TEXT_COLUMNS

# Exclusive lower bound for high-rated movies, and row limit for profit rankings.
HIGH_RATING = 7.5
TOP_PROFIT_LIMIT = 10


def rating() -> Column:
    """Return the rating, or null if it is not numeric."""
    return numbers.number(col("vote_average"))


def revenue() -> Column:
    """Return the revenue if it is positive, otherwise null (unknown)."""
    return numbers.positive_number(col("revenue"))


def budget() -> Column:
    """Return the budget if it is positive, otherwise null (unknown)."""
    return numbers.positive_number(col("budget"))


def profit() -> Column:
    """Return the profit or loss as an integer, or null if revenue or budget is unknown."""
    return numbers.profit(col("revenue"), col("budget"))


def movie_year() -> Column:
    """Return the year of ``release_date``, which may differ from ``release_year``."""
    return year_of(col("release_date"))


def explode_genres() -> Column:
    """Explode a movie's genres into one row per distinct ``genre``."""
    return explode(distinct_names(col("genres"))).alias("genre")


def first_date() -> Column:
    """Return the leftmost M/D/YY value across all text columns, used to sort the catalog."""
    return first_short_date(map(col, MOVIE_TEXT_COLUMNS))


def with_date_key(movies: DataFrame) -> DataFrame:
    """Add ``first_date`` and its ``date_key``."""
    with_first_date = movies.withColumn("first_date", first_date())
    return with_first_date.withColumn("date_key", date_key(col("first_date")))


def credits(movies: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot directors and actors into one (``role``, ``person``) row per credit, in a single scan."""
    role_cols = [col("director"), col("cast_list").alias("actor")]
    return movies.unpivot(list(id_cols), role_cols, "role", "people").select(
        *id_cols, "role", explode(split_names(col("people"))).alias("person")
    )
