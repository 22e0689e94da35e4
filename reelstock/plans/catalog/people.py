"""Career statistics for directors and actors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    bit_or,
    btrim,
    call_function,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    instr,
    length,
    lit,
    min_by,
    posexplode,
    reverse,
    rpad,
    split,
    struct,
    when,
)

from reelstock.functions.dates import YEAR_PIVOT
from reelstock.functions.names import distinct_names
from reelstock.functions.numbers import sum_or_zero
from reelstock.operators.selection import top_per_group, with_non_null_column
from reelstock.plans.catalog import terms
from reelstock.sources.tables import load_table

# The 100 possible years are split into two 50-bit masks. _ERAS maps each mask to its start year.
_YEARS_PER_ERA = 50
_FIRST_YEAR = 1900 + YEAR_PIVOT
_ERAS = {"early_years": _FIRST_YEAR, "late_years": _FIRST_YEAR + _YEARS_PER_ERA}


def build_director_scorecards(movies: DataFrame) -> DataFrame:
    """Aggregate movie count, ratings, revenue and profit per director. Co-directors get full credit."""
    profit = col("profit")
    profit_sort_key = when(profit.isNotNull(), struct(-profit, "movie_id"))
    return (
        movies.select(
            "movie_id",
            "director",
            terms.rating().alias("rating"),
            terms.revenue().alias("amount"),
            terms.profit().alias("profit"),
        )
        .withColumn("director", explode(distinct_names(col("director"))))
        .groupBy("director")
        .agg(
            count("*").alias("movie_count"),
            count_if(col("rating") > terms.HIGH_RATING).alias("high_rated"),
            avg("rating").alias("avg_rating"),
            sum_or_zero(col("amount")).alias("total_revenue"),
            F.sum(profit).alias("total_profit"),
            min_by("movie_id", profit_sort_key).alias("best_movie_id"),
        )
    )


def _year_bit(era_start: int) -> Column:
    offset = col("movie_year") - era_start
    bitmask = call_function("shiftleft", lit(1).cast("long"), offset)
    return when(offset.between(0, _YEARS_PER_ERA - 1), bitmask).otherwise(0)


def _longest_run(bit_string: Column, between: str) -> Column:
    """Return the length of the longest run that does not contain the digit ``between``.

    Longer runs of the same digit sort last, so ``array_max`` finds the longest.
    """
    return length(array_max(split(bit_string, f"{between}+")))


def summarize_actor_careers(movies: DataFrame) -> DataFrame:
    """Compute each actor's movie count, lead roles, career span, and longest gap and streak in years.

    Active years are stored as bitmasks, so a career of any size aggregates into two longs. These
    are then expanded into a bit string with one digit per year.
    """
    bitmask_aggs = [bit_or(era).alias(era) for era in _ERAS]
    actors_df = (
        with_non_null_column(movies, "movie_year", terms.movie_year())
        .withColumns({era: _year_bit(start) for era, start in _ERAS.items()})
        .select(
            "*", posexplode(distinct_names(col("cast_list"))).alias("billing", "actor")
        )
        .groupBy("actor", "movie_id")
        .agg(F.min("billing").alias("billing"), *bitmask_aggs)
        .groupBy("actor")
        .agg(
            count("*").alias("movie_count"),
            count_if(col("billing") == 0).alias("lead_count"),
            *bitmask_aggs,
        )
    )
    century_bits = concat(
        *(rpad(reverse(F.bin(era)), _YEARS_PER_ERA, "0") for era in _ERAS)
    )
    first_year = _FIRST_YEAR + instr(century_bits, "1") - 1
    career_bits = btrim(century_bits, lit("0"))
    return actors_df.select(
        "actor",
        "movie_count",
        "lead_count",
        first_year.alias("first_year"),
        (first_year + length(career_bits) - 1).alias("last_year"),
        _longest_run(career_bits, between="1").alias("longest_pause"),
        _longest_run(career_bits, between="0").alias("longest_streak"),
    )


def leaders_by_genre_and_decade(movies: DataFrame, places: int = 3) -> DataFrame:
    """Return the most credited directors and actors per genre and decade, breaking ties by name."""
    year = col("movie_year")
    genre_decade_df = with_non_null_column(
        movies, "movie_year", terms.movie_year()
    ).select(
        terms.explode_genres(),
        (year - year % 10).alias("decade"),
        "director",
        "cast_list",
    )
    group_cols = ["genre", "decade", "role"]
    credit_counts_df = (
        terms.credits(genre_decade_df, "genre", "decade")
        .groupBy(*group_cols, "person")
        .agg(count("*").alias("credits"))
    )
    top_people_df = top_per_group(
        credit_counts_df, group_cols, [desc("credits"), "person"], places
    )
    return top_people_df.select(*group_cols, "rank_no", "person", "credits")


def director_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scorecard for each director."""
    return build_director_scorecards(load_table(spark, data_dir, "movies"))


def actor_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each actor's career."""
    return summarize_actor_careers(load_table(spark, data_dir, "movies"))


def top_people_per_genre_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three most credited directors and actors per genre and decade."""
    return leaders_by_genre_and_decade(load_table(spark, data_dir, "movies"))
