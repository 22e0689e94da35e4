"""Type casting and data quality checks for the raw catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    min_by,
    size,
    struct,
    substring,
    trim,
    when,
)

from reelstock.functions.dates import (
    calendar_date,
    date_key,
    first_short_date,
    is_short_date,
)
from reelstock.functions.names import person_key, split_names
from reelstock.functions.numbers import to_decimal, number
from reelstock.operators.selection import with_non_null_column
from reelstock.operators.skew import find_hot_keys, salted_join
from reelstock.plans.catalog import terms
from reelstock.sources.tables import MOVIE_COLUMNS, MOVIE_TEXT_COLUMNS, load_table
from reelstock.workspace import materialize, materialize_with_count

NUMBER_COLUMNS = ("vote_average", "budget", "revenue")
LIST_COLUMNS = ("cast_list", "director", "genres")
QUALITY_CATEGORIES = ("missing", "malformed", "unusable", "usable")


def typed_catalog(movies: DataFrame) -> DataFrame:
    """Parse the date, numeric and name list columns and add profit. Unparseable values become null."""
    return movies.select(
        "movie_id",
        "title",
        calendar_date(date_key(col("release_date"))).alias("released"),
        *(number(col(col_name)).alias(col_name) for col_name in NUMBER_COLUMNS),
        terms.profit().alias("profit"),
        split_names(col("cast_list")).alias("actors"),
        split_names(col("director")).alias("directors"),
        split_names(col("genres")).alias("genres"),
    )


def _is_usable(col_name: str) -> Column:
    """Return whether the value is usable in reports, or null if it cannot be parsed."""
    raw_value = col(col_name)
    if col_name in NUMBER_COLUMNS:
        return number(raw_value) > 0
    if col_name in LIST_COLUMNS:
        return size(split_names(raw_value)) > 0
    return when(
        is_short_date(raw_value), calendar_date(date_key(raw_value)).isNotNull()
    )


def profile_field_quality(movies: DataFrame) -> DataFrame:
    """Count rows per quality category for each column the reports need, in a single scan."""
    profiled_cols = (*NUMBER_COLUMNS, "release_date", *LIST_COLUMNS)
    checks = (
        struct(
            lit(col_name).alias("column_name"),
            coalesce(trim(col_name) != "", lit(False)).alias("filled"),
            _is_usable(col_name).alias("is_usable"),
        )
        for col_name in profiled_cols
    )
    # Uncategorized placeholder rows ensure every column is reported even if the catalog is empty.
    placeholders_df = movies.sparkSession.range(1).select(
        explode(lit(list(profiled_cols))).alias("column_name")
    )
    is_populated = col("filled")
    is_usable = col("is_usable")
    conditions = (
        ~is_populated,
        is_populated & is_usable.isNull(),
        is_populated & ~is_usable,
        is_populated & is_usable,
    )
    return (
        movies.select(inline(array(*checks)))
        .unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *(
                count_if(condition).alias(category)
                for category, condition in zip(QUALITY_CATEGORIES, conditions)
            )
        )
    )


def repeated_ids(movies: DataFrame) -> DataFrame:
    """Report duplicate movie IDs with their conflicting columns and overcounted revenue.

    Duplicates are detected from the ID column alone, so full rows are shuffled only for those IDs.
    """
    duplicate_ids_df = (
        movies.groupBy("movie_id").count().filter(col("count") > 1).select("movie_id")
    )
    amount = to_decimal(terms.revenue(), decimals=12)
    versions_df = (
        salted_join(movies, duplicate_ids_df, "movie_id", "left_semi")
        .groupBy(*MOVIE_COLUMNS)
        .agg(count("*").alias("copies"), F.sum(amount).alias("counted"))
    )

    def get_name_if_conflicting(col_name: str) -> Column:
        null_safe_value = struct(col_name)
        return when(F.min(null_safe_value) != F.max(null_safe_value), col_name)

    conflicting_cols = array_compact(
        array(*map(get_name_if_conflicting, MOVIE_TEXT_COLUMNS))
    )
    excess_revenue = (F.sum("counted") - F.max(amount)).cast("double")
    return versions_df.groupBy("movie_id").agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("version_count"),
        conflicting_cols.alias("differing_columns"),
        coalesce(excess_revenue, lit(0.0)).alias("excess_revenue"),
    )


def find_date_problems(movies: DataFrame) -> DataFrame:
    """Find movies that the release date sort drops or misorders, with the reason in ``problem``."""
    sort_key = col("date_key")
    preceding_cols = MOVIE_TEXT_COLUMNS[: MOVIE_TEXT_COLUMNS.index("release_date")]
    has_date_in_preceding_col = first_short_date(map(col, preceding_cols)).isNotNull()
    has_date_mismatch = ~col("first_date").eqNullSafe(col("release_date"))
    problem = (
        when(sort_key.isNull(), "no_date")
        .when(has_date_in_preceding_col | has_date_mismatch, "wrong_field")
        .when(calendar_date(sort_key).isNull(), "impossible")
        .when(
            number(col("release_year")) != substring(sort_key, 1, 4).cast("int"),
            "wrong_year",
        )
    )
    return with_non_null_column(terms.with_date_key(movies), "problem", problem).select(
        "movie_id", "release_date", "release_year", "date_key", "problem"
    )


def find_name_variants(movies: DataFrame) -> DataFrame:
    """List the variants of names with multiple spellings, with the most credited as ``preferred``."""
    spellings_df, row_count = materialize_with_count(
        terms.credits(movies)
        .groupBy(col("person").alias("spelling"))
        .agg(count("*").alias("credits"))
        .withColumn("person", person_key(col("spelling"))),
        "spellings",
    )
    canonical_names_df = (
        spellings_df.groupBy("person")
        .agg(
            min_by("spelling", struct(-col("credits"), "spelling")).alias("preferred"),
            F.sum("credits").alias("person_credits"),
            count("*").alias("spelling_count"),
        )
        .filter(col("spelling_count") > 1)
    )
    hot_keys = find_hot_keys(spellings_df, "person", row_count)
    return salted_join(spellings_df, canonical_names_df, "person", hot=hot_keys).select(
        "spelling", "preferred", "credits", "person_credits"
    )


def movie_typed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the catalog as a typed table."""
    return materialize(
        typed_catalog(load_table(spark, data_dir, "movies")), "typed-catalog"
    )


def movie_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many rows the reports drop because of missing or invalid fields."""
    return profile_field_quality(load_table(spark, data_dir, "movies"))


def movie_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate movie IDs in the catalog."""
    return repeated_ids(load_table(spark, data_dir, "movies"))


def release_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the movies whose release date is missing, invalid or inconsistent."""
    return find_date_problems(load_table(spark, data_dir, "movies"))


def person_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each person's name variants to the canonical spelling."""
    return find_name_variants(load_table(spark, data_dir, "movies"))
