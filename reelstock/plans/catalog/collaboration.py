"""Collaboration analysis: recurring pairs, similar casts and the co-star network.

Casts are never truncated, and none of these jobs enumerates all pairs within a large cast.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    substr,
    substring,
    when,
)

from reelstock.functions.names import distinct_names, split_names
from reelstock.operators.components import connected_components
from reelstock.operators.memberships import Memberships
from reelstock.operators.network import distances_from, page_rank
from reelstock.operators.pairs import find_cooccurring_pairs
from reelstock.operators.similarity import find_similar_groups
from reelstock.operators.skew import salted_join
from reelstock.plans.catalog import terms
from reelstock.plans.catalog.reports import count_names
from reelstock.sources.tables import load_table
from reelstock.workspace import materialize


def _casts_by_movie(movies_df: DataFrame) -> Memberships:
    """Build actor memberships with one group per movie ID, combining all rows for that ID."""
    actor = explode(split_names(col("cast_list"))).alias("member")
    return Memberships.of(
        movies_df.select(col("movie_id").alias("group"), actor).distinct()
    )


def _casts_by_row(movies_df: DataFrame, min_size: int = 1) -> Memberships:
    """Build actor memberships with one group per distinct cast list."""
    return Memberships.of(
        movies_df.select(sort_array(distinct_names(col("cast_list"))).alias("actors"))
        .distinct()
        .withColumn("group", monotonically_increasing_id())
        .filter(size("actors") >= min_size)
        .select("group", explode("actors").alias("member"))
    )


def recurring_costars(movies_df: DataFrame) -> DataFrame:
    """Return actor pairs sharing two or more movies, with the Jaccard similarity of their filmographies."""
    shared_count = col("shared")
    return find_cooccurring_pairs(_casts_by_movie(movies_df).with_sizes()).select(
        least("first.member", "second.member").alias("actor_a"),
        greatest("first.member", "second.member").alias("actor_b"),
        shared_count.alias("shared_movies"),
        (
            shared_count / (col("first.degree") + col("second.degree") - shared_count)
        ).alias("overlap"),
    )


def frequent_director_actor_pairs(movies_df: DataFrame) -> DataFrame:
    """Return director-actor pairs sharing two or more movies, excluding self-pairs."""
    # Prefix each name with its role's initial, since one person can be both director and actor.
    member_key = concat(substring("role", 1, 1), "person")
    memberships = Memberships.of(
        terms.credits(movies_df, "movie_id")
        .select(col("movie_id").alias("group"), member_key.alias("member"))
        .distinct()
    )

    def is_director(member: Column) -> Column:
        return member.startswith("d")

    first = col("first")
    second = col("second")
    shared_count = col("shared")
    director = when(is_director(first["member"]), first).otherwise(second)
    actor = when(is_director(first["member"]), second).otherwise(first)
    pairs_df = find_cooccurring_pairs(memberships.with_sizes(), side=is_director)
    return pairs_df.select(
        substr(director["member"], lit(2)).alias("director"),
        substr(actor["member"], lit(2)).alias("actor"),
        shared_count.alias("shared_movies"),
        (shared_count / director["degree"]).alias("director_share"),
        (shared_count / actor["degree"]).alias("actor_share"),
    ).filter(col("director") != col("actor"))


def similar_casts(
    movies_df: DataFrame, threshold: Fraction = Fraction(3, 5), min_shared: int = 3
) -> DataFrame:
    """Return movie pairs whose casts have a Jaccard similarity of at least ``threshold``."""
    return find_similar_groups(
        _casts_by_movie(movies_df).with_sizes(), threshold, min_shared
    ).select(
        col("group_a").alias("movie_a"),
        col("group_b").alias("movie_b"),
        col("shared").cast("int").alias("shared_actors"),
        "similarity",
    )


def find_actor_components(movies_df: DataFrame) -> DataFrame:
    """Return each actor's connected component in the co-star network."""
    edges_df = (
        movies_df.select(split_names(col("cast_list")).alias("actors"))
        .withColumn("other", get("actors", 0))
        .select(explode("actors").alias("node"), "other")
    )
    return connected_components(edges_df, edges_df).select(
        col("node").alias("actor"),
        col("component").alias("group_name"),
        col("component_size").alias("group_size"),
    )


def degrees_of_separation(movies_df: DataFrame) -> DataFrame:
    """Return each actor's ``hops`` from the most credited actor and predecessor (``via``) on that path."""
    casts = _casts_by_row(movies_df)
    counts_df = count_names(movies_df, "cast_list", "member", "credits")
    source_actor_df = counts_df.orderBy(desc("credits"), "member").limit(1)
    return counts_df.join(
        distances_from(casts, source_actor_df), "member", "left"
    ).select(col("member").alias("actor"), "hops", "via")


def compute_actor_page_rank(
    movies_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank and co-star count of each actor with at least one co-star."""
    casts = _casts_by_row(movies_df, min_size=2)
    # Assign numeric IDs so the iterations shuffle integers instead of names.
    actors_df = casts.rows.select("member").distinct()
    actors_df = materialize(
        actors_df.withColumn("number", monotonically_increasing_id()), "actors"
    )
    indexed_casts_df = salted_join(
        casts.rows, actors_df, "member", hot=casts.hot_members
    )
    network = Memberships.of(
        indexed_casts_df.select("group", col("number").alias("member"))
    )
    scores_df = page_rank(network, iterations, damping).withColumnRenamed(
        "member", "number"
    )
    return actors_df.join(scores_df, "number").select(
        col("member").alias("actor"), col("links").alias("costars"), "score"
    )


def costar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the actors who appear together more than once."""
    return recurring_costars(load_table(spark, data_dir, "movies"))


def director_actor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the actors that each director has cast more than once."""
    return frequent_director_actor_pairs(load_table(spark, data_dir, "movies"))


def similar_cast_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequels, re-releases and duplicate entries by cast similarity."""
    return similar_casts(load_table(spark, data_dir, "movies"))


def costar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the actors into connected components."""
    return find_actor_components(load_table(spark, data_dir, "movies"))


def costar_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's degrees of separation from the most credited actor."""
    return degrees_of_separation(load_table(spark, data_dir, "movies"))


def actor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the actors by PageRank in the co-star network."""
    return compute_actor_page_rank(load_table(spark, data_dir, "movies"))
