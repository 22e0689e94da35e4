"""Actor recommendations for directors.

Label propagation groups directors who cast the same actors into communities (the ``circle`` column).
Each director is recommended the actors cast most often in their community, followed by those cast most
often overall, excluding actors they have already cast. This avoids scoring every director-actor pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    explode_outer,
    least,
    lit,
    sequence,
    struct,
)

from reelstock.functions.names import distinct_names
from reelstock.operators.ordering import row_number, scan_in_order
from reelstock.operators.selection import top_per_group
from reelstock.operators.skew import HotKeys, find_hot_keys, salted_join
from reelstock.plans.catalog import terms
from reelstock.plans.catalog.reports import count_names
from reelstock.sources.tables import load_table
from reelstock.workspace import materialize, materialize_with_count

FIRST_HOLDOUT_YEAR = 2020
RECOMMENDATIONS = 10
_PROPAGATION_PASSES = 2
_RANKS_PER_CHUNK = 1000
# Names are never empty, so this label for all actors cannot collide with a real community.
_GLOBAL_COMMUNITY = ""


def _majority_vote(votes: DataFrame, node_col: str) -> DataFrame:
    """For each ``node_col`` value, return the community with the most credits and the ``partners`` count."""
    return (
        votes.groupBy(node_col, "circle")
        .agg(F.sum("credits").alias("credits"), F.count("*").alias("partners"))
        .groupBy(node_col)
        .agg(
            F.max(struct("credits", "circle"))["circle"].alias("circle"),
            F.sum("partners").alias("partners"),
        )
    )


def _detect_communities(
    castings: DataFrame, hot_directors: HotKeys, hot_actors: HotKeys
) -> DataFrame:
    """Find director communities by propagating labels between directors and actors, weighted by credits."""
    by_director = castings.withColumn("circle", col("director"))
    for _ in range(_PROPAGATION_PASSES):
        # An actor with a single director would only reinforce that director's current label.
        shared_actors = _majority_vote(by_director, "actor").filter(col("partners") > 1)
        by_actor = salted_join(castings, shared_actors, "actor", hot=hot_actors)
        communities = _majority_vote(by_actor, "director")
        by_director = salted_join(castings, communities, "director", hot=hot_directors)
    return materialize(communities, "circles")


def _candidate_ranks(
    castings: DataFrame, communities: DataFrame, top_k: int
) -> DataFrame:
    """Generate the first n + ``top_k`` community and global ranks for a director who has cast n actors.

    These include ``top_k`` new actors if the ranking has that many, and the output is linear in the
    castings. Ranks are generated in chunks to spread a prolific director across many tasks.
    """
    chunk_start = col("first")
    max_rank = col("known") + top_k
    chunk = sequence(chunk_start, least(chunk_start + _RANKS_PER_CHUNK - 1, max_rank))
    return (
        castings.groupBy("director")
        .agg(F.count("actor").alias("known"))
        .join(communities, "director", "left")
        .withColumn("circle", explode(array("circle", lit(_GLOBAL_COMMUNITY))))
        .withColumn("first", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_CHUNK))))
        .repartition("director", chunk_start)
        .select("director", "circle", explode(chunk).alias("place"))
    )


def recommend_actors(movies: DataFrame, top_k: int = RECOMMENDATIONS) -> DataFrame:
    """For each director, return the ``top_k`` actors they have not already cast in ``movies``."""
    castings, count = materialize_with_count(
        movies.select(
            explode(distinct_names(col("director"))).alias("director"), "cast_list"
        )
        .withColumn("actor", explode_outer(distinct_names(col("cast_list"))))
        .groupBy("director", "actor")
        .agg(F.count("*").alias("credits")),
        "castings",
    )
    known_pairs = castings.filter(col("actor").isNotNull())
    hot_directors = find_hot_keys(known_pairs, "director", count)
    communities = _detect_communities(
        known_pairs, hot_directors, find_hot_keys(known_pairs, "actor", count)
    )

    community_credits = (
        salted_join(known_pairs, communities, "director", hot=hot_directors)
        .groupBy("circle", "actor")
        .agg(F.sum("credits").alias("credits"))
    )
    global_credits = count_names(movies, "cast_list", "actor", "credits").withColumn(
        "circle", lit(_GLOBAL_COMMUNITY)
    )
    rankings = scan_in_order(
        community_credits.unionByName(global_credits),
        [desc("credits"), "actor"],
        ["circle"],
        place=row_number(),
    )
    preference = struct(col("circle") == _GLOBAL_COMMUNITY, "place")
    candidates = (
        salted_join(
            _candidate_ranks(castings, communities, top_k),
            rankings,
            ["circle", "place"],
        )
        .groupBy("director", "actor")
        .agg(F.min(preference).alias("preference"))
        .join(known_pairs, ["director", "actor"], "left_anti")
    )
    recommendations = top_per_group(candidates, ["director"], ["preference"], top_k)
    return recommendations.select("director", "rank_no", "actor")


def casting_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new actors to every director, based on credits before 2020."""
    movies = load_table(spark, data_dir, "movies")
    return recommend_actors(movies.filter(terms.movie_year() < FIRST_HOLDOUT_YEAR))
