"""K-means segmentation of movies by budget, revenue and rating."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_set,
    count,
    lit,
    log,
    max_by,
    stddev_pop,
    struct,
    when,
)

from reelstock.concurrency import run_concurrently
from reelstock.plans.catalog import terms
from reelstock.sources.tables import load_table
from reelstock.workspace import materialize_with_metrics

NUM_SEGMENTS = 8
_FEATURE_COLUMNS = ("z_budget", "z_revenue", "z_rating")
_SEEDS = (1, 2, 3)

Point = Sequence[float]


def _standardize_features(movies: DataFrame) -> tuple[DataFrame, int]:
    """Return z-scores for the movies that have all three features, and the row count."""
    features = (log(terms.budget()), log(terms.revenue()), terms.rating())
    raw_df = movies.select(
        "movie_id",
        *(value.alias(name) for name, value in zip(_FEATURE_COLUMNS, features)),
    )
    raw_df, metrics = materialize_with_metrics(
        raw_df.dropna(),
        "movie-figures",
        size=count("*"),
        **{f"mean_{name}": avg(name) for name in _FEATURE_COLUMNS},
        **{
            f"spread_{name}": when(F.min(name) < F.max(name), stddev_pop(name))
            for name in _FEATURE_COLUMNS
        },
    )

    def z_score(name: str) -> Column:
        stddev = metrics[f"spread_{name}"]
        return (col(name) - metrics[f"mean_{name}"]) / stddev if stddev else lit(0.0)

    return (
        raw_df.withColumns({name: z_score(name) for name in _FEATURE_COLUMNS}),
        metrics["size"],
    )


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``segment``."""
    candidates = (
        struct(
            reduce(
                add,
                ((col(name) - x) ** 2 for name, x in zip(_FEATURE_COLUMNS, centroid)),
            ).alias("distance"),
            lit(segment_id).alias("segment"),
        )
        for segment_id, centroid in enumerate(centroids, 1)
    )
    return array_min(array(*candidates))


def _fit_centroids(points: DataFrame, num_segments: int) -> list[Point]:
    """Run k-means with several seeds and return the centroids of the lowest-cost model."""
    vectors = points.select(array_to_vector(array(*_FEATURE_COLUMNS)).alias("features"))
    fit_tasks = (
        partial(KMeans(k=num_segments, seed=seed, tol=0.02).fit, vectors)
        for seed in _SEEDS
    )
    best_model = min(
        run_concurrently(points.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Point], num_segments: int
) -> list[Point]:
    """Reseed each empty cluster with the point that is farthest from its nearest centroid."""
    while True:
        nonempty_segments, max_distance, farthest_point = (
            points.withColumn("nearest", _nearest_centroid(centroids))
            .agg(
                collect_set("nearest.segment"),
                F.max("nearest.distance"),
                max_by(array(*_FEATURE_COLUMNS), "nearest.distance"),
            )
            .first()
        )
        centroids = [
            centroids[segment_id - 1] for segment_id in sorted(nonempty_segments)
        ]
        if len(centroids) == num_segments or not max_distance:
            return centroids
        centroids.append(farthest_point)


def segment_movies(movies: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each movie's ``segment`` and its z-scores for log budget, log revenue and rating."""
    points, row_count = _standardize_features(movies)
    if not row_count:
        return points.withColumn("segment", lit(None).cast("int"))
    centroids = _reseed_empty_clusters(
        points, _fit_centroids(points, num_segments), num_segments
    )
    return points.withColumn("segment", _nearest_centroid(centroids)["segment"])


def movie_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the movies into eight segments."""
    return segment_movies(load_table(spark, data_dir, "movies"))
