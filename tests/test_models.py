"""Tests for the models: holdout accuracy, label leakage, and little or no training data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from reelstock.models import casting, crawl, movies, segments
from reelstock.plans.crawl.store_sql import CURRENT_PRODUCTS
from reelstock.plans.terms_sql import FACTS_CTE, LOOKUPS_CTE
from reelstock.sources.tables import load_table
from tests.support import assert_matches_sql, make_df, names, query, collect_tuples

SCORED_ROWS = {
    movies.revenue_forecast: f"""WITH {FACTS_CTE} SELECT movie_id, movie_year, amount AS revenue
        FROM facts WHERE profit IS NOT NULL AND movie_year >= 2018""",
    movies.high_rating_classifier: f"""WITH {FACTS_CTE} SELECT movie_id, rating > 7.5 AS is_high
        FROM facts WHERE rating IS NULL OR movie_id % 5 = 0""",
    movies.genre_suggestions: f"""WITH {FACTS_CTE} SELECT movie_id, genres
        FROM facts WHERE len(genre_list) = 0 OR movie_id % 5 = 0""",
    crawl.retry_success_model: f"""WITH {LOOKUPS_CTE}
        SELECT run_id, pid, tried.attempt, retry.is_final AS next_is_final
        FROM attempts tried JOIN attempts retry USING (run_id, pid)
        WHERE retry.attempt = tried.attempt + 1 AND NOT tried.is_final AND run_id % 5 = 0""",
    crawl.product_price_estimate: f"""WITH {CURRENT_PRODUCTS} SELECT id, price
        FROM current_products WHERE id % 5 = 0 OR NOT coalesce(price > 0 AND isfinite(price), false)""",
}


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def mean_absolute_log_error(predicted, actual) -> float:
    return np.abs(np.log(predicted) - np.log(actual)).mean()


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", SCORED_ROWS, ids=lambda job: job.__name__)
def test_every_eligible_row_gets_valid_prediction(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    result = job(spark, data_dir)
    prediction_col = result.columns[-1]
    assert_matches_sql(result.drop(prediction_col), SCORED_ROWS[job], data_dir)
    for (value,) in result.select(prediction_col).collect():
        assert isinstance(value, str) or 0 < value < (
            1 if prediction_col == "score" else math.inf
        )


def test_revenue_forecast_beats_median_baseline(spark, large_dir):
    result = movies.revenue_forecast(spark, large_dir).toPandas()
    training_sql = "FROM facts WHERE profit IS NOT NULL AND movie_year < 2018"
    (median,) = query(
        large_dir, f"WITH {FACTS_CTE} SELECT median(amount) {training_sql}"
    ).fetchone()
    error_ratio = mean_absolute_log_error(
        result.predicted_revenue, result.revenue
    ) / mean_absolute_log_error(median, result.revenue)
    assert error_ratio <= 0.7


def test_high_rating_classifier_meets_auc_threshold(spark, large_dir):
    result = movies.high_rating_classifier(spark, large_dir).toPandas().dropna()
    assert area_under_curve(result.is_high, result.score) >= 0.8


def test_genre_suggestions_meet_accuracy_threshold(spark, large_dir):
    rows = movies.genre_suggestions(spark, large_dir).collect()
    hits = [
        row.suggested_genre in names(row.genres) for row in rows if names(row.genres)
    ]
    assert np.mean(hits) >= 0.85


def test_retry_scores_meet_auc_threshold_and_are_calibrated(spark, large_dir):
    result = crawl.retry_success_model(spark, large_dir).toPandas()
    assert area_under_curve(result.next_is_final, result.score) >= 0.62
    assert abs(result.score.mean() - result.next_is_final.mean()) <= 0.05


def test_price_estimates_beat_median_baseline(spark, large_dir):
    result = (
        crawl.product_price_estimate(spark, large_dir).toPandas().query("price > 0")
    )
    training_sql = "FROM current_products WHERE price > 0 AND id % 5 <> 0"
    (median,) = query(
        large_dir, f"WITH {CURRENT_PRODUCTS} SELECT median(price) {training_sql}"
    ).fetchone()
    error_ratio = mean_absolute_log_error(
        result.expected_price, result.price
    ) / mean_absolute_log_error(median, result.price)
    assert error_ratio <= 0.4


@pytest.mark.parametrize(
    ("model", "table", "column", "scored", "other_value"),
    [
        (
            movies.forecast_revenue,
            "movies",
            "revenue",
            "release_date = '5/5/21' AND revenue = '100'",
            "9",
        ),
        (movies.score_high_ratings, "movies", "vote_average", "movie_id % 5 = 0", "9"),
        (movies.suggest_genres, "movies", "genres", "movie_id % 5 = 0", "Western"),
        (crawl.estimate_prices, "stored_products", "price", "id % 5 = 0", 9e9),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward_dir, model, table, column, scored, other_value
):
    original_df = load_table(spark, awkward_dir, table)
    assert not original_df.where(scored).isEmpty()
    altered_df = original_df.withColumn(
        column, when(expr(scored), other_value).otherwise(col(column))
    )
    before, after = (
        sorted(row[-1] for row in model(df).collect())
        for df in (original_df, altered_df)
    )
    assert after == pytest.approx(before)


def test_models_fall_back_without_training_data(spark):
    movie = {
        "movie_id": 5,
        "release_date": "1/1/20",
        "budget": "10",
        "revenue": "30",
        "genres": "War",
    }
    catalog_df = make_df(spark, [movie], "movies")
    assert collect_tuples(movies.forecast_revenue(catalog_df)) == [
        (5, 2020, 30.0, 10.0)
    ]
    assert collect_tuples(movies.score_high_ratings(catalog_df)) == [(5, None, 0.5)]
    assert collect_tuples(movies.suggest_genres(catalog_df)) == [(5, "War", None)]


def test_invalid_prices_are_estimated_and_excluded_from_training(spark):
    prices = {1: 20.0, 2: math.inf, 3: math.nan, 4: -1.0}
    rows = [
        {"batch": 1, "slot": pid, "id": pid, "price": price}
        for pid, price in prices.items()
    ]
    result = crawl.estimate_prices(make_df(spark, rows, "stored_products")).collect()
    assert {row.id: row.expected_price for row in result} == pytest.approx(
        {2: 20, 3: 20, 4: 20}
    )


def test_segments_explain_most_variance(spark, large_dir):
    result = segments.movie_segments(spark, large_dir).toPandas()
    features = result[["z_budget", "z_revenue", "z_rating"]]
    assert np.allclose(features.mean(), 0) and np.allclose(features.std(ddof=0), 1)
    assert set(result.segment) == set(range(1, 9))
    residuals = features - features.groupby(result.segment).transform("mean")
    assert (residuals**2).values.sum() <= 0.25 * (features**2).values.sum()


@pytest.mark.parametrize("distinct_points", [0, 1, 3, 8])
def test_one_segment_per_distinct_point_up_to_segment_limit(spark, distinct_points):
    revenues = [
        10 + point
        for point in range(distinct_points)
        for _ in range(300 if point < 2 else 1)
    ]
    rows = [
        {"movie_id": 1, "budget": "0.1", "revenue": str(r), "vote_average": "7"}
        for r in revenues
    ]
    result = segments.segment_movies(make_df(spark, rows, "movies")).collect()
    assert len(result) == len(rows)
    assert len(set(result)) == len({row.segment for row in result}) == distinct_points
    assert all(row.z_budget == row.z_rating == 0 for row in result)


def casts_by_director(data_dir: str, year_filter: str) -> tuple[dict, set]:
    casts, actors = defaultdict(set), set()
    sql = f"WITH {FACTS_CTE} SELECT directors, actors FROM facts WHERE movie_year {year_filter}"
    for directors, cast in query(data_dir, sql).fetchall():
        actors.update(cast)
        for director in directors:
            casts[director].update(cast)
    return casts, actors


def get_validated_recommendations(spark, data_dir: str) -> dict[str, set]:
    past_casts, actors = casts_by_director(data_dir, "< 2020")
    recommendations = defaultdict(dict)
    for director, rank_no, actor in casting.casting_recommendations(
        spark, data_dir
    ).collect():
        recommendations[director][rank_no] = actor
    assert set(recommendations) <= set(past_casts)
    for director, cast in past_casts.items():
        suggested = set(recommendations[director].values())
        assert sorted(recommendations[director]) == list(
            range(1, min(10, len(actors) - len(cast)) + 1)
        )
        assert (
            len(suggested) == len(recommendations[director])
            and suggested <= actors
            and not suggested & cast
        )
    return {
        director: set(actors_by_rank.values())
        for director, actors_by_rank in recommendations.items()
    }


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_recommends_all_new_actors_when_candidates_are_few(spark, request, tables):
    get_validated_recommendations(spark, request.getfixturevalue(tables))


def test_casting_recommendations_meet_hit_rate_threshold(spark, large_dir):
    recommendations = get_validated_recommendations(spark, large_dir)
    past_casts, actors = casts_by_director(large_dir, "< 2020")
    future_casts, _ = casts_by_director(large_dir, ">= 2020")
    newly_cast = {
        director: (future_casts[director] & actors) - past_casts[director]
        for director in past_casts
    }
    hits = Counter(
        bool(cast & recommendations[director])
        for director, cast in newly_cast.items()
        if cast
    )
    assert hits[True] >= 0.4 * hits.total()


def test_genre_suggestions_support_many_classes(spark):
    rows = [
        {
            "movie_id": n,
            "genres": f"Genre {n // 10}",
            "overview": f"a tale of topic{n // 10}",
        }
        for n in range(400)
    ]
    suggestions = movies.suggest_genres(make_df(spark, rows, "movies")).collect()
    assert len(suggestions) == 80 and all(
        row.suggested_genre == row.genres for row in suggestions
    )


def test_price_estimates_use_all_url_key_tokens(spark):
    variants = [("desk-lamp-plain", 10.0), ("desk-lamp-gold", 1000.0)]
    rows = [
        dict(zip(("url_key", "price"), variants[n % 2]), batch=1, slot=n, id=n)
        for n in range(200)
    ]
    estimates = dict(
        collect_tuples(
            crawl.estimate_prices(make_df(spark, rows, "stored_products")).drop("id")
        )
    )
    assert estimates[10.0] < 20 and estimates[1000.0] > 500
