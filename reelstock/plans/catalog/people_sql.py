"""DuckDB SQL for director and actor career statistics."""

from reelstock.plans.terms_sql import CREDITS_CTE, FACTS_CTE

DIRECTOR_SCORECARD_SQL = f"""WITH {FACTS_CTE}
SELECT person AS director, count(*) AS movie_count, count(*) FILTER (rating > 7.5) AS high_rated,
    avg(rating) AS avg_rating, coalesce(sum(amount), 0) AS total_revenue,
    CAST(sum(profit) AS BIGINT) AS total_profit,
    first(movie_id ORDER BY profit DESC, movie_id) FILTER (profit IS NOT NULL) AS best_movie_id
FROM (SELECT *, unnest(list_distinct(directors)) AS person FROM facts) GROUP BY person"""

ACTOR_CAREERS_SQL = f"""WITH {FACTS_CTE},
roles AS (
    SELECT movie_id, movie_year, actors[1] AS star, unnest(actors) AS actor
    FROM facts WHERE movie_year IS NOT NULL),
active AS (
    SELECT actor, movie_year - lag(movie_year) OVER career - 1 AS pause,
        movie_year - row_number() OVER career AS streak
    FROM (SELECT DISTINCT actor, movie_year FROM roles)
    WINDOW career AS (PARTITION BY actor ORDER BY movie_year)),
streaks AS (SELECT actor, max(pause) AS pause, count(*) AS length FROM active GROUP BY actor, streak)
SELECT actor, count(DISTINCT movie_id) AS movie_count,
    count(DISTINCT movie_id) FILTER (actor = star) AS lead_count,
    min(movie_year) AS first_year, max(movie_year) AS last_year,
    coalesce(max(pause), 0) AS longest_pause, CAST(max(length) AS INT) AS longest_streak
FROM roles JOIN streaks USING (actor) GROUP BY actor"""

GENRE_DECADE_LEADERS_SQL = f"""WITH {FACTS_CTE}, {CREDITS_CTE}
SELECT genre, decade, role, CAST(row_number() OVER (
        PARTITION BY genre, decade, role ORDER BY count(*) DESC, person) AS INT) AS rank_no,
    person, count(*) AS credits
FROM (SELECT unnest(list_distinct(genre_list)) AS genre, movie_year // 10 * 10 AS decade, role, person
    FROM credited WHERE movie_year IS NOT NULL)
GROUP BY genre, decade, role, person QUALIFY rank_no <= 3"""
