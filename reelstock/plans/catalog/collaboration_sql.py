"""DuckDB reference queries for the pair-finding jobs, using brute-force self-joins."""

from reelstock.plans.terms_sql import CREDITS_CTE, FACTS_CTE

_PARTS = f"""{FACTS_CTE}, {CREDITS_CTE},
parts AS (
    SELECT *, count(*) OVER (PARTITION BY role, person) AS movie_count,
        count(*) OVER (PARTITION BY role, movie_id) AS people
    FROM (SELECT DISTINCT movie_id, role, person FROM credited)),
acted AS (SELECT * FROM parts WHERE role = 'actor'),
directed AS (SELECT * FROM parts WHERE role = 'director')"""

COSTAR_PAIRS_SQL = f"""WITH {_PARTS}
SELECT a.person AS actor_a, b.person AS actor_b, count(*) AS shared_movies,
    count(*) / (a.movie_count + b.movie_count - count(*)) AS overlap
FROM acted a JOIN acted b ON a.movie_id = b.movie_id AND a.person < b.person
GROUP BY a.person, b.person, a.movie_count, b.movie_count HAVING count(*) > 1"""

DIRECTOR_ACTOR_PAIRS_SQL = f"""WITH {_PARTS}
SELECT d.person AS director, a.person AS actor, count(*) AS shared_movies,
    count(*) / d.movie_count AS director_share, count(*) / a.movie_count AS actor_share
FROM directed d JOIN acted a ON d.movie_id = a.movie_id AND d.person <> a.person
GROUP BY d.person, a.person, d.movie_count, a.movie_count HAVING count(*) > 1"""

SIMILAR_CASTS_SQL = f"""WITH {_PARTS}
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, CAST(count(*) AS INT) AS shared_actors,
    count(*) / (a.people + b.people - count(*)) AS similarity
FROM acted a JOIN acted b ON a.person = b.person AND a.movie_id < b.movie_id
GROUP BY a.movie_id, b.movie_id, a.people, b.people
HAVING count(*) >= 3 AND 5 * count(*) >= 3 * (a.people + b.people - count(*))"""
