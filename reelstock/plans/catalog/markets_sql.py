"""DuckDB SQL for the genre and year analyses."""

from reelstock.plans.terms_sql import FACTS_CTE

GENRE_YEAR_ROLLUP_SQL = f"""WITH {FACTS_CTE},
filed AS (SELECT *, unnest(list_distinct(genre_list)) AS genre FROM facts)
SELECT grain, genre, movie_year, count(*) AS movie_count,
    count(*) FILTER (rating > 7.5) AS high_rated, avg(rating) AS avg_rating,
    coalesce(sum(amount), 0) AS total_revenue
FROM (
    SELECT 'genre_year' AS grain, genre, movie_year, rating, amount FROM filed
    UNION ALL SELECT 'genre', genre, 0, rating, amount FROM filed
    UNION ALL SELECT 'year', '*', movie_year, rating, amount FROM facts
    UNION ALL SELECT 'all', '*', 0, rating, amount FROM facts)
WHERE movie_year IS NOT NULL GROUP BY ALL"""

TOP_PROFIT_PER_GENRE_SQL = f"""WITH {FACTS_CTE}
SELECT genre, CAST(row_number() OVER (
        PARTITION BY genre ORDER BY profit DESC, title NULLS FIRST, movie_id) AS INT) AS rank_no,
    movie_id, title, profit
FROM (SELECT *, unnest(list_distinct(genre_list)) AS genre FROM facts WHERE profit IS NOT NULL)
QUALIFY rank_no <= 10"""

YEARLY_REVENUE_SQL = f"""WITH {FACTS_CTE},
years AS (
    SELECT movie_year, count(*) AS movie_count, sum(amount) AS total_revenue,
        first(movie_id ORDER BY amount, movie_id) AS lowest_movie_id,
        first(movie_id ORDER BY amount DESC, movie_id) AS highest_movie_id
    FROM facts WHERE amount > 0 AND movie_year IS NOT NULL GROUP BY movie_year)
SELECT movie_year, movie_count, total_revenue,
    sum(total_revenue) OVER (ORDER BY movie_year) AS running_revenue,
    total_revenue / (SELECT total_revenue FROM years WHERE movie_year = this.movie_year - 1)
        AS growth_factor,
    lowest_movie_id, highest_movie_id
FROM years AS this"""

REVENUE_CONCENTRATION_SQL = f"""WITH {FACTS_CTE}
SELECT movie_id, revenue, rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
    sum(revenue) OVER (ORDER BY revenue DESC) / sum(revenue) OVER () AS cumulative_share
FROM (SELECT movie_id, max(amount) AS revenue FROM facts WHERE amount > 0 GROUP BY movie_id)"""

GENRE_COMBINATIONS_SQL = f"""WITH RECURSIVE {FACTS_CTE},
baskets AS MATERIALIZED (
    SELECT row_number() OVER () AS basket, count(*) OVER () AS total, genre_list
    FROM facts WHERE len(genre_list) > 0),
items AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY genre) / total AS share
    FROM (SELECT basket, total, unnest(list_distinct(genre_list)) AS genre FROM baskets)),
subsets AS (
    SELECT basket, total, genre AS combination, genre AS last, 1 AS genre_count, share AS chance
    FROM items
    UNION ALL
    SELECT items.basket, items.total, combination || '|' || genre, genre, genre_count + 1,
        chance * share
    FROM subsets JOIN items ON items.basket = subsets.basket AND genre > last)
SELECT combination, genre_count, count(*) AS movie_count, count(*) / total / min(chance) AS lift
FROM subsets WHERE genre_count > 1 GROUP BY combination, genre_count, total
HAVING count(*) >= 2 AND count(*) * 200 >= total"""
