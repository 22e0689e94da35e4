"""DuckDB reference queries for the expected output of the catalog streams after all input is processed."""

from reelstock.plans.terms_sql import FACTS_CTE, RECORDS_CTE, build_facts_cte

HIGH_RATED_FEED_SQL = f"""WITH {RECORDS_CTE}, {build_facts_cte('delivered')}
SELECT file_id, movie_id, title, rating AS vote_average FROM facts WHERE rating > 7.5"""

GENRE_TOTALS_SQL = f"""WITH {FACTS_CTE}
SELECT genre, count(*) AS movie_count, count(*) FILTER (rating > 7.5) AS high_rated,
    coalesce(sum(amount), 0) AS total_revenue
FROM (SELECT unnest(genre_list) AS genre, rating, amount FROM facts) GROUP BY genre"""

CURRENT_TOP_PROFIT_SQL = f"""WITH {RECORDS_CTE}, {build_facts_cte('current_versions')}
SELECT CAST(row_number() OVER (ORDER BY profit DESC, title NULLS FIRST, movie_id) AS INT) AS rank_no,
    movie_id, title, profit
FROM facts WHERE profit IS NOT NULL QUALIFY rank_no <= 10"""
