"""DuckDB SQL for the standard catalog reports."""

from reelstock.plans.terms_sql import (
    CREDITS_CTE,
    FACTS_CTE,
    FIRST_DATE_KEY_EXPR,
    RECORDS_CTE,
    build_facts_cte,
    whole,
)
from reelstock.sources.tables import MOVIE_TEXT_COLUMNS

AS_READ_FROM_CSV = ", ".join(
    ["movie_id", *(f"nullif({name}, '') AS {name}" for name in MOVIE_TEXT_COLUMNS)]
)

_REPORTS = f"""{CREDITS_CTE},
release_order AS (
    SELECT row_number() OVER (ORDER BY date_key DESC, movie_id, title NULLS FIRST) AS sort_no, *
    FROM (SELECT {FIRST_DATE_KEY_EXPR} AS date_key, movie_id, title FROM facts)
    WHERE date_key IS NOT NULL),
high_rated AS (SELECT * FROM facts WHERE rating > 7.5),
extremes AS (
    (SELECT 'min' AS kind, movie_id, title, amount AS revenue FROM facts WHERE amount > 0
        ORDER BY amount, movie_id, title NULLS FIRST LIMIT 1)
    UNION ALL
    (SELECT 'max', movie_id, title, amount FROM facts WHERE amount > 0
        ORDER BY amount DESC, movie_id, title NULLS FIRST LIMIT 1)),
total AS (
    SELECT {whole('exact_sum')} AS total_revenue, movie_count
    FROM (SELECT coalesce(sum(CAST(amount AS DECIMAL(38, 6))), 0) AS exact_sum,
        count(amount) AS movie_count FROM facts)),
top_profit AS (
    SELECT CAST(row_number() OVER (ORDER BY profit DESC, title NULLS FIRST) AS INT) AS rank_no,
        title, profit
    FROM facts WHERE profit IS NOT NULL QUALIFY rank_no <= 10),
top_people AS (
    SELECT role, person, count(*) AS credits FROM credited GROUP BY role, person
    QUALIFY row_number() OVER (PARTITION BY role ORDER BY count(*) DESC, person) = 1),
genre_counts AS (
    SELECT genre, count(*) AS movie_count,
        CAST(row_number() OVER (ORDER BY count(*) DESC, genre) AS INT) AS rank_no
    FROM (SELECT unnest(genre_list) AS genre FROM facts) GROUP BY genre)"""

CATALOG_REPORTS = f"{FACTS_CTE}, {_REPORTS}"
DELIVERY_REPORTS = f"{RECORDS_CTE}, {build_facts_cte('delivered')}, {_REPORTS}"

RELEASE_ORDER_SQL = f"WITH {CATALOG_REPORTS} SELECT * FROM release_order"
HIGH_RATED_EXPORT_SQL = (
    f"WITH {CATALOG_REPORTS} SELECT {AS_READ_FROM_CSV} FROM high_rated"
)
REVENUE_EXTREMES_SQL = f"WITH {CATALOG_REPORTS} SELECT * FROM extremes"
TOTAL_REVENUE_SQL = f"WITH {CATALOG_REPORTS} SELECT * FROM total"
TOP_PROFIT_SQL = f"WITH {CATALOG_REPORTS} SELECT * FROM top_profit"
TOP_PEOPLE_SQL = f"WITH {CATALOG_REPORTS} SELECT * FROM top_people"
GENRE_COUNTS_SQL = f"WITH {CATALOG_REPORTS} SELECT * FROM genre_counts"

REPORT_DIGEST_SQL = f"""WITH {DELIVERY_REPORTS}
SELECT 'sorted' AS section, 1 AS rank_no, max(date_key) AS label, count(*) AS amount
FROM release_order
UNION ALL SELECT 'high_rated', 1, NULL, count(*) FROM high_rated
UNION ALL SELECT 'total_revenue', 1, NULL, total_revenue FROM total
UNION ALL SELECT kind || '_revenue', 1, title, {whole('revenue')} FROM extremes
UNION ALL SELECT 'top_' || role, 1, person, credits FROM top_people
UNION ALL SELECT 'top_profit', rank_no, title, profit FROM top_profit
UNION ALL SELECT 'genre', rank_no, genre, movie_count FROM genre_counts"""
