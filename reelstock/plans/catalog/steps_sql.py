"""DuckDB SQL for the intermediate steps of the catalog reports."""

from reelstock.plans.catalog.deliveries_sql import SPLIT_LINES
from reelstock.plans.catalog.reports_sql import (
    AS_READ_FROM_CSV,
    CATALOG_REPORTS,
    DELIVERY_REPORTS,
)
from reelstock.plans.catalog.steps import LIST_FIELDS, NUMERIC_FIELDS
from reelstock.plans.terms_sql import (
    FIRST_DATE_KEY_EXPR,
    PROFIT_EXPR,
    date_key,
    names,
    number,
    whole,
)
from reelstock.sources.tables import MOVIE_TEXT_COLUMNS


def _extreme_revenue_sql(direction: str) -> str:
    return f"""SELECT * FROM movies WHERE {number('revenue')} > 0
    ORDER BY {number('revenue')} {direction}, movie_id, title NULLS FIRST,
        {', '.join(f'{name} NULLS FIRST' for name in MOVIE_TEXT_COLUMNS)}
    LIMIT 1"""


NUMERIC_FIELDS_SQL = f"""
SELECT movie_id, {', '.join(f'{number(name)} AS {name}' for name in NUMERIC_FIELDS)} FROM movies"""

INTEGER_AMOUNTS_SQL = f"""
SELECT movie_id, {whole(number('budget'))} AS budget, {whole(number('revenue'))} AS revenue
FROM movies"""

NAME_LISTS_SQL = f"""
SELECT movie_id, {', '.join(f'{names(name)} AS {name}' for name in LIST_FIELDS)} FROM movies"""

FIRST_DATES_SQL = f"""
SELECT movie_id, list_any_value([
    field FOR field IN [{', '.join(MOVIE_TEXT_COLUMNS)}] IF {date_key('field')} IS NOT NULL
]) AS first_date
FROM movies"""

RELEASE_DATES_SQL = f"""
SELECT movie_id, {date_key('release_date')} AS date_key, TRY_CAST(date_key AS DATE) AS released
FROM movies"""

DATED_RECORDS_SQL = f"SELECT * FROM movies WHERE {FIRST_DATE_KEY_EXPR} IS NOT NULL"
HIGH_RATED_RECORDS_SQL = f"SELECT * FROM movies WHERE {number('vote_average')} > 7.5"
POSITIVE_FINANCIALS_SQL = (
    f"SELECT * FROM movies WHERE {number('revenue')} > 0 AND {number('budget')} > 0"
)
ALL_PROFITS_SQL = (
    f"SELECT title, {PROFIT_EXPR} AS profit FROM ({POSITIVE_FINANCIALS_SQL})"
)

LOWEST_REVENUE_RECORD_SQL = _extreme_revenue_sql("ASC")
HIGHEST_REVENUE_RECORD_SQL = _extreme_revenue_sql("DESC")
EXTREME_REVENUE_RECORDS_SQL = f"""SELECT 'min' AS kind, * FROM ({LOWEST_REVENUE_RECORD_SQL})
UNION ALL SELECT 'max', * FROM ({HIGHEST_REVENUE_RECORD_SQL})"""

_MOST_CREDITED_SQL = f"WITH {CATALOG_REPORTS} SELECT person, credits FROM top_people"
MOST_CREDITED_DIRECTOR_SQL = f"{_MOST_CREDITED_SQL} WHERE role = 'director'"
MOST_CREDITED_ACTOR_SQL = f"{_MOST_CREDITED_SQL} WHERE role = 'actor'"

CATALOG_EXPORT_SQL = f"SELECT {AS_READ_FROM_CSV} FROM movies"
DELIVERED_LINES_SQL = f"WITH {SPLIT_LINES} SELECT * FROM split_lines WHERE line_no > 1"
DELIVERED_REVENUE_SQL = f"WITH {DELIVERY_REPORTS} SELECT * FROM total"
DELIVERED_TOP_PROFIT_SQL = f"WITH {DELIVERY_REPORTS} SELECT * FROM top_profit"
DELIVERED_GENRE_COUNTS_SQL = f"WITH {DELIVERY_REPORTS} SELECT * FROM genre_counts"
