"""DuckDB SQL for the catalog's data quality checks."""

from reelstock.plans.terms_sql import (
    CREDITS_CTE,
    DATE_KEYS_EXPR,
    FACTS_CTE,
    FIRST_DATE_KEY_EXPR,
    date_key,
    names,
    number,
    positive_or_null,
)
from reelstock.sources.tables import MOVIE_TEXT_COLUMNS

TYPED_CATALOG_SQL = f"""WITH {FACTS_CTE}
SELECT movie_id, title, TRY_CAST({date_key('release_date')} AS DATE) AS released,
    rating AS vote_average, {number('budget')} AS budget, {number('revenue')} AS revenue, profit,
    actors, directors, genre_list AS genres
FROM facts"""


def _quality_counts_sql(
    column: str, malformed_condition: str, unusable_condition: str
) -> str:
    return f"""SELECT '{column}' AS column_name, count(*) FILTER (grade = 1) AS missing,
        count(*) FILTER (grade = 2) AS malformed, count(*) FILTER (grade = 3) AS unusable,
        count(*) FILTER (grade = 4) AS usable
    FROM (SELECT CASE WHEN coalesce(trim({column}, ' '), '') = '' THEN 1 WHEN {malformed_condition} THEN 2
        WHEN {unusable_condition} THEN 3 ELSE 4 END AS grade FROM movies)"""


_RELEASE_KEY = date_key("release_date")
FIELD_QUALITY_SQL = " UNION ALL ".join(
    [
        *(
            _quality_counts_sql(
                column, f"{number(column)} IS NULL", f"{number(column)} <= 0"
            )
            for column in ("vote_average", "budget", "revenue")
        ),
        _quality_counts_sql(
            "release_date",
            f"{_RELEASE_KEY} IS NULL",
            f"TRY_CAST({_RELEASE_KEY} AS DATE) IS NULL",
        ),
        *(
            _quality_counts_sql(column, "false", f"len({names(column)}) = 0")
            for column in ("cast_list", "director", "genres")
        ),
    ]
)

_CONFLICTING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in MOVIE_TEXT_COLUMNS
)
REPEATED_IDS_SQL = f"""
SELECT movie_id, count(*) AS row_count, count(DISTINCT movies) AS version_count,
    [name FOR name IN [{_CONFLICTING_COLUMNS}] IF name IS NOT NULL] AS differing_columns,
    coalesce(list_sum(list_sort(list({positive_or_null('revenue')}), 'DESC', 'NULLS LAST')[2:]), 0)
        AS excess_revenue
FROM movies GROUP BY movie_id HAVING count(*) > 1"""

_DATE_POSITION = f"list_position({DATE_KEYS_EXPR}, {FIRST_DATE_KEY_EXPR})"
DATE_PROBLEMS_SQL = f"""
SELECT movie_id, release_date, release_year, date_key, CASE
    WHEN date_key IS NULL THEN 'no_date'
    WHEN date_place <> {MOVIE_TEXT_COLUMNS.index('release_date') + 1} THEN 'wrong_field'
    WHEN TRY_CAST(date_key AS DATE) IS NULL THEN 'impossible'
    WHEN {number('release_year')} <> CAST(left(date_key, 4) AS INT) THEN 'wrong_year' END AS problem
FROM (SELECT *, {FIRST_DATE_KEY_EXPR} AS date_key, {_DATE_POSITION} AS date_place FROM movies)
WHERE problem IS NOT NULL"""

NAME_VARIANTS_SQL = f"""WITH {FACTS_CTE}, {CREDITS_CTE},
spellings AS (SELECT person AS spelling, count(*) AS credits FROM credited GROUP BY person)
SELECT spelling, first_value(spelling) OVER (same ORDER BY credits DESC, spelling) AS preferred,
    credits, CAST(sum(credits) OVER same AS BIGINT) AS person_credits
FROM spellings
WINDOW same AS (
    PARTITION BY lower(nfc_normalize(regexp_replace(trim(spelling, ' '), ' +', ' ', 'g'))))
QUALIFY count(*) OVER same > 1"""
