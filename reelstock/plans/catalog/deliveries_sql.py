"""DuckDB reference queries for the CSV delivery jobs."""

from reelstock.plans.terms_sql import RECORDS_CTE, date_key
from reelstock.sources.tables import MOVIE_COLUMNS, MOVIE_TEXT_COLUMNS

LOADED_RECORDS_SQL = f"""WITH {RECORDS_CTE}
SELECT file_id, is_valid, movie_id, title, cast_list, overview, release_date, revenue FROM delivered
UNION ALL BY NAME SELECT file_id, is_valid FROM records WHERE NOT is_valid"""

TAB_SEPARATED_RECORDS_SQL = rf"""WITH {RECORDS_CTE}
SELECT file_id, movie_id, array_to_string([
    CASE WHEN regexp_matches(field, '[\t"\r\n]') THEN '"' || replace(field, '"', '""') || '"'
        ELSE coalesce(field, '') END
    FOR field IN fields], chr(9)) AS tsv_record
FROM delivered"""

CONSOLIDATED_FILE_SQL = rf"""WITH {RECORDS_CTE},
written AS (
    SELECT *, array_to_string([
        CASE WHEN regexp_matches(field, '[,"\r\n]') THEN '"' || replace(field, '"', '""') || '"'
            ELSE coalesce(field, '') END
        FOR field IN fields], ',') AS csv_record
    FROM delivered)
SELECT row_number() OVER in_file AS record_no,
    CAST({len(','.join(MOVIE_COLUMNS))} + sum(strlen(csv_record) + 1) OVER in_file - strlen(csv_record)
        AS BIGINT) AS byte_offset,
    movie_id, csv_record
FROM written WINDOW in_file AS (ORDER BY delivered_at, file_id, place)"""

SPLIT_LINES = r"""split_lines AS (
    SELECT file_id, CAST(generate_subscripts(texts, 1) AS INT) AS line_no,
        string_split(unnest(texts), ',') AS fields
    FROM (SELECT *, regexp_split_to_array(regexp_replace(content, '\r?\n\z', ''), '\r?\n') AS texts
        FROM movie_files))"""

LINE_DATES_SQL = f"""WITH {SPLIT_LINES}
SELECT file_id, line_no, CAST(len(fields) AS INT) AS field_count,
    list_position([{date_key('field')} IS NOT NULL FOR field IN fields], true) AS date_field,
    {date_key('fields[date_field]')} AS date_key
FROM split_lines WHERE line_no > 1"""

MERGED_CATALOG_SQL = f"""WITH {RECORDS_CTE}
SELECT movie_id,
    CASE WHEN movie_id IN (SELECT movie_id FROM movies) THEN 'replaced' ELSE 'inserted' END AS action,
    file_id, title, vote_average, revenue
FROM current_versions
UNION ALL
SELECT movie_id, 'kept', NULL, title, vote_average, revenue
FROM movies ANTI JOIN current_versions USING (movie_id)"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN bool_or(nullif(held.{name}, '') IS DISTINCT FROM sent.{name}) THEN '{name}' END"
    for name in MOVIE_TEXT_COLUMNS
)
CORRECTIONS_SQL = f"""WITH {RECORDS_CTE}
SELECT * FROM (
    SELECT movie_id, file_id, count(*) AS replaced_rows,
        [name FOR name IN [{_CHANGED_COLUMNS}] IF name IS NOT NULL] AS changed_columns
    FROM movies AS held JOIN current_versions AS sent USING (movie_id) GROUP BY movie_id, file_id)
WHERE len(changed_columns) > 0"""
