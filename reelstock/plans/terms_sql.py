"""DuckDB SQL expressions and common table expressions (CTEs) shared across jobs."""

from reelstock.sources.tables import MOVIE_COLUMNS, MOVIE_TEXT_COLUMNS


def number(expr: str) -> str:
    value = f"TRY_CAST(trim({expr}, ' ') AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND abs({value}) < 1e15 THEN {value} END"


def positive_or_null(expr: str) -> str:
    return f"CASE WHEN {number(expr)} > 0 THEN {number(expr)} END"


def whole(expr: str) -> str:
    floored = f"floor({expr})"
    nearest_even = f"{floored} + abs({floored} % 2)"
    return f"CAST(CASE WHEN ({expr}) - {floored} = 0.5 THEN {nearest_even} ELSE round({expr}) END AS BIGINT)"


def names(expr: str) -> str:
    items = f"string_split(coalesce({expr}, ''), '|')"
    return f"[ltrim(item, ' ') FOR item IN {items} IF ltrim(item, ' ') <> '']"


def date_key(expr: str) -> str:
    month, day, year = (f"split_part({expr}, '/', {part})" for part in (1, 2, 3))
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}')
        THEN CASE WHEN {year} < '25' THEN '20' ELSE '19' END || {year}
            || '-' || lpad({month}, 2, '0') || '-' || lpad({day}, 2, '0') END"""


def as_id(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def json_type(expr: str) -> str:
    return f"CASE WHEN json_valid({expr}) THEN json_type({expr}) END"


def json_id_sql(document: str) -> str:
    return f"""CASE WHEN regexp_full_match(CAST({document} -> 'id' AS VARCHAR), '-?[0-9]+|"[0-9]+"')
        THEN TRY_CAST({document} ->> 'id' AS BIGINT) END"""


def seconds(start: str, end: str) -> str:
    return f"CAST(round((epoch_us({end}) - epoch_us({start})) / 10000) / 100 AS DECIMAL(18, 2))"


def file_name(batch: str) -> str:
    return f"printf('products_%03d.json', {batch})"


PRODUCT_URL_EXPR = "'https://api.shop.example/products/' || pid"
DATE_KEYS_EXPR = f"[{date_key('field')} FOR field IN [{', '.join(MOVIE_TEXT_COLUMNS)}]]"
FIRST_DATE_KEY_EXPR = f"list_any_value({DATE_KEYS_EXPR})"
PROFIT_EXPR = whole(f"({positive_or_null('revenue')}) - ({positive_or_null('budget')})")


def build_facts_cte(source_table: str) -> str:
    """Build the ``facts`` CTE, adding parsed numbers, release year and name lists to ``source_table``."""
    return f"""facts AS (
        SELECT *, {number('vote_average')} AS rating, {positive_or_null('revenue')} AS amount,
            {PROFIT_EXPR} AS profit, CAST(left({date_key('release_date')}, 4) AS INT) AS movie_year,
            {names('cast_list')} AS actors, {names('director')} AS directors,
            {names('genres')} AS genre_list
        FROM {source_table})"""


FACTS_CTE = build_facts_cte("movies")

CREDITS_CTE = """credited AS (
    SELECT *, 'director' AS role, unnest(directors) AS person FROM facts
    UNION ALL SELECT *, 'actor', unnest(actors) FROM facts)"""

RECORDS_CTE = rf"""record_texts AS (
    SELECT file_id, delivered_at, unnest(texts) AS text, generate_subscripts(texts, 1) AS place
    FROM (SELECT *, regexp_extract_all(ltrim(content, chr(65279)), '("[^"]*"|[^"\r\n])+') AS texts
        FROM movie_files)),
record_fields AS (
    SELECT *, [
        nullif(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
        FOR raw IN regexp_extract_all(text || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
    FROM record_texts),
records AS (
    SELECT *, len(fields) = {len(MOVIE_COLUMNS)} AND {as_id('fields[1]')} IS NOT NULL AS is_valid,
        {as_id('fields[1]')} AS movie_id,
        {', '.join(f'fields[{i}] AS {name}' for i, name in enumerate(MOVIE_TEXT_COLUMNS, 2))}
    FROM record_fields WHERE place > 1),
delivered AS (SELECT * FROM records WHERE is_valid),
current_versions AS (
    SELECT * FROM delivered QUALIFY row_number() OVER (
        PARTITION BY movie_id ORDER BY delivered_at DESC, file_id DESC, place DESC) = 1)"""

_FIRST_FIELD_EXPR = (
    "split_part(trim(line, ' ' || chr(9) || chr(13) || chr(10)), ',', 1)"
)
LISTED_IDS_CTE = f"""lines AS (
    SELECT line_no, {as_id(_FIRST_FIELD_EXPR)} AS pid, row_number() OVER (ORDER BY line_no) AS line_place
    FROM id_lines),
listed AS (SELECT DISTINCT pid FROM lines WHERE pid IS NOT NULL)"""

COMPLETED_IDS_CTE = f"""failures AS (
    SELECT {as_id('pid_text')} AS pid, status FROM failure_log WHERE pid IS NOT NULL),
completed AS (
    SELECT id AS pid FROM stored_products WHERE id IS NOT NULL UNION SELECT pid FROM failures),
last_batch AS (
    SELECT batch, count(*) AS its_rows FROM stored_products GROUP BY batch
    ORDER BY batch DESC LIMIT 1)"""

REQUESTS_CTE = f"""typed_requests AS (
    SELECT *, coalesce(error_type, CASE
        WHEN http_status = 200 AND {json_type('body')} IS NULL THEN 'JSONDecodeError'
        WHEN http_status = 200 AND {json_type('body')} <> 'OBJECT' THEN 'AttributeError' END) AS raised
    FROM (SELECT DISTINCT * FROM fetch_log)),
classified_requests AS (
    SELECT *, coalesce(raised IS NULL AND http_status = 200, false) AS is_good,
        coalesce(raised IS NULL AND http_status IN (200, 404), false) AS is_final,
        CASE WHEN raised IS NULL AND http_status = 200 THEN body END AS document,
        CASE WHEN raised IS NOT NULL THEN 'exception' WHEN http_status = 200 THEN 'ok'
            WHEN http_status = 404 THEN 'not_found' WHEN http_status = 429 THEN 'throttled'
            ELSE 'http_error' END AS attempt_class
    FROM typed_requests),
requests AS (
    SELECT *, {json_id_sql('document')} AS id, document ->> 'name' AS name,
        document ->> 'url_key' AS url_key, TRY_CAST(document ->> 'price' AS DOUBLE) AS price,
        CASE WHEN json_exists(document, '$.description') THEN document ->> 'description'
            WHEN is_good THEN '' END AS description,
        [url FOR url IN json_extract_string(document, '$.images[*].base_url') IF url <> '']
            AS images_url,
        CASE WHEN is_final OR attempt NOT BETWEEN 1 AND 6 THEN NULL
            WHEN attempt_class = 'http_error' THEN pow(2, attempt)
            WHEN attempt_class = 'throttled' AND {number('retry_after')} IS NOT NULL
                THEN greatest(0, trunc({number('retry_after')}))
            ELSE pow(2, attempt) * coalesce(jitter, 1) END AS wait_seconds
    FROM classified_requests)"""

LOOKUPS_CTE = f"""{REQUESTS_CTE},
attempts AS (
    SELECT * FROM requests WHERE attempt BETWEEN 1 AND 7
    QUALIFY row_number() OVER (PARTITION BY run_id, pid, attempt ORDER BY log_id) = 1),
endings AS (
    SELECT run_id, pid, coalesce(min(attempt) FILTER (is_final), max(attempt)) AS attempt,
        arg_max(raised, attempt) FILTER (raised IS NOT NULL) AS last_raised
    FROM attempts GROUP BY run_id, pid),
lookups AS (
    SELECT attempts.*, CASE WHEN is_good THEN 'OK' WHEN is_final THEN '404'
        ELSE 'FAIL (' || coalesce(last_raised, 'Unknown') || ')' END AS status
    FROM attempts JOIN endings USING (run_id, pid, attempt))"""
