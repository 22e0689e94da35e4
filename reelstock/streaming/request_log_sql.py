"""DuckDB reference queries for the expected output of the request log streams after all input is processed."""

from reelstock.plans.terms_sql import LOOKUPS_CTE, REQUESTS_CTE

LOOKUP_OUTCOMES_SQL = f"""WITH {LOOKUPS_CTE}
SELECT run_id, pid, status, lookups.attempt AS last_attempt,
    CAST(count(*) FILTER (attempts.http_status = 429 AND attempts.error_type IS NULL) AS INT)
        AS throttled
FROM lookups JOIN attempts USING (run_id, pid) WHERE attempts.attempt <= lookups.attempt
GROUP BY ALL"""

RETRY_QUEUE_SQL = f"""WITH {LOOKUPS_CTE},
latest AS (
    SELECT *, fetched_at + to_microseconds(1000 * CASE WHEN abs(wait_seconds) < 1e12
        THEN CAST(floor(1000 * wait_seconds + 0.5) AS BIGINT) END) AS wait_ends
    FROM lookups QUALIFY row_number() OVER (PARTITION BY pid ORDER BY run_id DESC) = 1)
SELECT pid, run_id, attempt + 1 AS next_attempt, attempt_class AS reason,
    CASE WHEN year(wait_ends) BETWEEN 1 AND 9999 THEN wait_ends END AS due_at
FROM latest WHERE NOT is_final AND attempt < 7"""

LATEST_PRODUCTS_SQL = f"""WITH {REQUESTS_CTE}
SELECT pid, fetched_at, id, name, price, images_url FROM requests WHERE is_final
QUALIFY row_number() OVER (PARTITION BY pid ORDER BY fetched_at DESC, log_id DESC) = 1 AND is_good"""

REQUEST_HEALTH_SQL = f"""WITH {REQUESTS_CTE}
SELECT time_bucket(INTERVAL 5 MINUTE, fetched_at) AS window_start, count(*) AS requests,
    count(*) FILTER (is_good) AS ok, count(*) FILTER (attempt_class = 'not_found') AS not_found,
    count(*) FILTER (attempt_class = 'throttled') AS throttled,
    count(*) FILTER (attempt_class IN ('exception', 'http_error')) AS errors,
    count(*) FILTER (logged_at > fetched_at + INTERVAL 10 MINUTE) AS late_rows,
    avg(elapsed_ms) AS avg_elapsed_ms
FROM requests GROUP BY window_start"""

THROTTLE_EPISODES_SQL = """
WITH throttled_requests AS (
    SELECT *, fetched_at > INTERVAL 30 SECOND
        + lag(fetched_at) OVER (PARTITION BY run_id ORDER BY fetched_at) AS starts
    FROM (SELECT DISTINCT * FROM fetch_log WHERE http_status = 429 AND error_type IS NULL))
SELECT run_id, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS throttled,
    count(DISTINCT pid) AS distinct_pids
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY run_id ORDER BY fetched_at) AS episode
    FROM throttled_requests)
GROUP BY run_id, episode"""
