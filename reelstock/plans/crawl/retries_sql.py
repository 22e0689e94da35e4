"""DuckDB SQL for the retry analyses."""

from reelstock.plans.terms_sql import LOOKUPS_CTE, REQUESTS_CTE

CLASSES_AND_BACKOFF_SQL = (
    f"WITH {REQUESTS_CTE} SELECT log_id, attempt_class, wait_seconds FROM requests"
)

OUTCOMES_SQL = f"""WITH {LOOKUPS_CTE}
SELECT run_id, pid, status, attempt AS last_attempt, fetched_at AS finished_at FROM lookups"""

ATTEMPT_LIMIT_CURVE_SQL = f"""WITH {LOOKUPS_CTE},
sent AS (
    SELECT attempts.attempt FROM attempts JOIN endings USING (run_id, pid)
    WHERE attempts.attempt <= endings.attempt)
SELECT CAST(allowed AS INT) AS max_attempts,
    (SELECT count(*) FROM lookups WHERE status = 'OK' AND attempt <= allowed) AS ok,
    (SELECT count(*) FROM lookups WHERE status = '404' AND attempt <= allowed) AS not_found,
    (SELECT count(*) FROM lookups WHERE NOT is_final OR attempt > allowed) AS failed,
    (SELECT count(*) FROM sent WHERE attempt <= allowed) AS requests
FROM range(1, 8) AS limits(allowed)"""

EARLY_RETRIES_SQL = f"""WITH {LOOKUPS_CTE},
shortfalls AS (
    SELECT tried.run_id, tried.http_status, CAST(round(1000 * tried.wait_seconds - (
        (epoch_us(retry.fetched_at) - epoch_us(tried.fetched_at)) / 1000 - retry.elapsed_ms))
        AS BIGINT) AS shortfall
    FROM attempts tried JOIN attempts retry USING (run_id, pid)
    WHERE retry.attempt = tried.attempt + 1 AND NOT tried.is_final AND retry.elapsed_ms IS NOT NULL)
SELECT run_id, count(*) AS retries, count(*) FILTER (shortfall > 50) AS early_retries,
    count(*) FILTER (shortfall > 50 AND http_status = 429) AS early_after_429,
    max(shortfall) FILTER (shortfall > 50) AS worst_shortfall_ms
FROM shortfalls GROUP BY run_id"""
