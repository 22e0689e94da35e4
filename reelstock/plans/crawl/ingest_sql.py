"""DuckDB SQL for the expected output of crawls against a recorded service."""

from reelstock.plans.terms_sql import (
    COMPLETED_IDS_CTE,
    LISTED_IDS_CTE,
    LOOKUPS_CTE,
    PRODUCT_URL_EXPR,
    file_name,
)

_SERVICE = f"""{LISTED_IDS_CTE}, {COMPLETED_IDS_CTE}, {LOOKUPS_CTE},
latest_lookups AS (
    SELECT * FROM lookups QUALIFY row_number() OVER (PARTITION BY pid ORDER BY run_id DESC) = 1)"""


def _crawl_ctes(ids_query: str) -> str:
    return f"""{_SERVICE},
    crawled AS (
        SELECT ids.*, coalesce(status, '404') AS status, id, name, url_key, price, description,
            images_url,
            CASE WHEN is_good THEN count(*) FILTER (is_good) OVER (ORDER BY pid) - 1 END AS earlier
        FROM ({ids_query}) AS ids LEFT JOIN latest_lookups USING (pid))"""


FRESH_CRAWL_CTES = _crawl_ctes("SELECT pid FROM listed")

RESUMED_CRAWL_CTES = f"""{_crawl_ctes('SELECT pid FROM listed ANTI JOIN completed USING (pid)')},
resume_point AS (
    SELECT coalesce(max(CASE WHEN its_rows < 1000 THEN batch ELSE batch + 1 END), 1) AS start_batch,
        coalesce(max(its_rows) FILTER (its_rows < 1000), 0) AS carried_rows
    FROM last_batch),
resumed AS (
    SELECT pid, status,
        (SELECT start_batch + (carried_rows + earlier) // 1000 FROM resume_point) AS batch,
        (SELECT CAST((carried_rows + earlier) % 1000 + 1 AS INT) FROM resume_point) AS slot,
        id, name, price
    FROM crawled)"""

REQUESTS_MADE_SQL = f"""WITH {_SERVICE},
offered AS (
    SELECT pid, attempt, {PRODUCT_URL_EXPR} AS url,
        CASE WHEN run_id IS NULL THEN 404 WHEN log_id IS NULL THEN 503 ELSE http_status END
            AS http_status,
        error_type, retry_after, coalesce(is_final, run_id IS NULL) AS is_final
    FROM (SELECT pid, run_id, CAST(unnest(range(1, 8)) AS INT) AS attempt
        FROM listed LEFT JOIN latest_lookups USING (pid))
    LEFT JOIN attempts USING (run_id, pid, attempt))
SELECT * FROM offered
QUALIFY attempt <= coalesce(min(attempt) FILTER (is_final) OVER (PARTITION BY pid), 7)"""

FRESH_CRAWL_SQL = f"""WITH {FRESH_CRAWL_CTES}
SELECT pid, status, 1 + earlier // 1000 AS batch, id, name, url_key, price, description, images_url
FROM crawled"""

RESUMED_CRAWL_SQL = f"WITH {RESUMED_CRAWL_CTES} SELECT * FROM resumed"

FINISHED_FOLDER_SQL = f"""WITH {RESUMED_CRAWL_CTES}
SELECT {file_name('batch')} AS file_name, count(*) AS row_count, count(pid) AS new_count,
    min(pid) AS first_new_pid, max(pid) AS last_new_pid
FROM (SELECT batch, pid FROM resumed WHERE status = 'OK'
    UNION ALL SELECT batch, NULL FROM stored_products)
GROUP BY batch
UNION ALL
SELECT 'fail_ids.csv', count(*), count(pid), min(pid), max(pid)
FROM (SELECT pid FROM resumed WHERE status <> 'OK' UNION ALL SELECT NULL FROM failures)"""

_RETRIED = """SELECT pid, count(*) AS old_entries FROM failures
    WHERE NOT EXISTS (SELECT 1 FROM stored_products WHERE id = pid) GROUP BY pid
    HAVING count(*) FILTER (status LIKE 'FAIL%') > 0 AND count(*) FILTER (status = '404') = 0"""

RETRIED_FAILURES_SQL = f"""WITH {_crawl_ctes(_RETRIED)}
SELECT pid, old_entries, status, name, price FROM crawled"""
