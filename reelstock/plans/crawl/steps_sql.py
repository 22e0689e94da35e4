"""DuckDB SQL for the individual crawl steps."""

from reelstock.plans.crawl.history_sql import BATCH_SUMMARIES_SQL
from reelstock.plans.crawl.ingest_sql import RESUMED_CRAWL_CTES
from reelstock.plans.terms_sql import (
    LISTED_IDS_CTE,
    LOOKUPS_CTE,
    REQUESTS_CTE,
    PRODUCT_URL_EXPR,
    as_id,
    file_name,
)

LINE_IDS_SQL = f"WITH {LISTED_IDS_CTE} SELECT line_no, pid FROM lines"

FIRST_BLOCK_SQL = f"""WITH {LISTED_IDS_CTE}
SELECT line_no, pid, row_number() OVER (ORDER BY line_no) AS block_pos
FROM lines WHERE pid IS NOT NULL QUALIFY block_pos <= 200000"""

REQUEST_URLS_SQL = (
    f"WITH {LISTED_IDS_CTE} SELECT pid, {PRODUCT_URL_EXPR} AS url FROM listed"
)

PLANNED_BATCHES_SQL = f"""WITH {LISTED_IDS_CTE}
SELECT pid, earlier // 1000 + 1 AS batch, CAST(earlier % 1000 + 1 AS INT) AS slot
FROM (SELECT pid, row_number() OVER (ORDER BY pid) - 1 AS earlier FROM listed)"""

REQUEST_CLASSES_SQL = f"""WITH {REQUESTS_CTE}
SELECT log_id, attempt_class, raised AS exception, is_final FROM requests"""

BACKOFF_DELAYS_SQL = f"WITH {REQUESTS_CTE} SELECT log_id, wait_seconds FROM requests WHERE wait_seconds >= 0"
RESPONSE_IMAGES_SQL = (
    f"WITH {REQUESTS_CTE} SELECT log_id, images_url FROM requests WHERE is_good"
)
RESPONSE_DESCRIPTIONS_SQL = (
    f"WITH {REQUESTS_CTE} SELECT log_id, description FROM requests WHERE is_good"
)

ROUTED_OUTCOMES_SQL = f"""WITH {LOOKUPS_CTE}
SELECT run_id, pid, CASE WHEN is_good THEN 'store' ELSE 'failure_log' END AS route, status,
    id, name, url_key, price, description, images_url
FROM lookups"""

OUTCOMES_BY_RUN_SQL = f"""WITH {LOOKUPS_CTE}
SELECT run_id, count(*) AS processed, count(*) FILTER (status = 'OK') AS ok,
    count(*) FILTER (status = '404') AS not_found, count(*) FILTER (NOT is_final) AS failed
FROM lookups GROUP BY run_id"""

BATCH_FILL_SQL = f"SELECT run_id, batch, ok_total, ok_new FROM ({BATCH_SUMMARIES_SQL})"
BATCH_DURATIONS_SQL = f"SELECT run_id, batch, seconds FROM ({BATCH_SUMMARIES_SQL})"

STORE_RESUME_POINT_SQL = f"""WITH {RESUMED_CRAWL_CTES}
SELECT start_batch AS next_batch, CAST(carried_rows AS INT) AS carried_rows FROM resume_point"""

STANDARD_FILE_NAMES_SQL = f"""
SELECT file_id, CASE WHEN starts_with(file_name, 'products_') AND ends_with(file_name, '.json')
    THEN {as_id('file_name[10:-6]')} END AS batch, {file_name('batch')} AS standard_name
FROM batch_files"""

STORE_EXPORT_SQL = """
SELECT * REPLACE (CAST(row_number() OVER (PARTITION BY batch ORDER BY slot) AS INT) AS slot)
FROM stored_products"""

FAILURE_EXPORT_SQL = (
    f"WITH {LOOKUPS_CTE} SELECT pid, status FROM lookups WHERE status <> 'OK'"
)
