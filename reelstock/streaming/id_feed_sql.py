"""DuckDB reference queries for the expected work queue and crawl output after all IDs are processed."""

from reelstock.plans.crawl.ingest_sql import RESUMED_CRAWL_CTES
from reelstock.plans.terms_sql import (
    COMPLETED_IDS_CTE,
    LISTED_IDS_CTE,
    PRODUCT_URL_EXPR,
)

WORK_QUEUE_SQL = f"""WITH {LISTED_IDS_CTE}, {COMPLETED_IDS_CTE}
SELECT pid, {PRODUCT_URL_EXPR} AS url FROM listed ANTI JOIN completed USING (pid)"""

RESUMED_STREAM_SQL = (
    f"WITH {RESUMED_CRAWL_CTES} SELECT pid, status, id, name, price FROM resumed"
)
