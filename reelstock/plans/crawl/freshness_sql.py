"""DuckDB SQL for the product freshness jobs."""

from reelstock.plans.terms_sql import REQUESTS_CTE

_VANISHED = f"""{REQUESTS_CTE},
stored AS (
    SELECT ids.pid, max(fetched_at) FILTER (is_good) AS last_seen_at
    FROM (SELECT DISTINCT id AS pid FROM stored_products WHERE id IS NOT NULL) AS ids
    LEFT JOIN requests USING (pid) GROUP BY ids.pid),
vanished AS (
    SELECT pid, last_seen_at, min(fetched_at) AS gone_since, count(*) AS confirmations
    FROM stored JOIN requests USING (pid)
    WHERE attempt_class = 'not_found' AND (last_seen_at IS NULL OR fetched_at > last_seen_at)
    GROUP BY pid, last_seen_at)"""

VANISHED_PRODUCTS_SQL = f"WITH {_VANISHED} SELECT * FROM vanished"

RECRAWL_ORDER_SQL = f"""WITH {_VANISHED}
SELECT pid, last_seen_at, earlier // 200000 + 1 AS block, CAST(earlier % 200000 + 1 AS INT) AS block_pos
FROM (SELECT *, row_number() OVER (ORDER BY last_seen_at NULLS FIRST, pid) - 1 AS earlier
    FROM stored ANTI JOIN vanished USING (pid))"""
