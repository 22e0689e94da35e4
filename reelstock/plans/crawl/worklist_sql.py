"""DuckDB SQL for tracking crawl progress."""

from reelstock.plans.terms_sql import COMPLETED_IDS_CTE, LISTED_IDS_CTE

LINE_VERDICTS_SQL = f"""WITH {LISTED_IDS_CTE}
SELECT line_no, pid, CASE WHEN pid IS NULL THEN 'invalid'
    WHEN line_no = min(line_no) OVER (PARTITION BY pid) THEN 'first' ELSE 'repeat' END AS verdict
FROM lines"""

FAILURE_SUMMARY_SQL = f"""WITH {COMPLETED_IDS_CTE}
SELECT pid, count(*) AS entries, list_sort(list_distinct(list(status))) AS statuses,
    count(*) FILTER (status = '404') > 0 AS not_found
FROM failures GROUP BY pid"""

COMPLETED_IDS_SQL = f"""WITH {COMPLETED_IDS_CTE}
SELECT pid, EXISTS (SELECT 1 FROM stored_products WHERE id = pid) AS in_store,
    pid IN (SELECT pid FROM failures) AS in_failures,
    pid NOT IN (SELECT pid FROM failures) AND EXISTS (
        SELECT 1 FROM stored_products JOIN last_batch USING (batch)
        WHERE id = pid AND its_rows < 1000) AS redo
FROM completed"""

NEXT_BLOCK_SQL = f"""WITH {LISTED_IDS_CTE}, {COMPLETED_IDS_CTE}
SELECT line_no, pid, row_number() OVER (ORDER BY line_no) AS block_pos
FROM lines WHERE pid IS NOT NULL AND line_place > (SELECT count(*) FROM completed)
QUALIFY block_pos <= 200000"""

PENDING_LINES_SQL = f"""WITH {LISTED_IDS_CTE}, {COMPLETED_IDS_CTE}
SELECT line_no, pid, line_place <= (SELECT count(*) FROM completed) AS behind_offset
FROM lines ANTI JOIN completed USING (pid) WHERE pid IS NOT NULL"""

RECONCILIATION_SQL = f"""WITH {LISTED_IDS_CTE}, {COMPLETED_IDS_CTE},
counted AS (
    SELECT pid, (SELECT count(*) FROM lines WHERE pid = ids.pid) AS listed_lines,
        (SELECT count(*) FROM stored_products WHERE id = ids.pid) AS stored_rows,
        (SELECT count(*) FROM failures WHERE pid = ids.pid) AS failure_rows
    FROM (SELECT pid FROM listed UNION SELECT pid FROM completed) AS ids)
SELECT *, CASE WHEN listed_lines = 0 THEN 'unlisted'
    WHEN stored_rows = 0 AND failure_rows = 0 THEN 'pending'
    WHEN stored_rows > 0 AND failure_rows > 0 THEN 'conflict'
    WHEN failure_rows > 0 THEN 'failed' WHEN stored_rows > 1 THEN 'doubled' ELSE 'stored' END AS state
FROM counted"""
