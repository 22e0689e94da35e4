"""DuckDB SQL for peak concurrency, computed by counting in-flight requests at each request start."""

CONCURRENCY_PEAKS_SQL = """
WITH spans AS (
    SELECT DISTINCT log_id, run_id, fetched_at - to_milliseconds(elapsed_ms) AS opened, fetched_at
    FROM fetch_log WHERE elapsed_ms > 0),
loads AS (
    SELECT this.log_id, this.run_id, this.opened, count(*) AS open
    FROM spans this JOIN spans other
        ON this.run_id = other.run_id AND other.opened <= this.opened
            AND this.opened < other.fetched_at
    GROUP BY ALL)
SELECT run_id, count(*) AS requests, max(open) AS peak,
    first(opened ORDER BY open DESC, opened) AS peak_at, max(open) > 50 AS over_limit
FROM loads GROUP BY run_id"""
