"""DuckDB SQL for the reports on past runs."""

from reelstock.plans.terms_sql import LOOKUPS_CTE, seconds

_RUN_TOTALS = f"""{LOOKUPS_CTE},
runs AS (SELECT *, row_number() OVER (ORDER BY started_at, run_id) AS run_no FROM crawl_runs),
totals AS (
    SELECT runs.*, count(status) AS processed, count(*) FILTER (status = 'OK') AS ok,
        count(*) FILTER (status = '404') AS not_found, count(*) FILTER (NOT is_final) AS failed
    FROM runs LEFT JOIN lookups USING (run_id) GROUP BY ALL)"""

RUN_SUMMARIES_SQL = f"""WITH {_RUN_TOTALS},
first_runs AS (SELECT min(run_no) AS first_no FROM lookups JOIN runs USING (run_id) GROUP BY pid)
SELECT run_id, (SELECT count(*) FROM first_runs WHERE first_no < run_no) AS completed_on_start,
    processed, ok, not_found, failed, {seconds('started_at', 'ended_at')} AS seconds
FROM totals"""

_OPENED = "lag(closed_at, 1, started_at) OVER (PARTITION BY run_id ORDER BY batch)"
BATCH_SUMMARIES_SQL = f"""WITH {LOOKUPS_CTE},
placed AS (
    SELECT crawl_runs.*, fetched_at, start_batch + (carried_rows - 1
        + row_number() OVER (PARTITION BY run_id ORDER BY fetched_at, pid)) // 1000 AS batch
    FROM crawl_runs JOIN lookups USING (run_id) WHERE status = 'OK')
SELECT run_id, batch, ok_new + CASE WHEN batch = start_batch THEN carried_rows ELSE 0 END AS ok_total,
    ok_new, {seconds(_OPENED, 'closed_at')} AS seconds
FROM (SELECT * EXCLUDE (fetched_at), count(*) AS ok_new, max(fetched_at) AS closed_at
    FROM placed GROUP BY ALL)"""

FULL_RUN_HISTORY_SQL = f"""WITH {_RUN_TOTALS}
SELECT run_id, row_number() OVER (ORDER BY run_no) AS entry_no,
    CASE WHEN start_batch > 1 THEN 'APPEND' ELSE 'OVERWRITE' END AS write_mode,
    processed, ok, not_found, failed
FROM totals WHERE exit_code = 0
    AND run_no >= (SELECT coalesce(max(run_no), 0) FROM runs WHERE exit_code = 0 AND start_batch <= 1)"""

RUN_HISTORY_SQL = f"SELECT * EXCLUDE (not_found, failed) FROM ({FULL_RUN_HISTORY_SQL})"

CRASH_LOOPS_SQL = """
WITH runs AS (
    SELECT *, exit_code IS DISTINCT FROM 0 AS crashed, lead(started_at) OVER on_node AS next_start,
        count(*) FILTER (exit_code = 0) OVER on_node AS successes
    FROM crawl_runs WINDOW on_node AS (PARTITION BY node ORDER BY started_at, run_id))
SELECT first(run_id ORDER BY started_at, run_id) AS first_run_id, node, min(started_at) AS started_at,
    count(DISTINCT run_id) AS run_count, last(next_start ORDER BY started_at, run_id) AS recovered_at,
    count(DISTINCT log_id) AS requests, count(DISTINCT pid) AS distinct_pids
FROM runs LEFT JOIN fetch_log USING (run_id) WHERE crashed
GROUP BY node, successes HAVING count(DISTINCT run_id) >= 3"""

DAILY_THROUGHPUT_SQL = f"""WITH {_RUN_TOTALS}
SELECT node, CAST(started_at AS DATE) AS run_date, count(*) AS runs,
    CAST(sum(processed) AS BIGINT) AS processed, CAST(sum(ok) AS BIGINT) AS ok,
    sum(epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds,
    sum(processed) / seconds AS ids_per_second
FROM totals WHERE ended_at > started_at GROUP BY node, run_date"""
