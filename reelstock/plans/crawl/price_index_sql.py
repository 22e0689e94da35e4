"""DuckDB SQL for the daily price index, computed from a daily snapshot of every product."""

from reelstock.plans.crawl.store_sql import CURRENT_PRODUCTS
from reelstock.plans.terms_sql import REQUESTS_CTE

PRICE_INDEX_SQL = f"""WITH {REQUESTS_CTE}, {CURRENT_PRODUCTS},
days AS (SELECT DISTINCT CAST(fetched_at AS DATE) AS fetch_date FROM fetch_log),
states AS (
    SELECT fetch_date, requests.price, held.price AS base
    FROM requests JOIN current_products AS held ON held.id = pid
    JOIN days ON CAST(fetched_at AS DATE) <= fetch_date
    WHERE is_final
    QUALIFY row_number() OVER (PARTITION BY fetch_date, pid ORDER BY fetched_at DESC, log_id DESC) = 1),
counted AS (SELECT * FROM states WHERE price > 0 AND base > 0 AND isfinite(price) AND isfinite(base))
SELECT fetch_date, count(price) AS products, count(*) FILTER (price < base) AS cheaper,
    count(*) FILTER (price > base) AS dearer, 100 * exp(avg(ln(price) - ln(base))) AS price_index
FROM days LEFT JOIN counted USING (fetch_date) GROUP BY fetch_date"""
