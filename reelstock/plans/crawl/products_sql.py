"""DuckDB SQL for the jobs that process service responses."""

from reelstock.plans.crawl.store_sql import CURRENT_PRODUCTS
from reelstock.plans.terms_sql import REQUESTS_CTE

EXTRACTED_PRODUCTS_SQL = f"""WITH {REQUESTS_CTE}
SELECT log_id, pid, id, name, url_key, price, description, images_url FROM requests WHERE is_good"""

_DETAILS_STRUCT = "struct_pack(name, url_key, price, description, images_url)"
REFRESHED_CATALOG_SQL = f"""WITH {REQUESTS_CTE}, {CURRENT_PRODUCTS},
updates AS (
    SELECT id, {_DETAILS_STRUCT} AS fetched FROM requests WHERE id = pid
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, log_id DESC) = 1)
SELECT id, CASE WHEN held IS NULL THEN 'inserted' WHEN fetched IS NULL THEN 'kept'
        WHEN fetched IS NOT DISTINCT FROM held THEN 'unchanged' ELSE 'updated' END AS action,
    unnest(coalesce(fetched, held))
FROM (SELECT id, {_DETAILS_STRUCT} AS held FROM current_products) FULL JOIN updates USING (id)"""

PRICE_HISTORY_SQL = f"""WITH {REQUESTS_CTE},
changes AS (
    SELECT pid, fetched_at, log_id, price,
        price IS DISTINCT FROM lag(price) OVER (PARTITION BY pid ORDER BY fetched_at, log_id) AS opens
    FROM requests WHERE price IS NOT NULL),
periods AS (
    SELECT pid, period_no, min(price) AS price, min(fetched_at) AS valid_from, count(*) AS sightings
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY pid ORDER BY fetched_at, log_id)
        AS period_no FROM changes)
    GROUP BY pid, period_no)
SELECT pid, CAST(period_no AS INT) AS period_no, price, lag(price) OVER history AS previous_price,
    valid_from, lead(valid_from) OVER history AS valid_to, sightings
FROM periods WINDOW history AS (PARTITION BY pid ORDER BY period_no)"""

RESPONSE_SHAPES_SQL = f"""WITH {REQUESTS_CTE},
entries AS (
    SELECT fetched_at, unnest(json_keys(document)) AS json_key,
        unnest(json_type(document, '$.*')) AS kind
    FROM requests WHERE is_good)
SELECT json_key, CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END AS json_type,
    count(*) AS body_count, count(*) / (SELECT count(*) FROM requests WHERE is_good) AS body_share,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM entries GROUP BY 1, 2"""

RESOLVED_ALIASES_SQL = f"""WITH RECURSIVE {REQUESTS_CTE},
pointers AS MATERIALIZED (
    SELECT pid, id AS target_id FROM requests WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY fetched_at DESC, log_id DESC) = 1
        AND id <> pid),
walks AS (
    SELECT pid, target_id, target_id AS here, [pid] AS passed FROM pointers
    UNION ALL
    SELECT walks.pid, walks.target_id, pointers.target_id, list_append(passed, here)
    FROM walks JOIN pointers ON pointers.pid = here WHERE NOT list_contains(passed, here))
SELECT pid, target_id,
    CASE WHEN in_loop THEN list_min(passed[list_position(passed, here):]) ELSE here END AS final_id,
    CASE WHEN NOT in_loop THEN CAST(len(passed) AS INT) END AS hops, in_loop
FROM (SELECT *, list_contains(passed, here) AS in_loop FROM walks)
QUALIFY row_number() OVER (PARTITION BY pid ORDER BY len(passed) DESC) = 1"""
