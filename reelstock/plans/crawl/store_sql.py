"""DuckDB SQL for the jobs that process stored batches."""

from reelstock.plans.terms_sql import as_id, file_name, json_id_sql, json_type

BATCH_FILES = f"""readable AS (
    SELECT file_id, folder, {as_id('file_name[10:-6]')} AS batch,
        CASE WHEN {json_type('content')} = 'ARRAY' THEN json_extract(content, '$[*]') END AS items
    FROM batch_files
    WHERE starts_with(file_name, 'products_') AND ends_with(file_name, '.json')
        AND {json_type('content')} = 'ARRAY'),
filed_products AS (
    SELECT file_id, slot, folder, batch, {json_id_sql('item')} AS id, item ->> 'name' AS name,
        item ->> 'url_key' AS url_key, TRY_CAST(item ->> 'price' AS DOUBLE) AS price,
        item ->> 'description' AS description,
        TRY_CAST(item -> 'images_url' AS VARCHAR[]) AS images_url
    FROM (SELECT * EXCLUDE (items), unnest(items) AS item,
        CAST(generate_subscripts(items, 1) AS INT) AS slot FROM readable)
    WHERE id IS NOT NULL)"""

CURRENT_PRODUCTS = """current_products AS (
    SELECT * FROM stored_products WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch DESC, slot DESC) = 1)"""

BATCH_PRODUCTS_SQL = f"WITH {BATCH_FILES} SELECT * FROM filed_products"

RESUME_POINTS_SQL = f"""WITH {BATCH_FILES},
highest AS (
    SELECT folder, batch, len(items) AS its_rows FROM readable WHERE batch > 0
    QUALIFY row_number() OVER (PARTITION BY folder ORDER BY batch DESC, file_id DESC) = 1)
SELECT folder, batch AS last_batch,
    CASE WHEN batch IS NULL THEN 1 WHEN its_rows < 1000 THEN batch ELSE batch + 1 END AS next_batch,
    CAST(CASE WHEN its_rows < 1000 THEN its_rows ELSE 0 END AS INT) AS carried_rows,
    {file_name('next_batch')} AS next_file
FROM (SELECT DISTINCT folder FROM batch_files) LEFT JOIN highest USING (folder)"""

BATCH_AUDIT_SQL = """
SELECT batch, count(*) AS row_count, count(*) - count(id) AS null_ids,
    count(id) FILTER (occurrence > 1) AS repeated_ids,
    batch - lag(batch, 1, 0) OVER (ORDER BY batch) - 1 AS missing_before,
    CASE WHEN count(*) = 1000 THEN 'full' WHEN count(*) > 1000 THEN 'oversize'
        WHEN batch = max(batch) OVER () THEN 'open' ELSE 'short' END AS size_state
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch, slot) AS occurrence
    FROM stored_products)
GROUP BY batch"""

COMPACTED_STORE_SQL = f"""WITH {CURRENT_PRODUCTS}
SELECT id, earlier // 1000 + 1 AS new_batch, CAST(earlier % 1000 + 1 AS INT) AS new_slot,
    {file_name('new_batch')} AS file_name, name, price, images_url
FROM (SELECT *, row_number() OVER (ORDER BY batch, slot) - 1 AS earlier FROM current_products)"""

MERGED_FOLDERS_SQL = f"""WITH {BATCH_FILES}
SELECT id, folder, name, url_key, price, description, images_url,
    count(*) OVER same AS copies, count(DISTINCT folder) OVER same AS folder_count
FROM filed_products WINDOW same AS (PARTITION BY id)
QUALIFY row_number() OVER (
    same ORDER BY folder DESC, batch DESC NULLS LAST, file_id DESC, slot DESC) = 1"""
