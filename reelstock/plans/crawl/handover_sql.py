"""DuckDB SQL for the contents of an exported crawl."""

from reelstock.plans.terms_sql import COMPLETED_IDS_CTE, file_name

EXPORTED_CRAWL_SQL = f"""WITH {COMPLETED_IDS_CTE}
SELECT {file_name('batch')} AS file_name,
    CAST(row_number() OVER (PARTITION BY batch ORDER BY slot) AS INT) AS item_no,
    id, CAST(NULL AS VARCHAR) AS status, name, url_key, price, description, images_url
FROM stored_products
UNION ALL BY NAME SELECT 'fail_ids.csv' AS file_name, pid AS id, nullif(status, '') AS status FROM failures"""
