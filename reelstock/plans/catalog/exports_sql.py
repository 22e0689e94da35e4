"""DuckDB SQL for the raw catalog exports."""

from reelstock.plans.terms_sql import RECORDS_CTE, date_key, number, positive_or_null

DELIVERED_EXPORTS_SQL = f"""WITH {RECORDS_CTE},
headers AS (
    SELECT file_id, fields AS header, min(file_id) OVER (PARTITION BY fields) AS catalog_id
    FROM record_fields WHERE place = 1),
entries AS (
    SELECT *, [coalesce(field, '') FOR field IN fields] AS tie, {positive_or_null('fields[21]')} AS amount,
        list_any_value([{date_key('field')} FOR field IN fields]) AS day
    FROM record_fields JOIN headers USING (file_id) WHERE place > 1)
SELECT catalog_id, unnest(['sorted', 'high_rated', 'extremes']) AS export_name,
    CAST(0 AS BIGINT) AS row_no, header AS fields
FROM headers WHERE file_id = catalog_id
UNION ALL
SELECT catalog_id, 'sorted', row_number() OVER (PARTITION BY catalog_id ORDER BY day DESC, tie), fields
FROM entries WHERE day IS NOT NULL
UNION ALL
SELECT catalog_id, 'high_rated', row_number() OVER (PARTITION BY catalog_id ORDER BY file_id, place), fields
FROM entries WHERE {number('fields[18]')} > 7.5
UNION ALL
SELECT catalog_id, 'extremes', row_no, first(fields ORDER BY sign * amount, tie)
FROM entries, (VALUES (1, 1), (2, -1)) AS ends(row_no, sign)
WHERE amount IS NOT NULL GROUP BY catalog_id, row_no"""
