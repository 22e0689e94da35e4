"""DuckDB SQL for the product image jobs."""

_USES = """uses AS (
    SELECT * FROM (SELECT id, unnest(images_url) AS url, images_url[1] AS cover FROM stored_products)
    WHERE id IS NOT NULL AND url <> '')"""

DISTINCT_IMAGES_SQL = f"""WITH {_USES}
SELECT url, count(DISTINCT id) AS product_count,
    count(DISTINCT id) FILTER (url = cover) AS cover_count, min(id) AS first_id
FROM uses GROUP BY url"""

VARIANT_GROUPS_SQL = f"""WITH RECURSIVE {_USES},
telling AS (SELECT id, url FROM uses QUALIFY count(DISTINCT id) OVER (PARTITION BY url) <= 20),
links AS MATERIALIZED (SELECT DISTINCT a.id, b.id AS other FROM telling a JOIN telling b USING (url)),
reached AS (
    SELECT id, id AS other FROM stored_products WHERE id IS NOT NULL
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id"""
