"""DuckDB SQL for the source mix's sizes and targets. Excludes the random sampling step."""

from reelstock.llm.corpus_sql import words

SOURCE_TARGETS_SQL = f"""WITH
sizes AS (SELECT doc_id, source, len({words('text')}) AS size FROM documents),
sources AS (
    SELECT source, CAST(sum(size) AS BIGINT) AS source_size, 1.5 * sum(sum(size)) OVER () AS budget,
        [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sizes GROUP BY source),
filled AS (
    SELECT *, budget >= (
        SELECT sum(least(2 * other.source_size, other.weight * 2 * own.source_size / own.weight))
        FROM sources AS other) AS is_full
    FROM sources AS own),
targets AS (
    SELECT *, CAST(CASE WHEN is_full THEN 2 * source_size
        ELSE weight * (budget - sum(2 * source_size * is_full::INT) OVER ())
            / sum(weight * (NOT is_full)::INT) OVER () END AS DOUBLE) AS target
    FROM filled)
SELECT doc_id, size, source_size, target
FROM sizes JOIN targets ON sizes.source IS NOT DISTINCT FROM targets.source"""
