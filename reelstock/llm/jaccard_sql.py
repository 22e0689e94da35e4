"""DuckDB SQL that finds near-duplicate groups by comparing all document pairs that share a shingle."""

from reelstock.llm.corpus_sql import ascii_lower, words

NEAR_DUPLICATE_GROUPS_SQL = f"""WITH RECURSIVE
placed AS (
    SELECT doc_id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, {words(ascii_lower('text'))} AS words FROM documents)),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(total - 4, 1)),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized AS a JOIN sized AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))),
reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, other FROM reached JOIN links ON links.doc_id = target)
SELECT doc_id, n_shingles,
    (SELECT min(target) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id
FROM sizes"""
