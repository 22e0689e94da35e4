"""DuckDB SQL that finds the top documents for each benchmark item by scoring every item-document pair."""

from reelstock.llm.corpus_sql import ascii_lower

_TERM = rf"unnest(regexp_extract_all({ascii_lower('text')}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

BENCHMARK_MATCHES_SQL = f"""WITH
postings AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERM} AS term FROM documents) GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf) AS n FROM postings GROUP BY doc_id),
corpus AS (SELECT count(*) AS size, sum(n) AS total FROM lengths),
weights AS (
    SELECT term, CAST(floor(1000 * ln((2 * size + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
    FROM postings, corpus GROUP BY term, size),
scores AS (
    SELECT item_id, doc_id,
        CAST(sum(w * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * size // total)))) AS BIGINT)
            AS score
    FROM (SELECT DISTINCT item_id, {_TERM} AS term FROM benchmark)
    JOIN weights USING (term) JOIN postings USING (term) JOIN lengths USING (doc_id), corpus
    GROUP BY item_id, doc_id)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INT) AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50"""
