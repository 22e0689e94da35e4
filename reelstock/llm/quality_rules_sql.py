"""DuckDB SQL for per-document quality metrics. Cross-document rules are not included."""

from reelstock.llm.corpus_sql import words

TEXT_MEASURES_SQL = f"""WITH
cut AS (
    SELECT doc_id, coalesce(text, '') AS body, {words('text')} AS words,
        [line FOR line IN string_split(body, chr(10)) IF len({words('line')}) > 0] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM cut)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)),
covered AS (
    SELECT DISTINCT doc_id, unnest([place, place + 1, place + 2])
    FROM (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1))
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM cut LEFT JOIN (SELECT doc_id, count(*) AS repeated FROM covered GROUP BY doc_id) USING (doc_id)"""
