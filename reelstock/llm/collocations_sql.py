"""DuckDB SQL for each language's top collocations, computed by counting every n-gram."""

from reelstock.llm.corpus_sql import ascii_lower

TOP_COLLOCATIONS_SQL = rf"""WITH
pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
        unnest(regexp_split_to_array({ascii_lower('text')}, '[.,;:!?\x0A-\x0D]')) AS piece FROM documents)),
totals AS (SELECT lang, CAST(sum(len(words)) AS BIGINT) AS n FROM pieces GROUP BY lang),
frequent AS (
    SELECT lang, phrase, count(*) AS a, string_split(phrase, ' ') AS words
    FROM (SELECT lang, unnest([array_to_string(words[i:i + size - 1], ' ')
        FOR i IN range(1, len(words) - size + 2)]) AS phrase FROM pieces, range(1, 6) AS sizes(size))
    GROUP BY lang, phrase HAVING a >= 100),
inner_phrases AS (
    SELECT lang, array_to_string(words[i:j], ' ') AS phrase, max(a) AS inside_longer
    FROM frequent, range(1, 6) AS firsts(i), range(1, 6) AS lasts(j)
    WHERE i < j AND j <= len(words) AND j - i + 1 < len(words) GROUP BY ALL),
cuts AS (
    SELECT lang, phrase, a, k, array_to_string(words[:k], ' ') AS first_part,
        array_to_string(words[k + 1:], ' ') AS rest
    FROM frequent LEFT JOIN inner_phrases USING (lang, phrase), range(1, 5) AS places(k)
    WHERE k < len(words) AND coalesce(inside_longer, 0) < a),
weakest AS (
    SELECT cuts.lang, cuts.phrase, cuts.a, one.a AS l, other.a AS r, n,
        CAST(1000::HUGEINT * cuts.a * n // (one.a::HUGEINT * other.a) AS BIGINT) AS score
    FROM cuts JOIN totals USING (lang)
    JOIN frequent AS one ON one.lang = cuts.lang AND one.phrase = first_part
    JOIN frequent AS other ON other.lang = cuts.lang AND other.phrase = rest
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest QUALIFY rank <= 2000"""
