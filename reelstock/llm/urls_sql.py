"""DuckDB SQL for each page's host, path and longest matching rule. Excludes learned verdicts."""

from reelstock.llm.corpus_sql import ascii_lower
from reelstock.llm.urls import RULES

URL_RULES_SQL = f"""WITH
rules(rule_host, rule_path) AS (VALUES {', '.join(repr(rule[1:]) for rule in RULES)}),
parsed AS (
    SELECT page_id, {ascii_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM parsed LEFT JOIN rules
    ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
GROUP BY page_id, host, path"""
