"""URL-based page filtering using explicit rules, with learned path templates as a fallback."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
    when,
)

from reelstock.llm.corpus import load_corpus_table
from reelstock.llm.path_templates import TreeSettings, build_template_tree
from reelstock.workspace import materialize

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """An allow or block rule for a ``path`` prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
# URL keywords that indicate gambling, adult, drug or advertising spam.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path. Both are empty if the URL is null or lacks ``://``."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule (the first on ties), or null."""
    matches = (
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def looks_like_spam(url: Column, html: Column, min_characters: int = 200) -> Column:
    """Return a noisy spam label: true if the URL has a spam keyword or over 5% of the text is symbols.

    The label is null if the URL has no spam keyword and the text is too short to classify.
    """
    text = regexp_replace(html, "<[^<>]*+>|&#?[0-9A-Za-z]++;", "")
    symbol_count = regexp_count(text, lit("[#*$%&|!]"))
    is_symbol_heavy = when(
        length(text) >= min_characters, 20 * symbol_count > length(text)
    )
    return when(
        url.rlike(f"(?i)(?<![a-z])({'|'.join(SPAM_WORDS)})(?![a-z])"), True
    ).otherwise(is_symbol_heavy)


def filter_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = RULES,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify the ``url`` of every row in ``pages``, including duplicates and null IDs.

    ``is_bad`` labels the rows and may often be null or wrong, since each template aggregates the labels
    of its URLs. Returns ``page_id``, ``host``, ``path``, the matching ``rule`` or null, the ``verdict``
    of that rule (falling back to the template's), and the ``template`` with its ``purity``. Among rules
    of equal length, the first takes precedence. URLs are never truncated, and a null URL has an empty
    host and path. Other columns are ignored, and empty input returns no rows.
    """
    host, path = parse_host_and_path(col("url").cast("string"))
    urls = materialize(
        pages.select(
            "page_id", host.alias("host"), path.alias("path"), is_bad.alias("bad")
        ),
        "urls",
    )
    rule = longest_matching_rule(col("host"), col("path"), rules)
    verdict = coalesce(rule["verdict"], when(col("rejected"), BLOCK).otherwise(ALLOW))
    classified = build_template_tree(urls, settings).judge(urls)
    return classified.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        "template",
        "purity",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to the spam rate of its path template."""
    pages = load_corpus_table(spark, data_dir, "pages")
    return filter_urls(pages, looks_like_spam(col("url"), col("html")))
