"""Tests for URL filtering rules and path templates, using synthetic URLs."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from reelstock.llm.path_templates import TreeSettings, build_template_tree
from reelstock.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    filter_urls,
    longest_matching_rule,
    looks_like_spam,
)
from tests.support import make_df, collect_tuples

LABELLED_URL_SCHEMA = "host string, path string, bad boolean"


def make_slug(number: int) -> str:
    return "".join("klmnopqrst"[int(digit)] for digit in str(number))


def test_variable_segments_become_wildcards_and_similar_branches_merge(many_tasks):
    rows = [
        *(
            ("a.test", f"/{segment}/{make_slug(n)}", n % 10 == 0)
            for segment in ("news", "blog")
            for n in range(40)
        ),
        *(
            ("a.test", f"/{segment}/{n}.html", n % 10 > 0)
            for segment in ("tag", "print")
            for n in range(40)
        ),
        *(("a.test", f"/shop/{make_slug(n)}", None) for n in range(40)),
        *(("b.test", f"/tag/{n}.html", False) for n in range(40)),
        *(
            ("c.test", f"/{make_slug(n)}/{segment}", segment == "likes")
            for segment in ("likes", "posts")
            for n in range(40)
        ),
        ("d.test", "/once", True),
    ]
    cases = {
        ("a.test", "/blog/new-story"): ("/{blog|news}/*", False),
        ("a.test", "/tag/9999.html"): ("/{print|tag}/{n}.html", True),
        ("a.test", "/shop/x"): ("/shop/*", False),
        ("b.test", "/tag/9999.html"): ("/tag/{n}.html", False),
        ("c.test", "/someone/likes"): ("/*/likes", True),
        ("c.test", "/someone/posts"): ("/*/posts", False),
        ("d.test", "/once"): ("/*", False),
        ("e.test", "/a/b/c"): ("/*/*/*", False),
        ("e.test", ""): ("", False),
    }
    tree = build_template_tree(make_df(many_tasks, rows, LABELLED_URL_SCHEMA))
    results = {
        row[:2]: row
        for row in tree.judge(
            make_df(many_tasks, cases, "host string, path string")
        ).collect()
    }
    assert {url: (row.template, row.rejected) for url, row in results.items()} == cases
    assert results["a.test", "/tag/9999.html"].purity == pytest.approx(
        (72 + 0.4) / (80 + 2)
    )
    assert results["e.test", ""].purity == pytest.approx(0.2)


def test_distinguishes_small_spam_section_among_many_clean_sections(many_tasks):
    rows = [
        ("a.test", f"/{make_slug(section)}/{n}", False)
        for section in range(1000)
        for n in range(7)
    ]
    rows += [("a.test", f"/zz/{n}", True) for n in range(6)]
    urls_df = make_df(many_tasks, rows, LABELLED_URL_SCHEMA)
    template_counts_df = (
        build_template_tree(urls_df)
        .judge(urls_df)
        .groupBy("template", "rejected")
        .count()
    )
    assert sorted(collect_tuples(template_counts_df)) == [
        ("/zz/{n}", True, 6),
        ("/{k|..|ttt}/{n}", False, 7000),
    ]


def test_single_noisy_label_does_not_reject_section(spark):
    rows = [
        ("a.test", f"/{make_slug(section)}/{n}", None if n else section % 10 == 0)
        for section in range(300)
        for n in range(6)
    ]
    urls_df = make_df(spark, rows, LABELLED_URL_SCHEMA)
    assert build_template_tree(urls_df).judge(urls_df).filter("rejected").isEmpty()


def test_last_tree_level_covers_remaining_path_segments(spark):
    rows = [
        ("a.test", f"/x/y/{n:016x}/{suffix}", suffix == "ad")
        for n in range(20)
        for suffix in ("ad", "story")
    ]
    tree = build_template_tree(
        make_df(spark, rows, LABELLED_URL_SCHEMA), TreeSettings(max_levels=2)
    )
    assert sorted(collect_tuples(tree.templates.select("template", "bad"))) == [
        ("/x/y/{id}/ad", 20),
        ("/x/y/{id}/story", 0),
    ]


def test_distinguishes_sections_at_any_depth(spark):
    rows = [
        ("a.test", f"/a/b/c/d/e/f/g/{make_slug(n)}/{suffix}", suffix == "likes")
        for suffix in ("likes", "posts")
        for n in range(40)
    ]
    urls_df = make_df(
        spark, [*rows, *[("b.test", "/deep" * 500, False)] * 9], LABELLED_URL_SCHEMA
    )
    assert sorted(
        collect_tuples(
            build_template_tree(urls_df)
            .judge(urls_df)
            .groupBy("template", "rejected")
            .count()
        )
    ) == [
        ("/a/b/c/d/e/f/g/*/likes", True, 40),
        ("/a/b/c/d/e/f/g/*/posts", False, 40),
        ("/deep" * 500, False, 9),
    ]


def test_numeric_segment_stays_literal_only_when_labels_differ(many_tasks):
    rows = [
        (host, f"/forum/{forum}/{n}", (forum == 7) != ((forum + n) % 20 == 0))
        for host, forums in (("a.test", (7, 8)), ("b.test", range(60)))
        for forum in forums
        for n in range(40)
    ]

    def get_expected_template(host: str, path: str) -> str:
        forum = path.split("/")[2]
        return f"/forum/{forum if forum == '7' or host == 'a.test' else '{n}'}/{{n}}"

    label_counts = Counter(
        (host, get_expected_template(host, path), is_bad) for host, path, is_bad in rows
    )
    urls_df = make_df(many_tasks, rows, LABELLED_URL_SCHEMA)
    results = build_template_tree(urls_df).judge(urls_df).collect()
    assert sorted(row[:3] for row in results) == sorted(rows)
    for row in results:
        bad_count, good_count = (
            label_counts[row.host, get_expected_template(row.host, row.path), label]
            for label in (True, False)
        )
        assert row.template == get_expected_template(row.host, row.path)
        assert row.purity == pytest.approx(
            (bad_count + 0.4) / (bad_count + good_count + 2)
        )
        assert row.rejected == row.path.startswith("/forum/7/")


def test_longest_match_ties_resolve_to_first_rule(spark):
    rules = [Rule(BLOCK, "a.test", "/"), Rule(ALLOW, "test", "/go")]
    verdicts = (
        longest_matching_rule(lit("a.test"), lit("/go"), ordered_rules)["verdict"]
        for ordered_rules in (rules, rules[::-1])
    )
    assert collect_tuples(spark.range(1).select(*verdicts)) == [(BLOCK, ALLOW)]


def test_rule_overrides_template(spark):
    pages = [(n, f"https://w.shop.test/go/{n}", True) for n in range(10, 30)] + [
        (1, "https://ok.test/", False)
    ]
    rules = [
        Rule(ALLOW, "shop.test", "/go/1"),
        Rule(BLOCK, "test", "/go/1234567"),
        Rule(BLOCK, "shop.test", "/go/11"),
    ]
    result_df = filter_urls(
        make_df(spark, pages, "page_id bigint, url string, spam boolean"),
        col("spam"),
        rules,
    )
    verdicts = {row.page_id: (row.rule, row.verdict) for row in result_df.collect()}
    assert [verdicts[n] for n in (10, 11, 20, 1)] == [
        ("shop.test/go/1", ALLOW),
        ("shop.test/go/11", BLOCK),
        (None, BLOCK),
        (None, ALLOW),
    ]


def test_spam_heuristic_assigns_weak_labels(spark):
    cases = {
        ("http://free-bets.test/", None): True,
        ("http://roads.test/", "<p>" + "BUY!! " * 50): True,
        ("http://roads.test/", "<p class='##'>" + "fish &amp; chips " * 50): False,
        ("http://roads.test/", "<p>!!"): None,
        (None, None): None,
    }
    labelled_df = make_df(spark, cases, "url string, html string").withColumn(
        "bad", looks_like_spam(col("url"), col("html"))
    )
    assert {row[:2]: row.bad for row in labelled_df.collect()} == cases
