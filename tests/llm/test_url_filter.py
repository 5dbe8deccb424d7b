"""All hosts and pages in this module are synthetic test data."""

import re

import numpy as np
import pytest

from haulsight.llm.queries import URL_RULES, url_verdicts
from haulsight.llm.url_filter import (
    PropagationConfig,
    UrlRule,
    extract_host_links,
    host_reputation,
    classify_urls,
)
from tests.comparison import assert_rows_equal, get_query_plan
from tests.llm.corpus import (
    collect_by_key,
    make_df,
    read_sample_rows,
    add_conflicting_columns,
)

PAGES = "url string, html string"
SEEDS = "host string, trust double, distrust double"


def make_page_with_links(host: str, *targets: str) -> tuple[str, str]:
    return f"http://{host}/page", "".join(
        f'<a href="https://{target}/x">link</a>' for target in targets
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.ORG/es/1?x=/y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/10#top": (
            "example.org",
            "/en/10",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.com/de/?u=http://b.org/": ("a.com", "/de/", "com/de/", "block"),
        "http://b.com/DE/": ("b.com", "/DE/", None, "allow"),
        "http://É.org?q": ("É.org", "", None, "allow"),
        "x://a.org:80/\n": ("a.org:80", "/\n", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = add_conflicting_columns(
        make_df(spark, [(url, None) for url in [*expected, None]], PAGES)
    )
    classified_df = classify_urls(pages_df, URL_RULES).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert_rows_equal(
        classified_df, [(url, *expected[url]) for url in [*expected, None]]
    )


def test_extracts_links_from_anchor_tags_only(spark):
    html = (
        """<A class=x HREF='HTTP://One.test/a'>1</A><a href=//two.test>2</a><a href="/own"><a href="http://me.test/">"""
        """<!-- <a href="http://no.test"> --><script>"<a href='http://no.test'>"</script><link href="http://no.test">"""
        """<a data-href="http://no.test" href="http://one.test?q">"""
        + "<p>long</p>" * 50_000
        + "<!--"
        + "x" * 100_000
    )
    links_df = extract_host_links(
        make_df(
            spark,
            [("me.test", html), ("", html), ("x", None)],
            "host string, html string",
        )
    )
    assert_rows_equal(links_df, [("me.test", "one.test"), ("me.test", "two.test")])


def test_excludes_nofollow_ugc_and_sponsored_links(spark):
    html = (
        """<a rel="noopener NoFollow" href="http://no.test"><a href=http://no.test rel=ugc>"""
        """<a href='//no.test' rel='sponsored'><a rel="noopener" href="http://yes.test/nofollow" title="ugc">"""
    )
    assert_rows_equal(
        extract_host_links(
            make_df(spark, [("me.test", html)], "host string, html string")
        ),
        [("me.test", "yes.test")],
    )


def test_path_rule_blocks_host_only_if_it_matches_most_pages(spark):
    dirs_by_host = {"news.test": ["ads", "a", "b"], "junk.test": ["ads", "ads", "a"]}
    pages_df = make_df(
        spark,
        [
            (f"http://{host}/{name}/", None)
            for host in dirs_by_host
            for name in dirs_by_host[host]
        ],
        PAGES,
    )
    allowed_df = classify_urls(pages_df, [UrlRule("block", "test", "/ads/")]).where(
        "verdict = 'allow'"
    )
    assert_rows_equal(
        allowed_df.select("host", "path"), [("news.test", "/a/"), ("news.test", "/b/")]
    )


def test_trust_propagates_forward_and_distrust_backward(spark):
    pages = [
        make_page_with_links("good.test", "friend.test"),
        make_page_with_links("friend.test", "spam.test"),
        make_page_with_links("spam.test", "victim.test"),
        make_page_with_links("farm.test", "spam.test", "good.test"),
        make_page_with_links("feeder.test", "farm.test"),
        make_page_with_links("victim.test"),
        make_page_with_links("fan.test", "listed.test"),
    ]
    rules = [
        UrlRule("allow", "good.test"),
        UrlRule("block", "spam.test"),
        UrlRule("allow", "spam.test"),
    ]
    classified_df = classify_urls(
        make_df(spark, pages, PAGES),
        rules,
        make_df(spark, [("Listed.test", None, 1.0)], SEEDS),
    )
    blocked_hosts = {
        row.host for row in classified_df.collect() if row.verdict == "block"
    }
    assert blocked_hosts == {"spam.test", "farm.test", "feeder.test", "fan.test"}


def test_scores_match_matrix_power_series_on_graph_with_hub(spark, large_plans):
    adjacency = np.random.default_rng(0).random((30, 30)) < 0.08
    adjacency[:, 0] = True
    np.fill_diagonal(adjacency, False)
    links_df = make_df(
        spark,
        [(str(src), str(dst)) for src, dst in zip(*np.nonzero(adjacency))],
        "source string, target string",
    )
    seeds_df = make_df(
        spark,
        [("1", 1.0, 0.0), ("1", 1.0, 0.0), ("2", 0.5, 0.5), ("0", 0.0, 1.0)],
        SEEDS,
    )
    scores_by_host = collect_by_key(
        host_reputation(links_df, seeds_df, PropagationConfig(steps=4)), "host"
    )
    for score_col, edges, seed_scores in (
        ("trust", adjacency, [0, 1, 0.5]),
        ("distrust", adjacency.T, [1, 0, 0.5]),
    ):
        transition = 0.85 * edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = sum(
            np.pad(seed_scores, (0, 27)) @ np.linalg.matrix_power(transition, power)
            for power in range(5)
        )
        assert [
            scores_by_host[str(host)][score_col] for host in range(30)
        ] == pytest.approx(list(expected))


def test_handles_empty_pages_and_rules(spark):
    assert classify_urls(make_df(spark, [], PAGES), []).count() == 0


def test_classifies_every_sample_page_without_python_udfs(spark, data_dir):
    verdicts_df = url_verdicts(spark, data_dir)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_query_plan(verdicts_df)
    )
    assert verdicts_df.where("verdict IN ('allow', 'block')").count() == len(
        read_sample_rows(data_dir, "pages")
    )
