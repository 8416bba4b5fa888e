"""Tests for URL filtering. All hosts and pages are synthetic."""

import numpy as np
import pytest

from matinee.llm import queries
from matinee.llm.url_filter import compute_trust_scores, classify_urls
from tests.llm.support import table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
RULES_SCHEMA = "host string, path string, verdict string"


def collect_url_verdicts(
    spark, rows: list[tuple], rules: list[tuple] = queries.URL_RULES
) -> list:
    return classify_urls(
        with_conflicting_columns(table(spark, rows, PAGES_SCHEMA)),
        table(spark, rules, RULES_SCHEMA),
    ).collect()


def test_applies_rules_and_handles_edge_cases(spark):
    long_host = "a." * 20_000 + "net"
    expected = {
        "https://WWW.Example.NET/en/a?x=/de/#y": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.com/de/x://y": (
            "example.com",
            "/de/x://y",
            "example.com/de/",
            "block",
        ),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://org/fr/\n1": ("org", "/fr/\n1", "org/fr/", "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://É.net:80/": ("É.net:80", "/", None, "allow"),
        "http://lone.net?a/b": ("lone.net", "", None, "allow"),
        "http://tie.example/a": ("tie.example", "/a", "tie.example/", "block"),
        f"://{long_host}/": (long_host, "/", "net/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [
        *queries.URL_RULES,
        ("tie.example", "/", "allow"),
        ("tie.example", "/", "block"),
        (None, "/", "block"),
    ]
    rows = [*enumerate(expected), (1, "https://example.net/EN/"), (None, "")]
    actual = sorted(
        (row[:5] for row in collect_url_verdicts(spark, rows, rules)), key=str
    )
    assert actual == sorted(
        ((page_id, *expected[url]) for page_id, url in rows), key=str
    )


def test_falls_back_to_link_graph_when_no_rule_matches(spark):
    pages = {
        "http://spam.net/": '<a href="http://victim.example/">',
        "http://farm.example/": "<A class=x HREF='//SPAM.net/offer'> <a href='/own'>",
        "http://feeder.example/": "<a href=https://farm.example>",
        "http://tout.example/": '<a href="http://uncrawled.net/">',
        "http://good.org/fr/": '<a href="http://reporter.example/">',
        "http://reporter.example/": '<a href="http://spam.net/">',
        "http://quoter.example/": '<p>href="http://spam.net/"</p>',
        "http://victim.example/": None,
    }
    actual = collect_url_verdicts(
        spark, [(page_id, *page) for page_id, page in enumerate(pages.items())]
    )
    assert len(actual) == len(pages)
    blocked_hosts = {row.host for row in actual if row.verdict == "block"}
    assert blocked_hosts == {
        "spam.net",
        "farm.example",
        "feeder.example",
        "tout.example",
    }


def test_trust_scores_solve_pagerank_equations(spark):
    adjacency = (np.random.default_rng(0).random((30, 30)) < 0.1) & ~np.eye(
        30, dtype=bool
    )
    links_df = table(
        spark,
        [(str(src), str(dst)) for src, dst in np.argwhere(adjacency)],
        "host string, target string",
    )
    seeds_df = table(
        spark,
        [("0", "allow"), ("1", "allow"), ("2", "block")],
        "host string, verdict string",
    )
    actual = np.zeros((30, 2))
    for host, *scores in compute_trust_scores(
        links_df, seeds_df, damping=0.5, tolerance=2e-3
    ).collect():
        actual[int(host)] = scores
    for scores, graph, seed_ids in zip(
        actual.T, (adjacency, adjacency.T), ([0, 1], [2])
    ):
        transitions = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        assert scores == pytest.approx(
            np.linalg.solve(
                np.eye(30) - 0.5 * transitions.T, np.isin(range(30), seed_ids)
            ),
            abs=3e-3,
        )


def test_distrust_propagates_through_large_link_farm_to_hub(spark):
    farm_hosts = [f"farm{i}" for i in range(2_000)]
    links = [link for host in farm_hosts for link in (("hub", host), (host, "spam"))]
    seeds_df = table(spark, [("spam", "block")], "host string, verdict string")
    scores_df = compute_trust_scores(
        table(spark, links, "host string, target string"), seeds_df
    )
    assert [
        row.distrust for row in scores_df.filter("host = 'hub'").collect()
    ] == pytest.approx([0.85**2])


def test_handles_empty_pages_or_rules(spark):
    assert collect_url_verdicts(spark, []) == []
    assert collect_url_verdicts(spark, [(1, "http://a.net/")], []) == [
        (1, "a.net", "/", None, "allow", 0, 0)
    ]
