"""Test URL rules against handwritten cases and score propagation against power iteration. All URLs are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import table
from tests.support import assert_same_rows, get_executed_plan, collect_rows
from thermoline.llm import url_filter
from thermoline.llm.queries import URL_RULES
from thermoline.llm.url_filter import (
    PropagationConfig,
    UrlRule,
    compute_host_scores,
    classify_urls,
)
from thermoline.operators.relational import create_literal_df

FAST_PROPAGATION_CONFIG = PropagationConfig(steps=3, link_parents=False)
CASES = [
    (None, "", "", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    (
        "http://A.Example.ORG/es/1?x=/y#z",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://b.org?next=http://c.com/de/", "b.org", "", None, "allow"),
    ("://É.com/de/\n#top", "É.com", "/de/\n", "com/de/", "block"),
    ("x://com/fr/", "com", "/fr/", "com/fr/", "allow"),
    ("http://a.org:80/", "a.org:80", "/", None, "allow"),
    ("http:///de/", "", "/de/", None, "allow"),
]


def pages(spark, rows):
    return table(
        spark,
        rows,
        page_id=pa.int64(),
        url=pa.string(),
        html=pa.string(),
        host=pa.int64(),
        fit=pa.int64(),
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [*enumerate(CASES), (2, CASES[2]), (None, CASES[2])]
    classified_df = classify_urls(
        pages(spark, [(page_id, case[0]) for page_id, case in cases]),
        URL_RULES,
        FAST_PROPAGATION_CONFIG,
    )
    assert_same_rows(
        collect_rows(classified_df.drop("trust", "distrust")),
        [(page_id, *case[1:]) for page_id, case in cases],
    )
    assert "Python" not in get_executed_plan(classified_df)


def test_hosts_are_penalized_for_outbound_links_only(spark):
    padding = "<p>filler</p>" * 20_000
    html_by_host = {
        "good.test": '<a href="https://vouched.test/">',
        "bad.test": "<a href=//victim.test>",
        "farm.test": f"{padding}<A class='x' HREF='HTTP://Bad.test/page'>",
        "feeder.test": '<a href="http://farm.test">',
        "vouched.test": '<a href="http://bad.test">',
        "victim.test": '<a href="/relative"> <a data-href="http://bad.test">',
        "tout.test": '<a href="http://uncrawled.test/x">',
        "island.test": None,
    }
    rules = [
        UrlRule("allow", "good.test"),
        UrlRule("block", "bad.test"),
        UrlRule("block", "uncrawled.test", "/"),
    ]
    classified_df = classify_urls(
        pages(
            spark, [(1, f"http://{host}/", html) for host, html in html_by_host.items()]
        ),
        rules,
        FAST_PROPAGATION_CONFIG,
    )
    blocked_hosts = {
        row.host for row in classified_df.collect() if row.verdict == "block"
    }
    assert blocked_hosts == {"bad.test", "farm.test", "feeder.test", "tout.test"}


def test_scores_propagate_between_subdomains_via_parent_domain(spark):
    pages_df = pages(
        spark,
        [
            (1, "http://a.site.test/"),
            (2, "http://b.site.test/"),
            (3, "http://other.test/"),
        ],
    )
    classified_df = classify_urls(
        pages_df, [UrlRule("block", "a.site.test")], PropagationConfig(steps=2)
    )
    assert_same_rows(
        collect_rows(classified_df.select("page_id", "verdict")),
        [(1, "block"), (2, "block"), (3, "allow")],
    )


def test_scores_match_power_iteration_when_high_degree_hosts_are_split(
    spark, monkeypatch
):
    monkeypatch.setattr(url_filter, "_EDGES_PER_SLICE", 3)
    rng = np.random.default_rng(0)
    adjacency = rng.random((30, 30)) < 0.1
    seeds = (rng.random((30, 2)) < 0.2).astype(float)
    adjacency[0] = adjacency[:, 1] = True
    edges_df = create_literal_df(
        spark,
        np.argwhere(adjacency).astype(str).tolist() * 2,
        "host string, target string",
    )
    seeds_df = create_literal_df(
        spark,
        [(str(i), *row) for i, row in enumerate(seeds)],
        "host string, a double, b double",
    )
    scores_df = compute_host_scores(
        edges_df,
        seeds_df.toDF("host", "trusted", "blocked"),
        PropagationConfig(steps=6),
    )

    np.fill_diagonal(adjacency, False)
    expected = []
    for graph, seed in zip((adjacency, adjacency.T), seeds.T):
        scores = seed
        for _ in range(6):
            scores = seed + 0.85 * (scores / np.maximum(graph.sum(axis=1), 1)) @ graph
        expected.append(scores.tolist())
    assert_same_rows(collect_rows(scores_df), zip(map(str, range(30)), *expected))


@pytest.mark.parametrize("rules", [URL_RULES, []])
def test_empty_input_returns_no_rows(spark, rules):
    assert classify_urls(pages(spark, []), rules, FAST_PROPAGATION_CONFIG).isEmpty()
