"""All hosts and pages in these tests are synthetic."""

import random

import numpy as np
import pytest

from pitchframe.llm import jobs
from pitchframe.llm.recipe import URL_RULES
from pitchframe.llm.url_filter import (
    PropagationConfig,
    Rule,
    filter_urls,
    extract_host_links,
    compute_host_reputation,
)
from tests.llm.corpus import assert_no_python_or_cross_join, with_clashing_columns
from tests.support import assert_same_rows, collect_rows


def pages(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def make_html_links(*hosts: str) -> str:
    return "".join(f'<a href="https://{host}/">more</a>' for host in hosts)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "http://A.Example.COM/en/X?q=/#f": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        "https://x.www.example.com/en/": (
            "x.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "ftp://net/es/a\nb": ("net", "/es/a\nb", "net/es/", "block"),
        "http://É.net:80/fr/": ("É.net:80", "/fr/", None, "allow"),
        "a/b://c.org#://d.com/": ("c.org", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        f"http://long.com/{'x' * 200_000}": (
            "long.com",
            f"/{'x' * 200_000}",
            "com/",
            "allow",
        ),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url, None) for page_id, url in enumerate(cases)]
    rows += [rows[0], (None, rows[1][1], "")]
    pages_df = pages(spark, rows)
    result = filter_urls(pages_df, extract_host_links(pages_df), URL_RULES)
    assert_same_rows(
        collect_rows(result.drop("trust", "distrust")),
        [(page_id, *cases[url]) for page_id, url, _ in rows],
    )
    assert_no_python_or_cross_join(result)


def test_only_absolute_hyperlinks_are_edges(spark):
    html = """<A class=x HREF='HTTP://One.org/a'> <a href=//two.org>  <a href="/own"> <a href="mailto://no.org">
              <img src="http://no.org"> <a data-href="http://no.org"> <a\nhref = "https://three.org?x">"""
    links = collect_rows(
        extract_host_links(pages(spark, [(1, "http://From.org/", html)]))
    )
    assert sorted(links) == [
        ("from.org", "one.org"),
        ("from.org", "three.org"),
        ("from.org", "two.org"),
    ]


def test_scores_match_personalized_pagerank_in_both_directions(spark):
    rng, num_hosts = random.Random(0), 40
    edges = [
        (rng.randrange(num_hosts), rng.choice([0, rng.randrange(num_hosts)]))
        for _ in range(150)
    ]
    seeds = np.array(
        [[rng.choice([0, 0, 0.5, 1.0]) for _ in range(2)] for _ in range(num_hosts)]
    )
    links = [(f"h{a}", f"h{b}") for a, b in edges] + [(None, "h1"), ("h1", "")]
    seed_rows = [(f"h{n}", *seed) for n, seed in enumerate(seeds.tolist())]
    scores = compute_host_reputation(
        spark.createDataFrame(links, "source string, target string"),
        spark.createDataFrame(seed_rows, ["host", "trust", "distrust"]),
        PropagationConfig(damping=0.5, tolerance=1e-5),
    )
    actual = {host: values for host, *values in collect_rows(scores)}
    adjacency = np.array(
        [
            [(a, b) in edges and a != b for b in range(num_hosts)]
            for a in range(num_hosts)
        ],
        dtype=float,
    )
    for direction, matrix in enumerate([adjacency, adjacency.T]):
        transition = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - 0.5 * transition.T, seeds[:, direction]
        )
        assert [
            actual.get(f"h{n}", (0, 0))[direction] for n in range(num_hosts)
        ] == pytest.approx(expected, abs=1e-3)


def test_scores_converge_on_two_host_cycle(spark):
    links = spark.createDataFrame([("a", "b"), ("b", "a")], ["source", "target"])
    seeds = spark.createDataFrame([("a", 1.0, 0.0)], ["host", "trust", "distrust"])
    trust = dict(collect_rows(compute_host_reputation(links, seeds), "host", "trust"))
    assert trust == pytest.approx(
        {"a": 1 / (1 - 0.85**2), "b": 0.85 / (1 - 0.85**2)}, rel=2e-3
    )


def test_blocks_hosts_linking_to_blocked_hosts_unless_trust_outweighs_distrust(spark):
    sites = {
        "good.edu": make_html_links("vouched.org"),
        "spam.biz": make_html_links("victim.org"),
        "farm.org": make_html_links("spam.biz", "spam.biz", "farm.org"),
        "feeder.org": make_html_links("farm.org"),
        "vouched.org": make_html_links("listed.org"),
        "listed.org": "",
        "victim.org": "",
        "alone.org": None,
    }
    pages_df = pages(
        spark,
        [
            (page_id, f"http://{host}/", html)
            for page_id, (host, html) in enumerate(sites.items())
        ],
    )
    seeds = spark.createDataFrame(
        [("listed.org", 0.0, 0.9)], ["host", "trust", "distrust"]
    )
    rules = [Rule("allow", "edu"), Rule("allow", "biz"), Rule("block", "biz")]
    result = filter_urls(pages_df, extract_host_links(pages_df), rules, seeds)
    blocked = {
        host
        for host, verdict in collect_rows(result, "host", "verdict")
        if verdict == "block"
    }
    assert blocked == {"spam.biz", "farm.org", "feeder.org", "listed.org"}


def test_allows_uniformly_linking_hosts_when_blocked_seeds_outnumber_trusted_seeds(
    spark,
):
    hosts = ["a.edu", *(f"{n}.biz" for n in range(9)), "x.org", "y.org"]
    pages_df = pages(
        spark,
        [
            (i, f"http://{host}/", make_html_links(*hosts))
            for i, host in enumerate(hosts)
        ],
    )
    rules = [Rule("allow", "edu"), Rule("block", "biz")]
    result = filter_urls(
        pages_df,
        extract_host_links(pages_df),
        rules,
        propagation=PropagationConfig(tolerance=0.5),
    )
    assert (
        collect_rows(result.filter("rule IS NULL AND distrust > 1"), "verdict")
        == [("allow",)] * 2
    )


def test_handles_empty_input_and_no_rules(spark):
    pages_df = pages(spark, [])
    assert filter_urls(pages_df, extract_host_links(pages_df), []).isEmpty()


def test_job_returns_one_verdict_per_page(spark, data_root):
    verdicts = collect_rows(
        jobs.url_verdicts(spark, str(data_root / "sf0.01")), "page_id", "verdict"
    )
    assert len(dict(verdicts)) == len(verdicts) == 250 and set(
        dict(verdicts).values()
    ) == {"allow", "block"}
