"""Tests for URL filtering. All hosts are fictional."""

import random
import re

import numpy as np
import pytest

from rosterflow.llm import propagation
from rosterflow.llm.url_filter import (
    filter_urls,
    host_links,
    match_rules,
    score_hosts,
    select_seed_hosts,
)
from tests.llm.support import with_conflicting_columns, create_corpus_df, table
from tests.support import explain_plan, collect_sorted_tuples


def make_page_with_links(host: str, *targets: str) -> tuple[str, str]:
    return f"https://{host}/", "".join(
        f'<a href="https://{target}/x">link</a>' for target in targets
    )


def test_selects_longest_rule_matching_host_and_path(spark):
    cases = {
        "https://A.Example.NET/en/1?x=/y#z": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net": ("example.net", "", None, None),
        "http://example.net?/en/": ("example.net", "", None, None),
        "http://example.net:80/": ("example.net:80", "/", None, None),
        "http://planet/": ("planet", "/", None, None),
        "http://x.example.com/de/": (
            "x.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "http://example.com/de": ("example.com", "/de", None, None),
        "x ://É.org/fr/a\nb://c.net/": (
            "É.org",
            "/fr/a\nb://c.net/",
            "org/fr/",
            "allow",
        ),
        "example.net/en/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    matched_df = match_rules(
        with_conflicting_columns(create_corpus_df(spark, enumerate(cases), "pages"))
    )
    assert collect_sorted_tuples(matched_df) == [
        (page_id, *expected) for page_id, expected in enumerate(cases.values())
    ]


def test_host_links_counts_only_followable_cross_host_links(spark):
    html = f"""<A class=x HREF = 'HTTP://B.test/a'>1</A> <a href=//c.test?q>2</a> <a href="https://b.test">again</a>
        <a href="/local">3</a> <a href="https://a.test/self">4</a> <a href="mailto:x@d.test">5</a>
        <a rel="noopener nofollow" href="https://e.test/">6</a> <!-- <a href="https://f.test/"> -->
        <script>'<a href="https://g.test/">'</script> <a data-href="https://h.test/"> {"<p>long</p>" * 50_000}"""
    rows = [
        (1, "https://a.test/", html),
        (2, *make_page_with_links("a.test", "b.test")),
        (3, None, html),
        (4,),
    ]
    pages_df = create_corpus_df(spark, rows, "pages")
    assert collect_sorted_tuples(host_links(pages_df)) == [
        ("a.test", "b.test", 2),
        ("a.test", "c.test", 1),
    ]


def test_selects_seeds_by_host_name_and_majority_rule_match(spark):
    urls = [
        "casino-win.org/fr/",
        "roads.org/fr/",
        "a.example.net/en/",
        "a.example.net/es/",
        "b.net/",
        "plain.test/",
    ]
    pages_df = create_corpus_df(
        spark,
        [(page_id, f"https://{url}") for page_id, url in enumerate(urls)],
        "pages",
    )
    assert collect_sorted_tuples(select_seed_hosts(match_rules(pages_df))) == [
        ("b.net", False),
        ("casino-win.org", False),
        ("roads.org", True),
    ]


def test_pagerank_matches_exact_solution_with_hubs_and_dangling_nodes(
    spark, monkeypatch
):
    monkeypatch.setattr(propagation, "EDGES_PER_PART", 4)
    rng = random.Random(1)
    num_nodes = 30
    damping = 0.6
    weights = np.zeros((num_nodes, num_nodes))
    for node in range(20):
        weights[node, rng.sample(range(num_nodes), 25 if node == 0 else 4)] = (
            rng.randint(1, 5)
        )
    weights[0, 1] = 40
    restart = np.bincount([0, 0, 0, 7], minlength=num_nodes) / 4
    transition_matrix = np.array(
        [row / row.sum() if row.any() else restart for row in weights]
    )
    expected = np.linalg.solve(
        np.eye(num_nodes) - damping * transition_matrix.T, (1 - damping) * restart
    )

    edge_rows = [
        ("g", int(src), int(dst), weights[src, dst])
        for src, dst in np.argwhere(weights)
    ]
    edges_df = table(
        spark, "graph string, node int, target int, weight double", edge_rows
    )
    seeds_df = table(
        spark,
        "graph string, node int, weight int",
        [("g", 0, 3), ("g", 7, 1), ("edgeless", 5, 1)],
    )
    ranks = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(
            propagation.personalised_pagerank(edges_df, seeds_df, damping)
        )
    }
    assert [ranks.get(("g", node), 0) for node in range(num_nodes)] == pytest.approx(
        expected, abs=1e-3
    )
    assert ranks["edgeless", 5] == 1


def test_distrust_propagates_from_blocked_hosts_along_inbound_links_only(spark):
    pages = [
        (1, *make_page_with_links("good.test", "friend.test")),
        (2, *make_page_with_links("friend.test", "bad.test")),
        (3, *make_page_with_links("bad.test", "victim.test")),
        *[(4, *make_page_with_links("farm.org", "bad.test"))] * 2,
        (5, *make_page_with_links("feeder.test", "farm.org")),
        (6, *make_page_with_links("victim.test")),
        (7, "https://farm.org/fr/allowed", None),
        (8, *make_page_with_links("island.test")),
        (None, None, None),
    ]
    seeds_df = table(
        spark,
        "host string, trusted boolean",
        [("good.test", True), ("bad.test", False), (None, True)],
    )
    result_df = filter_urls(
        with_conflicting_columns(create_corpus_df(spark, pages, "pages")),
        seeds=seeds_df,
        tolerance=0.3,
    )
    blocked_ids = {3, 4, 5}
    assert collect_sorted_tuples(result_df, "page_id", "verdict") == [
        (id, "block" if id in blocked_ids else "allow")
        for id in (None, 1, 2, 3, 4, 4, 5, 6, 7, 8)
    ]
    assert not re.search("Python|Arrow|Pandas", explain_plan(result_df))


@pytest.mark.parametrize("farms", [1, 2_000])
def test_distrust_converges_with_many_seeds_regardless_of_fan_out(spark, farms):
    edges = [
        edge
        for farm in range(farms)
        for edge in [("feeder", f"farm{farm}", 1), (f"farm{farm}", "bad", 1)]
    ]
    blocked_seeds = [
        (host, False) for host in ["bad", *(f"lone{i}" for i in range(10_000))]
    ]
    links_df = table(spark, "host string, target string, weight int", edges)
    scores_df = score_hosts(
        links_df, table(spark, "host string, trusted boolean", blocked_seeds)
    )
    damping = propagation.DAMPING
    expected_distrust = pytest.approx(
        damping**2 / (len(blocked_seeds) + damping + damping**2), rel=1e-3
    )
    assert collect_sorted_tuples(
        scores_df.where("host = 'feeder'"), "distrust", "blocked"
    ) == [(expected_distrust, True)]


@pytest.mark.parametrize("rows", [[], [(1, "https://plain.test/", "")]])
def test_allows_all_pages_when_no_links_or_seeds_exist(spark, rows):
    assert collect_sorted_tuples(
        filter_urls(create_corpus_df(spark, rows, "pages")), "verdict"
    ) == [("allow",)] * len(rows)
