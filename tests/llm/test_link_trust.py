"""Test URL rules and host graph extraction, and check host scores against a matrix-based reference."""

import random

import numpy as np
import pytest

from rosterlake.llm.link_trust import (
    ALLOW,
    BLOCK,
    EDGES_PER_SLICE,
    PropagationConfig,
    UrlRule,
    filter_urls,
    extract_host_links,
    compute_host_scores,
)
from rosterlake.llm.queries import URL_RULES
from tests.compare import assert_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def make_page_with_links(host: str, *targets: str) -> tuple:
    return (
        0,
        f"https://{host}/",
        "".join(f'<a href="https://{target}/x">link</a>' for target in targets),
    )


def test_longest_matching_rule_takes_precedence(frame, with_clashes):
    cases = [
        (
            1,
            "HTTP://WWW.Example.NET/en/A?x=/1#y",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        (2, "http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        *[(3, "http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK)]
        * 2,
        (4, "http://badexample.net?/en/", "badexample.net", "", None, BLOCK),
        (
            5,
            "http://planet/r/http://a.net/\n",
            "planet",
            "/r/http://a.net/\n",
            None,
            ALLOW,
        ),
        (
            6,
            "://É.org/fr/" + "x" * 50_000,
            "É.org",
            "/fr/" + "x" * 50_000,
            "org/fr/",
            ALLOW,
        ),
        (
            7,
            "http://best-casino.example.com/en/",
            "best-casino.example.com",
            "/en/",
            None,
            BLOCK,
        ),
        (
            7,
            "http://alphabets.example.com:80/de/",
            "alphabets.example.com:80",
            "/de/",
            None,
            ALLOW,
        ),
        (8, "example.net/en/", "", "", None, ALLOW),
        *[(None, None, "", "", None, ALLOW)] * 2,
    ]
    verdicts_df = filter_urls(
        with_clashes(frame(PAGES_SCHEMA, *((*case[:2], None) for case in cases))),
        URL_RULES,
    )
    assert_rows(
        verdicts_df.drop("trust", "distrust"), *((case[0], *case[2:]) for case in cases)
    )


def test_extracts_edges_only_from_hyperlinks_to_other_hosts(frame):
    html = """<A class=x HREF=//B.example>1</a> <a href='http://b.example/2'>2</a> <a href="/local">3</a>
        <a href="http://a.example/">4</a> <!-- <a href="http://c.example"> --> <a data-href="http://d.example">
        <script>'<a href="http://e.example">'</script> <img src="http://f.example"> """
    pages_df = frame(
        PAGES_SCHEMA,
        (
            1,
            "http://a.example/",
            html + "text " * 50_000 + '<a\nhref = "https://g.example?q">',
        ),
    )
    assert_rows(
        extract_host_links(pages_df),
        ("a.example", "b.example"),
        ("a.example", "g.example"),
    )


@pytest.mark.parametrize("edges_per_slice", [EDGES_PER_SLICE, 2])
def test_scores_match_power_series(frame, either_scale, monkeypatch, edges_per_slice):
    monkeypatch.setattr("rosterlake.llm.link_trust.EDGES_PER_SLICE", edges_per_slice)
    rng, steps = random.Random(17), 3
    edges = {(rng.randrange(30), rng.choice([0, rng.randrange(30)])) for _ in range(90)}
    links_df = frame(
        "source string, target string", *(tuple(map(str, edge)) for edge in edges)
    )
    seeds_df = frame(
        "host string, verdict string",
        ("0", BLOCK),
        ("1", ALLOW),
        ("2", ALLOW),
        ("2", ALLOW),
    )
    actual = np.zeros((30, 2))
    adjacency = np.zeros((30, 30))
    for host, *scores in compute_host_scores(
        links_df, seeds_df, PropagationConfig(steps=steps)
    ).collect():
        actual[int(host)] = scores
    adjacency[tuple(zip(*edges))] = 1
    for scores, graph, seed_ids in zip(
        actual.T, (adjacency, adjacency.T), ([1, 2], [0])
    ):
        transition = 0.85 * graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        series = sum(
            np.linalg.matrix_power(transition, power) for power in range(steps + 1)
        )
        assert scores == pytest.approx(0.15 * series[seed_ids].sum(axis=0))


def test_penalizes_links_to_blocked_hosts_but_not_links_from_them(frame):
    links = [
        ("good", "vouched"),
        ("vouched", "bad"),
        ("feeder", "bad"),
        ("far", "feeder"),
        ("bad", "victim"),
    ]
    pages_df = frame(
        PAGES_SCHEMA,
        make_page_with_links("victim"),
        *(make_page_with_links(*link) for link in links),
    )
    verdicts_df = filter_urls(pages_df, [UrlRule(ALLOW, "good"), UrlRule(BLOCK, "bad")])
    assert {row.host for row in verdicts_df.collect() if row.verdict == BLOCK} == {
        "bad",
        "feeder",
        "far",
    }


def test_blocks_referrers_of_blocked_host_regardless_of_in_degree(frame):
    referrers = {f"feeder{i}" for i in range(3000)}
    links = [
        ("good", "vouched"),
        ("vouched", "bad"),
        ("bad", "victim"),
        ("victim",),
        ("stranger", "good"),
    ]
    pages_df = frame(
        PAGES_SCHEMA,
        *(make_page_with_links(host, "bad") for host in referrers),
        *(make_page_with_links(*link) for link in links),
    )
    verdicts_df = filter_urls(pages_df, [UrlRule(ALLOW, "good"), UrlRule(BLOCK, "bad")])
    assert {row.host for row in verdicts_df.collect() if row.verdict == BLOCK} == {
        "bad",
        *referrers,
    }


def test_empty_pages_and_rules(frame):
    assert filter_urls(frame(PAGES_SCHEMA), []).collect() == []
