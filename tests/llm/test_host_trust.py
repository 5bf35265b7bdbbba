"""Verdicts by rule, and propagated scores against a matrix computation."""

import numpy as np

from tessera.llm.host_trust import DAMPING, RULES, judge_pages, propagate


def test_scores_equal_matrix_steps(spark):
    rng = np.random.default_rng(3)
    n, steps = 12, 7
    links = (rng.random((n, n)) < 0.2) & ~np.eye(n, dtype=bool)
    links[0, 1:] = True
    trust, distrust = np.eye(n)[0], np.eye(n)[3]
    forward = links / np.maximum(links.sum(1, keepdims=True), 1)
    back = links.T / np.maximum(links.T.sum(1, keepdims=True), 1)
    t, d = trust, distrust
    for _ in range(steps):
        t, d = (1 - DAMPING) * trust + DAMPING * t @ forward, (1 - DAMPING) * distrust + DAMPING * d @ back
    table = spark.createDataFrame([(f"h{a}", f"h{b}") for a, b in zip(*np.nonzero(links))], "src string, dst string")
    seeds = spark.createDataFrame([("h0", 1.0, 0.0), ("h3", 0.0, 1.0)], "host string, trust double, distrust double")
    got = {r.host: (r.trust, r.distrust) for r in propagate(seeds, table, steps).collect()}
    assert all(np.allclose(got[f"h{i}"], (t[i], d[i])) for i in range(n))


def test_rules_links_and_odd_rows(spark):
    link = '<a href="{}">x</a>'.format
    rows = [
        (1, "http://bad.net/x", ""),
        (2, "HTTPS://Www.Example.NET/en/?q", link("http://friend.com/")),
        (3, "http://shady.com/a#b", link("//bad.net/y") * 2),
        (4, "http://friend.com?x", None),
        (5, None, None),
        (6, "no scheme", "<a href=/x>"),
        (7, "http://notexample.com/de/", ""),
        (8, "ftp://sub.example.com/de/a", ""),
        (8, "ftp://sub.example.com/de/a", ""),
    ]
    pages = spark.createDataFrame([(*r, "k") for r in rows], "page_id long, url string, html string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(pages, RULES).collect()}
    assert got == {
        1: ("bad.net", "/x", "net/", "block"),
        2: ("www.example.net", "/en/", "example.net/en/", "allow"),
        3: ("shady.com", "/a", None, "block"),
        4: ("friend.com", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("notexample.com", "/de/", None, "allow"),
        8: ("sub.example.com", "/de/a", "example.com/de/", "block"),
    }
    assert judge_pages(pages.limit(0), RULES).count() == 0
