"""URL rules against a plain reading of them, and ranks against dense power iteration."""

import numpy as np

from clickweave.llm.urls import ALLOW, BLOCK, Rule, filter_urls, host_links, received_rank

RULES = [Rule(BLOCK, "net"), Rule(ALLOW, "good.net", "/en/"), Rule(BLOCK, "shop.com", "/de/"), Rule(ALLOW, "org", "/fr/")]
PAGE = "page_id bigint, url string, html string, host string"


def links(*hosts):
    return "".join(f'<a class=x href="https://{h}/p?q=1">x</a>' for h in hosts)


def test_rules_and_odd_urls(spark):
    expected = {
        "http://x.net/": ("x.net", "/", "net/", BLOCK), "https://NET/a": ("net", "/a", "net/", BLOCK),
        "https://a.Good.net/en/1?x#y": ("a.good.net", "/en/1", "good.net/en/", ALLOW), "https://good.net/En/": ("good.net", "/En/", "net/", BLOCK),
        "https://notgood.net/en/": ("notgood.net", "/en/", "net/", BLOCK), "http://x.net?a=/": ("x.net", "", None, ALLOW),
        "http://shop.com/de/": ("shop.com", "/de/", "shop.com/de/", BLOCK), "http://shop.com/fr/": ("shop.com", "/fr/", None, ALLOW),
        "x://a.org/fr/://b.net/": ("a.org", "/fr/://b.net/", "org/fr/", ALLOW), "planet/": ("", "", None, ALLOW), "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW), "http://É.org#/fr/": ("É.org", "", None, ALLOW)}
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(expected)], PAGE)
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, RULES).collect()}
    assert [found[i] for i in range(len(expected))] == list(expected.values())
    assert filter_urls(pages.limit(0), RULES).collect() == []


def test_links_between_hosts(spark):
    html = links("b.com", "b.com", "A.com") + "<a href=//C.com>x</a><a href='/own'>x</a><A HREF = 'http://d.com#x'>x</A><img src='http://e.com/'>"
    pages = spark.createDataFrame([(1, "http://a.com/1", html, None), (2, "http://a.com/2", links("b.com"), None), (3, None, links("b.com"), None)], PAGE)
    assert sorted(tuple(r) for r in host_links(pages).collect()) == [("a.com", "b.com", 2), ("a.com", "c.com", 1), ("a.com", "d.com", 1)]


def test_rank_equals_power_iteration(spark):
    rng = np.random.default_rng(3)
    weights = rng.integers(0, 3, (12, 12)) * (1 - np.eye(12, dtype=int))
    weights[5] = 0
    share = weights / np.maximum(weights.sum(1, keepdims=True), 1)
    seed = np.where(np.arange(12) < 3, 1.0, 0.0)
    rank = seed.copy()
    for _ in range(300):
        rank = seed + 0.85 * rank @ share
    edges = [("t", str(i), str(j), float(share[i, j])) for i, j in zip(*np.nonzero(share))]
    found = received_rank(spark.createDataFrame(edges, "side string, source string, target string, share double"),
                          spark.createDataFrame([("t", str(i), 1.0) for i in range(3)], "side string, host string, seed double"), tolerance=1e-4)
    got = np.zeros(12)
    for r in found.collect():
        got[int(r.host)] = r.received
    assert np.abs(got - (rank - seed)).max() < 1e-3


def test_hosts_are_judged_by_their_neighbours(spark):
    rows = [("http://spam.net/", None), ("http://promoter.com/1", links("spam.net")), ("http://promoter.com/2", None),
            ("http://far.com/", links("promoter.com")), ("http://news.org/fr/", links("cited.com")), ("http://cited.com/", links("junk.net")),
            ("http://both.com/", links("junk.net")), ("http://junk.net/", None), ("http://alone.com/", None), ("http://news.org/de/", None)]
    pages = spark.createDataFrame([(i, u, x, None) for i, (u, x) in enumerate(rows)], PAGE)
    found = {r.host + r.path: r.verdict for r in filter_urls(pages, RULES).collect()}
    blocked = {"spam.net/", "promoter.com/1", "promoter.com/2", "far.com/", "both.com/", "junk.net/"}  # not cited.com: it is trusted as much as distrusted
    assert {u for u, v in found.items() if v == BLOCK} == blocked and len(found) == len(rows)
