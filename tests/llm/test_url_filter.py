"""URL rules against plain string tests, and the propagation of trust against a dense matrix. All
addresses are made up."""

import re

import numpy as np
import pytest

from tidelake.llm.url_filter import DAMPING, RULES, STEPS, filter_urls, host_scores, judged, placed, spread

URLS = [None, "", "example.com/en/1", "http://example.com/en/1", "https://WWW.Example.COM/en/2?x=://a", "ftp://a.example.com/en",
        "https://a.example.com/en/#top", "http://example.com", "http://net/es/", "http://spain.net/es/3", "http://b.net/EN/",
        "http://notexample.com/en/", "http://xcom/", "//example.com/en/", "http://user@b.net:80/fr/", "http://É.com/", "http://?a/b",
        "http://" + "a." * 5000 + "com/en/"]


def expected(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0]))
            and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


def test_longest_rule_decides(spark):
    pages = spark.createDataFrame([(i, u, None, 1) for i, u in enumerate(URLS)], "page_id long, url string, html string, rule int")
    rows = filter_urls(pages, RULES).collect()
    assert len(rows) == len(URLS)
    for r in rows:
        assert (r["host"], r["path"], r["rule"]) == expected(URLS[r["page_id"]])
        assert r["verdict"] == RULES.get(r["rule"], "allow")
    assert filter_urls(pages.limit(0), RULES).isEmpty()
    assert {r["verdict"] for r in filter_urls(pages, {}).collect()} == {"allow"}


def test_ranks_equal_those_of_a_dense_matrix(spark):
    rng = np.random.default_rng(4)
    links = rng.integers(0, 4, (12, 12)) * (rng.random((12, 12)) < 0.3)
    weights = np.where(np.arange(12) % 5 == 0, 0.5, 0.0)
    shares = links / np.maximum(links.sum(axis=1, keepdims=True), 1)
    wave = (1 - DAMPING) * weights
    ranks = wave.copy()
    for _ in range(STEPS):
        wave = DAMPING * wave @ shares
        ranks += wave
    seeds = spark.createDataFrame([("trust", str(i), float(w)) for i, w in enumerate(weights) if w], "kind string, host string, weight double")
    edges = spark.createDataFrame([("trust", str(i), str(j), int(links[i, j])) for i, j in zip(*np.nonzero(links))],
                                  "kind string, host string, to string, n long")
    got = {int(r["host"]): r["rank"] for r in spread(seeds, edges).collect()}
    assert got == pytest.approx({i: r for i, r in enumerate(ranks) if r}, abs=1e-12)


def page(i, url, *links):
    return i, url, "<p>" + "".join(f'<A class=x\nHREF = "{link}">there</A>' for link in links)


def test_trust_follows_links_and_distrust_goes_back(spark):
    pages = spark.createDataFrame([
        page(1, "http://good.com/", "https://friend.org/a?b", "/own"),
        page(2, "http://friend.org/"),
        page(3, "http://farm.org/1", "//Bad.test/", "http://bad.test/2"), page(4, "http://farm.org/2"),
        page(5, "http://lonely.org/"),
        page(6, "http://half.com/", "http://bad.test/", "http://half.org/"), page(9, "http://half.org/"),
        (7, "http://odd.org/", "<a " * 200_000 + "href"), (8, "http://odd.org/", None),
    ], "page_id long, url string, html string")
    rules = {"com/": "allow", "test/": "block"}
    got = {r["page_id"]: r["verdict"] for r in filter_urls(pages, rules).collect()}
    assert got == {1: "allow", 2: "allow", 3: "block", 4: "block", 5: "allow", 6: "allow", 7: "allow", 8: "allow", 9: "allow"}
    table = spark.createDataFrame(list(rules.items()), "rule string, verdict string")
    scores = {r["host"]: r for r in host_scores(judged(placed(pages), table), table).collect()}
    assert scores["friend.org"]["trust"] > 0 == scores["friend.org"]["distrust"]
    assert scores["bad.test"]["distrust"] > scores["farm.org"]["distrust"] > 0
