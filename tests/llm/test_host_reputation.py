"""URL rules and host reputation on made-up addresses."""

from math import comb

import numpy as np
import pytest

from dockflow.llm import host_reputation as H


def test_quantiles_equal_binomial_sums():
    a, b = np.array([1, 3, 40, 2, 900]), np.array([1, 7, 2, 60, 1500])
    for p in (0.05, 0.5, 0.99):
        for x, i, j in zip(H.beta_quantile(p, a.astype(float), b.astype(float)), a.tolist(), b.tolist()):
            n = i + j - 1
            below = sum(comb(n, k) * x ** k * (1 - x) ** (n - k) for k in range(i, n + 1)) if n < 1000 else None
            assert below is None or below == pytest.approx(p, abs=1e-9)
    draws = np.random.default_rng(1).beta(0.3, 0.7, 400_000)
    assert np.mean(draws < H.beta_quantile(0.2, np.array([0.3]), np.array([0.7]))[0]) == pytest.approx(0.2, abs=0.005)


def pages(spark, counts):
    """(url, bad) rows: ``counts`` gives bad and good pages of each host."""
    rows = [(f"http://{h}/{k}", k < bad) for h, (bad, good) in counts.items() for k in range(bad + good)]
    return spark.createDataFrame([*rows, ("http://new.farm.org/x", None)], "url string, bad boolean")


def test_hosts_lean_on_their_domain(spark):
    farm = {f"s{i}.farm.org": (18, 2) for i in range(8)}
    fair = {f"s{i}.fair{i % 5}.com": (1, 30) for i in range(20)}
    rated = {r.host: r for r in H.rate_hosts(pages(spark, farm | fair | {"x.farm.org": (1, 0), "x.fair1.com": (1, 0)})).collect()}
    assert all(r.alpha > 0 and r.beta > 0 and 0 <= r.bound <= r.share <= 1 for r in rated.values())
    # One bad page says more beside bad neighbours than beside good ones.
    assert rated["x.farm.org"].share > 0.7 > 0.4 > rated["x.fair1.com"].share
    assert rated["new.farm.org"].n == 0 and rated["new.farm.org"].share > 0.6
    assert rated["s1.farm.org"].bound > H.MAX_BAD_SHARE > rated["s1.fair1.com"].bound
    judged = H.judge_urls(
        spark.createDataFrame([("http://s1.farm.org/a",), ("http://s1.fair1.com/a",), ("http://never.seen/a",)], "url string"),
        H.rate_hosts(pages(spark, farm | fair)), spark.createDataFrame([], "host string, path string, verdict string"))
    assert {r.host: r.verdict for r in judged.collect()} == {"s1.farm.org": "block", "s1.fair1.com": "allow", "never.seen": "allow"}


def test_registered_domains(spark):
    hosts = ["a.b.example.co.uk", "example.com:8080", "me@www.example.de", "10.0.0.1:80", "localhost", "", "[::1]:5", "co.uk"]
    found = H._suffix_and_domain(spark.createDataFrame([(h,) for h in hosts], "host string")).collect()
    assert {r.host: (r.suffix, r.domain) for r in found} == {
        "a.b.example.co.uk": ("co.uk", "example.co.uk"), "example.com:8080": ("com", "example.com"),
        "me@www.example.de": ("de", "example.de"), "10.0.0.1:80": ("", "10.0.0.1"), "localhost": ("localhost", "localhost"),
        "": ("", ""), "[::1]:5": ("", "[::1]"), "co.uk": ("co.uk", "co.uk")}


def test_the_longest_rule_decides(spark):
    urls = {1: "HTTP://Www.Example.NET/en/1?x", 2: "http://example.net/EN/", 3: "http://notexample.net#/en/", 4: "x://a.example.net/en/",
            5: None, 6: "no scheme", 7: "http://net/", 8: "a://b://c/d", 9: "", 10: "http://\u0130.net/\n?"}
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/", "allow")]
    judged = H.judge_urls(
        spark.createDataFrame([(i, u, 7) for i, u in urls.items()], "page_id long, url string, host int"),
        H.rate_hosts(spark.createDataFrame([(u, None) for u in urls.values()], "url string, bad boolean")),
        spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged} == {
        1: ("www.example.net", "/en/1", "example.net/en/", "allow"), 2: ("example.net", "/EN/", "net/", "block"),
        3: ("notexample.net", "", None, "allow"), 4: ("a.example.net", "/en/", "example.net/en/", "allow"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("net", "/", "net/", "block"), 8: ("b:", "//c/d", None, "allow"),
        9: ("", "", None, "allow"), 10: ("\u0130.net", "/\n", "net/", "block")}
    empty = H.rate_hosts(spark.createDataFrame([], "url string, bad boolean"))
    assert empty.collect() == []
