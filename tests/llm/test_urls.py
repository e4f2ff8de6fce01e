"""Verdicts on urls against a direct computation; all urls are invented."""

import re

import numpy as np

from saleslake.llm import urls

RULES = [urls.Rule("allow", "com", "/"), urls.Rule("block", "shop.com", "/en/"), urls.Rule("allow", "www.shop.com", "/en/")]
PAGES = [
    "http://shop.com/en/1", "https://WWW.Shop.com/en/1?x=/de/", "https://shop.com/de/", "http://workshop.com/en/", "http://shop.com",
    "http://a.org/x/y/z.html", "http://b.a.org/x/y/", "http://b.a.org/x/y", "http://a.org/x/yy", "http://ba.org/x/y/", "ftp://c.net?q=/x#y", "http://c.net#a/b",
    "http://É.net/É/1", "no scheme", "", None, "x://y://z/", "http://d.org" + "/a" * 5000, "http://" + "e." * 5000 + "org/", "http://a.org//x/", "http://a.org/\n/x",
]
LISTED = [("a.org", "/x/y/"), ("b.a.org", "/x/y"), ("c.net", ""), ("é.net", "/"), ("d.org", "/a/a/"), (None, "/"), ("gone.org", "/"), ("a.org", "/x/y/")]


def parts(url):
    if "://" not in (url or ""):
        return "", ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    return "".join(c.lower() if c.isascii() else c for c in host), path


def below(host, domain):
    return host == domain or host.endswith("." + domain)


def direct(url):
    host, path = parts(url)
    fitting = [r for r in RULES if below(host, r.host) and path.startswith(r.path)]
    if fitting:
        rule = max(fitting, key=lambda r: len(r.host + r.path))
        return host, path, rule.host + rule.path, rule.verdict
    hit = any(h is not None and below(host, h) and (path.startswith(p) if p.endswith("/") else path == p) for h, p in LISTED)
    return host, path, None, "block" if hit else "allow"


def judged(spark, pages, listed):
    table = spark.createDataFrame([(k, u, "x") for k, u in enumerate(pages)], "page_id long, url string, keys string")
    return sorted(tuple(r) for r in urls.judge(table, RULES, spark.createDataFrame(listed, "host string, path string")).collect())


def test_verdicts_equal_a_direct_computation(spark):
    expected = [(k, *direct(u)) for k, u in enumerate(PAGES)]
    assert {row[4] for row in expected if row[3] is None} == {"allow", "block"}
    assert judged(spark, PAGES, LISTED) == expected


def test_long_list_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(urls, "PASS_BYTES", 500)
    monkeypatch.setattr(urls, "SHARD_KEYS", 1000)
    pages = [f"http://s{k % 50}.org/{k}" for k in range(6000)]
    listed = [(f"s{k % 50}.org", f"/{k}") for k in range(0, 6000, 3)]
    assert [row[4] for row in judged(spark, pages, listed)] == ["block" if k % 3 == 0 else "allow" for k in range(6000)]


def test_empty_tables(spark):
    assert judged(spark, [], LISTED) == []
    assert judged(spark, ["http://a.org/x/y/"], []) == [(0, "a.org", "/x/y/", None, "allow")]


def test_cascade_tells_all_keys_apart():
    digests = np.random.default_rng(1).integers(0, 2**63, (20_000, 2), dtype=np.uint64)
    for n in (0, 1, 300, 10_000, 20_000):
        levels = urls.build_levels(digests[:n], digests[n:])
        assert (urls.in_cascade(digests, levels) == (np.arange(20_000) < n)).all()
        assert sum(len(bits) for _, bits in levels) <= 2 * n + 100
