"""URL rules against a plain scan of all rules."""

from __future__ import annotations

import random

from crmworks.llm import url_rules

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
         ("a.example.net", "/en/x", "block"), ("", "/", "block"), ("example.com", "/de/1", "allow"), ("xample.net", "/", "allow")]


def _judge(url):
    url = url or ""
    if "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].split("#")[0].split("?")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fits)[1:]) if fits else (host, path, None, "allow")


def test_verdicts_match_scan_of_all_rules(spark):
    rng = random.Random(3)
    hosts = ["net", "example.net", "EXAMPLE.net", "a.example.net", "b.a.example.net", "example.com", "x.example.com", "org", "z.org",
             "notexample.net", "example-a.net", "com", "", "net.", "é.net", "xample.net", "a..net"]
    urls = [None, "", "no scheme", "://", "http://", "http://net", "http://net?x=/", "a://b://net/", "http://a.example.net/en/x" + "y" * 20_000]
    urls += [f"http://{rng.choice(hosts)}{rng.choice(['/', '/en/', '/en/x1', '/de/', '/de/12', '/fr/', '', '?a', '#/en/'])}"
             for _ in range(300)]
    urls += ["https://hot.example.net/en/"] * 200
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.apply_url_rules(pages, rules).collect()}
    assert got == {i: _judge(u) for i, u in enumerate(urls)}
    assert url_rules.apply_url_rules(pages.limit(0), rules).collect() == []
    assert {r.verdict for r in url_rules.apply_url_rules(pages, rules.limit(0)).collect()} == {"allow"}
