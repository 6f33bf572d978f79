"""URL rules against trying every rule on every URL; the URLs are made up for the tests."""

import re

from strata.llm.url_filter import RULES, judge_urls, rule_table

URLS = [None, "", "no scheme", "http://", "http://com", "https://COM/", "http://www.Example.com/en/1?x=/fr/",
        "http://example.com/en/", "http://example.com/en", "http://a.example.com/en/x#y", "http://badexample.com/en/1",
        "http://x.net/es/a", "http://x.net?/es/", "http://net/fr/", "http://x.net/de/a", "ftp://É.com/É/", "a://b://c.com/",
        "http://x.org:80/en/", "http://com./", "http://.com/"]


def brute(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.sub("[A-Z]", lambda m: m[0].lower(), re.match(r"[^/?#]*", rest)[0])
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    fits = [(len(h + p), len(h), v == "block", h + p, v) for v, h, p in rules
            if ("." + host).endswith("." + h) and path.startswith(p)]
    best = max(fits, default=(0, 0, 0, None, "allow"))
    return url, host, path, best[3], best[4]


def test_same_as_trying_every_rule(spark):
    more = [*RULES, ("block", "com", "/"), ("block", "b.example.com", "/"), ("allow", "example.com", "/en/x/y/")]
    pages = spark.createDataFrame([(u,) for u in URLS * 2], "url string")
    for rules in (RULES, more, [("block", "org:80", "/en/")]):
        got = judge_urls(pages, rule_table(spark, rules)).collect()
        assert sorted(map(repr, map(tuple, got))) == sorted(repr(brute(u, rules)) for u in URLS * 2)


def test_no_rules_no_pages_and_clashing_columns(spark):
    pages = spark.createDataFrame([("http://a.com/", "mine", 3)], "url string, verdict string, short int")
    assert [tuple(r) for r in judge_urls(pages, rule_table(spark, [])).collect()] == [
        ("http://a.com/", 3, "a.com", "/", None, "allow")]
    assert judge_urls(pages.limit(0), rule_table(spark, RULES)).count() == 0
