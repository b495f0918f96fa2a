"""Verdicts on URLs against trying every rule in turn."""

import random
import re

import pytest

from aerolake.llm import url_rules
from aerolake.llm.url_rules import CRAWL_RULES, judge_urls


def brute_force(url, rules):
    parts = re.match("(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = parts.groups() if parts else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for verdict, rule in rules:
        h, slash, p = rule.partition("/")
        start = slash + p
        border = path.startswith(start) and (path == start or not start or "/" in (start[-1], path[len(start)]))
        if (host == h or host.endswith("." + h)) and border:
            fits.append((len(rule), len(h), verdict == "allow", rule, verdict))
    return (host, path, *(max(fits)[-2:] if fits else (None, "allow")))


ODD = [None, "", "example.com/en/", "http://", "://net/es/", "HTTP://WWW.Example.COM/en/a?b=/x", "http://example.com/en", "http://example.com/en/",
       "http://a.example.com/EN/", "http://notexample.com/en/", "http://x.net/es/1#a", "http://x.net?/es/", "http://É.net/fr/\n/x", "a://b://c.net/es/",
       "http://example.com:80/en/", "http://..com/", "http://com", "http://x.net/es//" + "y/" * 20000]


def judged(spark, urls, rules):
    df = spark.createDataFrame([(i, u, -1, "x") for i, u in enumerate(urls)], "at int, url string, rule int, `a.b` string")
    got = judge_urls(df.repartition(3), rules)
    assert got.columns == ["at", "url", "a.b", "host", "path", "rule", "verdict"]
    return {r.at: (r.host, r.path, r.rule, r.verdict) for r in got.collect()}


def test_crawl_rules(spark):
    got = judged(spark, ODD * 2, CRAWL_RULES)
    for i, url in enumerate(ODD * 2):
        assert got[i] == brute_force(url, CRAWL_RULES), url


@pytest.mark.parametrize("most", [url_rules.BROADCAST_CHARS, 0])
def test_many_rules_broadcast_or_joined(spark, monkeypatch, most):
    monkeypatch.setattr(url_rules, "BROADCAST_CHARS", most)
    rng = random.Random(3)
    host = lambda: ".".join(rng.choice(["a", "b", "www", "com", "net"]) for _ in range(rng.randrange(1, 4)))
    path = lambda: "".join(rng.choice(["/", "/x", "/y", "/xy"]) for _ in range(rng.randrange(4)))
    rules = [(rng.choice(["allow", "block"]), host() + path()) for _ in range(150)]
    urls = ODD[:-1] + ["http://" + host() + path() for _ in range(600)]
    table = spark.createDataFrame([*rules, (None, "com"), ("block", None)], "verdict string, rule string")
    got = judged(spark, urls, table)
    for i, url in enumerate(urls):
        assert got[i] == brute_force(url, rules), url


def test_no_rows_and_no_rules(spark):
    assert judge_urls(spark.createDataFrame([], "url string")).count() == 0
    got = judge_urls(spark.createDataFrame([("http://a.com/",)], "url string"), spark.createDataFrame([], "rule string, verdict string"), "block").first()
    assert (got.rule, got.verdict) == (None, "block")
