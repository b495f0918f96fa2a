"""Revisits against a plain search for the latest earlier response."""

import datetime
import random

from aerolake.llm.revisits import canonical_url, resolve_revisits


def test_canonical_urls(spark):
    same = ["http://www.Example.org:80/a/?b=2&a=1#top", "https://example.org/a?a=1&b=2&utm_source=x", "example.org/a/?ref=y&a=1&b=2"]
    df = spark.createDataFrame([(u,) for u in [*same, "http://example.org/A", None, ""]], "url string")
    got = [r[0] for r in df.select(canonical_url(df.url)).collect()]
    assert got == ["example.org/a?a=1&b=2"] * 3 + ["example.org/A", None, ""]


def test_matches_plain_search(spark):
    rng = random.Random(9)
    start = datetime.datetime(2024, 1, 1)
    data = []
    for i in range(900):
        headers = {k: v for k, v in {"ETag": rng.choice(['"a"', 'W/"a"', '"b"', None]), "Last-Modified": rng.choice(["1", "2"]),
                                     "Content-Length": str(i), "Age": str(i)}.items() if v and rng.random() < 0.8}
        url = rng.choice(["http://hot.org/"] * 6 + ["http://x.org/%d" % rng.randrange(9), None])
        data.append((i, url, None if i % 50 == 0 else start + datetime.timedelta(minutes=rng.randrange(600)), rng.choice([200, 304, 304, 404]),
                     None if i % 40 == 1 else headers, "x"))
    df = spark.createDataFrame(data, "capture_id long, url string, captured_at timestamp, status int, headers map<string,string>, page string")
    got = {r.capture_id: r for r in resolve_revisits(df).collect()}
    assert set(got) == {d[0] for d in data if d[3] == 304}
    for i, url, at, status, headers, _ in data:
        if status != 304:
            continue
        new = {k.lower(): v for k, v in (headers or {}).items()}
        before = [d for d in data if d[3] == 200 and url and d[1] == url and at and d[2] and d[2] <= at]
        if not before:
            assert (got[i].verdict, got[i].response_id) == ("none", None)
            continue
        last = max(before, key=lambda d: (d[2], d[0]))
        old = {k.lower(): v for k, v in (last[4] or {}).items()}
        keys = [k for k in ("etag", "last-modified") if k in new and k in old][:1]
        verdict = "unchecked" if not keys else "match" if new[keys[0]].removeprefix("W/") == old[keys[0]].removeprefix("W/") else "mismatch"
        assert got[i].verdict == verdict
        assert got[i].response_id == (None if verdict == "mismatch" else last[0])
        if verdict != "mismatch":
            assert got[i].headers == old | {k: v for k, v in new.items() if k != "content-length"}
    assert resolve_revisits(df.where("false")).count() == 0
