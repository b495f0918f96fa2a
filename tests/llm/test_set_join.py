"""Groups of the set similarity join against a brute-force comparison of all pairs."""

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from aerolake.llm import set_join
from aerolake.llm.set_join import link_documents

WORD = re.compile("[^\x20\x09-\x0d]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(ids, texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                group[root(i)] = root(j)
    members = {}
    for i in range(len(texts)):
        members.setdefault(root(i), []).append(ids[i])
    return [(len(s), min((m for m in members[root(i)] if m is not None), default=None)) for i, s in enumerate(sets)]


@pytest.mark.parametrize("frequent", [1 << 17, 300])
def test_matches_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(set_join, "FREQUENT", frequent)
    rng = random.Random(frequent)
    prose = lambda n: [rng.choice("The of a É".split()) if rng.random() < .4 else "w%d" % rng.randrange(9000) for _ in range(n)]
    line = prose(60)
    texts = [None, "", "\n ", "one", "ONE", "a b c d", "a b c d e", "É b", "é b", *[" ".join(line)] * 5]
    for base in [prose(n) for n in (8, 40, 90, 200, 200, 900)]:
        for _ in range(45):
            copy = list(base)
            for _ in range(rng.randrange(max(2, len(base) // 12))):
                copy[rng.randrange(len(copy))] = "x%d" % rng.randrange(99999)
            texts.append(" ".join(copy + (line if rng.random() < .3 else [])))
    texts += [" ".join(line + prose(30)) for _ in range(40)]
    ids = [None if i == 30 else (i * 7919) % 100003 for i in range(len(texts))]
    df = spark.createDataFrame([(i, at, t, -1) for at, (i, t) in enumerate(zip(ids, texts))], "doc_id long, at int, text string, node int")
    got = {r.at: (r.n_shingles, r.component_id) for r in link_documents(df).collect()}
    want = brute_force(ids, texts)
    assert len({c for _, c in want}) < len(texts) - 100
    for i, expected in enumerate(want):
        assert got[i] == (expected if expected[0] else (0, ids[i])), i


def test_long_lists_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(set_join, "BLOCK", 16)
    monkeypatch.setattr(set_join, "NEIGHBOURS", 4)
    rng = random.Random(8)
    words = ["w%d" % i for i in range(60)]
    texts = []
    for i in range(300):
        copy = list(words)
        for at in rng.sample(range(60), rng.randrange(3)):
            copy[at] = "x%d" % rng.randrange(10 ** 6)
        texts.append(" ".join(copy + ["y%d" % rng.randrange(10 ** 6) for _ in range(rng.randrange(0, 60, 20))]))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(df).collect()}
    assert [got[i] for i in range(300)] == brute_force(list(range(300)), texts)


def test_a_list_of_similar_sets_takes_time_by_its_length():
    def met(n):
        rng = np.random.default_rng(1)
        sketch = [rng.bytes(8) + b"\0" * 56 for _ in range(n)]
        lists = pa.RecordBatch.from_pydict({
            "shingle": np.zeros(n, np.int64), "part": np.zeros(n, np.int64), "node": np.arange(n), "group": np.arange(n),
            "n": np.full(n, 500), "at": np.zeros(n, np.int64), "sketch": pa.array(sketch, pa.binary())})
        start = time.process_time()
        pairs = sum(b.num_rows for b in set_join._near_in_lists(True)(iter([lists])))
        assert pairs == n
        return time.process_time() - start
    met(5_000)
    assert met(100_000) < 30 * max(met(10_000), 0.05)


def test_empty_table(spark):
    assert link_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
