"""Source mixing: weights meet their target, and the reading list fills the budget fairly."""

import math
import random
from collections import Counter, defaultdict

import pytest

from aerolake.llm import mixing
from aerolake.llm.mixing import find_exponent, mix_sources


@pytest.fixture
def documents(spark):
    rng = random.Random(4)
    data = [(i, rng.choice(["big"] * 12 + ["mid"] * 4 + ["low", None]), "w " * rng.randrange(1, 40), "x") for i in range(1500)]
    data += [(2000, "low", None, "x"), (2001, "low", " ", "x"), (2002, "void", "", "x"), *data[:3]]
    return spark.createDataFrame(data, "doc_id int, source string, text string, block string")


def test_exponents(spark):
    tokens = [5000, 900, 70, 70, 3]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(tokens)], "source string, tokens long")

    def weights(a):
        powers = [(t / sum(tokens)) ** a for t in tokens]
        return [p / sum(powers) for p in powers]
    a = find_exponent(df, None, entropy=0.8)
    assert -sum(w * math.log(w) for w in weights(a)) == pytest.approx(0.8 * math.log(5), abs=1e-4)
    a = find_exponent(df, sum(tokens), repeats=3.0)
    assert max(w * sum(tokens) / t for w, t in zip(weights(a), tokens)) == pytest.approx(3.0, abs=1e-4)
    assert find_exponent(df.where("source = '0'"), 10, entropy=0.9) == 1.0


def test_reading_list(documents, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 50)
    total = sum(len(r.text.split()) for r in documents.where("text is not null").collect())
    got = mix_sources(documents, budget=2 * total, entropy=0.97).collect()
    read, weight = Counter(), {}
    times = defaultdict(Counter)
    for r in got:
        read[r.source] += r.n_tokens
        weight[r.source] = r.weight
        times[r.source][r.doc_id] += 1
        assert 0 <= r.place < 1 and r.block == "x"
    assert set(read) == {"big", "mid", "low", None} and sum(weight.values()) == pytest.approx(1)
    for source, n in read.items():
        assert 0 <= n - weight[source] * 2 * total < 40  # the last document may pass the budget
        once = [n for d, n in times[source].items() if d > 2]
        assert max(once) - min(once) <= 1
    assert len({r.place for r in got if r.source == "big"}) == sum(times["big"].values())


def test_same_list_again_and_empty_table(documents):
    a, b = (sorted(map(str, mix_sources(documents).collect())) for _ in range(2))
    assert a == b
    assert mix_sources(documents.where("false")).count() == 0


def test_tiny_source_is_not_read_without_end(spark):
    df = spark.createDataFrame([("big", "w " * 300_000, {"a": 1}), ("tiny", "one", {"a": 1})], "source string, text string, extra map<string,int>")
    got = mix_sources(df).collect()
    assert sum(r.source == "tiny" for r in got) <= 4 and any(r.source == "big" for r in got)
    assert got[0].extra == {"a": 1}
