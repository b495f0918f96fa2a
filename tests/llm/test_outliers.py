"""Text statistics against brute force, and the outlier test on planted junk."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from aerolake.llm import outliers
from aerolake.llm.outliers import core_factor, judge_quality, robust_distances, text_statistics

WORD = re.compile("[^\x20\x09-\x0d]+")


def brute_force(text):
    words, lines = WORD.findall(text or ""), (text or "").split("\n")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")),
            sum(bool(WORD.search(x)) and x in lines[:i] for i, x in enumerate(lines)), len(repeated))


def test_statistics(spark):
    rng = random.Random(1)
    texts = [None, "", " \n \n", "a", "a b", "a a a a", "x\x1fy\xa0z w 😀 é#", "a b c\na b c\n\n", "#*$%&|<> \r\n #"]
    texts += ["".join(rng.choice(["a", "b", "é", " ", " ", "\n", "\t", "#"]) for _ in range(rng.randrange(400))) for _ in range(150)]
    df = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id int, text string, n_words int")
    for r in text_statistics(df).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_force(texts[r.doc_id]), texts[r.doc_id]


def test_outliers(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(n))
    data = [(i, prose(rng.randrange(60, 900)), ["en", None][i % 2], "s", i) for i in range(300)]
    data += [(i, re.sub(" ", "*** ", prose(200)), "en", "s", i) for i in range(300, 320)]
    data += [(400, None, None, None, 0), (401, "", "en", "s", 0), (402, "a b " * 100, "en", "s", 0), (403, prose(80), "xx", None, 0), *data[:2]]
    got = judge_quality(spark.createDataFrame(data, "doc_id int, text string, lang string, source string, row int")).collect()
    assert len(got) == len(data)
    assert {r.doc_id for r in got if not r.kept} == {*range(300, 320), 400, 401, 402}
    assert {r.doc_id for r in got if r.base_failed} == {400, 401, 402}


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id int, text string, lang string, source string")
    assert judge_quality(df).count() == 0


@pytest.mark.parametrize("count", [1, 2, 5])
def test_scatter_of_a_core(count):
    x = np.random.default_rng(1).normal(size=(400_000, count))
    size = (x ** 2).sum(axis=1)
    core = x[size <= np.quantile(size, 0.75)]
    assert core_factor(count, 0.75) == pytest.approx(1 / core.var(), rel=0.02)


def test_normal_rows_are_as_far_as_stated(spark, monkeypatch):
    monkeypatch.setattr(outliers, "FEATURES", {c: (x, 1e-3) for c, (x, _) in outliers.FEATURES.items()})
    names = list(outliers.FEATURES)
    x = np.random.default_rng(3).normal(size=(20_000, 5)) @ np.random.default_rng(4).normal(size=(5, 5))
    rows = spark.createDataFrame([("a", *map(float, r)) for r in x], ["kind", *names])
    got = np.array([r.distance for r in robust_distances(rows, "kind", names).select("distance").collect()])
    want = np.einsum("ni,ij,nj->n", x - x.mean(axis=0), np.linalg.inv(np.cov(x.T)), x - x.mean(axis=0))
    assert np.median(got / want) == pytest.approx(1, abs=0.05) and (got > 25.7).mean() < 0.0006


def test_columns_of_any_name(spark):
    df = spark.createDataFrame([(7, "a b " * 60, "en", "s", 1.5)], "none int, text string, lang string, source string, `a.b` double")
    assert judge_quality(df).select("none", "`a.b`").first() == (7, 1.5)
