"""Forward-backward against enumeration, held-out accuracy, and texts without words."""

import itertools
import os

import numpy as np
import pytest

from aerolake.llm import language
from aerolake.llm.language import document_languages, fit, identify, marginals, train


def test_marginals_by_enumeration():
    rng = np.random.default_rng(5)
    for n in range(1, 8):
        scores, steps = rng.normal(size=(n, 3)), rng.normal(size=(3, 3))
        want = np.zeros((n, 3))
        for path in itertools.product(range(3), repeat=n):
            p = np.exp(sum(scores[i, y] for i, y in enumerate(path)) + sum(steps[a, b] for a, b in itertools.pairwise(path)))
            want[np.arange(n), path] += p
        assert np.allclose(marginals(scores, steps), want / want.sum(axis=1, keepdims=True))


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held = [r for r in got.collect() if r.held_out]
    assert got.count() == 1000 and sum(r.lang_pred == r.lang for r in held) > 0.95 * len(held)


def test_odd_texts(spark):
    model = fit([("the cat and the dog", "en"), ("le chat et le chien", "fr")] * 20)
    texts = [None, "", "12 #", "the dog " * 3000, "LE CHIEN!"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, score string")
    assert [r.lang_pred for r in identify(df, model).orderBy("doc_id").collect()] == ["und", "und", "und", "en", "fr"]
    assert identify(df.where("false"), model).count() == 0
    assert {r.lang_pred for r in identify(df, fit([])).collect()} == {"und"}


def test_many_languages_long_texts_and_long_words(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    word = lambda i: (letters[i % 26] + letters[i // 26] + letters[(i * 7) % 26]) * 2
    texts = [(" ".join([word(i)] * 12), f"l{i:02}") for i in range(70) for _ in range(2)] + [("zebra quagga " * 4000, "long")]
    model = train(spark.createDataFrame(texts, "text string, lang string"))
    assert len(model.labels) == 71
    df = spark.createDataFrame([("quagga zebra",), (word(69),)], "text string")
    assert [r.lang_pred for r in identify(df, model).collect()] == ["long", "l69"]
    assert len(model.features(["a" * 100 + "xyz"])[0]) > len(model.features(["a" * 100])[0])


@pytest.mark.parametrize("count", [2, 5, 30])
def test_texts_together_as_each_alone(monkeypatch, count):
    rng = np.random.default_rng(2)
    sizes = np.array([1, 40, 7, 8, 9, 1, 23, 16])
    scores, steps = 9 * rng.normal(size=(sizes.sum(), count)), rng.normal(size=(count, count))
    alone = np.concatenate([marginals(s, steps) for s in np.split(scores, np.cumsum(sizes)[:-1])])
    for stretch in (1, 3, 8, 512):
        monkeypatch.setattr(language, "STRETCH", stretch)
        assert np.allclose(marginals(scores, steps, sizes), alone)
