"""Removal of repeated passages against a brute-force search over all windows."""

import hashlib
import random
import re

import pytest

from aerolake.llm.repeats import remove_repeats

WORD = re.compile("[^\x20\x09-\x0d]+")


def brute_force(texts, window):
    places = {}
    words = [WORD.findall(t or "") for t in texts]
    for d, ws in enumerate(words):
        for i in range(len(ws) - window + 1):
            places.setdefault(tuple(ws[i:i + window]), []).append((d, i))
    gone = [set() for _ in texts]
    for found in places.values():
        if len(found) > 1:
            for d, i in found:
                gone[d].update(range(i, i + window))
    return [(len(ws), len(g), hashlib.sha256(" ".join(w for i, w in enumerate(ws) if i not in g).encode()).hexdigest())
            for ws, g in zip(words, gone)]


@pytest.mark.parametrize("window", [3, 12, 35])
def test_matches_brute_force(spark, window):
    rng = random.Random(window)
    word = lambda: rng.choice(["the", "of", "Ä", "x\xa0y", "a"]) + str(rng.randrange(40))
    passages = [[word() for _ in range(rng.randrange(window - 2, 3 * window))] for _ in range(12)]
    texts = [None, "", " \n\t", "one", "a " * 200, "a b " * 90]
    for _ in range(120):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            parts += rng.choice(passages) if rng.random() < 0.5 else [word() for _ in range(rng.randrange(60))]
        texts.append(rng.choice([" ", "\n", " \t "]).join(parts))
    texts += texts[:30] + ["  " + texts[20]]
    df = spark.createDataFrame([(i if i % 7 else None, i, t, "kept") for i, t in enumerate(texts)],
                               "doc_id long, at long, text string, key string")
    got = {r.at: r for r in remove_repeats(df, window).collect()}
    assert len(got) == len(texts)
    for i, want in enumerate(brute_force(texts, window)):
        assert (got[i].n_words, got[i].n_removed, got[i].kept_sha256) == want, texts[i]
        assert got[i].key == "kept" and (texts[i] is None) == (got[i].kept_text is None)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(df).count() == 0
