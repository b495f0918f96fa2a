"""Language-model losses against a plain calculation, and their use on odd texts."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerolake.llm import cross_entropy
from aerolake.llm.cross_entropy import document_scores, score_texts, train


def plain(text, texts, target):
    """Mean loss with all words of two or more uses known."""
    corpora = [[t.lower().split() for t, good in zip(texts, target) if t and (good or not only)] for only in (True, False)]
    counts = [(Counter(w for ws in c for w in ws), Counter(p for ws in c for p in zip(ws, ws[1:]))) for c in corpora]
    vocabulary = {w for w, n in counts[1][0].items() if n > 1}
    words, out = text.lower().split(), []
    for single, pair in counts:
        total = sum(single.values())
        unknown = total - sum(single[w] for w in vocabulary)
        loss = 0
        for i, w in enumerate(words):
            p = ((single[w] if w in vocabulary else unknown) + 1) / (total + len(vocabulary) + 1)
            h = words[i - 1] if i else None
            if i and h in vocabulary and w in vocabulary and single[h]:
                both = pair[h, w] if counts[1][1][h, w] > 1 else 0
                p = 0.7 * both / single[h] + 0.3 * p
            loss -= math.log(p)
        out.append(loss / len(words))
    return out


@pytest.mark.parametrize("frequent", [1 << 20, 50])
def test_matches_plain_calculation(spark, monkeypatch, frequent):
    monkeypatch.setattr(cross_entropy, "FREQUENT", frequent)
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["A", "b", "c", "d", "é"] if i % 3 else ["a", "x", "y%d" % i], k=rng.randrange(1, 50))) for i in range(90)]
    texts += [None, "", texts[0]]
    target = [i % 3 == 0 for i in range(len(texts))]
    df = spark.createDataFrame([(i, t, g or None, 0) for i, (t, g) in enumerate(zip(texts, target))], "doc_id int, text string, target boolean, difference int")
    got = sorted(score_texts(df, train(df)).collect(), key=lambda r: r.doc_id)
    for r in got:
        want = plain(r.text, texts, target) if r.text else [0, 0]
        assert [r.target_loss, r.background_loss] == pytest.approx(want) and r.difference == pytest.approx(want[0] - want[1])
    assert max(r.difference for r in got[:90:3]) < min(r.difference for r in got[1:90:3])
    assert score_texts(df.where("false"), train(df.where("false"))).count() == 0


def test_rare_words_stay_known_in_a_large_corpus(spark):
    # One text of 2.2 million words, so that a word used twice makes up less than one in a million.
    texts = ["rare word", "rare word", "unseen pair", " ".join(["much"] * 2_200_000)]
    df = spark.createDataFrame([(i, t, i == 0) for i, t in enumerate(texts)], "doc_id int, text string, target boolean")
    got = {r.doc_id: r for r in score_texts(df, train(df)).drop("text").collect()}
    want = plain(texts[0], texts, [True, False, False, False])
    assert [got[0].target_loss, got[0].background_loss] == pytest.approx(want) and got[3].n_tokens == 2_200_000
    assert got[0].background_loss < got[2].background_loss


def test_new_texts_are_not_likely(spark):
    texts = ["much like this text"] * 5 + ["not much like that one"] * 5
    known = spark.createDataFrame([(t, i < 5) for i, t in enumerate(texts)], "text string, target boolean")
    model = train(known)
    new = score_texts(spark.createDataFrame([("never seen words here",)], "text string"), model).first()
    assert new.target_loss == new.background_loss > max(r.background_loss for r in score_texts(known, model).collect())


def test_a_block_sends_each_bigram_once_in_few_bytes():
    rng = random.Random(5)
    texts = [" ".join("w%d" % rng.randrange(3000) if rng.random() < .5 else "the" for _ in range(500)) for _ in range(300)]
    block = pa.table({"block": [7] * len(texts), "text": texts, "target": [i % 2 == 0 for i in range(len(texts))]})
    sent = cross_entropy._pieces(4, True, True)(block)["grams"].to_pylist()
    distinct = len({p for t in texts for p in zip(["", *t.split()], t.split())})
    assert len(sent) == 4 and sum(len(cross_entropy._sorted_numbers(x)) for x in sent) == distinct
    assert sum(map(len, sent)) < 7 * distinct


def test_labels_joined_by_block_mark_the_same_texts(spark, scratch):
    rng = random.Random(6)
    texts = [(i % 50 or None, " ".join(rng.choices("abcdefgh", k=rng.randrange(20)))) for i in range(60)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i % 40 or None, i % 3) for i in range(50)], "doc_id long, quality int")
    documents.write.parquet(f"{scratch}/documents.parquet")
    labels.write.parquet(f"{scratch}/labels.parquet")
    good = labels.where("quality = 1").select("doc_id", F.lit(True).alias("target")).distinct()
    want = score_texts(documents, train(documents.join(good, "doc_id", "left"))).drop("text")
    order = lambda df: sorted(map(tuple, df.collect()), key=lambda r: (r[0] or 0, *r[1:]))
    got, want = order(document_scores(spark, scratch)), order(want)
    assert len(got) == 60 and all(a[:2] == b[:2] and a[2:] == pytest.approx(b[2:]) for a, b in zip(got, want, strict=True))
