"""Ordinal regression: shared weights, ordered thresholds, held-out labels and odd texts."""

import os

import numpy as np
from pyspark.sql import functions as F

from aerolake.llm.severity import features_of, fit, grade_texts, labelled_sample, train


def test_orders_three_grades():
    rng = np.random.default_rng(7)
    x = rng.normal(size=4000)
    grades = np.digitize(2 * x + rng.logistic(size=4000), [-1.0, 2.0])
    weights, thresholds = fit(grades, np.arange(4000), np.zeros(4000, dtype=int), x, 1, decay=0)
    assert np.allclose([*weights, *thresholds], [2, -1, 2], atol=0.2)


def test_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    data = spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    learn = data.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0).select("text", F.col("toxic").alias("grade"))
    got = grade_texts(data.where(F.crc32(F.col("doc_id").cast("string")) % 5 == 0), train(learn)).collect()
    toxic, clean = [r for r in got if r.toxic], [r for r in got if not r.toxic]
    assert sum(r.grade > 0 for r in toxic) > 0.9 * len(toxic)  # some labelled texts hold no such word
    assert sum(r.grade > 0 for r in clean) < 0.01 * len(clean)


def test_odd_texts(spark):
    learn = spark.createDataFrame([("you awful %d" % i, 2) for i in range(20)] + [("fine day", 0)] * 80 + [(None, None)], "text string, grade int")
    model = train(learn)
    texts = spark.createDataFrame([(0, None, "x"), (1, "", "x"), (2, "AWFUL " * 20_000, "x"), (3, "fine", "x")], "doc_id int, text string, severity string")
    assert [r.grade for r in grade_texts(texts, model).orderBy("doc_id").collect()] == [0, 0, 2, 0]
    assert grade_texts(texts.where("false"), train(learn.where("false"))).count() == 0


def test_severity_is_the_sum_over_thresholds(spark):
    learn = [("bad " * (i % 3) + "plain words", i % 3) for i in range(60)] + [("awful bad", 2)] * 9 + [("plain", 0)] * 60
    model = train(spark.createDataFrame(learn, "text string, grade int"))
    texts = [None, "", "bad", "Bad bad awful", "other", "bad"] + ["bad " * 50_000]
    got = grade_texts(spark.createDataFrame(list(enumerate(texts)), "at int, text string"), model).orderBy("at").collect()
    for r, text in zip(got, texts, strict=True):
        score = sum(w * np.log1p(features_of(text).get(f, 0)) for f, w in zip(model.features, model.weights))
        above = [1 / (1 + np.exp(t - score)) for t in model.thresholds]
        assert np.isclose(r.severity, sum(above)) and r.grade == sum(p > 0.5 for p in above)


def test_a_sample_of_labels_is_the_same_wherever_texts_lie(spark):
    documents = spark.createDataFrame([(i, f"t{i}") for i in [*range(100), 7]] + [(None, "n")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, -1) for i in range(0, 120, 2)] + [(None, 1, 0), (1, None, 0)], "doc_id long, toxic int, text int")
    drawn = [sorted(map(tuple, labelled_sample(documents.repartition(n), labels.repartition(n), F.col("toxic"), 30).collect())) for n in (1, 5)]
    assert drawn[0] == drawn[1] and 15 < len(drawn[0]) <= 30
    assert labelled_sample(documents, labels, F.col("toxic")).count() == 50
