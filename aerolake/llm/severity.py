"""Toxicity as ordered severity grades, by cumulative-link regression on sparse text features.

One weight vector scores a text; ordered thresholds cut the score into grades, so all grades share
the evidence. Features are words and word beginnings that occur far more often in graded texts
than in others. The result is the expected severity, a number between 0 and the highest grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerolake.llm.rows import packed, unpacked
from aerolake.sources.tables import read_table

WORD = regex.compile(r"\p{L}+")
#: Features of a model; fewest labelled texts that hold one; labelled texts that a model is fitted to.
FEATURES, LEAST, SAMPLE = 4096, 4, 100_000


class Model(NamedTuple):
    features: dict[str, int]
    weights: np.ndarray
    thresholds: np.ndarray


def features_of(text: str | None) -> dict[str, int]:
    """Counts of words and of the first five letters of longer ones, lower-cased."""
    counts: dict[str, int] = {}
    for w in WORD.findall((text or "").lower()):
        counts[w] = counts.get(w, 0) + 1
        if len(w) > 5:
            counts[w[:5] + "-"] = counts.get(w[:5] + "-", 0) + 1
    return counts


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            held = [list(features_of(t)) for t in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part["toxic"], pa.array(held, pa.list_(pa.string()))], names=["toxic", "features"])


def select_features(labelled: DataFrame, most: int = FEATURES) -> list[str]:
    """The features that best tell texts of a grade above 0 from others, over all labelled texts."""
    held = labelled.select((F.col("grade") > 0).alias("toxic"), "text").mapInArrow(_distinct, "toxic boolean, features array<string>")
    totals = labelled.agg(F.count_if(F.col("grade") > 0).alias("toxic"), F.count("*").alias("all")).first()
    rate = totals["toxic"] / max(totals["all"], 1)
    counts = held.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count_if(F.col("toxic")).alias("toxic"), F.count("*").alias("all")).where(F.col("all") >= LEAST)
    surprise = (F.col("toxic") - F.col("all") * rate) / F.sqrt(F.col("all") * max(rate * (1 - rate), 1e-9))
    return [r.feature for r in counts.withColumn("z", surprise).where("z > 4").orderBy(F.desc("z"), "feature").limit(most).collect()]


def _vector(features: dict[str, int]):
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [{features[f]: n for f, n in features_of(t).items() if f in features} for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["grade"], pa.array([list(x) for x in found], pa.list_(pa.int32())),
                 pa.array([list(x.values()) for x in found], pa.list_(pa.int32()))], names=["grade", "at", "times"])
    return vectors


def fit(grades: np.ndarray, row: np.ndarray, at: np.ndarray, value: np.ndarray, width: int,
        rounds: int = 500, rate: float = 0.5, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds by gradient steps on the likelihood P(grade > k) = s(x w - t_k)."""
    levels, n = int(grades.max(initial=0)), len(grades)
    above = (grades[:, None] > np.arange(levels)).astype(np.float64)
    weights = np.zeros(width)
    share = np.clip(above.mean(axis=0), 1e-6, 1 - 1e-6) if n else np.zeros(0)
    thresholds = np.log((1 - share) / share)
    squares, squares_t = np.full(width, 1e-8), np.full(levels, 1e-8)
    for _ in range(rounds if levels else 0):
        scores = np.bincount(row, value * weights[at], minlength=n)
        p = 1 / (1 + np.exp(np.clip(thresholds - scores[:, None], -50, 50)))
        # likelihood of the observed grade: the difference of neighbouring cumulative probabilities
        upper = np.c_[np.ones(n), p][np.arange(n), grades]
        lower = np.c_[p, np.zeros(n)][np.arange(n), grades]
        cell = np.maximum(upper - lower, 1e-9)
        slope = (upper * (1 - upper) - lower * (1 - lower)) / cell
        gradient = np.bincount(at, value * slope[row], minlength=width) / n - decay * weights
        push = np.zeros(levels)
        for k in range(levels):
            d = p[:, k] * (1 - p[:, k]) / cell
            push[k] = (d[grades == k].sum() - d[grades == k + 1].sum()) / n
        squares += gradient ** 2
        squares_t += push ** 2
        weights += rate * gradient / np.sqrt(squares)
        thresholds = np.maximum.accumulate(thresholds + rate * push / np.sqrt(squares_t))
    return weights, thresholds


def train(labelled: DataFrame) -> Model:
    """Learn from (text, grade); grades are whole numbers from 0, null ones are left out.

    Texts become sparse features where they are read, and only those are gathered: leave no more
    than some hundred thousand rows, as ``labelled_sample`` does.
    """
    usable = labelled.where("grade is not null").select("text", F.col("grade").cast("int").alias("grade"))
    features = {f: i for i, f in enumerate(select_features(usable))}
    rows = usable.mapInArrow(_vector(features), "grade int, at array<int>, times array<int>").toArrow()
    grades = np.array(rows["grade"].to_pylist(), dtype=np.int64)
    held = [np.array(x, dtype=np.int64) for x in rows["at"].to_pylist()]
    row = np.repeat(np.arange(len(held)), [len(x) for x in held])
    at = np.concatenate([*held, np.zeros(0, dtype=np.int64)])
    value = np.log1p(np.concatenate([*map(np.array, rows["times"].to_pylist()), np.zeros(0)]).astype(np.float64))
    return Model(features, *fit(grades, row, at, value, len(features)))


def labelled_sample(documents: DataFrame, labels: DataFrame, grade: Column, sample: int = SAMPLE) -> DataFrame:
    """(text, grade) of at most ``sample`` labels, drawn by a hash of their doc_id.

    The labels are drawn first and then sent to the texts, so no text is moved.
    """
    drawn = labels.select("doc_id", grade.alias("grade")).where("doc_id is not null and grade is not null").orderBy(F.xxhash64("doc_id"), "grade").limit(sample)
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "grade")


def _grade(shared):
    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            severity, grades = [], []
            for at in range(0, batch.num_rows, 1000):
                for text in batch["text"].slice(at, 1000).to_pylist():
                    score = sum(model.weights[model.features[f]] * np.log1p(n) for f, n in features_of(text).items() if f in model.features)
                    p = 1 / (1 + np.exp(np.clip(model.thresholds - score, -50, 50)))
                    severity.append(float(p.sum()))
                    grades.append(int((p > 0.5).sum()))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(severity, pa.float64()), pa.array(grades, pa.int32())],
                                             names=["row", "severity", "grade"])
    return grade


def grade_texts(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with ``severity``, the expected grade, and ``grade``, the median one.

    A null or empty text is scored as one without any feature. The two columns replace namesakes.
    """
    data = documents.select(packed(documents), "text")
    schema = StructType([data.schema["row"]]).add("severity", "double").add("grade", "integer")
    return unpacked(data.mapInArrow(_grade(documents.sparkSession.sparkContext.broadcast(model)), schema))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: expected severity, grade and ``toxic``.

    Labels say whether a text is toxic and whether it is of use. Grade 1 is a toxic text that is of
    use otherwise, grade 2 one that is not.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    grade = F.when(F.col("toxic") == 1, F.when(F.col("quality") == 0, 2).otherwise(1)).when(F.col("toxic") == 0, 0)
    labelled = labelled_sample(documents, read_table(spark, folder, "labels"), grade)
    return grade_texts(documents, train(labelled)).drop("text").withColumn("toxic", F.col("grade") > 0)
