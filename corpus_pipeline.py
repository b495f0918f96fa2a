"""From raw documents to a training mix, in five stages.

Every stage takes (spark, docs, folder) and returns what it keeps; ``run`` writes that as Parquet
under the cluster's shared folder, and the next stage reads it from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.language import identify, train
from aerolake.llm.leaks import find_leaks
from aerolake.llm.mixing import mix_sources
from aerolake.llm.repeats import remove_repeats
from aerolake.llm.set_join import one_of_each_group
from aerolake.sources.tables import read_table
from aerolake.sources.workspace import fresh_path


def others(docs: DataFrame) -> Column:
    """All columns but the text as one, so that none clashes with what an operator adds."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters, and those in which no language has half of the letters."""
    model = train(docs.where("lang is not null and text is not null").select("text", "lang"))
    known = identify(docs.select(others(docs), "text"), model).where("lang_pred <> 'und' and score >= 0.5")
    return known.select(*[F.col("text" if c == "text" else f"others.`{c}`") for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near-duplicates, keep one document, that with the smallest id."""
    return one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that other documents hold too, and drop texts of which nothing is left."""
    kept = remove_repeats(docs.select(others(docs), "text")).where("n_words > n_removed")
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return kept.select(*[(changed[c] if c in changed else F.col(f"others.`{c}`")).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark; ids may be null or repeated, so texts are compared."""
    texts = docs.select(F.xxhash64("text").alias("leaked_text"), "text")
    leaked = find_leaks(texts, read_table(spark, folder, "benchmark")).select("leaked_text").distinct()
    return docs.join(leaked, F.xxhash64(docs["text"]) == leaked["leaked_text"], "left_anti")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix as a reading list over what is left."""
    return mix_sources(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
