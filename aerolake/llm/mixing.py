"""Mix sources to target weights by temperature, and realise the mix as budgeted permutations.

A source's weight is its token share raised to an exponent between 0 (all sources alike) and 1
(as they come), then normalised. The exponent is found by bisection, as the largest one whose
weights reach a target entropy, or the smallest whose weights repeat no source more than allowed.
The budget of tokens is then dealt to the sources and filled with whole passes over each source,
every pass in a new random order, the last one cut where the budget ends.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.llm.rows import unpacked
from aerolake.sources.tables import read_table
from aerolake.sources.workspace import shared_dir

#: Exponents tried in one pass over the sources while bisecting, and passes.
TRIED, PASSES = 32, 5
#: Documents in a block, on average. Blocks are ordered across the source, documents in a block.
BLOCK = 4096
#: Tasks over which the documents of one source are spread when they meet its weight.
SPREAD = 64


def _tokens() -> Column:
    """Words of the text, runs without ASCII white space."""
    return F.size(F.array_remove(F.split(F.coalesce(F.col("text"), F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def find_exponent(sources: DataFrame, budget: float | None, entropy: float | None = None,
                  repeats: float | None = None) -> float:
    """The exponent in [0, 1] that meets the target, given (source, tokens) with positive tokens.

    entropy: the largest exponent whose weights have at least this share of the entropy of equal
    weights. repeats: the smallest exponent at which no source is read more than so many times to
    fill the budget; 1 if none keeps to the limit. Every pass evaluates many exponents in one
    aggregate, so any number of sources works.
    """
    total, count = sources.agg(F.sum("tokens"), F.count("*")).first()
    if not count or count == 1:
        return 1.0
    share = F.col("tokens") / F.lit(float(total))
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * i / TRIED for i in range(TRIED + 1)]
        sums = sources.agg(*[x for i, a in enumerate(tried) for x in (
            F.sum(F.pow(share, F.lit(a))).alias(f"z{i}"),
            F.sum(F.pow(share, F.lit(a)) * a * F.log(share)).alias(f"l{i}"),
            F.max(F.pow(share, F.lit(a - 1.0))).alias(f"r{i}"))]).first()
        if entropy is not None:
            fits = [math.log(sums[f"z{i}"]) - sums[f"l{i}"] / sums[f"z{i}"] >= entropy * math.log(count) for i in range(TRIED + 1)]
            at = max((i for i, ok in enumerate(fits) if ok), default=0)
            low, high = tried[at], tried[min(at + 1, TRIED)]
        else:
            fits = [budget / total * sums[f"r{i}"] / sums[f"z{i}"] <= repeats for i in range(TRIED + 1)]
            at = min((i for i, ok in enumerate(fits) if ok), default=TRIED)
            low, high = tried[max(at - 1, 0)], tried[at]
    return low if entropy is not None else high


def mix_sources(documents: DataFrame, budget: float | None = None, entropy: float | None = 0.95,
                repeats: float | None = 4.0, seed: int = 0) -> DataFrame:
    """The mix as a reading list: a row for each reading of a document, without its text.

    budget: tokens of the mix; the corpus's own number if None. The weights have the entropy asked
    for unless a source would then be read more than ``repeats`` times: the limit goes first, so that
    a tiny source is not read without end. Either may be None; see find_exponent. Adds ``n_tokens``, ``weight`` (the source's),
    ``pass`` (from 1) and ``place`` in [0, 1), by which to sort the whole mix: every source is
    spread evenly over it. Added columns replace namesakes. A null source is a source; texts that
    are null or without words are never read; equal rows are read independently.
    """
    shared_dir(documents.sparkSession)
    noise = lambda *on: F.pmod(F.xxhash64(*on, F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    row = F.struct(*[documents[f"`{c}`"] for c in documents.columns if c != "text"]).alias("row")
    name = F.struct(F.col("source").isNull().alias("none"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("name"))
    counted = (documents.select(row, _tokens().alias("n_tokens"), name.alias("source"))
               .where("n_tokens > 0").withColumn("draw", noise(F.to_json("row"), "n_tokens")).checkpoint())
    sources = counted.groupBy("source").agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("docs")).checkpoint()
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    budget = float(total if budget is None else budget)
    exponent = max(0.0 if entropy is None else find_exponent(sources, budget, entropy=entropy),
                   0.0 if repeats is None else find_exponent(sources, budget, repeats=repeats))
    powered = sources.withColumn("power", F.pow(F.col("tokens") / float(total or 1), F.lit(exponent)))
    whole = powered.agg(F.sum("power")).first()[0] or 1.0
    plan = (powered.withColumn("weight", F.col("power") / whole)
            .withColumn("due", F.col("weight") * budget)
            .select("source", "tokens", "weight", "due", F.ceil(F.col("docs") / BLOCK).alias("blocks"),
                    F.greatest(F.ceil(F.col("due") / F.col("tokens")), F.lit(1)).alias("passes")))

    spread = plan.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    dealt = (counted.withColumn("part", F.floor(F.col("draw") * (1 << 20)).cast("int") % SPREAD)
             .join(spread, ["source", "part"]).withColumn("block", F.floor(F.col("draw") * F.col("blocks"))))
    read = dealt.withColumn("pass", F.explode(F.sequence(F.lit(1), F.col("passes").cast("int"))))
    kind = ["source", "pass"]
    # tokens before a block: one row for each block, in the order of this pass
    blocks = dealt.groupBy("source", "block", "passes", "tokens").agg(F.sum("n_tokens").alias("in_block"))
    blocks = blocks.withColumn("pass", F.explode(F.sequence(F.lit(1), F.col("passes").cast("int"))))
    turn = Window.partitionBy(*kind).orderBy(noise("source", "block", "pass"), "block")
    ahead = blocks.select(*kind, "block", (F.sum("in_block").over(turn) - F.col("in_block")
                                           + (F.col("pass") - 1) * F.col("tokens")).alias("ahead"))
    inside = Window.partitionBy(*kind, "block").orderBy(noise("draw", "pass"), "draw", "n_tokens")
    before = F.col("ahead") + F.sum("n_tokens").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_tokens")
    mixed = (read.join(ahead, [*kind, "block"]).withColumn("before", before)
             .where(F.col("before") < F.col("due")))
    return unpacked(mixed.select("row", "n_tokens", "weight", "pass", (F.col("before") / F.col("due")).alias("place")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix: each reading of a document, its pass and its place."""
    return mix_sources(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
