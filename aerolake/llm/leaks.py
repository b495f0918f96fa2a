"""Benchmark decontamination: find benchmark items inside documents.

Everything is a built-in DataFrame function. Windows as long as an item are laid where a document
shares a five-word shingle with it, since no similar window lies elsewhere. Each window gets a
64-bit SimHash of its words. Fingerprints are cut into four blocks of 16 bits. Of two within a
radius of 15, at least one block differs in three bits or fewer, so items are listed under all such
neighbours of their blocks: joining on blocks finds all within the radius, and few others. The pairs
found are then compared exactly, by the Jaccard similarity of their shingles, weighted or plain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.rows import packed, unpacked
from aerolake.sources.tables import read_table
from aerolake.sources.workspace import fresh_path

#: Largest Hamming distance of SimHashes to compare. Texts similar by three quarters of their
#: shingles differ in one word of 35, and so by about 5 bits of 64.
RADIUS = 15
#: Blocks that a fingerprint is cut into.
BLOCKS = 4
#: Rows up to which a table made from the items is broadcast; a larger one is joined by a shuffle.
SMALL = 2_000_000


def _words(text: str) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


#: Hashes of the five-word shingles of the array column ``words``.
SHINGLES = ("CASE WHEN size(words) >= 5 THEN transform(sequence(0, size(words) - 5), i -> xxhash64("
            "get(words, i), get(words, i + 1), get(words, i + 2), get(words, i + 3), get(words, i + 4))) END")
#: The bits that are set in more than half of the words' hashes.
SIMHASH = ("aggregate(sequence(0, 63), 0L, (sum, b) -> sum | CASE WHEN 2 * size(filter(hashes, h -> getbit(h, b) = 1))"
           " > size(hashes) THEN shiftleft(1L, b) ELSE 0L END)")


def _fingerprints(windows: DataFrame) -> DataFrame:
    """windows with ``words``: adds the SimHash and the distinct shingles."""
    return (windows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
            .withColumns({"print": F.expr(SIMHASH), "shingles": F.array_distinct(F.expr(SHINGLES))}).drop("hashes", "words"))


def _blocks() -> Column:
    """Each block of the fingerprint, with its number above its bits."""
    bits = 64 // BLOCKS
    return F.explode(F.array(*[F.shiftrightunsigned("print", b * bits).bitwiseAND((1 << bits) - 1) + (b << bits)
                               for b in range(BLOCKS)])).alias("block")


def _changes(radius: int) -> list[int]:
    """Bits in which a block may differ if no other block differs in fewer."""
    return [x for x in range(1 << 64 // BLOCKS) if x.bit_count() <= radius // BLOCKS]


def _first_block(differing: Column, radius: int) -> Column:
    """The first block with so few differing bits that two fingerprints meet in it, so that they meet once."""
    bits = 64 // BLOCKS
    few = [F.bit_count(F.shiftrightunsigned(differing, b * bits).bitwiseAND((1 << bits) - 1)) <= radius // BLOCKS for b in range(BLOCKS)]
    return F.coalesce(*[F.when(x, F.lit(b)) for b, x in enumerate(few)])


def _item_table(items: DataFrame) -> DataFrame:
    """Items of five words or more: item_id, print, length, and ``bank`` of (shingle, weight).

    A shingle that k different texts hold weighs 1 / k, whatever the number of their ids.
    """
    worded = items.select("item_id", _words("text").alias("words")).where("size(words) >= 5").dropDuplicates()
    prints = _fingerprints(worded.withColumn("length", F.size("words"))).withColumn("text_no", F.xxhash64("shingles"))
    each = prints.select("item_id", "text_no", F.explode("shingles").alias("shingle"))
    weights = each.groupBy("shingle").agg((1 / F.countDistinct("text_no")).alias("weight"))
    banks = each.join(weights, "shingle").groupBy("item_id", "text_no").agg(F.collect_list(F.struct("shingle", "weight")).alias("bank"))
    return prints.join(banks, ["item_id", "text_no"]).select("item_id", "length", "print", "bank")


def find_leaks(documents: DataFrame, items: DataFrame, similarity: float = 0.75, radius: int = RADIUS) -> DataFrame:
    """A row for each document and benchmark item that it holds, with its most similar window.

    items: (item_id, text). Returns the columns of ``documents`` but ``text``, and ``item_id``,
    ``start`` and ``length`` in words, and ``similarity``; namesakes in ``documents`` are replaced.
    Case, punctuation and spacing do not count. The similarity is the greater of two: one where a
    shingle that k item texts share weighs 1 / k and all others 1, so that a common template does
    not hide a match of the rest, and the plain one, so that it does not hide a near copy. Items of
    fewer than five words, null texts and empty tables match nothing; equal rows are all returned.
    """
    places = (items.select(_words("text").alias("words")).select(F.size("words").alias("length"),
                                                                F.posexplode(F.expr(SHINGLES)).alias("at", "shingle")).distinct())
    near = lambda df, rows: F.broadcast(df) if rows <= SMALL else df
    key = F.xxhash64("text").alias("key")

    shared = (documents.select(key, _words("text").alias("words"))
              .select("key", F.size("words").alias("n"), F.posexplode(F.expr(SHINGLES)).alias("pos", "shingle"))
              .join(near(places, places.limit(SMALL + 1).count()), "shingle"))
    start = F.greatest(F.lit(0), F.least(F.col("pos") - F.col("at"), F.col("n") - F.col("length")))
    laid = shared.select("key", start.alias("start"), "length").groupBy("key").agg(
        F.collect_set(F.struct("start", "length")).alias("windows"))
    texts = documents.groupBy(key).agg(F.first("text").alias("text"))
    windows = _fingerprints(
        texts.join(laid, "key").select("key", _words("text").alias("all"), "windows")
        .select("key", "all", F.explode("windows").alias("w"))
        .select("key", "w.start", "w.length", F.slice("all", F.col("w.start") + 1, F.col("w.length")).alias("words")))

    path = fresh_path(documents.sparkSession, "benchmark-items")
    _item_table(items).withColumnRenamed("print", "item_print").write.parquet(path)
    bank = documents.sparkSession.read.parquet(path)
    prints, held = bank.agg(F.count("*"), F.coalesce(F.sum(F.size("bank")), F.lit(0))).first()
    changes = _changes(radius)
    listed = (bank.select("item_print", F.col("item_print").alias("print")).distinct().select("item_print", _blocks())
              .select("item_print", F.explode(F.lit(changes)).alias("change"), "block")
              .select("item_print", F.col("block").bitwiseXOR(F.col("change")).alias("block")))
    differing = F.col("print").bitwiseXOR(F.col("item_print"))
    pairs = (windows.select("*", _blocks()).join(near(listed, prints * BLOCKS * len(changes)), "block")
             .where((F.bit_count(differing) <= radius) & (_first_block(differing, radius) == F.shiftright("block", 64 // BLOCKS)))
             .join(near(bank.drop("length"), held), "item_print"))
    total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda s, x: s + x["weight"])
    both = F.filter("bank", lambda x: F.array_contains("shingles", x["shingle"]))
    weighted = total(F.col("both")) / (total(F.col("bank")) + F.size("shingles") - F.size("both"))
    plain = F.size("both") / (F.size("bank") + F.size("shingles") - F.size("both"))
    scored = pairs.select("key", "item_id", "start", "length", "shingles", "bank", both.alias("both")).select(
        "key", "item_id", "start", "length", F.greatest(weighted, plain).alias("similarity"))
    best = (scored.where(F.col("similarity") >= similarity).groupBy("key", "item_id")
            .agg(F.max(F.struct("similarity", -F.col("start"), -F.col("length"))).alias("best"))
            .select("key", "item_id", (-F.col("best.col2")).alias("start"), (-F.col("best.col3")).alias("length"), "best.similarity"))
    results = ["item_id", "start", "length", "similarity"]
    found = documents.select(packed(documents, ["text", *results]), key).join(best, "key")
    return unpacked(found.select("row", *results))


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and where it lies."""
    return find_leaks(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
