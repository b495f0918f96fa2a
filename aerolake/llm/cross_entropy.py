"""Cross-entropy difference: how much better a target model predicts a text than a background one.

Both models are interpolated word bigrams with the same vocabulary and smoothing; they differ only
in the texts counted. Every word of two uses or more is known, whatever the size of the corpus; all
others count as one unknown word.

Words and bigrams are counted and looked up in the same pass. Texts are dealt into blocks. A block
sends each of its words and bigrams once, in sorted pieces by ranges of their hashes. Each range is
added up in one place, which answers every block with the uses of what it sent; with these the
block's texts are scored. So a bigram is shuffled once for a block, not once for each use, and
frequent ones are no burden to any task.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerolake.llm.rows import packed, rows
from aerolake.llm.shingles import run_hashes, split_words, word_hashes
from aerolake.sources.tables import read_table

#: Uses from which a word is known and a bigram counts.
LEAST = 2
#: A bigram that makes up one in so many or more is frequent. Blocks have about as many words, so that
#: it is in most of them, and sent once for all its uses in each.
FREQUENT = 1 << 20
#: Bytes of text for each range of hashes that is added up in one place.
RANGE = 1 << 24
#: Weight of the bigram estimate where the word before is known.
BIGRAM = 0.7

PIECES = "part int, block long, words binary, word_uses binary, grams binary, gram_uses binary"
ANSWERS = "part int, block long, word_uses binary, gram_uses binary, whole binary"


class Model(NamedTuple):
    """Texts to count (text, target) and their bytes. They are counted when texts are scored."""

    documents: DataFrame
    size: int


def _dense(numbers: np.ndarray) -> bytes:
    """Whole numbers in little room: first the lowest byte of each, then the next, compressed."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _numbers(dense: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(dense), np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _dense_sorted(hashes: np.ndarray) -> bytes:
    return _dense(np.diff(hashes, prepend=np.uint64(0)))


def _sorted_numbers(dense: bytes) -> np.ndarray:
    return np.cumsum(_numbers(dense), dtype=np.uint64)


def _uses(column: pa.ChunkedArray) -> np.ndarray:
    """Uses in target and background, as two rows, of all pieces of a column."""
    return np.concatenate([_numbers(x).reshape(2, -1) for x in column.to_pylist()], axis=1).astype(np.int64)


def _bigrams(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word of texts with so many words its bigram with the one before, and whether it is a text's first.

    A first word has a bigram with the text's start, whose hash is 0.
    """
    starts = np.cumsum(sizes) - sizes
    worded = np.flatnonzero(sizes)
    first = np.zeros(len(words), dtype=bool)
    first[starts[worded]] = True
    hashes = np.insert(words, starts[worded], np.uint64(0))
    ends = np.delete(np.arange(len(hashes)), starts[worded] + np.arange(len(worded)))
    return run_hashes(hashes, 2)[ends - 1] if len(words) else words, first


def _words(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block's texts, and the number of words of each text."""
    words = [word_hashes(split_words(text, lower=True)) for (text,) in rows(texts.select(["text"]).to_batches())]
    return np.concatenate(words), np.array([len(w) for w in words])


def _pieces(parts: int, counted: bool, asked: bool):
    """Distinct words and bigrams of a block, by range, with their uses if the model counts its texts.

    Pieces without a block's name get no answer.
    """
    def pieces(texts: pa.Table) -> pa.Table:
        bounds = np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64)
        words, sizes = _words(texts)
        target = np.repeat(texts["target"].fill_null(False).to_numpy(), sizes)
        columns = [pa.array(range(parts), pa.int32()), pa.array([texts["block"][0].as_py() if asked else None] * parts, pa.int64())]
        for hashes in (words, _bigrams(words, sizes)[0]):
            each, place, times = np.unique(hashes, return_inverse=True, return_counts=True)
            uses = np.stack([np.bincount(place, target, len(each)), times]) * counted
            at = np.searchsorted(each, bounds)
            columns += [pa.array([_dense_sorted(x) for x in np.split(each, at)], pa.binary()),
                        pa.array([_dense(x.ravel()) for x in np.split(uses, at, axis=1)], pa.binary())]
        return pa.Table.from_arrays(columns, names=["part", "block", "words", "word_uses", "grams", "gram_uses"])
    return pieces


def _answers(pieces: pa.Table) -> pa.Table:
    """All uses of what each block sent to one range, and the range's share of the sums over all words."""
    asked = np.flatnonzero(pieces["block"].is_valid())
    answers = []
    for kind in ("gram", "word"):
        hashes = [_sorted_numbers(x) for x in pieces[f"{kind}s"].to_pylist()]
        each, place = np.unique(np.concatenate(hashes), return_inverse=True)
        uses = np.stack([np.bincount(place, x, len(each)) for x in _uses(pieces[f"{kind}_uses"])]).astype(np.int64)
        ends = np.cumsum([len(x) for x in hashes])
        answers.append(pa.array([_dense(uses[:, place[ends[i] - len(hashes[i]):ends[i]]].ravel()) for i in asked], pa.binary()))
    known = uses[1] >= LEAST
    whole = _dense(np.r_[known.sum(), uses.sum(axis=1), uses[:, ~known].sum(axis=1)])
    sent = pieces.select(["part", "block"]).take(pa.array(asked))
    return pa.Table.from_arrays([*sent.columns, answers[1], answers[0], pa.array([whole] * len(asked), pa.binary())],
                                names=["part", "block", "word_uses", "gram_uses", "whole"])


def _scores(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """The texts of one block with their tokens and mean losses, from the answers of all ranges."""
    answers = answers.sort_by("part")
    n_known, *sums = np.sum([_numbers(x) for x in answers["whole"].to_pylist()], axis=0).astype(np.int64)
    uses, gram_uses = _uses(answers["word_uses"]), _uses(answers["gram_uses"])
    words, sizes = _words(texts)
    grams, first = _bigrams(words, sizes)
    # Answers come in the order of the hashes, as these are numbered here.
    word, gram = (np.unique(x, return_inverse=True)[1] for x in (words, grams))
    before = np.r_[word[:1], word[:-1]]
    known = uses[1] >= LEAST
    pair_known = known[word] & known[before] & ~first
    losses = []
    for side in (0, 1):
        single = (np.where(known, uses[side], sums[2 + side])[word] + 1) / (sums[side] + n_known + 1)
        weight = np.where(pair_known & (uses[side][before] > 0), BIGRAM, 0.0)
        both = np.where(gram_uses[1] >= LEAST, gram_uses[side], 0)[gram]
        loss = -np.log(weight * both / np.maximum(uses[side][before], 1) + (1 - weight) * single)
        loss[gram_uses[1][gram] == 0] = np.log(sums[1] + 1)
        losses.append(np.bincount(np.repeat(np.arange(len(sizes)), sizes), loss, len(sizes)) / np.maximum(sizes, 1))
    return pa.Table.from_arrays([texts["row"], texts["text"], *map(pa.array, (sizes, *losses))],
                                names=["row", "text", "n_tokens", "target_loss", "background_loss"])


def text_bytes(documents: DataFrame) -> int:
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def block_of(size: int, *columns: str) -> Column:
    """The block of a text by the values of some columns, for texts of so many bytes in all."""
    return F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in columns]), F.lit(1 + size // (6 * FREQUENT)))  # a word has about 6 bytes


def train(documents: DataFrame, size: int | None = None) -> Model:
    """A model of (text, target): the target side counts texts where ``target`` is true, the background all.

    size: bytes of all texts, if known.
    """
    return Model(documents, text_bytes(documents) if size is None else size)


def score_texts(documents: DataFrame, model: Model, block: str | None = None) -> DataFrame:
    """``documents`` with ``n_tokens``, both losses of a token and their ``difference``.

    The lower the difference, the more a text reads like the target. Words are runs without ASCII
    white space, A-Z lower-cased. Null and empty texts have no tokens and 0 everywhere. The
    columns replace namesakes. A bigram that no text of the model has speaks for neither side: both
    losses are that of a word without any use. If ``documents`` is the table that the model was
    trained on, its texts are read once for both; otherwise the model's texts are counted for each call.

    block: a column made by ``block_of``, if the table is partitioned by it already.
    """
    own = documents.sameSemantics(model.documents)
    size = model.size if own else text_bytes(documents)
    parts = 1 + (size if own else size + model.size) // RANGE
    results = ["n_tokens", "target_loss", "background_loss", "difference"]
    # Equal texts with different ids or other values are dealt to different blocks; maps have no hash.
    named = [c for c, kind in documents.dtypes if "map<" not in kind and "variant" not in kind]
    texts = documents.select((F.col(f"`{block}`") if block else block_of(size, *named)).alias("block"), packed(documents, ["text", *results]), "text",
                             F.col("target").cast("boolean").alias("target") if own else F.lit(False).alias("target"))
    sent = texts.groupBy("block").applyInArrow(_pieces(parts, own, True), PIECES)
    if not own:
        counted = _pieces(parts, True, False)
        sent = sent.unionByName(model.documents.select("text", F.col("target").cast("boolean").alias("target")).mapInArrow(
            lambda batches: (b for texts in batches if texts.num_rows for b in counted(pa.Table.from_batches([texts])).to_batches()), PIECES))
    answers = sent.groupBy("part").applyInArrow(_answers, ANSWERS)
    schema = (StructType([texts.schema["row"], texts.schema["text"]])
              .add("n_tokens", "long").add("target_loss", "double").add("background_loss", "double"))
    scores = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_scores, schema)
    kept = [F.col("text" if c == "text" else f"row.`{c}`") for c in documents.columns if c not in results]
    return scores.withColumn("difference", F.col("target_loss") - F.col("background_loss")).select(*kept, *results)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much it reads like the texts labelled as good rather than the whole corpus."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    size = text_bytes(documents)
    # Joined by block, so that texts are shuffled once for their labels and their scores.
    good = (read_table(spark, folder, "labels").where("quality = 1").groupBy(block_of(size, "doc_id").alias("block"))
            .agg(F.collect_set("doc_id").alias("good")))
    labelled = (documents.withColumn("block", block_of(size, "doc_id")).join(good.hint("merge"), "block", "left")
                .select("block", "doc_id", "text", F.array_contains("good", F.col("doc_id")).alias("target")))
    return score_texts(labelled, train(labelled, size), "block").drop("block", "text", "target")
