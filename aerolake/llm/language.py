"""Language identification of code-switched text by a linear-chain conditional random field.

Every word of a text gets a label, a language. A word speaks for a language by its n-grams of two
to five bytes (its ends are marked, so affixes are among them) and by a lexicon of frequent words;
learned transitions say how seldom the language changes from one word to the next.
Forward-backward sums over all labellings and gives each word's probabilities; the text's language
is the one with most expected letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.llm.rows import rows
from aerolake.llm.shingles import mix
from aerolake.sources.tables import read_table

WORD = regex.compile(r"\p{L}+")
#: Hashed features, and the frequent words of each language in the lexicon.
WIDTH, LEXICON = 1 << 17, 300
#: Labelled texts to learn from, for each language and for all together; and words that a training step sees.
SAMPLE, TOTAL, STEP = 400, 25_600, 20_000
#: Characters of a training text; longer ones are cut into pieces.
PIECE = 20_000
#: Words after which a text is cut for forward-backward, and words that are labelled at a time.
STRETCH, TOGETHER = 512, 300_000
#: Parts, by a hash of the text, that a language's texts are drawn from, so that no task ranks them all.
DRAWS = 16


class Model:
    """Languages, feature weights and transition scores."""

    def __init__(self, labels: list[str], lexicon: dict[str, int]):
        self.labels, self.lexicon = labels, lexicon
        self.weights = np.zeros((WIDTH + len(labels), len(labels)), dtype=np.float32)
        self.transitions = np.full((len(labels), len(labels)), -3.0) + 3.0 * np.eye(len(labels))
        self.known: dict[str, np.ndarray] = {}

    def features(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Features of many words at once: the number of the word, and the feature, for each."""
        marked = [f"<{w}>".encode() for w in words]
        sizes = np.fromiter(map(len, marked), dtype=np.int64, count=len(marked))
        text = np.frombuffer(b"".join(marked), dtype=np.uint8).astype(np.uint64)
        word = np.repeat(np.arange(len(words)), sizes)
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(text))
        owners, found, grams = [], [], text
        for n in (2, 3, 4, 5):
            grams = grams[:-1] * np.uint64(0x100000001B3) + text[n - 1:] if len(text) >= n else grams[:0]
            whole = left[:len(grams)] >= n
            owners.append(word[:len(grams)][whole])
            found.append((mix(grams[whole] + np.uint64(n)) % np.uint64(WIDTH)).astype(np.int64))
        listed = [(i, WIDTH + y) for i, w in enumerate(words) if w in self.lexicon
                  for y in range(len(self.labels)) if self.lexicon[w] >> y & 1]
        extra = np.array(listed, dtype=np.int64).reshape(-1, 2)
        return np.concatenate([*owners, extra[:, 0]]), np.concatenate([*found, extra[:, 1]])

    def scores(self, words: list[str]) -> np.ndarray:
        """Score of each label for each word; words met before are looked up."""
        codes, distinct = pd.factorize(np.array(words, dtype=object))
        if len(self.known) > 200_000:
            self.known.clear()
        known = self.known
        new = [w for w in distinct if w not in known]
        if new:
            owner, at = self.features(new)
            sums = np.stack([np.bincount(owner, self.weights[at, y], minlength=len(new)) for y in range(len(self.labels))], axis=1)
            known.update(zip(new, sums / np.sqrt(np.bincount(owner, minlength=len(new)))[:, None], strict=True))
        return np.array([known[w] for w in distinct])[codes]


def marginals(scores: np.ndarray, transitions: np.ndarray, sizes: np.ndarray | None = None) -> np.ndarray:
    """Probability of each label for each word, by forward-backward over many texts at once.

    ``sizes`` says how many words each text has, none of them zero; by default all words are one text.
    Texts are cut into stretches, and all stretches advance together, a word at a time. What
    enters a stretch from its neighbours comes from the matrix that each stretch of a longer text stands for.
    """
    count = scores.shape[1]
    sizes = np.array([len(scores)]) if sizes is None else sizes
    emit = np.exp(np.clip(scores - scores.max(axis=1, keepdims=True), -60, 0)).astype(np.float64)
    step = np.exp(transitions)
    parts = -(-sizes // STRETCH)
    place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start = np.repeat(np.cumsum(sizes) - sizes, parts) + place * STRETCH
    length = np.minimum(STRETCH, np.repeat(np.cumsum(sizes), parts) - start)
    before, after = np.ones((len(start), count)), np.ones((len(start), count))

    long = np.flatnonzero(np.repeat(parts, parts) > 1)
    if len(long):
        whole = np.zeros((len(start), count, count))
        whole[long] = _transfers(emit, step, start[long], length[long])
        turns = np.split(np.argsort(place, kind="stable"), np.cumsum(np.bincount(place))[:-1])
        for at in turns[1:]:
            before[at] = _scaled(np.einsum("ni,nij->nj", before[at - 1], whole[at - 1]) @ step)
        for at in turns[:0:-1]:
            after[at - 1] = _scaled(np.einsum("nij,nj->ni", whole[at], after[at]) @ step.T)

    order = np.argsort(-length, kind="stable")
    start, before, after = start[order], before[order], after[order]
    reach = np.searchsorted(-length[order], -np.arange(length.max()))
    both = np.empty_like(emit)
    for i, n in enumerate(reach):
        at = start[:n] + i
        both[at] = now = _scaled(before[:n] * emit[at])
        before[:n] = now @ step
    for i, n in reversed(list(enumerate(reach))):
        at = start[:n] + i
        both[at] *= after[:n]
        after[:n] = _scaled((emit[at] * after[:n]) @ step.T)
    return _scaled(both)


def _scaled(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones(rows.shape[1]))[:, None]


def _transfers(emit: np.ndarray, step: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """For each stretch, the product of its words' matrices, up to a factor."""
    count = len(step)
    order = np.argsort(-length, kind="stable")
    out = np.tile(np.eye(count), (len(start), 1, 1))
    for i, n in enumerate(np.searchsorted(-length[order], -np.arange(length.max()))):
        moved = out[:n] if i == 0 else (out[:n].reshape(-1, count) @ step).reshape(n, count, count)
        moved = moved * emit[start[order[:n]] + i][:, None, :]
        out[:n] = moved / moved.max(axis=(1, 2), keepdims=True)
    return out[np.argsort(order)]


def words_of(text: str | None) -> list[str]:
    return " ".join(WORD.findall(text or "")).lower().split()


def fit(texts: list[tuple[str, str]], rounds: int = 3, rate: float = 0.5, seed: int = 0) -> Model:
    """Learn from (text, language) pairs by gradient steps on the labelling's likelihood.

    Pieces of texts in different languages are joined into training sequences, so that changes
    of language have a cost that is learned and not infinite.
    """
    labels = sorted({lang for _, lang in texts})
    rng = np.random.default_rng(seed)
    pieces, frequent = [], [{} for _ in labels]
    for text, lang in sorted(texts):
        words, y = words_of(text), labels.index(lang)
        for w in words:
            frequent[y][w] = frequent[y].get(w, 0) + 1
        pieces += [(words[i:i + 40], y) for i in range(0, len(words), 40)]
    lexicon: dict[str, int] = {}
    for y, counts in enumerate(frequent):
        for w in sorted(counts, key=lambda w: (-counts[w], w))[:LEXICON]:
            lexicon[w] = lexicon.get(w, 0) | 1 << y
    model = Model(labels, lexicon)
    if len(labels) < 2 or not pieces:
        return model
    squares = np.full_like(model.weights, 1e-3)
    for _ in range(rounds):
        order = rng.permutation(len(pieces))
        for at in range(0, len(order), STEP // 40):
            chosen = [pieces[i] for i in order[at:at + STEP // 40]]
            words = [w for ws, _ in chosen for w in ws]
            truth = np.concatenate([np.full(len(ws), y) for ws, y in chosen])
            model.known.clear()
            found = marginals(model.scores(words), model.transitions)
            error = np.eye(len(labels))[truth] - found
            codes, distinct = pd.factorize(np.array(words, dtype=object))
            by_word = np.zeros((len(distinct), len(labels)))
            np.add.at(by_word, codes, error)
            owner, at_feature = model.features(list(distinct))
            by_word /= np.sqrt(np.bincount(owner, minlength=len(distinct)))[:, None]
            gradient = np.stack([np.bincount(at_feature, by_word[owner, y], minlength=len(model.weights))
                                 for y in range(len(labels))], axis=1)
            gradient /= len(words) ** 0.5
            squares += gradient ** 2
            model.weights += rate * gradient / np.sqrt(squares)
            seen, expected = np.zeros_like(model.transitions), found[:-1].T @ found[1:]
            np.add.at(seen, (truth[:-1], truth[1:]), 1)
            model.transitions += rate * (seen - expected) / len(words)
    model.known.clear()
    return model


def train(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit a model to at most ``sample`` texts of each language, drawn by a hash of the text.

    labelled: (text, lang), neither null. All languages are learned: if there are many, they share
    ``TOTAL`` texts evenly, and each has one at least. Long texts count as several pieces.
    """
    languages = labelled.select("lang").distinct().count()
    share = max(1, min(sample, TOTAL // max(1, languages)))
    parts = min(DRAWS, share)
    pieces = F.when(F.length("text") < PIECE, F.array("text")).otherwise(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)))
    order = F.xxhash64("text")
    turn = F.row_number().over(Window.partitionBy("lang", F.pmod(order, F.lit(parts))).orderBy(order, "text"))
    drawn = labelled.select("lang", F.explode(pieces).alias("text")).withColumn("turn", turn).where(F.col("turn") <= share // parts)
    return fit([(r.text, r.lang) for r in drawn.collect()])


def shares(texts: list[list[str]], model: Model) -> np.ndarray:
    """For each text, the share of its letters expected in each language; 0 without words."""
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    out = np.zeros((len(texts), max(1, len(model.labels))))
    filled = np.flatnonzero(sizes)
    if len(filled) and model.labels:
        words = [w for ws in texts for w in ws]
        letters = np.fromiter(map(len, words), dtype=np.float64, count=len(words))[:, None]
        first = (np.cumsum(sizes) - sizes)[filled]
        expected = np.add.reduceat(letters * marginals(model.scores(words), model.transitions, sizes[filled]), first)
        out[filled] = expected / np.add.reduceat(letters, first)
    return out


def _label(model):
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crf = model.value
        names = np.array([*crf.labels, "und"], dtype=object)

        def found(texts: Iterator[tuple]) -> Iterator[np.ndarray]:
            held, size = [], 0
            for (text,) in texts:
                held.append(words_of(text))
                size += len(held[-1])
                if size >= TOGETHER:
                    yield shares(held, crf)
                    held, size = [], 0
            yield shares(held, crf)
        for batch in batches:
            share = np.concatenate(list(found(rows([batch.select(["text"])]))))
            best = share.max(axis=1)
            labels = names[np.where(best > 0, share.argmax(axis=1), len(crf.labels))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(labels, pa.string()), pa.array(np.minimum(best, 1.0))],
                                             names=[*batch.schema.names, "lang_pred", "score"])
    return label


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, the share of letters expected in it.

    Only ``text`` is read. Null texts and texts without a letter get ``und`` and 0, as does every
    text if no language was learned. Columns of ``documents`` with these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    data = documents.drop("lang_pred", "score")
    schema = data.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    for name in ("lang_pred", "score"):
        schema[name].nullable = True
    return data.mapInArrow(_label(shared), schema)


def is_held_out() -> Column:
    """One document in five, by its id, is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the language found, by a model that has not seen the held-out fifth."""
    documents = read_table(spark, folder, "documents")
    model = train(documents.where(~is_held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang"))
    return identify(documents.select("doc_id", is_held_out().alias("held_out"), "text"), model).drop("text")
