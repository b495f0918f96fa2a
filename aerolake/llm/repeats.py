"""Passages that occur more than once in a corpus, found by seed and extend, and their removal.

Seeds are winnowed anchors: of every ``window`` words, the run of ``SEED`` words with the
smallest hash. Equal windows choose the same anchor, so two texts that share a window share an
anchor, and only about one position in fourteen is compared across documents. Anchors found in
more than one place are then extended both ways: every window around them is compared by its own
hash, and windows found again merge into maximal repeats.

No pair of occurrences is ever formed: a passage in n places costs n rows, and counting is done
by aggregates that combine before the shuffle. Texts are keyed by their hash, so null or repeated
ids need no care.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerolake.llm.rows import batched, packed, rows, unpacked
from aerolake.llm.shingles import run_hashes, split_words, word_hashes
from aerolake.sources.tables import read_table

#: Words of an anchor.
SEED = 10


def anchors_of(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text: their hashes, and the first and last start of the windows choosing them."""
    width = min(SEED, window)
    runs = run_hashes(hashes, width)
    span = window - width + 1
    if len(runs) < span:
        empty = np.zeros(0, dtype=np.int64)
        return runs[:0], empty, empty
    chosen = np.arange(len(runs) - span + 1) + np.lib.stride_tricks.sliding_window_view(runs, span).argmin(axis=1)
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    return runs[chosen[first]], first, np.r_[first[1:], len(chosen)] - 1


def _anchor_rows(window: int):
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each():
            for key, text in rows(batches):
                seed, first, last = anchors_of(word_hashes(split_words(text)), window)
                yield {"seed": seed, "key": np.full(len(seed), key), "first": first.astype(np.int32),
                       "last": last.astype(np.int32)}
        return batched(each())
    return anchors


def _window_rows(window: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each():
            last, copies = None, 0
            for row, key, around in rows(batches):
                # Copies of a text stand together after the join; two are enough to show that it repeats.
                last, copies = key, copies + 1 if key == last else 1
                if copies > 2:
                    continue
                hashes = run_hashes(word_hashes(split_words(row["text"])), window)
                starts = np.concatenate([np.arange(x["first"], x["last"] + 1) for x in around])
                yield {"window": hashes[starts], "key": np.full(len(starts), key), "start": starts.astype(np.int32)}
        return batched(each())
    return windows


def repeated_windows(keyed: DataFrame, window: int = 35) -> DataFrame:
    """(key, starts): the word positions of each text at which a repeated window starts.

    keyed: (row struct with a field text, key long), a row for each occurrence of a text; equal
    texts share a key. Joined as it is, so that Spark shuffles the texts once for this join and
    any other one on the key.
    """
    anchors = keyed.select("key", "row.text").mapInArrow(_anchor_rows(window), "seed long, key long, first int, last int")
    recurring = anchors.groupBy("seed").count().where("count > 1").select("seed")
    around = (anchors.join(recurring, "seed", "left_semi")
              .groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("around")))
    windows = keyed.join(around, "key").select("row", "key", "around").mapInArrow(
        _window_rows(window), "window long, key long, start int")
    again = windows.groupBy("window").count().where("count > 1").select("window")
    return (windows.join(again, "window", "left_semi")
            .groupBy("key").agg(F.collect_set("start").alias("starts")))


def covered(starts: list[int] | None, n_words: int, window: int) -> np.ndarray:
    """Which words lie in a window that starts at one of the given words."""
    edges = np.zeros(n_words + 1, dtype=np.int64)
    if starts:
        at = np.asarray(starts)
        edges[at] += 1
        np.subtract.at(edges, at + window, 1)
    return np.cumsum(edges[:-1]) > 0


def _cut(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_words, n_removed, digests = [], [], [], []
            for text, starts in zip(batch["row"].field("text").to_pylist(), batch["starts"].to_pylist(), strict=True):
                words = split_words(text)
                gone = covered(starts, len(words), window)
                kept = b" ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g)
                texts.append(kept.decode("utf-8", "replace") if gone.any() else text)
                n_words.append(len(words))
                n_removed.append(int(gone.sum()))
                digests.append(hashlib.sha256(kept).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(texts, pa.string()), pa.array(n_words, pa.int64()),
                 pa.array(n_removed, pa.int64()), pa.array(digests, pa.string())],
                names=["row", "kept_text", "n_words", "n_removed", "kept_sha256"])
    return cut


def remove_repeats(documents: DataFrame, window: int = 35) -> DataFrame:
    """Every document with the words removed that lie in a passage found more than once.

    A passage is a run of ``window`` or more words; it is repeated if it starts anywhere else in
    the corpus, the same document included, so all its places lose it. Returns ``documents`` and
    ``kept_text`` (the text as it was where nothing is removed, else the kept words joined by
    single spaces), ``n_words``, ``n_removed`` and ``kept_sha256``; columns of ``documents`` with
    these names are replaced. A null text has no words and stays null; texts shorter than a window
    are kept; an empty table gives an empty one.
    """
    keyed = documents.select(packed(documents), F.xxhash64("text").alias("key"))
    joined = keyed.join(repeated_windows(keyed, window), "key", "left").select("row", "starts")
    schema = StructType([joined.schema["row"]]).add("kept_text", "string").add("n_words", "long").add(
        "n_removed", "long").add("kept_sha256", "string")
    return unpacked(joined.mapInArrow(_cut(window), schema))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words removed as repeated passages, and the hash of what is kept."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(documents).select("doc_id", "n_words", "n_removed", "kept_sha256")
