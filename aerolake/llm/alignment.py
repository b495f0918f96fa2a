"""Align the tokens that two tokenizers make of the same texts, to carry labels from one to the other.

Both token sequences of a text cover the same bytes, so they are merged like sorted lists. All texts
of a batch are merged in lockstep: one vector holds the place of each text in both sequences, every
step links the two tokens at each place, moves on past the one that ends first, or past both where
they end together, which cuts a group, and drops the texts that are done.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerolake.llm.rows import packed, unpacked
from aerolake.sources.tables import read_table
from aerolake.sources.workspace import fresh_path, shared_dir

#: Where the byte-level tokenizer splits a text before it merges bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts merged together: as many as have so many bytes, but never more than this.
BATCH_BYTES, BATCH_TEXTS = 1_000_000, 2048
#: A long text is merged from several places at once, each so many tokens long.
STRETCH = 256
#: Bits of a token id.
ID_BITS = 26
#: The most id pairs whose counts are broadcast; the counts of rarer ones are joined.
BROADCAST_PAIRS = 1_000_000

MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
RESULTS = {c: "long" for c in MEASURES} | {"groups": "string", "links": "array<struct<a: int, b: int, times: int>>"}


class Tokenizer:
    """Bytes, length and decimal digits of each id; the digits follow a free column, zeros fill the rest."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens])
        digits = np.arange(len(tokens)).astype("S8").view(np.uint8).reshape(-1, 8)
        self.digits = np.c_[np.zeros(len(tokens), dtype=np.uint8), digits]

    def covers(self, ids: list[int], text: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == text


class ByteTokenizer(Tokenizer):
    """Byte-level BPE from a file of ranks; a text is read with a space before it."""

    def __init__(self, ranks: bytes):
        ids = {b64decode(token): int(i) for token, i in (line.split() for line in ranks.splitlines() if line)}
        self.encoder = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ids, special_tokens={})
        tokens = [b""] * (1 + max(ids.values()))
        for token, i in ids.items():
            tokens[i] = token
        super().__init__(tokens)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoder.encode_ordinary(" " + t) for t in texts]


class PieceTokenizer(Tokenizer):
    """A sentencepiece model, which puts a space before a text itself."""

    def __init__(self, model: bytes):
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = self.encoder.id_to_piece(list(range(self.encoder.get_piece_size())))
        super().__init__([bytes([int(p[3:5], 16)]) if self.encoder.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(pieces)])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.encoder.encode(texts, num_threads=1)


def joined(parts: list[list[int]]) -> np.ndarray:
    return np.fromiter((i for part in parts for i in part), dtype=np.int64, count=sum(map(len, parts)))


def merge(ends_a: np.ndarray, ends_b: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links between the tokens of two sequences, and which tokens of each end a group.

    ends_a, ends_b: where the tokens end, all texts one behind the other. first: the tokens of a at
    which a merge starts, those that begin a text and as many more as there are places to share
    the work; none may lie beyond the last token.
    """
    cut_a, cut_b = np.zeros(len(ends_a), dtype=bool), np.zeros(len(ends_b), dtype=bool)
    i, stop = first, np.r_[first[1:], len(ends_a)]
    j = np.searchsorted(ends_b, np.where(i > 0, ends_a[i - 1], 0), side="right")
    links_a, links_b = [i[:0]], [i[:0]]
    while len(i):
        links_a.append(i)
        links_b.append(j)
        end_a, end_b = ends_a[i], ends_b[j]
        together = end_a == end_b
        cut_a[i[together]] = cut_b[j[together]] = True
        i, j = i + (end_a <= end_b), j + (end_b <= end_a)
        open_ = i < stop
        if not open_.all():
            i, j, stop = i[open_], j[open_], stop[open_]
    return np.concatenate(links_a), np.concatenate(links_b), cut_a, cut_b


def listed(digits_a: np.ndarray, digits_b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups as text, ``a1,a2|b1;a3|b2,b3``, of all texts one behind the other, and where each token's part ends.

    starts: which tokens of a begin a text.
    """
    begin_a, begin_b = (np.r_[True, cut[:-1]] if len(cut) else cut for cut in (cut_a, cut_b))
    group_a, group_b = (np.cumsum(begin) - 1 for begin in (begin_a, begin_b))
    at_a = np.arange(len(cut_a)) + np.flatnonzero(begin_b)[group_a]
    at_b = np.arange(len(cut_b)) + (np.flatnonzero(cut_a) + 1)[group_b]
    parts = np.zeros((len(cut_a) + len(cut_b), digits_a.shape[1]), dtype=np.uint8)
    parts[at_a], parts[at_b] = digits_a, digits_b
    parts[at_a, 0] = np.where(starts, 0, np.where(begin_a, ord(";"), ord(",")))
    parts[at_b, 0] = np.where(begin_b, ord("|"), ord(","))
    return parts[parts > 0], np.cumsum((parts > 0).sum(axis=1))


def align_batch(texts: list[str | None], tokenizer_a, tokenizer_b) -> list[pa.Array]:
    """Columns of RESULTS for a batch of texts."""
    at = [i for i, t in enumerate(texts) if t]
    own = [texts[i] for i in at]
    n_a, n_b = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
    ids_a, ids_b = [], []
    for i, text, a, b in zip(at, own, tokenizer_a.encode(own), tokenizer_b.encode(own), strict=True):
        whole = b" " + text.encode()
        if tokenizer_a.covers(a, whole) and tokenizer_b.covers(b, whole):
            n_a[i], n_b[i] = len(a), len(b)
            ids_a.append(a)
            ids_b.append(b)
    a, b = joined(ids_a), joined(ids_b)
    last_a, last_b = np.cumsum(n_a), np.cumsum(n_b)
    text_of = np.repeat(np.arange(len(texts)), n_a)
    place = np.arange(len(a)) - (last_a - n_a)[text_of]
    link_a, link_b, cut_a, cut_b = merge(np.cumsum(tokenizer_a.sizes[a]), np.cumsum(tokenizer_b.sizes[b]), np.flatnonzero(place % STRETCH == 0))

    groups, ends = listed(tokenizer_a.digits[a], tokenizer_b.digits[b], cut_a, cut_b, place == 0)
    borders = np.r_[0, ends][np.r_[0, last_a + last_b]].astype(np.int32)
    pairs, times = np.unique((text_of[link_a] << 2 * ID_BITS) | (a[link_a] << ID_BITS) | b[link_b], return_counts=True)
    low = (1 << ID_BITS) - 1
    each = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in ((pairs >> ID_BITS) & low, pairs & low, times)], ["a", "b", "times"])
    of_text = np.searchsorted(pairs >> 2 * ID_BITS, np.arange(len(texts) + 1)).astype(np.int32)
    return [pa.array(n_a), pa.array(n_b), pa.array(np.bincount(text_of[cut_a], minlength=len(texts)).astype(np.int64)),
            pa.array(np.bincount(text_of[link_a], minlength=len(texts)).astype(np.int64)),
            pa.StringArray.from_buffers(len(texts), pa.py_buffer(borders), pa.py_buffer(groups)), pa.ListArray.from_arrays(pa.array(of_text), each)]


def _aligned(files):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = ByteTokenizer(files.value[0]), PieceTokenizer(files.value[1])
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            start = 0
            while start < batch.num_rows:
                full = np.searchsorted(ends, BATCH_BYTES + (ends[start - 1] if start else 0))
                part = batch.slice(start, min(BATCH_TEXTS, max(1, int(full) - start)))
                yield pa.RecordBatch.from_arrays([part["row"], *align_batch(part["text"].to_pylist(), *tokenizers)], names=["row", *RESULTS])
                start += part.num_rows
    return align


def align_tokens(documents: DataFrame, ranks: str, model: str) -> DataFrame:
    """``documents`` with the alignment of their texts' tokens, a by the file ``ranks``, b by ``model``.

    Adds ``n_a`` and ``n_b``, the numbers of tokens; ``groups``, the shortest runs of tokens of both
    that cover the same bytes, as ``a1,a2|b1;a3|b2,b3``, and their number ``n_groups``; ``links``,
    the id pairs whose tokens overlap and how many ``times`` they do, and ``n_links``, how often
    any do. Special tokens in a text are plain text. A null or empty text, and one that either
    tokenizer does not give back byte by byte, has no tokens. A long text is merged like a short
    one, from several places at once. The new columns replace namesakes.
    """
    files = documents.sparkSession.sparkContext.broadcast([open(f, "rb").read() for f in (ranks, model)])
    data = documents.select(packed(documents), "text")
    schema = StructType([data.schema["row"], *StructType.fromDDL(", ".join(f"{c} {kind}" for c, kind in RESULTS.items()))])
    return unpacked(data.mapInArrow(_aligned(files), schema))


def score_links(aligned: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """``aligned`` without its links, but with ``n_best`` and ``count_sum``.

    An id pair counts for as many rows as hold it linked. count_sum adds up the counts of a row's
    links; n_best says how many of them have the highest count of their a id. The pairs found in
    most rows are broadcast, never many more than ``broadcast_pairs``; only links of the rarer
    ones are shuffled. ``aligned`` is read several times and should be a stored table.
    """
    shared_dir(aligned.sparkSession)
    rows = aligned.withColumn("at", F.monotonically_increasing_id())
    links = rows.select("at", F.explode("links").alias("link")).select("at", "link.*")
    pairs = links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("rows"))
    counts = pairs.withColumn("best", F.col("rows") == F.max("rows").over(Window.partitionBy("a"))).checkpoint()
    n = counts.count()
    least = counts.agg(F.percentile_approx("rows", 1 - broadcast_pairs / n, 100_000)).first()[0] if n > broadcast_pairs else 0
    found = links.join(F.broadcast(counts.where(F.col("rows") > least)), ["a", "b"], "left")
    known = found.where("rows is not null")
    if least:
        rare = found.where("rows is null").select("at", "a", "b", "times")
        known = known.unionByName(rare.join(counts.where(F.col("rows") <= least), ["a", "b"]))
    sums = known.groupBy("at").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("rows")).alias("count_sum"))
    others = [F.col(f"`{c}`") for c in aligned.columns if c not in ("links", "n_best", "count_sum")]
    return rows.join(sums, "at", "left").select(*others, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")])


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers align in every document.

    tokenizers: the folder with their files, by default that named by TOKENIZER_DIR.
    """
    home = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, folder, "documents").select("doc_id", "text"),
                           os.path.join(home, "byte_bpe_50k.tiktoken"), os.path.join(home, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    path = fresh_path(spark, "alignment")
    aligned.select("doc_id", *MEASURES, digest, "links").write.parquet(path)
    return score_links(spark.read.parquet(path))
