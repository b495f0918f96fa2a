"""Exact similarity join of documents as sets of word shingles, and the groups it links.

Two documents link when the Jaccard similarity of their shingle sets is at least 0.75.

Candidates come from an inverted index over prefixes: in any common order of all shingles, two
similar sets share one of the first quarter of either. The order puts frequent shingles last.
Index lists are sorted by set size and read by position: a set looks no further than the last
set that is small enough, and skips entries too far down their prefix to reach the overlap.

Links are not listed pair by pair. Equal sets are one class. In each list a class first meets some
neighbours and some sets from all over the list, and is compared with the nearest of them; what
links joins a group, and a set takes over the answers of the set it is linked to: only pairs across
different groups are still compared. So a list of n similar sets costs about n comparisons and is
then skipped. Long lists that still hold several groups are cut into blocks, and each pair of
blocks is compared in a place of its own. The groups are those of the full join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.rows import batched, packed, rows
from aerolake.llm.shingles import mix, shingle_set
from aerolake.operators.dimensions import bounded_side
from aerolake.operators.graph import connected_components
from aerolake.sources.tables import read_table
from aerolake.sources.workspace import shared_dir

#: A shingle is frequent if it makes up at least one in so many of all set elements; there are
#: never more of them than this, whatever the size of the corpus.
FREQUENT = 1 << 17
#: 64-bit words of a set's sketch.
SKETCH = 8
#: In a longer list a set first meets so many neighbours, and as many sets from all over the list.
NEIGHBOURS = 32
#: Sets of a list that are compared in one place.
BLOCK = 2048
#: Sets in one piece of a stored list.
PIECE = 64


def sketch_of(shingles: np.ndarray) -> np.ndarray:
    """Bits, one or two for each element: one for each low part of a hash, flipped by every element.

    Two sketches of a length differ in no more bits than the sets have elements apart.
    """
    width = max(64 * SKETCH, 1 << len(shingles).bit_length())
    bits = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.uint64)


def folded(sketch: np.ndarray, words: int) -> np.ndarray:
    """The sketch of the same set at a shorter length, a power of two."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, words), axis=0)


def node_of(shingles: np.ndarray) -> int:
    """Name of a set: a hash of its elements, as a signed 64-bit number."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each text with its set's size, name and sketch; and counts of common shingles."""
    counts: dict[int, int] = {}
    held, size, total = [], 0, 0

    def counted() -> None:
        shingles, times = np.unique(np.concatenate(held), return_counts=True)
        for s, n in zip(shingles[times > 1].tolist(), times[times > 1].tolist(), strict=True):
            counts[s] = counts.get(s, 0) + n
        if len(counts) > 2 * FREQUENT:
            least = sorted(counts.values())[-FREQUENT]
            for s in [s for s, n in counts.items() if n < least]:
                del counts[s]
    schema = pa.schema([("key", pa.int64()), ("n", pa.int64()), ("node", pa.int64()), ("sketch", pa.binary()),
                        ("fine", pa.binary()), ("shingle", pa.int64()), ("times", pa.int64())])
    for batch in batches:
        found = []
        for key, text in rows([batch]):
            shingles = shingle_set(text)
            held.append(shingles)
            size += len(shingles)
            total += len(shingles)
            fine = sketch_of(shingles)
            found.append((key, len(shingles), node_of(shingles), folded(fine, SKETCH).tobytes(), fine.tobytes(), None, None))
            if size > 1_000_000:
                counted()
                held, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), schema.types, strict=True)], schema=schema)
    if held:
        counted()
    common = [(s, n) for s, n in counts.items() if n >= total / FREQUENT]
    if common:
        shingles = pa.array(np.array([s for s, _ in common], dtype=np.uint64).view(np.int64))
        none = [pa.nulls(len(common), t) for t in schema.types[:5]]
        yield pa.RecordBatch.from_arrays([*none, shingles, pa.array([n for _, n in common], pa.int64())], schema=schema)


def prefix_of(shingles: np.ndarray, frequent: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The first elements of a set, one of which any similar set shares: frequent ones come last."""
    n = len(shingles)
    length = n - (3 * n + 3) // 4 + 1 if n else 0
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        rank = np.where(frequent[at] == shingles, times[at], 0)
        if rank.any():
            return shingles[np.lexsort((shingles, rank))[:length]]
    return shingles[:length]


def _postings(model):
    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, times = model.value

        def each():
            for (text,) in rows(batches):
                shingles = shingle_set(text)
                prefix = prefix_of(shingles, frequent, times)
                yield {"shingle": prefix, "node": np.full(len(prefix), node_of(shingles)),
                       "n": np.full(len(prefix), len(shingles), dtype=np.int32), "at": np.arange(len(prefix), dtype=np.int32)}
        return batched(each())
    return postings


def _whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole index lists from rows sorted by ``shingle``, and by ``part`` where they have one."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [c for c in ("shingle", "part") if c in batch.schema.names]
        start = int(list_starts(*[batch[c].to_numpy() for c in keys])[-1])
        if start or (rest and any(rest[-1][c][0] != batch[c][0] for c in keys)):
            yield pa.Table.from_batches([*rest, batch.slice(0, start)])
            rest = []
        rest.append(batch.slice(start))
    if rest:
        yield pa.Table.from_batches(rest)


def list_starts(*keys: np.ndarray) -> np.ndarray:
    """Where the lists begin in rows sorted by their keys."""
    return np.flatnonzero(np.r_[True, np.logical_or.reduce([k[1:] != k[:-1] for k in keys])]) if len(keys[0]) else np.zeros(0, dtype=np.int64)


def _member_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index lists of several sets, in pieces. Lists of the same sets have the same name and keys."""
    for table in _whole_lists(batches):
        shingle, node = table["shingle"].to_numpy(), table["node"].to_numpy()
        if not len(node):
            continue
        first = np.r_[True, (shingle[1:] != shingle[:-1]) | (node[1:] != node[:-1])]
        starts = list_starts(shingle)
        sizes = np.diff(np.r_[starts, len(node)])
        keep = np.flatnonzero(first & np.repeat(np.add.reduceat(first, starts, dtype=np.int64) > 1, sizes))
        if not len(keep):
            continue
        table, shingle, node = table.take(pa.array(keep)), shingle[keep], node[keep]
        starts = list_starts(shingle)
        names = np.add.reduceat(mix(node.view(np.uint64)), starts)
        sizes = np.diff(np.r_[starts, len(node)])
        place = np.arange(len(node)) - np.repeat(starts, sizes)
        pieces = np.flatnonzero(place % PIECE == 0)
        name = np.repeat(names, sizes)[pieces]
        ends = pa.array(np.r_[pieces, len(node)].astype(np.int32))
        members = [pa.ListArray.from_arrays(ends, table[c].combine_chunks()) for c in ("at", "node", "n")]
        found = [pa.array(x.view(np.int64)) for x in (mix(name + place[pieces].astype(np.uint64)), name)]
        yield from pa.Table.from_arrays([*found, *members], names=["key", "list", "at", "node", "n"]).to_batches(max_chunksize=10_000)


def _undecided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of lists that hold several groups, with the ``part`` in which they are compared.

    A long list is dealt into blocks; a row is in one part for each other block, with its own.
    """
    for table in _whole_lists(batches):
        group, node = table["group"].to_numpy(), table["node"].to_numpy()
        starts = list_starts(table["shingle"].to_numpy())
        if not len(starts):
            continue
        sizes = np.diff(np.r_[starts, len(group)])
        several = np.minimum.reduceat(group, starts) != np.maximum.reduceat(group, starts)
        blocks = np.repeat(np.where(several, -(-sizes // BLOCK), 0), sizes)
        own = node.view(np.uint64) % np.maximum(blocks, 1).astype(np.uint64)
        row = np.repeat(np.arange(len(group)), blocks)
        other = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        low, high = np.minimum(own[row], other.astype(np.uint64)), np.maximum(own[row], other.astype(np.uint64))
        parts = (low * blocks[row].astype(np.uint64) + high).astype(np.int64)
        for at in range(0, len(row), 100_000):
            some = table.take(pa.array(row[at:at + 100_000])).append_column("part", pa.array(parts[at:at + 100_000]))
            yield from some.combine_chunks().to_batches()


def _near_in_lists(nearest: bool):
    """Pairs of each index list that may be similar and are in different groups.

    nearest: of each set only the pair whose sketches differ least, among some of a long list, or
    with itself if none of those is near; else all pairs. Lists arrive sorted by their keys and set size. All lists of a batch are compared at
    once: row i with row i + 1, then with row i + 2, and so on, as long as both are in one list.
    """
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compared(table: pa.Table):
            shingle, part, node, group, n, at = (table[c].to_numpy() for c in ("shingle", "part", "node", "group", "n", "at"))
            n, at = n.astype(np.int64), at.astype(np.int64)
            sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), dtype=np.uint64).reshape(-1, SKETCH)
            best, partner = np.full(len(n), np.iinfo(np.int64).max), np.zeros(len(n), dtype=np.int64)

            def alike(i, j):
                """Those pairs of rows that may be similar, and how far their sketches are apart."""
                other = group[i] != group[j]
                i, j = i[other], j[other]
                overlap = (3 * (n[i] + n[j]) + 6) // 7
                fits = np.minimum(n[i] - at[i], n[j] - at[j]) >= overlap
                i, j, overlap = i[fits], j[fits], overlap[fits]
                apart = np.bitwise_count(sketch[i] ^ sketch[j]).sum(axis=1).astype(np.int64)
                room = n[i] + n[j] - 2 * overlap >= apart
                return i[room], j[room], apart[room]

            def note(i, j, apart):
                for x, y in ((i, j), (j, i)):
                    order = np.argsort(-apart, kind="stable")  # of several partners in one go the nearest is noted last
                    x, y, gap = x[order], y[order], apart[order]
                    closer = gap < best[x]
                    best[x[closer]], partner[x[closer]] = gap[closer], node[y[closer]]

            live, step = np.arange(len(n)), 0
            while len(live) and not (nearest and step == NEIGHBOURS):
                step += 1
                live = live[live + step < len(n)]
                live = live[(shingle[live] == shingle[live + step]) & (part[live] == part[live + step]) & (4 * n[live] >= 3 * n[live + step])]
                i, j, apart = alike(live, live + step)
                if nearest:
                    note(i, j, apart)
                elif len(i):
                    yield {"a": np.minimum(node[i], node[j]), "b": np.maximum(node[i], node[j])}
            if nearest:
                starts = list_starts(shingle, part)
                sizes = np.diff(np.r_[starts, len(n)])
                long = np.flatnonzero(np.repeat(sizes > NEIGHBOURS, sizes))
                start, size = np.repeat(starts, sizes)[long], np.repeat(sizes, sizes)[long]
                for k in range(NEIGHBOURS if len(long) else 0):
                    note(*alike(long, start + k * size // NEIGHBOURS))
                found = best < np.iinfo(np.int64).max
                alone = long[~found[long]]
                found[alone], partner[alone] = True, node[alone]
                yield {"a": np.minimum(node[found], partner[found]), "b": np.maximum(node[found], partner[found])}
        return batched(pairs for table in _whole_lists(batches) for pairs in compared(table))
    return near


def _may_link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sketches leave room for enough common elements."""
    for batch in batches:
        keep = []
        for n_a, n_b, fine_a, fine_b in rows([batch.select(["n_a", "n_b", "fine_a", "fine_b"])]):
            a, b = np.frombuffer(fine_a, dtype=np.uint64), np.frombuffer(fine_b, dtype=np.uint64)
            words = min(len(a), len(b))
            apart = int(np.bitwise_count(folded(a, words) ^ folded(b, words)).sum())
            keep.append(n_a + n_b - 2 * ((3 * (n_a + n_b) + 6) // 7) >= apart)
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packer = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        texts = [packer.compress((t or "").encode("utf-8", "surrogatepass")) for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["key"], pa.array(texts, pa.binary())], names=["key", "text"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that link, by their texts."""
    for batch in batches:
        keep = []
        for text_a, text_b in rows([batch.select(["text_a", "text_b"])]):
            a, b = (shingle_set(zstandard.decompress(t).decode("utf-8", "surrogatepass")) for t in (text_a, text_b))
            both = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(7 * both >= 3 * (len(a) + len(b)))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def link_groups(documents: DataFrame) -> DataFrame:
    """(key, n, node, label) for each text hash ``key``: set size, set name and the group's name.

    Texts without words have size 0 and belong to no group.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    texts = documents.select(F.xxhash64("text").alias("key"), "text")
    summary = texts.mapInArrow(_summaries, "key long, n long, node long, sketch binary, fine binary, shingle long, times long").checkpoint()
    sets = summary.where("key is not null").dropDuplicates(["key"]).select("key", "n", "node")
    total = summary.agg(F.sum("n")).first()[0] or 0
    common = (summary.where("key is null").groupBy("shingle").agg(F.sum("times").alias("times"))
              .where(F.col("times") >= total / FREQUENT).collect())  # never more than FREQUENT rows
    frequent = np.array([r.shingle for r in common], dtype=np.int64).view(np.uint64)
    order = np.argsort(frequent)
    model = spark.sparkContext.broadcast((frequent[order], np.array([r.times for r in common], dtype=np.int64)[order]))

    def in_lists(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.repartition(*keys).sortWithinPartitions(*keys, "n", "node")

    # Similar sets share many shingles, so most lists repeat another. Of equal lists the one whose
    # shingle comes first in the common order stays, where all its sets have their smallest places.
    postings = in_lists(texts.select("text").mapInArrow(_postings(model), "shingle long, node long, n int, at int"), "shingle")
    lists = postings.mapInArrow(_member_lists, "key long, list long, at array<int>, node array<long>, n array<int>")
    index = (lists.groupBy("key").agg(F.min(F.struct("at", "node", "n", "list")).alias("one"))
             .select(F.col("one.list").alias("shingle"), F.explode(F.arrays_zip("one.node", "one.n", "one.at")).alias("set"))
             .select("shingle", "set.node", "set.n", "set.at").checkpoint())
    nodes = summary.where("n > 0").groupBy("node").agg(F.min("key").alias("key"), F.first("n").alias("n"), F.first("sketch").alias("sketch"), F.first("fine").alias("fine")).checkpoint()

    def candidates(rows: DataFrame, nearest: bool) -> DataFrame:
        lists = in_lists(rows.join(nodes.select("node", "sketch").hint("merge"), "node"), "shingle", "part")
        return lists.mapInArrow(_near_in_lists(nearest), "a long, b long").distinct()

    def both_ends(pairs: DataFrame, table: DataFrame) -> DataFrame:
        """pairs with the table's columns for a and for b."""
        for end in ("a", "b"):
            pairs = pairs.join(table.withColumnsRenamed({c: end if c == "node" else f"{c}_{end}" for c in table.columns}).hint("merge"), end)
        return pairs

    def verified(pairs: DataFrame) -> DataFrame:
        likely = both_ends(pairs, nodes.select("node", "n", "fine")).mapInArrow(_may_link, "a long, b long").checkpoint()
        wanted = nodes.join(likely.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node").select("node", "key")
        held = (texts.mapInArrow(_compressed, "key long, text binary").join(bounded_side(wanted), "key")
                .groupBy("node").agg(F.first("text").alias("text")))
        return both_ends(likely, held).mapInArrow(_verify, "a long, b long").toDF("src", "dst").checkpoint()

    met = candidates(index.select("*", F.col("node").alias("group"), F.lit(0).cast("long").alias("part")), nearest=True).checkpoint()
    pairs = met.where("a <> b")
    ends = met.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = verified(pairs)
    labels = connected_components(ends, links)
    grouped = index.join(labels.withColumnRenamed("label", "group").hint("merge"), "node").select("shingle", "node", "n", "at", "group")
    undecided = in_lists(grouped, "shingle").mapInArrow(_undecided, "shingle long, node long, n int, at int, group long, part long")
    rest = candidates(undecided, nearest=False).join(pairs, ["a", "b"], "left_anti")
    labels = connected_components(ends, links.unionByName(verified(rest)))
    return sets.join(labels.hint("merge"), "node", "left").select("key", "n", "node", F.coalesce("label", "node").alias("label"))


def link_documents(documents: DataFrame) -> DataFrame:
    """Every document with ``n_shingles`` and ``component_id``.

    component_id is the smallest doc_id that can be reached over links, itself included. Words
    are runs without ASCII white space, A-Z lower-cased; a set holds the distinct runs of five, or
    the whole text as one if it is shorter. A null or wordless text has no shingles and its own
    doc_id; a null doc_id is never the smallest. Equal rows are all returned. The two result
    columns replace namesakes.
    """
    results = ["n_shingles", "component_id"]
    others = [c for c in documents.columns if c not in results]
    row = F.struct(*[F.col(f"`{c}`") for c in others if c != "text"]).alias("row")
    keyed = documents.select(row, "text", F.xxhash64("text").alias("key"))
    groups = link_groups(documents)
    ids = documents.select("doc_id", F.xxhash64("text").alias("key")).join(groups, "key").where("n > 0")
    smallest = ids.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    found = groups.join(smallest, "label", "left").select("key", F.col("n").alias("n_shingles"), "component_id")
    return keyed.join(found, "key").select(*["text" if c == "text" else f"row.`{c}`" for c in others], "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                                           .otherwise(F.col("row.doc_id")).alias("component_id"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """One row of each group of near-duplicates, that with the smallest doc_id; null ids come last.

    Ids may be null or repeated: rows are told apart by id and text together, and of rows equal in
    both one is kept. Texts without words belong to no group and all stay.
    """
    worded = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    pick = F.xxhash64("text", "doc_id")
    ids = documents.where(worded).select(F.xxhash64("text").alias("key"), F.struct(F.col("doc_id").isNull(), "doc_id", pick.alias("pick")).alias("first"))
    chosen = (ids.groupBy("key").agg(F.min("first").alias("first")).join(link_groups(documents).select("key", "label"), "key")
              .groupBy("label").agg(F.min("first").alias("first")).select("first.pick"))
    kept = documents.where(worded).select(packed(documents), pick.alias("pick")).join(chosen, "pick").dropDuplicates(["pick"])
    return kept.select("row.*").unionByName(documents.where(~worded))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its shingle set and the group of near-duplicates it belongs to."""
    return link_documents(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
