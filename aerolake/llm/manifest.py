"""A Merkle manifest of a dataset: one root hash for all rows, and a proof for each.

Rows are leaves of one tree for each language, whose roots are leaves of a last tree. A tree is cut
into superblocks of consecutive nodes. Each is reduced to one node, and those again, up to the
root. On the way back a superblock meets the few nodes outside it that its proofs need: one step
reduces it once more, joins inner and outer parts of the proofs, and folds them up to the root.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.operators.dimensions import bounded_side
from aerolake.sources.workspace import shared_dir

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
#: Levels of a tree within a superblock, which has 2 ** HEIGHT nodes.
HEIGHT = 10


def leaf_hash(**changed: Column) -> Column:
    """Hash of a row's FIELDS, each as its length in bytes, a colon and its text, or "-" if null.

    changed: columns that take the place of fields.
    """
    texts = [changed.get(f, F.col(f)).cast("string") for f in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def node_hash(children: str) -> str:
    return sha256(children.encode()).hexdigest()


def fold(node: str, proof: str) -> str:
    """The root that follows from a leaf and its proof.

    A proof has one step for each level: L or R and the hash of the left or right neighbour, or -
    where there is none.
    """
    at = 0
    while at < len(proof):
        other = proof[at + 1:at + 65]
        node = node_hash({"L": other + node, "R": node + other, "-": node}[proof[at]])
        at += 1 if proof[at] == "-" else 65
    return node


def levels_above(nodes: list[str], whole: bool, height: int) -> list[list[str]]:
    """A superblock's nodes and the levels above them; if it is a whole tree, up to the one node left."""
    levels = [nodes]
    for _ in range(height):
        last = levels[-1]
        if whole and len(last) == 1:
            break
        levels.append([node_hash("".join(last[i:i + 2])) for i in range(0, len(last), 2)])
    return levels


def inner_proofs(levels: list[list[str]]) -> list[str]:
    """For each node of a superblock the steps of its proof up to the superblock's one node."""
    proofs = [""]
    for level in reversed(levels[:-1]):
        steps = [("R" if i % 2 == 0 else "L") + level[i ^ 1] if i ^ 1 < len(level) else "-" for i in range(len(level))]
        proofs = [step + proofs[i // 2] for i, step in enumerate(steps)]
    return proofs


def in_order(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``at``, their place in their ``tree`` from 0 on, and ``size``, the tree's number of rows.

    Rows are sorted into ranges, so a tree may fill any number of tasks.
    """
    sort = ["tree", *order]
    rows = (rows.repartitionByRange(*sort).sortWithinPartitions(*sort)
            .withColumn("id", F.monotonically_increasing_id()).withColumn("part", F.shiftright("id", 33)).checkpoint())
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = (rows.groupBy("tree", "part").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
             .select("tree", "part", (F.col("first") - F.coalesce(earlier, F.lit(0))).alias("shift"), F.sum("n").over(tree).alias("size")))
    return rows.join(bounded_side(parts), ["tree", "part"]).withColumn("at", F.col("id") - F.col("shift")).drop("id", "part", "shift")


def _superblock(height: int) -> Column:
    return F.shiftright("at", height).alias("block")


def _reduced(nodes: DataFrame, height: int) -> DataFrame:
    """One node for each superblock."""
    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        first, size = block.iloc[0], int(block["size"].iloc[0])
        top = levels_above(block["hash"].tolist(), size <= 1 << height, height)[-1]
        return pd.DataFrame({"tree": [first["tree"]], "at": [int(first["at"]) >> height], "size": [-(-size >> height)], "hash": top})
    return (nodes.select("tree", "at", "size", "hash").groupBy("tree", _superblock(height))
            .applyInPandas(reduce, "tree string, at long, size long, hash string").checkpoint())


def _climbed(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes, those of their superblocks, and so on, up to one node for each tree."""
    levels, size = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while size > 1:
        levels.append(_reduced(levels[-1], height))
        size = -(-size >> height)
    return levels


def _proved(nodes: DataFrame, outer: DataFrame, height: int) -> DataFrame:
    """Proof, subroot and root of each node; ``outer`` has those of the superblocks' nodes.

    ``received`` is folded to a root where the nodes have it.
    """
    columns = [c for c in ("tree", "at", "key", "hash", "received") if c in nodes.columns]
    schema = ", ".join([f"{c} {'long' if c == 'at' else 'string'}" for c in columns] + ["proof string, subroot string, root string, folded_root string"])

    def prove(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("at"), above.iloc[0]
        levels = levels_above(block["hash"].tolist(), int(block["size"].iloc[0]) <= 1 << height, height)
        proofs = [p + above["proof"] for p in inner_proofs(levels)]
        folded = list(map(fold, block["received"], proofs)) if "received" in block else None
        return block[columns].assign(proof=proofs, subroot=above["subroot"], root=above["root"], folded_root=folded)
    return (nodes.select(*columns, "size", _superblock(height)).groupBy("tree", "block")
            .cogroup(outer.select("tree", F.col("at").alias("block"), "proof", "subroot", "root").groupBy("tree", "block"))
            .applyInPandas(prove, schema))


def manifest(documents: DataFrame, received: Column | None = None, height: int = HEIGHT) -> DataFrame:
    """For each row its ``leaf``, ``subroot``, ``root`` and ``proof``, and whether what arrived is ``verified``.

    A language's leaves are ordered by doc_id, nulls first and equal ids by hash. While several
    nodes remain, every two in a row are hashed to one, also a last one alone. The nodes that
    remain, ordered by language with null first, give the root in the same way. ``received`` is the
    leaf hash of each row as it arrived, the row's own by default; ``folded_root`` follows from it
    and the proof. Only FIELDS are read: a null or empty text is a leaf like any other, texts may
    have any length, repeated rows are leaves of their own, and an empty table gives no rows.
    """
    shared_dir(documents.sparkSession)
    leaves = documents.select(
        F.col("doc_id").alias("id_"), F.col("doc_id").cast("string").alias("key"), "lang", leaf_hash().alias("hash"),
        (leaf_hash() if received is None else received).alias("received"),
        F.md5(F.coalesce(F.concat(F.lit(":"), "lang"), F.lit("-"))).alias("tree")).checkpoint()
    names = leaves.groupBy("tree").agg(F.first("lang").alias("lang"))
    levels = _climbed(in_order(leaves.drop("lang"), ["id_", "hash"]).drop("id_"), height)
    subroots = in_order(levels[-1].select(F.col("tree").alias("key"), "hash").join(names.withColumnRenamed("tree", "key"), "key")
                        .withColumn("tree", F.lit("")), ["lang"]).drop("lang")
    tops = _climbed(subroots, height)
    outer = tops[-1].select("tree", "at", F.lit("").alias("proof"), F.lit("").alias("subroot"), F.col("hash").alias("root"))
    for level in reversed(tops[:-1]):
        outer = _proved(level, outer, height)
    if len(tops) == 1:
        outer = tops[0].select("key", "hash", F.lit("").alias("proof"), F.col("hash").alias("root"))
    outer = outer.select(F.col("key").alias("tree"), F.lit(0).cast("long").alias("at"), "proof", F.col("hash").alias("subroot"), "root")
    for level in reversed(levels[:-1]):
        outer = _proved(level, outer, height)
    if len(levels) == 1:
        outer = _proved(levels[0], outer, height)
    kind = documents.schema["doc_id"].dataType
    return outer.select(F.col("key").cast(kind).alias("doc_id"), F.col("hash").alias("leaf"), "subroot", "root", "proof", "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))
