"""Roots and proofs against a plain tree in one process."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from aerolake.llm.manifest import fold, leaf_hash, manifest


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root, and for each leaf the hashes beside its way up."""
    beside = [[] for _ in nodes]
    places = list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(places):
            beside[leaf] += nodes[at ^ 1:(at ^ 1) + 1]
            places[leaf] = at // 2
        nodes = [H(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], beside


def brute_force(rows):
    leaf = lambda row: H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])
    order = lambda v: (v is not None, v.encode() if isinstance(v, str) else v or 0)
    langs = sorted({r[2] for r in rows}, key=order)
    leaves = {lang: sorted(((r[0], leaf(r)) for r in rows if r[2] == lang), key=lambda x: (order(x[0]), x[1])) for lang in langs}
    found = {lang: tree([h for _, h in leaves[lang]]) for lang in langs}
    root, above = tree([found[lang][0] for lang in langs])
    return sorted((str(doc_id), h, found[lang][0], root, "".join(beside + above[i]))
                  for i, lang in enumerate(langs) for (doc_id, h), beside in zip(leaves[lang], found[lang][1]))


def rows_of(sizes):
    rng = random.Random(5)
    rows = [(rng.randrange(1 << 60), rng.choice(["web", None, ""]), lang, rng.choice([None, 3, 10 ** 12]), rng.choice([None, "", "é", "-", "x" * 200_000]))
            for lang, n in sizes.items() for _ in range(n)]
    return rows + rows[:3] + [(None, None, "en", 1, "a"), (None, None, "en", 1, "b")]


@pytest.mark.parametrize("height", [1, 3, 10])
@pytest.mark.parametrize("sizes", [{"en": 77, None: 9, "": 1, "é": 2, "z": 16, "fr": 33}, {"en": 1}])
def test_matches_a_plain_tree(spark, height, sizes):
    rows = rows_of(sizes)
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, source string, lang string, n_chars long, text string, hash int").repartition(5)
    got = manifest(df, height=height).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof.translate(str.maketrans("", "", "LR-"))) for r in got) == brute_force(rows)
    assert all(r.verified and fold(r.leaf, r.proof) == r.root for r in got)


def test_a_changed_row_is_found(spark):
    df = spark.createDataFrame(rows_of({"en": 20, "fr": 3}), "doc_id long, source string, lang string, n_chars long, text string")
    arrived = leaf_hash(n_chars=F.when(F.col("doc_id") % 2 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars")))
    found = {(r.doc_id, r.leaf): r.verified for r in manifest(df, arrived, height=2).collect()}
    want = {(r.doc_id, r.leaf): r.doc_id is None or r.n_chars is None or r.doc_id % 2 == 1 for r in df.withColumn("leaf", leaf_hash()).collect()}
    assert found == want and not all(want.values())


def test_one_row_and_none(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    got = manifest(spark.createDataFrame([(1, None, None, None, None)], schema)).first()
    assert got.leaf == got.subroot == got.root == H("1:1", "-", "-", "-", "-") and got.proof == "" and got.verified
    assert manifest(spark.createDataFrame([], schema)).count() == 0
