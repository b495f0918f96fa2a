"""Leaked benchmark items against a brute-force search over all windows."""

import random
import re

from pyspark.sql import functions as F

from aerolake.llm import leaks
from aerolake.llm.leaks import find_leaks


def words(text):
    return [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]


def shingles(ws):
    return {tuple(ws[i:i + 5]) for i in range(len(ws) - 4)}


def brute_force(text, item, owners):
    ws, iw = words(text), words(item)
    bank, best = shingles(iw), 0.0
    for i in range(max(0, len(ws) - len(iw)) + 1):
        window = shingles(ws[i:i + len(iw)])
        both = sum(1 / owners[s] for s in bank & window)
        if bank:
            weighted = both / (sum(1 / owners[s] for s in bank) + len(window - bank))
            best = max(best, weighted, len(bank & window) / len(bank | window))
    return best


def test_matches_brute_force(spark):
    rng = random.Random(3)
    prose = lambda n: [rng.choice("the of a in is to and".split()) if rng.random() < .3 else "w%d" % rng.randrange(5000) for _ in range(n)]
    items = [prose(rng.randrange(15, 70)) for _ in range(20)]
    items[1][:10] = items[0][:10]
    texts = [None, "", "one two", " ".join(items[0][:8])]
    for i in range(150):
        item = list(items[i % 20])
        for _ in range(i % 3):
            item[rng.randrange(len(item))] = "changed"
        shown = "  ".join(item).upper() if i % 2 else ", ".join(item)
        texts.append(" ".join([*prose(rng.randrange(120)), shown, *prose(rng.randrange(120))]) if i % 4 else " ".join(prose(200)))
    texts += texts[5:9]
    bank = [" ".join(x) for x in items]
    owners = {}
    for b in bank:
        for s in shingles(words(b)):
            owners[s] = owners.get(s, 0) + 1
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, key string")
    table = spark.createDataFrame([*enumerate(bank), (90, None), (91, "too short")], "item_id int, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in find_leaks(docs, table).collect()}
    want = {(d, i): x for d, t in enumerate(texts) for i, b in enumerate(bank) if (x := brute_force(t, b, owners)) >= 0.75}
    assert len(want) > 60 and set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
    assert find_leaks(docs, table.where("false")).count() == 0 and find_leaks(docs.where("false"), table).count() == 0


def test_near_copy_of_items_that_share_text(spark):
    question = [f"w{i}" for i in range(45)]
    template = [f"t{i}" for i in range(40)]
    items = [(i, " ".join(question)) for i in range(10)] + [(20 + i, " ".join([*template, *[f"own{i}x{j}" for j in range(5)]])) for i in range(4)]
    near = [" ".join("changed" if i == 20 else w for i, w in enumerate(items[at][1].split())) for at in (0, 10)]
    docs = spark.createDataFrame(list(enumerate(near)), "doc_id int, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in find_leaks(docs, spark.createDataFrame(items, "item_id int, text string")).collect()}
    assert {(0, i) for i in range(10)} | {(1, 20)} <= set(got)
    assert abs(got[0, 3] - 36 / 46) < 1e-9


def test_close_fingerprints_meet_once_and_others_seldom(spark):
    rng = random.Random(6)
    first = [rng.getrandbits(64) for _ in range(300)]
    near = [(x, x ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(16)))) for x in first]
    far = [(x, rng.getrandbits(64)) for x in first for _ in range(10)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    changes = leaks._changes(leaks.RADIUS)

    def met(pairs):
        df = spark.createDataFrame([(i, signed(a), signed(b)) for i, (a, b) in enumerate(pairs)], "i int, a long, b long")
        left = df.select("i", F.col("a").alias("print")).select("i", leaks._blocks())
        right = (df.select("i", F.col("b").alias("print")).select("i", leaks._blocks()).select("i", "block", F.explode(F.lit(changes)).alias("x"))
                 .select("i", F.col("block").bitwiseXOR(F.col("x")).alias("block")))
        place = leaks._first_block(F.col("a").bitwiseXOR(F.col("b")), leaks.RADIUS)
        all_met = left.join(right, ["i", "block"])
        return all_met.select("i").distinct().count(), all_met.join(df, "i").where(place == F.shiftright("block", 16)).count()
    assert met(near) == (300, 300)
    assert met(far)[0] < 0.05 * len(far)


def test_short_items_with_a_changed_word(spark):
    rng = random.Random(9)
    items = [[f"w{rng.randrange(9000)}" for _ in range(n)] for n in range(5, 16) for _ in range(20)]
    texts = [" ".join(x[:-1] + ["changed"] if len(x) > 11 else x) for x in items]
    got = find_leaks(spark.createDataFrame(list(enumerate(texts)), "none int, text string"),
                     spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id int, text string"))
    assert got.where("none = item_id").count() >= 0.98 * len(items)
