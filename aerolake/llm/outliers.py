"""Quality rules: text statistics, fixed limits, and robust multivariate outliers.

Everything is a built-in DataFrame function. The outlier test estimates, for each language and
source, the centre and scatter of the three quarters of its documents that lie closest together
(minimum covariance determinant, by repeated concentration steps), so that junk cannot widen the
limits that are to catch it, and rejects documents by their Mahalanobis distance.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.rows import packed, unpacked
from aerolake.operators.dimensions import bounded_side
from aerolake.sources.tables import read_table
from aerolake.sources.workspace import shared_dir

#: Statistics that the outlier test sees, and the least standard deviation given to each: below
#: it a difference says nothing about a text, though all others of its group may be equal.
FEATURES = {
    "log_words": ("ln(1 + n_words)", 1.0),
    "word_length": ("word_chars / greatest(n_words, 1)", 1.0),
    "symbols": ("ln(1 + 100 * n_symbols / greatest(word_chars, 1))", 0.5),
    "repeats": ("ln(1 + 100 * n_repeat_words / greatest(n_words, 1))", 1.0),
    "same_lines": ("ln(1 + 100 * n_dup_lines / greatest(n_words, 1))", 0.5),
}
#: Models of so many groups, of some 300 bytes each, go to every executor; more are joined by shuffling.
BROADCAST_GROUPS = 50_000
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _let(value: Column, use) -> Column:
    """use(value) with value computed once for each row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """Words in three-word windows that the text holds twice or more, each word counted once."""
    windows = F.when(F.size(words) >= 3, F.sort_array(F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")))))

    def again(found: Column) -> Column:
        same = F.filter(found, lambda x, j: (x["h"] == F.get(found, j - 1)["h"]) | (x["h"] == F.get(found, j + 1)["h"]))
        return F.aggregate(
            F.sort_array(F.transform(same, lambda x: x["i"])),
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda seen, i: F.struct((seen["n"] + i + 3 - F.greatest(i, seen["end"])).alias("n"), (i + 3).alias("end")),
            lambda seen: seen["n"])
    return F.coalesce(_let(windows, again), F.lit(0))


def text_statistics(documents: DataFrame) -> DataFrame:
    """``documents`` without ``text``, with five counts of each whole text; 0 where it is null.

    Words are runs without ASCII white space. n_words and word_chars count them and their code
    points, n_symbols the characters of ``#*$%&|<>``, n_dup_lines the lines with a word that
    equal an earlier one, n_repeat_words the words in three-word windows found twice or more.
    Columns of ``documents`` with these names are replaced.
    """
    text = F.coalesce(documents["text"], F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = _let(words, lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
        _repeat_words(w).alias("n_repeat_words")))
    found = documents.select(
        packed(documents, ["text", *STATISTICS]), counts.alias("counts"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))
    return unpacked(found.select("row", *[F.col(f"counts.{c}" if c in ("n_words", "word_chars", "n_repeat_words") else c)
                                          .cast("long").alias(c) for c in STATISTICS]))


def _factor(names: list[str]) -> Column:
    """Lower triangular factor of the scatter matrix, as an array of rows, from columns c_i_j."""
    cells: dict[tuple[int, int], Column] = {}

    def column(i: int, j: int) -> Column:
        return F.col(f"c_{i}_{j}") + (F.lit(FEATURES[names[i]][1] ** 2) if i == j else F.lit(0.0))
    for i in range(len(names)):
        for j in range(i + 1):
            rest = column(i, j)
            for k in range(j):
                rest = rest - cells[i, k] * cells[j, k]
            cells[i, j] = F.sqrt(rest) if i == j else rest / cells[j, j]
    return F.array(*[F.array(*[cells[i, j] for j in range(i + 1)]) for i in range(len(names))])


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance of a row from its group's centre, by forward substitution."""
    steps = F.array().cast("array<double>")

    def solved(i: int):
        row = F.col("factor")[i]

        def added(y: Column) -> Column:
            known = F.aggregate(F.zip_with(y, F.slice(row, 1, i), lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
            return F.concat(y, F.array((F.col(names[i]) - F.col("centre")[i] - known) / row[i]))
        return added
    for i in range(len(names)):
        steps = _let(steps, solved(i))
    return F.aggregate(steps, F.lit(0.0), lambda a, b: a + b * b)


def core_factor(count: int, share: float) -> float:
    """By how much the closest ``share`` of normal vectors of ``count`` numbers understates their scatter."""
    def within(x: float) -> tuple[float, float]:
        """Probability that a squared length is at most x, for count numbers and for two more."""
        n, p = (1, math.erf(math.sqrt(x / 2))) if count % 2 else (2, 1 - math.exp(-x / 2))
        while True:
            more = p - (x / 2) ** (n / 2) * math.exp(-x / 2) / math.gamma(n / 2 + 1)
            if n == count:
                return p, more
            n, p = n + 2, more
    low, high = 0.0, 100.0 + 10 * count
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if within(middle)[0] < share else (low, middle)
    return share / within(low)[1]


def robust_distances(rows: DataFrame, group: str, names: list[str], steps: int = 4, share: float = 0.75) -> DataFrame:
    """``rows`` with ``distance``, squared, from the core of their group.

    The core starts as the share of rows closest to the group's medians and is drawn anew, by
    distance from its own centre and scatter, ``steps`` times. The scatter of a core is less than
    that of all rows and is raised by what it would lack if these were normal. Only aggregates of a group are
    shuffled, so a group may hold any part of all rows.
    """
    shared_dir(rows.sparkSession)
    centre = rows.groupBy(group).agg(
        F.array(*[F.percentile_approx(c, 0.5, 1000).cast("double") for c in names]).alias("centre"))
    unit = F.array(*[F.array(*[F.lit(FEATURES[c][1] if i == j else 0.0) for j in range(i + 1)]) for i, c in enumerate(names)])
    model = centre.withColumn("factor", unit).checkpoint()
    raised = core_factor(len(names), share)
    for _ in range(steps):
        far = rows.join(bounded_side(model, BROADCAST_GROUPS), group).withColumn("distance", _distance(names))
        limits = far.groupBy(group).agg(F.percentile_approx("distance", share, 1000).alias("limit")).checkpoint()
        core = far.join(bounded_side(limits, BROADCAST_GROUPS), group).where("distance <= limit")
        scatter = [(F.covar_pop(names[i], names[j]) * raised).alias(f"c_{i}_{j}") for i in range(len(names)) for j in range(i + 1)]
        model = (core.groupBy(group).agg(F.array(*[F.avg(c) for c in names]).alias("centre"), *scatter)
                 .select(group, "centre", _factor(names).alias("factor")).checkpoint())
    return rows.join(bounded_side(model, BROADCAST_GROUPS), group).withColumn("distance", _distance(names)).drop("centre", "factor")


def judge_quality(documents: DataFrame, least_words: int = 50, most_repeats: int = 50, most_distance: float = 25.7) -> DataFrame:
    """``documents`` without ``text``, with the text statistics, ``base_failed``, ``distance`` and ``kept``.

    base_failed: fewer than ``least_words`` words, or over ``most_repeats`` percent of them in
    repeated windows. kept: not base_failed, and the squared distance from the core of the
    documents of the same language and source is at most ``most_distance`` (by default what one normal
    vector in 10,000 exceeds). Documents that fail
    the base limits take no part in the estimates and have no distance. Null languages or sources
    count as empty ones; a null or empty text fails; every row, repeated ones too, is returned.
    """
    shared_dir(documents.sparkSession)
    counted = text_statistics(documents)
    names = list(FEATURES)
    kind = F.to_json(F.array(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("lang", "source")]))
    results = [*STATISTICS, "base_failed", "distance", "kept"]
    table = counted.select(
        packed(counted, results), *STATISTICS, kind.alias("kind"), *[F.expr(x).cast("double").alias(c) for c, (x, _) in FEATURES.items()],
        ((F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeats * F.col("n_words"))).alias("base_failed"),
    ).checkpoint()
    failed = table.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    judged = robust_distances(table.where("not base_failed"), "kind", names).unionByName(failed)
    return unpacked(judged.withColumn("kept", F.coalesce(F.col("distance") <= most_distance, F.lit(False))).select("row", *results))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: text statistics, the base limits and the outlier test's verdict."""
    return judge_quality(read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")).drop("lang", "source")
