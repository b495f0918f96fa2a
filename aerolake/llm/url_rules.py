"""Judge URLs by allow and block rules, each for a host with its subdomains and a path.

The rules form a trie over host labels from the right, then over path segments. It is broadcast,
and a URL walks down it once, whatever the number of rules. A rule list too large to be broadcast
is joined instead, by the hosts and paths above each URL.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from aerolake.llm.rows import packed, unpacked
from aerolake.sources.tables import read_table

#: Which pages a crawl keeps, as (verdict, host and path).
CRAWL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
#: The most text, in characters, that rules may hold to be broadcast; longer lists are joined.
BROADCAST_CHARS = 16_000_000
#: Copies of each joined rule, among which the URLs of a busy host are spread.
COPIES = 32

TOKEN = re.compile("/|[^/]+")
FOUND = StructType([StructField("rule", StringType()), StructField("verdict", StringType())])


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What stands between the host and the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rank(verdict: str, rule: str) -> tuple:
    """The greatest of the rules that fit decides: the longest, then the one with the longer host, then allow."""
    return len(rule), len(rule.partition("/")[0]), verdict == "allow"


class Trie:
    """Rules under their host labels, last label first, and then their path segments."""

    def __init__(self, rules):
        self.root = {}
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.split(".")):
                node = node.setdefault(("host", label), {})
            for token in TOKEN.findall(slash + path):
                node = node.setdefault(token, {})
            node["best"] = max(node.get("best", ()), (*rank(verdict, rule), rule, verdict))

    def find(self, host: str, path: str) -> tuple:
        """(rule, verdict) of the longest rule that fits; (None, None) if none does."""
        best, node, tokens = (), self.root, None
        for label in reversed(host.split(".")):
            node = node.get(("host", label))
            if node is None:
                break
            best = max(best, node.get("best", ()))
            if "/" in node and path:
                tokens = tokens or TOKEN.findall(path)
                below = node
                for token in tokens:
                    below = below.get(token)
                    if below is None:
                        break
                    best = max(best, below.get("best", ()))
        return best[-2:] or (None, None)


def _by_trie(places: DataFrame, rules: list[tuple]) -> DataFrame:
    trie = places.sparkSession.sparkContext.broadcast(Trie(rules))

    @F.arrow_udf(FOUND)
    def find(host: pa.Array, path: pa.Array) -> pa.Array:
        found = [trie.value.find(h, p) for h, p in zip(host.to_pylist(), path.to_pylist())]
        return pa.StructArray.from_arrays([pa.array(x, pa.string()) for x in zip(*found)] or [pa.array([], pa.string())] * 2, ["rule", "verdict"])
    return places.withColumn("found", find("host", "path"))


def _by_join(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The same by equality: every URL asks for the hosts and paths above it, as deep as rules go."""
    deepest = rules.agg(F.max(F.size(F.regexp_extract_all("rule", F.lit("/|[^/]+"), F.lit(0))))).first()[0]
    labels, tokens = F.split("host", r"\."), F.regexp_extract_all("path", F.lit("/|[^/]+"), F.lit(0))
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(0), F.least(F.size(tokens), F.lit(deepest))), lambda i: F.array_join(F.slice(tokens, F.lit(1), i), ""))
    asked = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))
    distinct = places.select("host", "path").distinct()
    asking = distinct.select("host", "path", F.explode(asked).alias("rule")).withColumn("copy", F.pmod(F.xxhash64("host", "path"), F.lit(COPIES)))
    order = F.struct(F.length("rule"), F.length(F.substring_index("rule", "/", 1)), F.col("verdict") == "allow")
    copies = rules.select("rule", "verdict", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1)).cast("array<bigint>")).alias("copy"))
    found = (asking.join(copies, ["rule", "copy"]).groupBy("host", "path")
             .agg(F.max_by(F.struct("rule", "verdict"), order).alias("found")))
    return places.join(found, ["host", "path"], "left")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] | DataFrame = CRAWL_RULES, otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of its column ``url``.

    rules: ("allow" or "block", host and path), as a list or as a table with the columns verdict
    and rule. A rule fits its host and all subdomains, for every path that starts with the rule's
    and goes on with a new segment; without a slash it fits the whole host. The longest rule that
    fits decides, allow before block; rules with a null are left out. A URL that no rule fits has
    a null rule and the verdict ``otherwise``; so has a null, empty or very long one without
    ``://``, with empty host and path. Every row is returned, repeated ones too, and the results
    replace columns of the same names.
    """
    places = pages.select(packed(pages), host_of(pages["url"]).alias("host"), path_of(pages["url"]).alias("path"))
    if isinstance(rules, DataFrame):
        rules = rules.where("rule is not null and verdict is not null").select("rule", "verdict")
        if (rules.agg(F.sum(F.length("rule") + 10)).first()[0] or 0) > BROADCAST_CHARS:
            judged = _by_join(places, rules)
        else:
            judged = _by_trie(places, [(r.verdict, r.rule) for r in rules.collect()])  # of checked size
    else:
        judged = _by_trie(places, rules)
    return unpacked(judged.select("row", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict")))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the crawl keeps, and by which rule."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url")).drop("url")
