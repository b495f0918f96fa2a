"""Resolve not-modified captures of a crawl to the page they stand for.

A revisit (status 304) has no body: it says that the page is still the one captured before. It is
resolved by an as-of join to the latest earlier full response of the same canonical URL; its
validators must agree with that response, whose headers it then brings up to date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.sources.workspace import shared_dir

#: Query parameters that name a visit, not a page.
VISIT = r"(?i)(?<=[?&])(?:utm_[a-z]+|gclid|fbclid|jsessionid|phpsessid|sid|ref)=[^&]*&?"
#: Header fields that describe the stored body or one connection; a revisit does not change them.
FIXED = ["content-length", "content-encoding", "content-type", "content-range", "transfer-encoding", "connection",
         "keep-alive", "proxy-authenticate", "proxy-connection", "te", "trailer", "upgrade", "set-cookie"]


def canonical_url(url: Column) -> Column:
    """Host in lower case and path with query, without scheme, ``www.``, default port, fragment,
    visit parameters and a closing slash; parameters sorted."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^(?i)[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(?:80|443)?$", "")
    rest = F.regexp_replace(F.regexp_replace(bare, r"^[^/?]*", ""), VISIT, "")
    query = F.array_join(F.array_sort(F.array_remove(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"), "")), "&")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^?]*", 0), r"/+$", "")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _lowered(headers: Column) -> Column:
    """Header fields by lower-case name; of names that differ in case the first counts."""
    fields = F.transform(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))),
                         lambda x: F.struct(F.lower(x["key"]).alias("key"), x["value"].alias("value")))
    names = F.transform(fields, lambda x: x["key"])
    return F.map_from_entries(F.filter(fields, lambda x, i: F.array_position(names, x["key"]) == i + 1))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """A row for each revisit among ``captures``, with the response it stands for.

    captures: capture_id, url, captured_at, status (int), headers (map of strings); more columns
    are ignored. Returns capture_id, url, captured_at, ``response_id``, ``verdict`` and the merged
    ``headers``. verdict: "match" if entity tags (compared weakly), or without them the
    modification dates, agree; "unchecked" if the two share no validator; "mismatch"; or "none"
    without an earlier response, as for a null URL or time. Only the first two give a response_id
    and headers of the response. At one instant responses come before revisits, then the larger
    capture_id is the later.

    Captures are sorted into ranges, so the captures of one URL may fill any number of tasks; what
    a range hands on to the next is one row for each URL.
    """
    shared_dir(captures.sparkSession)
    full = F.when(F.col("status") == 200, F.struct("capture_id", "headers"))
    order = [F.col("captured_at"), F.col("status") == 304, F.col("capture_id")]
    placed = (captures.where(F.col("status").isin(200, 304))
              .select("capture_id", "url", "captured_at", "status", _lowered(F.col("headers")).alias("headers"),
                      F.when(F.col("captured_at").isNotNull(), canonical_url(F.col("url"))).alias("page"))
              .repartitionByRange("page", *order).withColumn("part", F.spark_partition_id()).checkpoint())
    before = Window.partitionBy("page", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("page").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    handed = (placed.where("status = 200 and page is not null").groupBy("page", "part")
              .agg(F.max_by(F.struct("capture_id", "headers"), F.struct("captured_at", "capture_id")).alias("last")))
    parts = placed.where("page is not null").select("page", "part").distinct().join(handed, ["page", "part"], "left")
    carried = parts.select("page", "part", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    found = (placed.where("page is not null").withColumn("inside", F.last(full, ignorenulls=True).over(before))
             .where("status = 304").join(carried, ["page", "part"])
             .withColumn("response", F.coalesce("inside", "carried"))
             .select("capture_id", "url", "captured_at", "headers", "response"))
    lost = placed.where("status = 304 and page is null").select(
        "capture_id", "url", "captured_at", "headers", F.lit(None).cast(found.schema["response"].dataType).alias("response"))

    new, old = F.col("headers"), F.col("response.headers")
    tag = lambda h: F.regexp_replace(F.trim(h["etag"]), "^W/", "")
    agree = F.coalesce(tag(new) == tag(old), new["last-modified"] == old["last-modified"])
    verdict = (F.when(F.col("response").isNull(), "none").when(agree.isNull(), "unchecked").when(agree, "match").otherwise("mismatch"))
    allowed = F.map_filter(new, lambda k, v: ~k.isin(FIXED) & v.isNotNull())
    merged = F.map_concat(F.map_filter(old, lambda k, _: ~F.map_contains_key(allowed, k)), allowed)
    usable = F.col("verdict").isin("match", "unchecked")
    return found.unionByName(lost).withColumn("verdict", verdict).select(
        "capture_id", "url", "captured_at", F.when(usable, F.col("response.capture_id")).alias("response_id"), "verdict",
        F.when(usable, merged).otherwise(new).alias("headers"))
