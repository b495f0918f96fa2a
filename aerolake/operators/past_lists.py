"""Lists as they stood at an earlier moment: the history of a list, and lookups in it.

A history is a log of versions: an entry's key, the instant from which it held, and its values. An
entry that leaves the list gets a version marked as ``gone``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.functions.values import UNKNOWN_CODE
from aerolake.operators.dimensions import bounded_side, latest_per_key


def versions(log: DataFrame, key: str) -> DataFrame:
    """Every version with ``valid_from`` and ``valid_to``, the instant it was replaced; NULL for current ones.

    Of entries that take effect at one instant the one with the greatest list position counts.
    """
    order = Window.partitionBy(key).orderBy("valid_from", *[c for c in ("list_pos",) if c in log.columns])
    return log.where(F.col(key) != UNKNOWN_CODE).withColumn("valid_to", F.lead("valid_from").over(order))


def record_list(spark: SparkSession, entries: DataFrame, key: str, seen_at: datetime, path: str, first: bool = False) -> None:
    """Add to the history at ``path`` what changed in a list since it was last recorded.

    ``first`` starts the history. Recording the same list twice adds nothing, and neither does an
    entry's new position in it.
    """
    now = latest_per_key(entries.where(F.col(key) != UNKNOWN_CODE), key).drop("list_pos")
    values = [c for c in now.columns if c != key]
    seen = now.select(key, F.struct(*values).alias("new"), F.lit(False).alias("gone"))
    if first:
        changed = seen
    else:
        held = versions(spark.read.parquet(path), key).where("valid_to is null and not gone").select(key, F.struct(*values).alias("old"))
        changed = (held.join(seen, key, "full").where("not old <=> new")
                   .select(key, F.coalesce("new", "old").alias("new"), F.col("new").isNull().alias("gone")))
    (changed.select(key, "new.*", "gone", F.lit(seen_at).cast("timestamp_ntz").alias("valid_from"))
     .write.mode("append").parquet(path))


def as_of(rows: DataFrame, history: DataFrame, code: str, key: str, at: str, out: str, value: str = "name") -> DataFrame:
    """``rows`` with ``out``: the value that the history's key ``code`` had at the instant ``at``; else NULL.

    Versions of a key never overlap, so the join by key finds at most one for each row.
    """
    gone = ~F.col("gone") if "gone" in history.columns else F.lit(True)
    side = bounded_side(history.where(gone).select(F.col(key).alias("_key"), "valid_from", "valid_to", F.col(value).alias(out)))
    held = (F.col(code) == F.col("_key")) & (F.col(at) >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to")))
    return rows.join(side, held, "left").drop("_key", "valid_from", "valid_to")


def enrich_as_of(feed: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Polled positions with the names that the collector would have found at their poll.

    airlines, airports: histories of ``versions``, by ICAO and by IATA code. An airline is looked up
    by its ICAO code, then by its IATA code among the ICAO codes, unless the ICAO code is ``N/A``.
    """
    named = as_of(as_of(feed, airlines, "airline_icao", "icao", "polled_at", "_icao_name"), airlines, "airline_iata", "icao", "polled_at", "_iata_name")
    for end in ("origin_airport", "destination_airport"):
        named = as_of(named, airports, f"{end}_iata", "iata", "polled_at", f"{end}_name")
    known = F.coalesce(F.col("airline_icao") != UNKNOWN_CODE, F.lit(True))
    return named.withColumn("airline_name", F.when(known, F.coalesce("_icao_name", "_iata_name"))).drop("_icao_name", "_iata_name")
