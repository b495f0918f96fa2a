"""Flight tracks in the raw feed: summaries, implausible jumps, callsign routes.

Consecutive fixes of a flight are paired without a window over the whole
flight: fixes are cut into time slices (an hour by default), paired inside each
slice, and the slice boundaries are paired through a per-slice summary whose
window holds one row per slice.  No task ever needs all fixes of one flight,
however many there are.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.geo import great_circle_km
from aerolake.functions.values import is_unknown_code
from aerolake.operators.dimensions import bounded_side
from aerolake.operators.measures import first_per_group

SLICE_SECONDS = 3600


def consecutive_pairs(points: DataFrame, key: str, order: list, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Pairs of consecutive points per ``key`` in ``order`` (first column: epoch seconds).

    Returns ``key`` plus ``prev_<c>`` and ``<c>`` for every other column of
    ``points``.  Points must already be distinct on ``key`` + ``order``.

    One window pass over each (key, slice) pairs the points inside the slice
    and marks its first and last point; a second window over those ends (two
    rows per slice) pairs each slice's first point with the previous slice's
    last one.
    """
    cols = [c for c in points.columns if c != key]
    sliced = points.withColumn("_slice", F.floor(F.col(order[0]) / slice_seconds))
    w = Window.partitionBy(key, "_slice").orderBy(*order)
    whole = Window.partitionBy(key, "_slice")
    marked = sliced.select(key, "_slice", *cols, *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols],
                           F.row_number().over(w).alias("_n"), F.count(F.lit(1)).over(whole).alias("_size"))
    inner = marked.where(F.col("_n") > 1).select(key, *[f"prev_{c}" for c in cols], *cols)
    ends = (marked.where(F.col("_n") == 1).select(key, "_slice", F.lit(0).alias("_end"), *cols)
            .unionByName(marked.where(F.col("_n") == F.col("_size"))
                         .select(key, "_slice", F.lit(1).alias("_end"), *cols)))
    w2 = Window.partitionBy(key).orderBy("_slice", "_end")
    edges = (ends.select(key, "_end", *cols, *[F.lag(c).over(w2).alias(f"prev_{c}") for c in cols],
                         F.lag("_end").over(w2).alias("_prev_end"))
             .where((F.col("_end") == 0) & F.col("_prev_end").isNotNull())
             .select(key, *[f"prev_{c}" for c in cols], *cols))
    return inner.unionByName(edges)


def flight_track_summary(feed: DataFrame) -> DataFrame:
    """Per flight id: first and last fix time, distinct fixes, airborne fixes, top speed, path km."""
    fixes = (feed.groupBy("id", "time", "latitude", "longitude")
             .agg(F.max((F.col("on_ground") == 0).cast("int")).alias("airborne"),
                  F.max("ground_speed").alias("gs")))
    per_id = (fixes.groupBy("id")
              .agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"),
                   F.count(F.lit(1)).alias("fixes"),
                   F.sum(F.coalesce("airborne", F.lit(0))).cast("long").alias("airborne_fixes"),
                   F.max("gs").alias("max_ground_speed"),
                   F.lit(0.0).alias("_km")))
    pairs = consecutive_pairs(fixes.select("id", "time", "latitude", "longitude"), "id",
                              ["time", "latitude", "longitude"])
    legs = (pairs.select("id", great_circle_km("prev_latitude", "prev_longitude",
                                               "latitude", "longitude").alias("_km"))
            .groupBy("id").agg(F.sum("_km").alias("_km")))
    both = per_id.unionByName(legs, allowMissingColumns=True)
    return (both.groupBy("id")
            .agg(F.max("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
                 F.max("fixes").alias("fixes"), F.max("airborne_fixes").alias("airborne_fixes"),
                 F.max("max_ground_speed").alias("max_ground_speed"),
                 F.sum("_km").alias("path_km"))
            .where(F.col("fixes").isNotNull()))


def implausible_positions(feed: DataFrame, max_kmh: float = 1200.0) -> DataFrame:
    """Consecutive fixes of a flight that imply a ground speed above ``max_kmh``."""
    positions = first_per_group(feed.select("id", "time", "latitude", "longitude"), ["id", "time"],
                                [F.col("latitude"), F.col("longitude")], rank_col=None)
    pairs = consecutive_pairs(positions, "id", ["time"])
    km = great_circle_km("prev_latitude", "prev_longitude", "latitude", "longitude")
    out = pairs.select("id", F.col("prev_time"), "time", km.alias("km"))
    speed = F.col("km") / ((F.col("time") - F.col("prev_time")) / 3600.0)
    return out.withColumn("speed_kmh", speed).where(F.col("speed_kmh") > max_kmh)


def _known_route_rows(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("callsign").isNotNull() & (F.col("callsign") != "")
                      & ~is_unknown_code("origin_airport_iata")
                      & ~is_unknown_code("destination_airport_iata"))


def callsign_route_catalog(feed: DataFrame) -> DataFrame:
    """Routes flown under each callsign: flights, first and last seen, share of the callsign's flights."""
    rows = _known_route_rows(feed)
    per_flight = (rows.groupBy("callsign", "origin_airport_iata", "destination_airport_iata", "id")
                  .agg(F.min("time").alias("t0"), F.max("time").alias("t1")))
    routes = (per_flight.groupBy("callsign", "origin_airport_iata", "destination_airport_iata")
              .agg(F.count(F.lit(1)).alias("flights"), F.min("t0").alias("first_time"),
                   F.max("t1").alias("last_time")))
    totals = (per_flight.select("callsign", "id").distinct()
              .groupBy(F.col("callsign").alias("_cs")).agg(F.count(F.lit(1)).alias("_total")))
    return (routes.join(totals, F.col("callsign") == F.col("_cs"))
            .select("callsign", "origin_airport_iata", "destination_airport_iata", "flights",
                    "first_time", "last_time", (F.col("flights") / F.col("_total")).alias("share")))


def infer_destination_by_callsign(feed: DataFrame) -> DataFrame:
    """Most-supported known destination for flights whose destination is unknown.

    Support of a (callsign, origin, destination) is its number of distinct
    flight ids; a flight's own rows never count as support for itself.
    """
    has_callsign = F.col("callsign").isNotNull() & (F.col("callsign") != "")
    unknown_dest = is_unknown_code("destination_airport_iata")
    known = (feed.where(has_callsign & ~unknown_dest)
             .select("id", "callsign", "origin_airport_iata", F.col("destination_airport_iata").alias("dest"))
             .distinct())
    support = bounded_side(known.groupBy("callsign", "origin_airport_iata", "dest")
                           .agg(F.count(F.lit(1)).alias("support"))
                           .withColumnRenamed("callsign", "_cs")
                           .withColumnRenamed("origin_airport_iata", "_or"))
    wanted = (feed.where(has_callsign & unknown_dest)
              .select("id", "callsign", "origin_airport_iata").distinct())
    own = known.select(F.col("id").alias("_id"), F.col("callsign").alias("_ocs"),
                       F.col("origin_airport_iata").alias("_oor"), F.col("dest").alias("_od"),
                       F.lit(1).alias("_self"))
    cand = (wanted.join(support, (F.col("callsign") == F.col("_cs"))
                        & F.col("origin_airport_iata").eqNullSafe(F.col("_or")))
            .join(own, (F.col("id") == F.col("_id")) & (F.col("callsign") == F.col("_ocs"))
                  & F.col("origin_airport_iata").eqNullSafe(F.col("_oor")) & (F.col("dest") == F.col("_od")),
                  "left")
            .select("id", "callsign", "origin_airport_iata", "dest",
                    (F.col("support") - F.coalesce("_self", F.lit(0))).alias("support"))
            .where(F.col("support") > 0))
    best = first_per_group(cand, ["id", "callsign", "origin_airport_iata"],
                           [-F.col("support"), F.col("dest")], rank_col=None)
    return best.select("id", "callsign", "origin_airport_iata",
                       F.col("dest").alias("inferred_destination"), F.col("support").cast("long"))
