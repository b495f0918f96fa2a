"""Predict a flight's destination airport where the feed does not know it.

A back-off model learned with plain aggregations over flights whose
destination is known:

1. ``own``: the flight itself reports a destination in other rows;
2. ``callsign_origin``: the destination most flights with that callsign and
   origin went to (scheduled routes fly under a fixed callsign);
3. ``airline_origin``: the same for the airline's ICAO code and the origin;
4. ``callsign``: the callsign's most frequent destination;
5. ``nearest_airport``: the airport closest to the flight's last fix, found
   through a one-degree grid join (each airport is listed in its own and the
   eight neighbouring cells), never by pairing every flight with every airport.

Each level is a table of (key, destination, support) reduced to its best
destination; prediction is a chain of left joins and a ``coalesce``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.geo import great_circle_km
from aerolake.functions.values import is_unknown_code
from aerolake.operators.dimensions import airport_dimension, bounded_side
from aerolake.operators.measures import first_per_group

LEVELS = [("callsign_origin", ["callsign", "origin_airport_iata"]),
          ("airline_origin", ["airline_icao", "origin_airport_iata"]),
          ("callsign", ["callsign"])]
UNIT = ["id", "callsign", "airline_icao", "origin_airport_iata"]


def flight_units(feed: DataFrame) -> DataFrame:
    """One row per (id, callsign, airline, origin): its last fix and most reported known destination."""
    known = ~is_unknown_code("destination_airport_iata")
    last = (feed.groupBy(*UNIT)
            .agg(F.max(F.struct("time", "latitude", "longitude")).alias("last"),
                 F.max(known.cast("int")).alias("_has_known"),
                 F.min((~known).cast("int")).alias("_all_known")))
    votes = (feed.where(known).groupBy(*UNIT, F.col("destination_airport_iata").alias("dest"))
             .agg(F.count(F.lit(1)).alias("n")))
    best = first_per_group(votes, UNIT, [-F.col("n"), F.col("dest")], rank_col=None).drop("n")
    return _null_safe_left(last, best, UNIT)


def _null_safe_left(left: DataFrame, right: DataFrame, keys: list) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        t = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = t if cond is None else cond & t
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def fit_destination_model(units: DataFrame) -> dict:
    """Per back-off level, the best known destination per key with its support (distinct flights)."""
    train = units.where(F.col("dest").isNotNull())
    model = {}
    for name, keys in LEVELS:
        rows = train.where(F.col(keys[0]).isNotNull() & (F.col(keys[0]) != ""))
        support = (rows.select("id", *keys, "dest").distinct()
                   .groupBy(*keys, "dest").agg(F.count(F.lit(1)).alias("support")))
        model[name] = first_per_group(support, keys, [-F.col("support"), F.col("dest")], rank_col=None)
    return model


def _nearest_airport(units: DataFrame, airports: DataFrame) -> DataFrame:
    cur = airport_dimension(airports).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    shifts = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    grid = bounded_side(cur.select("iata", "lat", "lon", F.explode(shifts).alias("s"))
                        .select("iata", "lat", "lon",
                                (F.floor("lat") + F.col("s.a")).alias("_gy"),
                                (F.floor("lon") + F.col("s.b")).alias("_gx")))
    pts = units.select(*UNIT, F.col("last.latitude").alias("plat"), F.col("last.longitude").alias("plon"),
                       F.floor(F.col("last.latitude")).alias("_py"), F.floor(F.col("last.longitude")).alias("_px"))
    cand = (pts.join(grid, (F.col("_py") == F.col("_gy")) & (F.col("_px") == F.col("_gx")))
            .select(*UNIT, "iata", great_circle_km("plat", "plon", "lat", "lon").alias("km")))
    return first_per_group(cand, UNIT, [F.col("km"), F.col("iata")], rank_col=None) \
        .select(*UNIT, F.col("iata").alias("nearest"))


def predict_destinations(units: DataFrame, model: dict, airports: DataFrame) -> DataFrame:
    """Predicted destination, the level that gave it and its support, per flight unit."""
    out = units.select(*UNIT, "dest", "last")
    for name, keys in LEVELS:
        side = model[name].select(*[F.col(k).alias(f"_{name}_{k}") for k in keys],
                                  F.col("dest").alias(f"{name}_dest"), F.col("support").alias(f"{name}_sup"))
        cond = None
        for k in keys:
            t = F.col(k) == F.col(f"_{name}_{k}")
            cond = t if cond is None else cond & t
        out = out.join(side, cond, "left").drop(*[f"_{name}_{k}" for k in keys])
    out = _null_safe_left(out, _nearest_airport(units, airports), UNIT)
    choices = [("own", F.col("dest"), F.lit(None).cast("long"))] + \
        [(n, F.col(f"{n}_dest"), F.col(f"{n}_sup")) for n, _ in LEVELS] + \
        [("nearest_airport", F.col("nearest"), F.lit(None).cast("long"))]
    method, dest, support = None, None, None
    for n, d, s in choices:
        if method is None:
            method, dest, support = F.when(d.isNotNull(), F.lit(n)), F.when(d.isNotNull(), d), F.when(d.isNotNull(), s)
        else:
            method, dest, support = (method.when(d.isNotNull(), F.lit(n)), dest.when(d.isNotNull(), d),
                                     support.when(d.isNotNull(), s))
    return out.select(*UNIT, dest.alias("predicted_destination"), method.alias("method"),
                      support.alias("support"))


def predict_destination_airport(feed: DataFrame, airports: DataFrame) -> DataFrame:
    """Fill unknown destinations: one prediction per flight unit that has rows without a destination."""
    units = flight_units(feed)
    model = fit_destination_model(units)
    todo = units.where(F.col("_all_known") == 0)
    return predict_destinations(todo, model, airports)
