"""Flights and airframes in raw positions that carry registration and altitude.

A flight lasts hours and is seen a bounded number of times, so steps that need its fixes in order
gather one flight, and never more, in a window or a set.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.geo import EARTH_RADIUS_KM, great_circle_km
from aerolake.functions.values import is_unknown_code
from aerolake.operators.dimensions import airport_dimension, bounded_side

#: Closer than this is a loss of separation: 5 nautical miles, 1,000 feet, seen within 10 seconds.
SEPARATION_KM = 9.26
SEPARATION_FEET = 1000
SAME_MOMENT_SECONDS = 10


def smallest_known(code: str) -> Column:
    """Aggregate: the smallest code that names something; NULL if none does."""
    return F.min(F.when(~is_unknown_code(code), F.col(code)))


def on_earth(latitude: str, longitude: str) -> list[Column]:
    """Kilometres from the Earth's centre along three axes.

    A straight line is never longer than the way over ground, so places within a distance are
    within it along every axis, across the date line and the poles too.
    """
    la, lo = F.radians(latitude), F.radians(longitude)
    return [EARTH_RADIUS_KM * F.cos(la) * F.cos(lo), EARTH_RADIUS_KM * F.cos(la) * F.sin(lo), EARTH_RADIUS_KM * F.sin(la)]


def in_cells(rows: DataFrame, axes: dict[str, tuple[Column, float, float]]) -> DataFrame:
    """One copy of each row for every cell that it reaches.

    ``axes`` gives a cell column its position, the cells' length and how far a row reaches.
    """
    for cell, (at, length, reach) in axes.items():
        first, last = (F.floor((at + side * reach) / length) for side in (-1, 1))
        rows = rows.withColumn(cell, F.explode(F.sequence(first, last)))
    return rows


def aircraft_rotations(positions: DataFrame) -> DataFrame:
    """Each airframe's flights in order, with the time on the ground and whether the places fit."""
    flights = (positions.where("registration <> ''").groupBy("registration", "id")
               .agg(F.min("time").alias("start"), F.max("time").alias("end"),
                    smallest_known("origin_airport_iata").alias("origin"),
                    smallest_known("destination_airport_iata").alias("destination")))
    before = Window.partitionBy("registration").orderBy("start", "id")
    return (flights.select("registration", "id", F.lag("id").over(before).alias("previous_id"),
                           F.lag("destination").over(before).alias("previous_destination"), "origin",
                           (F.col("start") - F.lag("end").over(before)).alias("gap_seconds"))
            .where("previous_id is not null")
            .withColumn("connected", F.expr("previous_destination = origin")))


def flight_phase_segments(positions: DataFrame, feet_per_second: float = 5.0, taxi_knots: int = 50) -> DataFrame:
    """Taxi, climb, cruise and descent along each flight; a segment starts where the last one ended."""
    slow = F.col("on_ground").isNull() & (F.col("ground_speed") < taxi_knots)
    fixes = (positions.where("altitude is not null").groupBy("id", "time")
             .agg(F.max("altitude").alias("altitude"),
                  F.max(F.coalesce((F.col("on_ground") == 1) | slow, F.lit(False))).alias("grounded")))
    track = Window.partitionBy("id").orderBy("time")
    steps = fixes.select("id", "time", "altitude", "grounded",
                         *[F.lag(c).over(track).alias(f"from_{c}") for c in ("time", "altitude", "grounded")])
    climbed, limit = F.col("altitude") - F.col("from_altitude"), feet_per_second * (F.col("time") - F.col("from_time"))
    phase = (F.when(F.col("grounded") & F.col("from_grounded"), "taxi").when(climbed > limit, "climb")
             .when(-climbed > limit, "descent").otherwise("cruise"))
    phases = steps.where("from_time is not null").withColumn("phase", phase)
    turns = phases.withColumn("turn", F.coalesce((F.col("phase") != F.lag("phase").over(track)).cast("int"), F.lit(1)))
    return (turns.withColumn("segment", F.sum("turn").over(track).cast("int")).groupBy("id", "segment", "phase")
            .agg(F.min("from_time").alias("start_time"), F.max("time").alias("end_time"),
                 F.min_by("from_altitude", "time").alias("start_altitude"), F.max_by("altitude", "time").alias("end_altitude")))


def diverted_flights(positions: DataFrame, airports: DataFrame, at_airport_km: float = 10.0) -> DataFrame:
    """Flights on the ground at another airport than a destination they stated, and how far off."""
    places = airport_dimension(airports).where("lat is not null and lon is not null").select("iata", "lat", "lon")
    landed = (positions.groupBy("id")
              .agg(F.max("time").alias("time"), F.expr("min(struct(-time, latitude, longitude))").alias("at"),
                   F.max(F.when(F.col("on_ground") == 1, F.col("time"))).alias("grounded"),
                   F.min(F.when(F.col("on_ground") == 0, F.col("time"))).alias("airborne"),
                   F.collect_set("destination_airport_iata").alias("destinations"))
              .where("grounded = time and airborne < time").select("id", "at.latitude", "at.longitude", "destinations"))
    cells = [f"cell_{axis}" for axis in "xyz"]
    length = at_airport_km * 1.001

    def cut(df, latitude, longitude, reach):
        return in_cells(df, {c: (at, length, reach) for c, at in zip(cells, on_earth(latitude, longitude))})

    near = (cut(landed, "latitude", "longitude", 0.0).join(bounded_side(cut(places, "lat", "lon", length)), cells)
            .withColumn("km", great_circle_km("latitude", "longitude", "lat", "lon")).where(F.col("km") <= at_airport_km)
            .groupBy("id").agg(F.min(F.struct("km", "iata", "lat", "lon")).alias("at"), F.first("destinations").alias("destinations")))
    stated = bounded_side(places.select(F.col("iata").alias("destination_airport_iata"), F.col("lat").alias("to_lat"),
                                        F.col("lon").alias("to_lon")))
    return (near.select("id", F.explode("destinations").alias("destination_airport_iata"), "at.*")
            .join(stated, "destination_airport_iata").where("destination_airport_iata <> iata")
            .select("id", "destination_airport_iata", F.col("iata").alias("landed_airport_iata"),
                    great_circle_km("lat", "lon", "to_lat", "to_lon").alias("off_km")))


def separation_losses(positions: DataFrame) -> DataFrame:
    """Pairs of airborne flights that came too close to each other.

    Positions meet in cells of time and space. One side of a pair is in its own cell alone, the
    other in every cell within reach, so a pair meets once.
    """
    seen = (positions.where("on_ground = 0 and altitude is not null")
            .select("id", "time", "latitude", "longitude", "altitude").distinct())

    def cut(reach):
        space = {f"cell_{n}": (at, 25.0, reach * (SEPARATION_KM + 0.01)) for n, at in zip("xyz", on_earth("latitude", "longitude"))}
        return in_cells(seen, {"cell_t": (F.col("time"), 30, reach * SAME_MOMENT_SECONDS)} | space)

    cells = ["cell_t", "cell_x", "cell_y", "cell_z"]
    a, b = (cut(reach).select(*cells, *[F.col(c).alias(f"{c}_{side}") for c in seen.columns]) for side, reach in (("a", 0), ("b", 1)))
    pairs = (a.join(b, cells).where("id_a < id_b")
             .where((F.abs(F.col("time_a") - F.col("time_b")) <= SAME_MOMENT_SECONDS)
                    & (F.abs(F.col("altitude_a") - F.col("altitude_b")) < SEPARATION_FEET))
             .withColumn("km", great_circle_km("latitude_a", "longitude_a", "latitude_b", "longitude_b"))
             .where(F.col("km") < SEPARATION_KM))
    return (pairs.groupBy("id_a", "id_b")
            .agg(F.count(F.lit(1)).alias("conflicts"), F.min(F.least("time_a", "time_b")).alias("first_time"),
                 F.max(F.greatest("time_a", "time_b")).alias("last_time"), F.min("km").alias("min_km")))
