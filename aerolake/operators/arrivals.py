"""Takeoffs and landings of flights, and when a flight that has just taken off will land."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.geo import great_circle_km
from aerolake.operators.dimensions import airport_dimension, bounded_side
from aerolake.operators.positions import smallest_known

#: A flight is predicted by the models of the other groups, never by one that learned from it.
GROUPS = 5
#: Seconds from takeoff to landing where no flight has landed yet.
USUAL_SECONDS = 7200.0


def flight_movements(positions: DataFrame) -> DataFrame:
    """Per flight: first airborne fix, takeoff and landing time, destination; batch or stream.

    A time with any row on the ground is on the ground. ``landing_time`` is NULL until a fix on the
    ground follows the last one in the air. ``fixes`` grows with every new fix, so of two states of
    a flight the one with more fixes is the later one.
    """
    at = lambda on_ground: F.collect_set(F.when(F.col("on_ground") == on_ground, F.col("time")))
    flights = (positions.groupBy("id")
               .agg(at(1).alias("ground"), at(0).alias("air"), smallest_known("destination_airport_iata").alias("destination_airport_iata"))
               .withColumn("fixes", F.size("ground") + F.size("air")).withColumn("air", F.array_except("air", "ground"))
               .withColumn("first_airborne", F.array_min("air")).withColumn("last_airborne", F.array_max("air")))
    return flights.select("id", "first_airborne", F.expr("array_max(filter(ground, t -> t < first_airborne))").alias("takeoff_time"),
                          F.expr("array_min(filter(ground, t -> t > last_airborne))").alias("landing_time"),
                          "destination_airport_iata", "fixes")


def predict_landing_times(positions: DataFrame, airports: DataFrame) -> DataFrame:
    """Landing time of every flight that was seen in the air, as known at its first airborne fix.

    Time in the air is a line over the distance left to the stated destination, fitted on landed
    flights of other groups; flights without a known destination take those flights' mean.
    """
    flights = flight_movements(positions).where("first_airborne is not null").select("id", F.col("first_airborne").alias("time"), "landing_time")
    start = (positions.join(flights.select("id", F.col("time").alias("_start")), "id").where("time <= _start").groupBy("id")
             .agg(F.expr("min(struct(-time, latitude, longitude))").alias("at"), smallest_known("destination_airport_iata").alias("iata")))
    places = bounded_side(airport_dimension(airports).select("iata", "lat", "lon"))
    known = (flights.join(start, "id").join(places, "iata", "left")
             .select("id", "time", "landing_time", great_circle_km("at.latitude", "at.longitude", "lat", "lon").alias("km"),
                     F.pmod(F.xxhash64("id"), F.lit(GROUPS)).alias("group")))
    others = F.array_except(F.sequence(F.lit(0), F.lit(GROUPS - 1)).cast("array<bigint>"), F.array("group"))
    models = (known.where("landing_time is not null")
              .select(F.explode(others).alias("group"), "km", (F.col("landing_time") - F.col("time")).cast("double").alias("seconds"))
              .groupBy("group").agg(F.regr_slope("seconds", "km").alias("slope"), F.regr_intercept("seconds", "km").alias("base"),
                                    F.avg("seconds").alias("mean")))
    seconds = F.coalesce(F.col("base") + F.col("slope") * F.col("km"), "mean", F.lit(USUAL_SECONDS))
    return (known.join(F.broadcast(models), "group", "left")  # one row a group
            .select("id", "time", "landing_time", (F.col("time") + F.greatest(seconds, F.lit(1.0))).alias("predicted_landing_time")))
