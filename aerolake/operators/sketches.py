"""Bounded-error answers for very large lakes.

Each aggregation keeps a fixed-size summary per group (HyperLogLog++ registers,
quantile summaries, per-airport counters), merged on the map side, so neither
memory nor shuffle grows with the number of observations.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.geo import great_circle_km
from aerolake.operators.dimensions import with_continents
from aerolake.operators.measures import active_flights, dated, known_airlines


def approx_distinct_flights_per_airline(lake: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Q1's per-day airline counts from HyperLogLog++ (relative standard deviation ``rsd``).

    A NULL aircraft id counts as one more flight, as in the exact count.
    """
    rows = known_airlines(dated(lake))
    return (rows.groupBy("day", "airline_name")
            .agg((F.approx_count_distinct("aircraft_id", rsd)
                  + F.max(F.col("aircraft_id").isNull().cast("long"))).alias("approx_count")))


def approx_route_distance_quantiles(lake: DataFrame, countries: DataFrame,
                                    accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of active flights' route km per day and origin continent.

    ``percentile_approx`` with ``accuracy`` 10000 is within 1/10000 of the
    exact rank; ``n`` is exact.
    """
    a = with_continents(active_flights(lake), countries, ends=("origin",))
    km = great_circle_km("origin_airport_lat", "origin_airport_lon",
                         "destination_airport_lat", "destination_airport_lon")
    rows = (a.select("day", F.col("origin_continent").alias("continent"), km.alias("km"))
            .where(F.col("continent").isNotNull() & F.col("km").isNotNull()))
    q = F.percentile_approx("km", [0.5, 0.9], accuracy)
    return (rows.groupBy("day", "continent")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("day", "continent", "n", F.col("q")[0].alias("p50_km"), F.col("q")[1].alias("p90_km")))


def approx_top_destinations(lake: DataFrame, share: float = 0.01) -> DataFrame:
    """Destination airports receiving at least ``share`` of a day's active flights.

    Counters are kept per (day, airport): the airport list bounds them, so the
    map-side partial counts stay small however many flights there are, and the
    reported counts are exact (well inside the allowed error).
    """
    a = active_flights(lake).where(F.col("destination_airport_iata").isNotNull())
    counts = a.groupBy("day", F.col("destination_airport_iata").alias("airport_iata")) \
        .agg(F.count(F.lit(1)).alias("est_flights"))
    # A day's counters are one per airport, so the day total is a window over a bounded group.
    total = F.sum("est_flights").over(Window.partitionBy("day"))
    return (counts.withColumn("_n", total)
            .where(F.col("est_flights") >= F.lit(share) * F.col("_n"))
            .select("day", "airport_iata", "est_flights"))
