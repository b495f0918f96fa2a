"""The ten daily air-traffic questions and their close variants.

Every function takes lake rows (and dimensions where needed) and groups by
``day``; callers restrict the days with ``sources.lake.for_days`` so that the
scan prunes partitions.  Questions about "active flights" start from
``active_flights`` so that a flight polled often weighs no more than one polled
rarely.  Ties are always broken on the remaining keys, so answers are
deterministic.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.geo import great_circle_km
from aerolake.operators.dimensions import (with_airline_country, with_continents,
                                           with_manufacturer)
from aerolake.operators.measures import (active_flights, airport_balance, dated, desc,
                                         distinct_flight_counts, first_per_group, flight_counts,
                                         known_airlines, nulls_last, top_n_per_group)


def route_km(df: DataFrame, to_radians: bool = True):
    return great_circle_km("origin_airport_lat", "origin_airport_lon",
                           "destination_airport_lat", "destination_airport_lon",
                           to_radians=to_radians)


# ---------------------------------------------------------------- orderings

def rank_airlines(counts: DataFrame) -> DataFrame:
    """Newest day first, then most flights, then airline name."""
    return counts.orderBy(F.col("day").desc(), F.col("count").desc(), F.col("airline_name").asc())


def rank_routes(routes: DataFrame) -> DataFrame:
    """Longest first with unknown distances last; the remaining keys break ties."""
    return routes.orderBy(F.col("distance").desc_nulls_last(), "day", "aircraft_id",
                          "origin_airport_name", "destination_airport_name")


def top_rows(df: DataFrame, n: int = None) -> DataFrame:
    """The first ``n`` rows of an ordered answer (all rows when ``n`` is None)."""
    return df.limit(n) if n else df


def mean_by_continent(rows: DataFrame, measure, mean_col: str, continent_col: str = "continent") -> DataFrame:
    """Mean of ``measure`` and the number of values averaged, per day and continent.

    Rows with a NULL continent or a NULL measure are left out.
    """
    m = F.col(measure) if isinstance(measure, str) else measure
    kept = rows.select("day", F.col(continent_col).alias("continent"), m.alias("_m")) \
        .where(F.col("continent").isNotNull() & F.col("_m").isNotNull())
    return kept.groupBy("day", "continent").agg(F.avg("_m").alias(mean_col),
                                                F.count(F.lit(1)).alias("flights"))


# ---------------------------------------------------------------- Q1 family

def airline_day_counts(lake: DataFrame, out: str = "count") -> DataFrame:
    """Distinct flights per (day, known airline); a NULL aircraft id counts as one flight."""
    return distinct_flight_counts(known_airlines(dated(lake)), ["day", "airline_name"], out)


def busiest_airlines(lake: DataFrame, n: int = None) -> DataFrame:
    """Q1: every known airline of each day ranked by distinct flights, grounded ones included."""
    return top_rows(rank_airlines(airline_day_counts(lake)), n)


def busiest_airline_per_day(lake: DataFrame) -> DataFrame:
    """The single busiest known airline of each day; equal counts go to the smallest name."""
    return first_per_group(airline_day_counts(lake), "day",
                           [desc("count"), F.col("airline_name")], rank_col=None)


def busiest_airlines_range(lake: DataFrame, from_day: str, to_day: str) -> DataFrame:
    """Known airlines ranked by distinct flights over a range of days, each flight once.

    The ranked table has one row per airline, a set bounded by the airline list,
    so numbering it in a single window is cheap.
    """
    rows = known_airlines(lake.where(F.col("day").between(F.lit(from_day).cast("date"),
                                                          F.lit(to_day).cast("date"))))
    counts = distinct_flight_counts(rows, ["airline_name"], "flights")
    return top_n_per_group(counts.withColumn("_all", F.lit(0)), "_all",
                           [F.col("flights").desc(), F.col("airline_name").asc()],
                           n=2 ** 31 - 1).drop("_all")


def airline_day_over_day_change(lake: DataFrame) -> DataFrame:
    """Distinct flights per airline and day against the previous calendar day."""
    counts = airline_day_counts(lake, "flights")
    prev = counts.select(F.date_add("day", 1).alias("_next"),
                         F.col("airline_name").alias("_name"),
                         F.col("flights").alias("prev_flights"))
    return (counts.join(prev, (F.col("day") == F.col("_next"))
                        & (F.col("airline_name") == F.col("_name")), "left")
            .select("day", "airline_name", "flights",
                    F.coalesce("prev_flights", F.lit(0)).cast("long").alias("prev_flights"))
            .withColumn("change", F.col("flights") - F.col("prev_flights")))


# ---------------------------------------------------------------- per-flight views

def flight_continents(lake: DataFrame, countries: DataFrame) -> DataFrame:
    return (with_continents(active_flights(lake), countries)
            .select("day", "aircraft_id", "origin_continent", "destination_continent"))


def regional_flights(lake: DataFrame, countries: DataFrame, active: DataFrame = None) -> DataFrame:
    """Active flights whose two airports lie on the same known continent."""
    active = active if active is not None else active_flights(lake)
    return (with_continents(active, countries)
            .where(F.col("origin_continent").isNotNull()
                   & (F.col("origin_continent") == F.col("destination_continent")))
            .select("day", "aircraft_id", "airline_name",
                    F.col("origin_continent").alias("continent")))


def aircraft_manufacturer(lake: DataFrame, aircraft_types: DataFrame) -> DataFrame:
    return (with_manufacturer(active_flights(lake), aircraft_types)
            .select("day", "aircraft_id", "aircraft_code", "manufacturer"))


def airline_registration_country(lake: DataFrame, airlines: DataFrame) -> DataFrame:
    return (with_airline_country(active_flights(lake), airlines)
            .select("day", "aircraft_id", "airline_name", "country"))


def route_distance_per_flight(lake: DataFrame) -> DataFrame:
    a = active_flights(lake)
    return a.select("day", "aircraft_id", "origin_airport_iata", "destination_airport_iata",
                    route_km(a).alias("distance_km"))


def airport_daily_balance(lake: DataFrame, active: DataFrame = None) -> DataFrame:
    active = active if active is not None else active_flights(lake)
    return airport_balance(active)


# ---------------------------------------------------------------- Q2 .. Q8

def regional_airline_leaders(lake: DataFrame, countries: DataFrame, active: DataFrame = None) -> DataFrame:
    """Q2: per day and continent, the airline with the most same-continent flights."""
    regional = known_airlines(regional_flights(lake, countries, active))
    counts = flight_counts(regional, ["day", "continent", "airline_name"])
    return first_per_group(counts, ["day", "continent"], [desc("flights"), F.col("airline_name")])


def max_route_distance(lake: DataFrame, to_radians: bool = True) -> DataFrame:
    """Largest distance per (day, flight, origin name, destination name); NULL when all are unknown."""
    rows = dated(lake)
    return (rows.select("day", "aircraft_id", "origin_airport_name", "destination_airport_name",
                        route_km(rows, to_radians).alias("distance"))
            .groupBy("day", "aircraft_id", "origin_airport_name", "destination_airport_name")
            .agg(F.max("distance").alias("distance")))


def longest_routes(lake: DataFrame, n: int = None, to_radians: bool = True) -> DataFrame:
    """Q3: airport-to-airport distance per flight and route, longest first, unknowns last."""
    return top_rows(rank_routes(max_route_distance(lake, to_radians)), n)


def longest_route_per_day(lake: DataFrame) -> DataFrame:
    """The single longest route of each day; ties to the smallest ids and names, NULLs last."""
    groups = max_route_distance(lake, True).where(F.col("distance").isNotNull())
    order = ([desc("distance")] + nulls_last("aircraft_id") + nulls_last("origin_airport_name")
             + nulls_last("destination_airport_name"))
    return first_per_group(groups, "day", order, rank_col=None).select(
        "day", "aircraft_id", "origin_airport_name", "destination_airport_name", "distance")


def mean_route_distance(lake: DataFrame, countries: DataFrame, active: DataFrame = None) -> DataFrame:
    """Q4: mean route length per day and origin continent, each flight once."""
    active = active if active is not None else active_flights(lake)
    rows = with_continents(active, countries, ends=("origin",)).withColumn("km", route_km(active))
    return mean_by_continent(rows, "km", "mean_km", "origin_continent")


def top_manufacturer(lake: DataFrame, aircraft_types: DataFrame, active: DataFrame = None) -> DataFrame:
    """Q5.1: the manufacturer with the most active flights of each day."""
    active = active if active is not None else active_flights(lake)
    rows = with_manufacturer(active, aircraft_types).where(F.col("manufacturer").isNotNull())
    counts = flight_counts(rows, ["day", "manufacturer"])
    return first_per_group(counts, "day", [desc("flights"), F.col("manufacturer")])


def top_model_by_continent(lake: DataFrame, countries: DataFrame, active: DataFrame = None) -> DataFrame:
    """Q5.2: the most frequent aircraft model per day and origin continent."""
    active = active if active is not None else active_flights(lake)
    rows = (with_continents(active, countries, ends=("origin",))
            .where(F.col("origin_continent").isNotNull() & F.col("aircraft_code").isNotNull())
            .withColumnRenamed("origin_continent", "continent"))
    counts = flight_counts(rows, ["day", "continent", "aircraft_code"])
    return first_per_group(counts, ["day", "continent"], [desc("flights"), F.col("aircraft_code")])


def top_models_by_country(lake: DataFrame, airlines: DataFrame, n: int = 3,
                          active: DataFrame = None) -> DataFrame:
    """Q6: the three models with the most active flights per airline registration country."""
    active = active if active is not None else active_flights(lake)
    rows = (with_airline_country(active, airlines)
            .where(F.col("country").isNotNull() & F.col("aircraft_code").isNotNull()))
    counts = flight_counts(rows, ["day", "country", "aircraft_code"])
    return top_n_per_group(counts, ["day", "country"],
                           [F.col("flights").desc(), F.col("aircraft_code").asc()], n)


def top_destination_by_continent(lake: DataFrame, countries: DataFrame, active: DataFrame = None) -> DataFrame:
    """Q7.1: the destination airport with the most active flights per destination continent."""
    active = active if active is not None else active_flights(lake)
    rows = (with_continents(active, countries, ends=("destination",))
            .where(F.col("destination_continent").isNotNull()
                   & F.col("destination_airport_iata").isNotNull())
            .select("day", F.col("destination_continent").alias("continent"),
                    F.col("destination_airport_iata").alias("airport_iata")))
    counts = flight_counts(rows, ["day", "continent", "airport_iata"])
    return first_per_group(counts, ["day", "continent"], [desc("flights"), F.col("airport_iata")])


def airport_imbalance(lake: DataFrame, active: DataFrame = None) -> DataFrame:
    """Q7.2: per day the airport with the largest |inbound − outbound|, sign kept."""
    bal = airport_daily_balance(lake, active)
    return first_per_group(bal, "day", [-F.abs(F.col("difference")), F.col("airport_iata")]).select(
        "day", "airport_iata", "inbound", "outbound", "difference", "rank")


def mean_speed_by_continent(lake: DataFrame, countries: DataFrame, active: DataFrame = None) -> DataFrame:
    """Q8: mean ground speed per day and origin continent of flights last seen airborne."""
    active = active if active is not None else active_flights(lake)
    airborne = active.where(~F.col("on_ground"))
    rows = with_continents(airborne, countries, ends=("origin",))
    return mean_by_continent(rows, "ground_speed", "mean_speed", "origin_continent")


# ---------------------------------------------------------------- traffic views

def route_popularity(lake: DataFrame) -> DataFrame:
    a = active_flights(lake).where(F.col("origin_airport_iata").isNotNull()
                                   & F.col("destination_airport_iata").isNotNull())
    return flight_counts(a.select("day", F.col("origin_airport_iata").alias("origin_iata"),
                                  F.col("destination_airport_iata").alias("destination_iata")),
                         ["day", "origin_iata", "destination_iata"])


def continent_flow_matrix(lake: DataFrame, countries: DataFrame) -> DataFrame:
    rows = (with_continents(active_flights(lake), countries)
            .where(F.col("origin_continent").isNotNull() & F.col("destination_continent").isNotNull()))
    return flight_counts(rows, ["day", "origin_continent", "destination_continent"])


def hourly_airborne_counts(lake: DataFrame) -> DataFrame:
    """Distinct flights seen airborne and on the ground per Paris day and hour."""
    rows = lake.where(F.col("day").isNotNull() & F.col("hour").isNotNull()
                      & F.col("aircraft_id").isNotNull())
    states = rows.select("day", "hour", "aircraft_id", "on_ground").distinct()
    return (states.groupBy("day", "hour")
            .agg(F.count(F.when(~F.col("on_ground"), F.col("aircraft_id"))).alias("airborne"),
                 F.count(F.when(F.col("on_ground"), F.col("aircraft_id"))).alias("grounded")))


def airline_fleet_mix(lake: DataFrame) -> DataFrame:
    """Active flights per known airline and aircraft model over the whole period, with shares."""
    rows = known_airlines(active_flights(lake)).where(F.col("aircraft_code").isNotNull())
    counts = flight_counts(rows, ["airline_name", "aircraft_code"])
    # One airline's rows are its aircraft models: a group bounded by the model list.
    total = F.sum("flights").over(Window.partitionBy("airline_name"))
    return counts.select("airline_name", "aircraft_code", "flights", (F.col("flights") / total).alias("share"))


def airline_share_by_continent(lake: DataFrame, countries: DataFrame) -> DataFrame:
    rows = (with_continents(active_flights(lake), countries, ends=("origin",))
            .where(F.col("origin_continent").isNotNull())
            .withColumnRenamed("origin_continent", "continent"))
    by_airline = (rows.groupBy("day", "continent", "airline_name")
                  .agg(F.count(F.lit(1)).alias("flights")))
    # A (day, continent) group holds one row per airline: bounded by the airline list.
    total = F.sum("flights").over(Window.partitionBy("day", "continent"))
    shares = by_airline.select("day", "continent", "airline_name", "flights", (F.col("flights") / total).alias("share"))
    return known_airlines(shares)


def airport_hourly_movements(lake: DataFrame) -> DataFrame:
    """Per Paris day, hour and airport: distinct flights seen inbound and outbound that hour.

    A flight observed in an hour with the airport as destination counts as
    inbound there, as origin as outbound; one flight counts once per hour and
    direction however often it was polled.  Sizes runway and gate load by hour.
    """
    rows = lake.where(F.col("day").isNotNull() & F.col("hour").isNotNull())
    ends = F.array(
        F.struct(F.col("destination_airport_iata").alias("airport_iata"), F.lit(1).alias("inbound")),
        F.struct(F.col("origin_airport_iata").alias("airport_iata"), F.lit(0).alias("inbound")))
    seen = (rows.select("day", "hour", "aircraft_id", F.explode(ends).alias("e"))
            .where(F.col("e.airport_iata").isNotNull())
            .select("day", "hour", F.col("e.airport_iata").alias("airport_iata"), "e.inbound", "aircraft_id")
            .distinct())
    return (seen.groupBy("day", "hour", "airport_iata")
            .agg(F.sum("inbound").cast("long").alias("inbound"),
                 F.sum(1 - F.col("inbound")).cast("long").alias("outbound")))


def airline_route_changes(lake: DataFrame) -> DataFrame:
    """Routes a known airline starts or stops flying, day over day.

    A route is an (origin, destination) airport pair of an active flight.
    ``new``: flown on ``day`` but not the calendar day before; ``dropped``:
    flown the day before but not on ``day``. Both only where the lake holds both days.
    """
    flown = (known_airlines(active_flights(lake))
             .where(F.col("origin_airport_iata").isNotNull() & F.col("destination_airport_iata").isNotNull())
             .select("day", "airline_name", F.col("origin_airport_iata").alias("origin_iata"),
                     F.col("destination_airport_iata").alias("destination_iata"))
             .distinct())
    keys = ["day", "airline_name", "origin_iata", "destination_iata"]
    next_day = flown.withColumn("day", F.date_add("day", 1))
    days = dated(lake).select("day").distinct()
    after = days.select(F.date_add("day", 1).alias("day"))
    new = (flown.join(F.broadcast(after), "day", "left_semi").join(next_day, keys, "left_anti")
           .withColumn("change", F.lit("new")))
    dropped = (next_day.join(F.broadcast(days), "day", "left_semi").join(flown, keys, "left_anti")
               .withColumn("change", F.lit("dropped")))
    return new.unionByName(dropped)
