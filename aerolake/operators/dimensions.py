"""Airline, airport, country and aircraft-type lookups.

The lists are small and bounded by the number of airlines, airports, countries
and aircraft models in the world, never by traffic.  Each lookup is first made
unique on its key, so a join can never multiply fact rows, and is then joined
through ``bounded_side``, which broadcasts only after checking the row count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.values import UNKNOWN_CODE

# Largest lookup list shipped to every executor instead of shuffled.  World lists
# of airports (tens of thousands), airlines, countries and aircraft models stay
# well below it; at a few hundred bytes a row the broadcast stays under ~50 MB.
BROADCAST_MAX_ROWS = 200_000


def bounded_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows, else leave it to a shuffle join.

    The rows are counted on every call, up to ``max_rows + 1``, since a list may
    have grown since it was last read.
    """
    if df.isStreaming:
        return df
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def latest_per_key(df: DataFrame, key: str, order_by: str = "list_pos") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_by``, all columns kept."""
    cols = df.columns
    return (df.groupBy(key)
            .agg(F.max_by(F.struct(*cols), F.col(order_by)).alias("_row"))
            .select(*[F.col(f"_row.{c}").alias(c) for c in cols]))


def airline_dimension(airlines: DataFrame) -> DataFrame:
    """Current airline list: one row per ICAO code, the latest entry winning, ``N/A`` removed."""
    return latest_per_key(airlines.where(F.col("icao") != UNKNOWN_CODE), "icao")


def airline_iata_table(airlines: DataFrame) -> DataFrame:
    """Airlines keyed by IATA code: codes that are NULL, empty or ``N/A`` removed, latest entry winning."""
    known = airlines.where(F.col("iata").isNotNull() & (F.col("iata") != "")
                           & (F.col("iata") != UNKNOWN_CODE))
    return latest_per_key(known, "iata")


def airport_dimension(airports: DataFrame) -> DataFrame:
    """Current airport list: one record per IATA code, the latest entry winning, ``N/A`` removed."""
    return latest_per_key(airports.where(F.col("iata") != UNKNOWN_CODE), "iata")


def airport_record(prefix: str = "") -> F.Column:
    """The airport struct carried by an enriched record."""
    return F.struct(*[F.col(f"{prefix}{c}").alias(c)
                      for c in ["name", "iata", "icao", "lat", "lon", "country", "alt"]])


def with_airline_name(flights: DataFrame, airlines: DataFrame, *, out: str = "airline_name",
                      icao_col: str = "airline_icao", iata_col: str = "airline_iata",
                      fallback_key: str = "icao") -> DataFrame:
    """Attach the airline name: by ICAO code, otherwise by the IATA code.

    ``fallback_key="icao"`` reproduces the collector: the IATA code is looked up
    among ICAO keys and an ICAO code of ``N/A`` means unknown without a fallback.
    ``fallback_key="iata"`` is the documented intent: the IATA code is looked up
    in an IATA-keyed list and ``N/A`` is just a miss.
    """
    by_icao = bounded_side(airline_dimension(airlines)
                           .select(F.col("icao").alias("_k1"), F.col("name").alias("_n1")))
    if fallback_key == "icao":
        fallback = by_icao.select(F.col("_k1").alias("_k2"), F.col("_n1").alias("_n2"))
    else:
        fallback = bounded_side(airline_iata_table(airlines)
                                .select(F.col("iata").alias("_k2"), F.col("name").alias("_n2")))
    joined = (flights
              .join(by_icao, F.col(icao_col) == F.col("_k1"), "left")
              .join(fallback, F.col(iata_col) == F.col("_k2"), "left"))
    name = F.coalesce(F.col("_n1"), F.col("_n2"))
    if fallback_key == "icao":
        name = F.when(F.col(icao_col).isNull() | (F.col(icao_col) != UNKNOWN_CODE), name)
    return joined.withColumn(out, name).drop("_k1", "_n1", "_k2", "_n2")


def airline_resolution(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Attach ``resolved_by``: ``icao``, ``iata`` (only through the IATA list) or ``none``,
    and the name found that way."""
    by_icao = bounded_side(airline_dimension(airlines)
                           .select(F.col("icao").alias("_k1"), F.col("name").alias("_n1")))
    by_iata = bounded_side(airline_iata_table(airlines)
                           .select(F.col("iata").alias("_k2"), F.col("name").alias("_n2")))
    return (flights
            .join(by_icao, F.col("airline_icao") == F.col("_k1"), "left")
            .join(by_iata, F.col("airline_iata") == F.col("_k2"), "left")
            .withColumn("resolved_by",
                        F.when(F.col("_k1").isNotNull(), "icao")
                        .when(F.col("_k2").isNotNull(), "iata").otherwise("none"))
            .withColumn("airline_name", F.coalesce(F.col("_n1"), F.col("_n2")))
            .drop("_k1", "_n1", "_k2", "_n2"))


def with_airports(flights: DataFrame, airports: DataFrame, *,
                  origin_col: str = "origin_airport_iata",
                  destination_col: str = "destination_airport_iata") -> DataFrame:
    """Attach ``origin_airport`` and ``destination_airport`` records; misses stay as NULL."""
    dim = bounded_side(airport_dimension(airports)
                       .select(F.col("iata").alias("_key"), airport_record().alias("_rec")))
    o = dim.select(F.col("_key").alias("_ok"), F.col("_rec").alias("origin_airport"))
    d = dim.select(F.col("_key").alias("_dk"), F.col("_rec").alias("destination_airport"))
    return (flights
            .join(o, F.col(origin_col) == F.col("_ok"), "left")
            .join(d, F.col(destination_col) == F.col("_dk"), "left")
            .drop("_ok", "_dk"))


def with_continents(df: DataFrame, countries: DataFrame, ends=("origin", "destination")) -> DataFrame:
    """``<end>_continent`` from the airport country, by exact text match.

    The countries list holds each country once, so the join never adds rows.
    """
    lookup = bounded_side(countries.select("country", "continent"))
    for end in ends:
        side = lookup.select(F.col("country").alias(f"_c_{end}"),
                             F.col("continent").alias(f"{end}_continent"))
        df = (df.join(side, F.col(f"{end}_airport_country") == F.col(f"_c_{end}"), "left")
              .drop(f"_c_{end}"))
    return df


def with_manufacturer(df: DataFrame, aircraft_types: DataFrame) -> DataFrame:
    """``manufacturer`` by aircraft code ignoring case; the smallest one if several match."""
    lookup = bounded_side(aircraft_types
                          .groupBy(F.lower("aircraft_code").alias("_code"))
                          .agg(F.min("manufacturer").alias("manufacturer")))
    return (df.join(lookup, F.lower(F.col("aircraft_code")) == F.col("_code"), "left")
            .drop("_code"))


def with_airline_country(df: DataFrame, airlines: DataFrame, out: str = "country") -> DataFrame:
    """Registration country by the lake's lower-cased airline name.

    The lake has no airline code, so the list is keyed by lower-cased name; of
    several airlines sharing it the latest entry wins.
    """
    lookup = bounded_side(airlines
                          .withColumn("_lname", F.lower("name"))
                          .where(F.col("_lname") != "null")
                          .groupBy("_lname")
                          .agg(F.max_by("country", "list_pos").alias(out)))
    return (df.join(lookup, F.col("airline_name") == F.col("_lname"), "left")
            .drop("_lname"))
