"""Monitoring reports over the topic, the snapshot files, the feed and the lake.

Counts of distinct flights are always taken in two steps (first per
``(group, flight)``, then per group) so that a hot group never has to hold all
of its flight ids in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.clock import DEFAULT_ZONE, epoch_seconds, local_date
from aerolake.functions.values import UNKNOWN_CODE
from aerolake.operators.dimensions import (airline_resolution,
                                           airport_dimension, bounded_side)
from aerolake.operators.ingest import decode_value, parse_records_stage, parsed_messages
from aerolake.schemas import LAKE_COLUMNS


def _zone_date_of_timestamp(df: DataFrame, col: str, zone: str):
    """Date in ``zone`` of a timestamp column holding a UTC instant (with or without zone)."""
    return local_date(epoch_seconds(col, df.schema[col].dataType), zone)


# ---------------------------------------------------------------- topic

def envelope_schema_drift(messages: DataFrame) -> DataFrame:
    """Which sets of top-level envelope fields occur, how often and since which offset."""
    text = decode_value("value")
    keys = F.json_object_keys(text)
    rows = (messages
            .select("offset", F.when(F.is_valid_utf8(text), keys).alias("_k"))
            .where(F.col("_k").isNotNull())
            .select("offset", F.array_join(F.array_sort("_k"), ",").alias("fields")))
    return rows.groupBy("fields").agg(F.count(F.lit(1)).alias("messages"),
                                      F.min("offset").alias("first_offset"))


def late_arrivals(messages: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Parsed messages per (Paris event day, Paris arrival day), copies included."""
    parsed = parsed_messages(messages, zone)
    rows = (parsed.where(F.col("parsed") & F.col("time").isNotNull())
            .select(F.col("day").alias("event_day"),
                    _zone_date_of_timestamp(parsed, "timestamp", zone).alias("arrival_day")))
    return rows.groupBy("event_day", "arrival_day").agg(F.count(F.lit(1)).alias("messages"))


def ingest_reconciliation(messages: DataFrame, lake: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Rows the topic should yield against rows the lake holds, per day (NULL day included)."""
    expected = parsed_messages(messages, zone, keep=()).select("day", F.lit(1).alias("e"), F.lit(0).alias("s"))
    stored = lake.select("day", F.lit(0).alias("e"), F.lit(1).alias("s"))
    return (expected.unionByName(stored)
            .groupBy("day")
            .agg(F.sum("e").cast("long").alias("expected"), F.sum("s").cast("long").alias("stored"))
            .withColumn("difference", F.col("stored") - F.col("expected")))


# ---------------------------------------------------------------- snapshot files

def snapshot_file_stats(lines: DataFrame) -> DataFrame:
    """Per snapshot file: lines, empty lines, unparsable lines, distinct flights, repeated lines."""
    parsed = parse_records_stage(lines, "line", keep=("file_name", "line"))
    # The flight id and readability are functions of the line text, so they can
    # be grouping keys and the count stays a hash aggregation.
    per_text = (parsed
                .groupBy("file_name", "line", F.lower(F.col("_rec.aircraft_id")).alias("flight"),
                         F.col("_rec").isNotNull().cast("int").alias("ok"))
                .agg(F.count(F.lit(1)).alias("n")))
    per_flight = (per_text
                  .groupBy("file_name", "flight")
                  .agg(F.sum("n").alias("n"),
                       F.count(F.lit(1)).alias("texts"),
                       F.sum(F.when(F.length("line") == 0, F.col("n")).otherwise(0)).alias("empty"),
                       F.sum(F.when((F.length("line") > 0) & (F.col("ok") == 0), F.col("n"))
                             .otherwise(0)).alias("bad"),
                       F.max(F.col("ok")).alias("ok")))
    return (per_flight.groupBy("file_name")
            .agg(F.sum("n").cast("long").alias("lines"),
                 F.sum("empty").cast("long").alias("empty_lines"),
                 F.sum("bad").cast("long").alias("bad_lines"),
                 F.count(F.when(F.col("flight").isNotNull() & (F.col("ok") == 1), 1)).alias("flights"),
                 (F.sum("n") - F.sum("texts")).cast("long").alias("repeated_lines")))


# ---------------------------------------------------------------- lake

def _rows_where(cond):
    return F.sum(F.when(cond, 1).otherwise(0))


def data_quality_report(lake: DataFrame) -> DataFrame:
    """Per lake day (NULL day too): rows, bad rows, unknowns, grounded rows and flights."""
    per_flight = (lake.groupBy("day", "aircraft_id")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       _rows_where(F.col("aircraft_id").isNull() & F.col("time").isNull()).alias("bad"),
                       _rows_where(F.col("airline_name").isNull() | (F.col("airline_name") == "null")).alias("ua"),
                       _rows_where(F.col("origin_airport_iata").isNull()).alias("uo"),
                       _rows_where(F.col("destination_airport_iata").isNull()).alias("ud"),
                       _rows_where(F.col("on_ground")).alias("g")))
    return (per_flight.groupBy("day")
            .agg(F.sum("rows").cast("long").alias("rows"),
                 F.sum("bad").cast("long").alias("bad_rows"),
                 F.sum("ua").cast("long").alias("unknown_airline_rows"),
                 F.sum("uo").cast("long").alias("unknown_origin_rows"),
                 F.sum("ud").cast("long").alias("unknown_destination_rows"),
                 F.sum("g").cast("long").alias("grounded_rows"),
                 F.count(F.lit(1)).alias("flights")))


def duplicate_observation_report(lake: DataFrame) -> DataFrame:
    """Per lake day: rows, distinct rows, repeats, flights and the most rows of one flight."""
    per_row = lake.groupBy(*LAKE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_flight = (per_row.groupBy("day", "aircraft_id")
                  .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")))
    return (per_flight.groupBy("day")
            .agg(F.sum("rows").cast("long").alias("rows"),
                 F.sum("distinct_rows").cast("long").alias("distinct_rows"),
                 F.count(F.lit(1)).alias("flights"),
                 F.max("rows").cast("long").alias("max_rows_per_flight"))
            .select("day", "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                    "flights", "max_rows_per_flight"))


def dedupe_lake(lake: DataFrame) -> DataFrame:
    """Each distinct observation once; NULLs compare equal, so bad records collapse to one row."""
    return lake.select(*LAKE_COLUMNS).distinct()


# ---------------------------------------------------------------- feed and lists

def unknown_code_inventory(feed: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Feed codes the lists cannot resolve, with row and distinct-flight counts."""
    codes = F.array(
        F.struct(F.lit("airline_icao").alias("kind"), F.col("airline_icao").alias("code")),
        F.struct(F.lit("origin_airport").alias("kind"), F.col("origin_airport_iata").alias("code")),
        F.struct(F.lit("destination_airport").alias("kind"), F.col("destination_airport_iata").alias("code")),
    )
    used = (feed.select("id", F.explode(codes).alias("c"))
            .select("id", "c.kind", "c.code").where(F.col("code").isNotNull()))
    known_airline = airlines.where(F.col("icao") != UNKNOWN_CODE).select(F.col("icao").alias("code")).distinct()
    known_airport = airports.where(F.col("iata") != UNKNOWN_CODE).select(F.col("iata").alias("code")).distinct()
    known = bounded_side(
        known_airline.select(F.lit("airline_icao").alias("kind"), "code")
        .unionByName(known_airport.select(F.lit("origin_airport").alias("kind"), "code"))
        .unionByName(known_airport.select(F.lit("destination_airport").alias("kind"), "code")))
    unknown = used.join(known, ["kind", "code"], "left_anti")
    per_flight = unknown.groupBy("kind", "code", "id").agg(F.count(F.lit(1)).alias("n"))
    return per_flight.groupBy("kind", "code").agg(F.sum("n").cast("long").alias("rows"),
                                                  F.count(F.lit(1)).alias("flights"))


def enrichment_coverage(feed: DataFrame, airlines: DataFrame) -> DataFrame:
    """How feed rows resolve to an airline name: ``icao``, ``iata`` fallback only, or ``none``."""
    resolved = airline_resolution(feed.select("id", "airline_icao", "airline_iata"), airlines)
    per_flight = resolved.groupBy("resolved_by", "id").agg(F.count(F.lit(1)).alias("n"))
    return per_flight.groupBy("resolved_by").agg(F.sum("n").cast("long").alias("rows"),
                                                 F.count(F.lit(1)).alias("flights"))


def airport_country_gaps(airports: DataFrame, countries: DataFrame) -> DataFrame:
    """Current airports whose country cannot be placed on a continent, with the reason."""
    lookup = bounded_side(countries.select(F.col("country").alias("_c"), "continent",
                                           F.lit(True).alias("_known")))
    cur = airport_dimension(airports).select("iata", "list_pos", "country")
    joined = cur.join(lookup, F.col("country") == F.col("_c"), "left")
    issue = (F.when(F.col("country").isNull(), "no_country")
             .when(F.col("_known").isNull(), "unmatched")
             .when(F.col("continent").isNull(), "no_continent"))
    return (joined.select("iata", "list_pos", "country", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))
